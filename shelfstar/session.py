"""Session settings the jobs are written for."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock times, ANSI typing, adaptive
# execution (runtime re-planning, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleaning = threading.Lock()
_writers = {"open": 0, "before": None}


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Statements inside remove their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect its garbage, so a
    job that writes many tables fills the disks with the shuffles of all of them.
    Several threads may be inside; the session's own setting returns with the last.
    """
    with _cleaning:
        if not _writers["open"]:
            _writers["before"] = spark.conf.get(_CLEANUP, None)
            spark.conf.set(_CLEANUP, "true")
        _writers["open"] += 1
    try:
        yield
    finally:
        with _cleaning:
            _writers["open"] -= 1
            if not _writers["open"]:
                if _writers["before"] is None:
                    spark.conf.unset(_CLEANUP)
                else:
                    spark.conf.set(_CLEANUP, _writers["before"])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; jobs that must write intermediate
    tables fail clearly when the cluster names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables"
        )
    return root.rstrip("/")
