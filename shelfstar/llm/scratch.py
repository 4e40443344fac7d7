"""What jobs share with their cluster: written tables and this package's code."""

from __future__ import annotations

import pathlib
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

import shelfstar
from shelfstar.session import checkpoint_root

_shipped: set[str] = set()


def scratch_path(spark: SparkSession, kind: str = "table") -> str:
    """A new, unused path below the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpus-{kind}-{uuid.uuid4().hex}"


def written(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` as a written table: its lineage ends there and lost executors cost nothing."""
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = pathlib.Path(shelfstar.__file__).parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/shelfstar", "zip", root, "shelfstar")
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
