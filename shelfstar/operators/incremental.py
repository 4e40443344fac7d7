"""Incremental-load operators: high-water marks, schema guards, touched partitions, changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.keys import row_digest
from shelfstar.session import shuffles_removed


class SchemaChangeError(ValueError):
    """A batch's columns or types differ from the target table's."""


def guard_schema(batch: DataFrame, target: DataFrame) -> None:
    """Reject a batch whose column names or types differ from the target's."""
    b = [(f.name, f.dataType) for f in batch.schema.fields]
    t = [(f.name, f.dataType) for f in target.schema.fields]
    if sorted(b, key=lambda x: x[0]) != sorted(t, key=lambda x: x[0]):
        raise SchemaChangeError(
            f"batch columns {[(n, d.simpleString()) for n, d in b]} differ from "
            f"target columns {[(n, d.simpleString()) for n, d in t]}"
        )


def high_water_mark(target: DataFrame, col: str):
    """The target's greatest value of ``col`` (one scalar); None when empty."""
    return target.agg(F.max(col)).first()[0]


def newer_than(batch: DataFrame, col: str, mark) -> DataFrame:
    """Batch rows strictly after the mark; every row when the mark is None.

    Rows at the mark are skipped, so re-sending a batch that was already
    loaded adds nothing.
    """
    if mark is None:
        return batch
    return batch.filter(F.col(col) > F.lit(mark))


def touched_values(df: DataFrame, col: str) -> list:
    """The distinct values of a low-cardinality column (such as the order
    month), computed on the cluster; only the distinct values are returned."""
    with shuffles_removed(df.sparkSession):
        return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def changed_rows(now: DataFrame, before: DataFrame, *keep: str) -> DataFrame:
    """The rows that two versions of a table do not share: their ``keep`` columns, and in
    ``more`` how often ``now`` holds them beyond ``before`` (negative if less often).

    Both versions are shuffled once, each row as its digest (see :func:`row_digest`) and
    not with all its columns.
    """
    both = now.withColumn("_more", F.lit(1)).unionByName(before.select(now.columns).withColumn("_more", F.lit(-1)))
    counted = both.groupBy(*row_digest(now.columns), *keep).agg(F.sum("_more").alias("more"))
    return counted.where("more != 0").select(*keep, "more")
