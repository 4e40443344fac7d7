"""Readers for the three shop feeds.

Feeds are read with their text schema: every column a string, exactly as
delivered. Typing and cleaning belong to the validation and staging jobs, so
a badly formed value can never fail the read itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.schemas import FEEDS

# Stands for a bare cell while CSV is read; U+FFFF is no character, so no text holds it.
NO_TEXT = "\uffff"


def _path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read another table that lies beside the feeds, as it is stored."""
    return spark.read.parquet(_path(feeds_dir, name))


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read one feed stored as Parquet under ``feeds_dir/<name>.parquet``.

    Only the feed's own columns are selected, cast to text, so the scan reads
    just those columns and any stored type is normalised to the text form.
    """
    cols = [c.strip().split(" ")[0] for c in FEEDS[name].split(",")]
    df = spark.read.parquet(_path(feeds_dir, name))
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols])


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one feed delivered as CSV files with a header row, every cell as it stands.

    JSON cells hold commas, doubled quotes and perhaps line breaks, so the quote
    escapes itself and a file is read whole by one task; deliver large feeds as many
    files. A bare cell is null and a quoted empty one is empty text. A file whose
    header differs from the feed's columns, letter case aside, fails the load.
    """
    return (
        spark.read.schema(FEEDS[name])
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("nullValue", NO_TEXT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_feeds(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    """All three feeds, keyed by feed name."""
    return {name: read_feed(spark, feeds_dir, name) for name in FEEDS}
