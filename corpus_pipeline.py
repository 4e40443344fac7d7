"""Prepare training text: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage is a function of (spark, docs, tables_dir). It gets all rows that the stage
before kept, and every stage but the last returns documents with their own columns.
Between stages the documents are written as Parquet, so a stage never repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm import decontaminate, jaccard, jobs, mixing, quality
from shelfstar.llm.scratch import written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the word limits or lie far outside their source's bulk.

    Rows that share an id are dropped together; one without an id is judged by itself.
    Null and empty texts are dropped.
    """
    content = F.md5(F.to_json(F.struct("text", "lang", "source")))
    keyed = docs.withColumn("document_key", F.coalesce(F.col("doc_id").cast("string"), content))
    rejected = (quality.judge_documents(spark, keyed.withColumn("doc_id", F.col("document_key")))
                .where("NOT kept").select(F.col("doc_id").alias("document_key")))
    return keyed.join(rejected, "document_key", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without an id."""
    return jaccard.without_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; those without an id stay."""
    return decontaminate.without_benchmark(
        spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some more than once, so that sources reach their target weights."""
    return mixing.mix_documents(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the ids of all documents; returns each document's place in the files."""
    return jobs.tokenized(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents below ``tables_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
