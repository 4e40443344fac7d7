"""Jobs over the corpus tables, each a function of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm import (
    decontaminate, jaccard, language, mixing, passages, quality, repeats, scratch, token_counts, token_files,
    url_rules,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and a quality verdict for every document."""
    return quality.judge_documents(spark, _table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at target weights takes."""
    return mixing.mix_report(spark, _table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by a shingle similarity of at least 85%."""
    return jaccard.near_duplicates(spark, _table(spark, tables_dir, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that documents hold, also with some words replaced."""
    return decontaminate.benchmark_overlaps(
        spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and read them back."""
    folder = scratch.scratch_path(spark, "tokens")
    manifest = token_files.write_token_files(
        spark, docs, folder, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return token_files.read_token_files(spark, manifest, folder)


def token_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids in the written token files."""
    return tokenized(spark, _table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths not held out."""
    docs = _table(spark, tables_dir, "documents")
    held = F.coalesce(language.held_out(F.col("doc_id")), F.lit(False))
    return language.identify_languages(spark, docs, docs.where(~held)).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_rules.judge_urls(spark, _table(spark, tables_dir, "pages"))


def masked_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document before and after private data is masked."""
    return token_counts.count_after_masking(
        spark, _table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that occur earlier are removed."""
    return repeats.without_repeats(spark, _table(spark, tables_dir, "documents")).drop("kept")


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of 20 words that occur earlier are removed."""
    return passages.without_repeated_passages(spark, _table(spark, tables_dir, "documents")).drop("kept")
