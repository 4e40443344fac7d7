"""Find benchmark passages in training documents, also with some words replaced.

A spaced seed is a mask over a window of words that ignores some positions. Windows
that agree in the others get the same hash, so a replaced word hides a passage only from
masks that look at it. Documents and benchmark items are joined on these hashes. Around
each hit the two word sequences are laid side by side and compared in full.

The benchmark's hashes are first marked in a bit array of fixed size, which lets a scan of
the documents discard nearly every window before the shuffle. A hit is shuffled together
with the words around it, so documents are read once.

Words are compared without case and without punctuation at their ends being treated
specially. Defined results for odd input: null and empty texts match nothing, items with
fewer words than a mask match nothing, repeated rows of an item or a document count once,
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.scratch import ship_package, written
from shelfstar.llm.texts import chunks, mixed, word_hashes

# 1: the word counts, 0: it is ignored.
MASKS = ("111010011", "110101101", "101100111", "111100000011")
MIN_WORDS = 12
# Mismatching words cost this many matching ones when a stretch is extended.
PENALTY = 2
SLOT_BITS = 26
REACH = 24


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the masked window at each word, for all windows that fit."""
    n = max(len(words) - len(mask) + 1, 0)
    out = np.full(n, len(mask) + int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            out = (out + words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
    return mixed(out)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in chunks(batch.column(1)):
            words, rows = word_hashes(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(rows) - 1),
                 pa.array([words[a:b].tobytes() for a, b in zip(rows, rows[1:])], pa.binary())],
                ["item_id", "item"])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item_id, packed in zip(batch.column(0), batch.column(1)):
            words = np.frombuffer(packed.as_buffer(), np.uint64)
            for mask in MASKS:
                seeds = seed_hashes(words, mask).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds), pa.array([item_id.as_py()] * len(seeds), batch.schema.field(0).type),
                     pa.array(np.arange(len(seeds)), pa.int32())], ["seed", "item_id", "at"])


def seed_bits(seeds: DataFrame) -> np.ndarray:
    """Bit array of the seeds' leading bits: 2**SLOT_BITS bits, however many seeds there are."""
    slot = F.shiftrightunsigned("seed", 64 - SLOT_BITS) + 1
    rows = (seeds.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((2**SLOT_BITS // 32_768, 4096), np.uint8)
    for r in rows:
        bits[r.bucket - 1] = np.frombuffer(r.bits, np.uint8)
    return bits.reshape(-1)


def _regions(bits):
    """(doc_id, start, words, seeds, at) of each stretch of a document that has marked seeds."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = bits.value
        for batch in batches:
            rows_out = {k: [] for k in ("row", "start", "words", "seeds", "at")}
            for first, data, offsets in chunks(batch.column(1)):
                words, rows = word_hashes(data, offsets)
                at, seeds = [], []
                for mask in MASKS:
                    own = seed_hashes(words, mask)
                    slot = own >> np.uint64(64 - SLOT_BITS)
                    hit = np.flatnonzero((marked[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)
                    row = np.searchsorted(rows, hit, "right") - 1
                    hit = hit[hit + len(mask) <= rows[row + 1]]  # windows don't cross documents
                    at.append(hit)
                    seeds.append(own[hit])
                at, seeds = np.concatenate(at), np.concatenate(seeds)
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                row = np.searchsorted(rows, at, "right") - 1
                new = np.flatnonzero((np.diff(at, prepend=-10**9) > 2 * REACH) | (np.diff(row, prepend=-1) > 0))
                for a, b in zip(new, np.append(new[1:], len(at))):
                    r = row[a]
                    start = max(at[a] - REACH, rows[r])
                    rows_out["row"].append(first + r)
                    rows_out["start"].append(start - rows[r])
                    rows_out["words"].append(words[start:min(at[b - 1] + REACH * 2, rows[r + 1])].tobytes())
                    rows_out["seeds"].append(seeds[a:b].view(np.int64))
                    rows_out["at"].append((at[a:b] - start).astype(np.int32))
            ids = batch.column(0).take(pa.array(rows_out["row"], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(rows_out["start"], pa.int64()), pa.array(rows_out["words"], pa.binary()),
                 pa.array(rows_out["seeds"], pa.list_(pa.int64())),
                 pa.array(rows_out["at"], pa.list_(pa.int32()))], ["doc_id", "start", "words", "seeds", "at"])
    return scan


def best_stretch(same: np.ndarray) -> tuple[int, int]:
    """Begin and end of the stretch with most matches, less PENALTY for each mismatch."""
    score = np.concatenate(([0], np.cumsum(np.where(same, 1, -PENALTY))))
    low = np.minimum.accumulate(score)
    end = int(np.argmax(score - low))
    return int(np.argmin(score[:end + 1])), end


def _overlaps(min_words: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, (shift, words, item) in enumerate(zip(
                    batch.column(3).to_pylist(), batch.column(4), batch.column(5))):
                words, item = (np.frombuffer(v.as_buffer(), np.uint64) for v in (words, item))
                # Word j of the item lies at word j + shift of the region.
                a, b = max(0, -shift), min(len(item), len(words) - shift)
                same = words[a + shift:b + shift] == item[a:b]
                begin, end = best_stretch(same)
                n = int(np.count_nonzero(same[begin:end]))
                if n >= min(min_words, len(item)):
                    found.append((i, a + shift + begin, end - begin, n))
            i, begin, length, n = np.array(found, np.int64).reshape(-1, 4).T
            own = batch.take(pa.array(i))
            yield pa.RecordBatch.from_arrays(
                [own.column(0), own.column(1), pa.array(own.column(2).to_numpy() + begin),
                 pa.array(length), pa.array(n)], ["doc_id", "item_id", "first_word", "n_words", "n_equal"])
    return verify


def benchmark_overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                       min_words: int = MIN_WORDS) -> DataFrame:
    """The longest overlap of each document with each benchmark item that it holds.

    Returns (doc_id, item_id, first_word, n_words, n_equal): where the overlap lies in the
    document, its length, and how many of its words are equal.
    """
    ship_package(spark)
    kind = dict(benchmark.dtypes)["item_id"]
    items = written(spark, benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
                    .distinct().mapInArrow(_item_words, f"item_id {kind}, item binary"))
    seeds = written(spark, items.mapInArrow(_item_seeds, f"seed long, item_id {kind}, at int"))
    bits = spark.sparkContext.broadcast(seed_bits(seeds))
    regions = written(spark, docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        _regions(bits), "doc_id long, start long, words binary, seeds array<long>, at array<int>"))
    bits.destroy()
    hits = regions.select("doc_id", "start", F.explode(F.arrays_zip("seeds", "at")).alias("hit")).select(
        "doc_id", "start", F.col("hit.seeds").alias("seed"), F.col("hit.at").alias("in_region"))
    aligned = (hits.join(seeds, "seed").select("doc_id", "start", "item_id",
                                               (F.col("in_region") - F.col("at")).alias("shift")).distinct())
    compared = (aligned.join(regions.select("doc_id", "start", "words"), ["doc_id", "start"])
                .join(items, "item_id").select("doc_id", "item_id", "start", "shift", "words", "item"))
    overlaps = compared.mapInArrow(
        _overlaps(min_words), f"doc_id long, item_id {kind}, first_word long, n_words long, n_equal long")
    best = F.max(F.struct("n_equal", -F.col("first_word"), "n_words")).alias("best")
    return overlaps.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words", "best.n_equal")


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    found = benchmark_overlaps(spark, docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
