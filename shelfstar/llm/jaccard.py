"""Near-duplicate documents: an exact set-similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join follows the prefix-filter family of algorithms:

1. A sketch of fixed size counts how often shingles occur in the whole corpus. It
   only decides the order in which shingles are compared, rarest first.
2. Documents with equal sets are reduced to one representative.
3. If two sets are similar enough, they share a shingle among the first few of their
   orders (prefix filter). Only those shingles are shuffled. The sets' sizes (length
   filter) and the places of the shared shingle (positional filter) discard most pairs.
4. Counts of each set's shingles in fixed hash ranges bound how many the sets can share
   (suffix filter). Each remaining pair is verified once, by its whole sets.

A large group of near copies would give a pair for every two of its members. So each
shingle first links its documents only to the one in which it stands earliest; then
pairs are formed only between documents that are still in different components.
This loses no link between components, and every pair that is skipped is already
connected.

Defined results for odd input: null texts and texts without words have an empty set and
link to nothing; texts with fewer words than a shingle have one shingle of all their
words; repeated document ids are treated as one document with the rows' smallest set;
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.components import connected_components
from shelfstar.llm.scratch import ship_package, written
from shelfstar.llm.texts import chunks, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH_BITS = 23
BLOCK_BITS = 17
RANGE_SIZE = 8


def _partial_counts(words: int):
    """Count hashed shingles of a task's rows; emits the counters in blocks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**SKETCH_BITS, np.uint16)
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                hashes, _ = shingle_hashes(*word_hashes(data, offsets), words)
                slots, n = np.unique(hashes >> np.uint64(64 - SKETCH_BITS), return_counts=True)
                counters[slots] = np.minimum(counters[slots].astype(np.int64) + n, 65_535)
        blocks = counters.reshape(-1, 2**BLOCK_BITS)
        used = np.flatnonzero(blocks.any(axis=1))
        for i in used:
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(i)], pa.int32()), pa.array([blocks[i].tobytes()], pa.binary())],
                ["block", "counts"])
    return count


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of all tasks; each count becomes a level of one byte."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), np.uint16)
            sums[i] = sums[i] + part if i in sums else part.astype(np.uint64)
    for i, total in sums.items():
        level = np.minimum(np.round(8 * np.log2(1.0 + total)), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array([i], pa.int32()), pa.array([level.tobytes()], pa.binary())], ["block", "levels"])


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """Rarity level of every hash slot: 2**SKETCH_BITS bytes, however large the corpus."""
    blocks = 2 ** (SKETCH_BITS - BLOCK_BITS)
    rows = (docs.select("text").mapInArrow(_partial_counts(words), "block int, counts binary")
            .repartition(blocks, "block").mapInArrow(_summed, "block int, levels binary").collect())
    levels = np.zeros((blocks, 2**BLOCK_BITS), np.uint8)
    for r in rows:
        levels[r.block] = np.frombuffer(r.levels, np.uint8)
    return levels.reshape(-1)


def _sets(words: int, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's number and its sorted distinct shingle hashes."""
    for first, data, offsets in chunks(column):
        hashes, begin = shingle_hashes(*word_hashes(data, offsets), words)
        for i in range(len(begin) - 1):
            own = np.sort(hashes[begin[i]:begin[i + 1]])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            yield first + i, own


def prefix_length(n: int, percent: int) -> int:
    """Leading shingles of which a similar set must hold one: all but the least overlap, plus one."""
    return n - -(-percent * n // 100) + 1


def _signatures(words: int, percent: int, levels):
    """(doc_id, size, hash of the set, its rarest shingles in order, counts by hash range)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            size, one, two, rare, lengths, ranges = [], [], [], [], [0], []
            for _, own in _sets(words, batch.column(1)):
                size.append(len(own))
                bits = min(max(len(own) // RANGE_SIZE, 1).bit_length(), 20)
                counts = np.bincount(own >> np.uint64(64 - bits), minlength=2**bits)
                ranges.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                # Two independent sums stand for the set as a whole.
                one.append(np.bitwise_xor.reduce(own * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)
                           if len(own) else 0)
                two.append(np.sum(own ^ (own >> np.uint64(29)), dtype=np.uint64).view(np.int64))
                first = own[:0]
                if len(own):
                    n = prefix_length(len(own), percent)
                    slot = level[own >> np.uint64(64 - SKETCH_BITS)]
                    first = own[np.argsort(slot, kind="stable")[:n]]
                rare.append(first)
                lengths.append(lengths[-1] + len(first))
            tokens = np.concatenate(rare).view(np.int64) if rare else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int32()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(tokens)),
                 pa.array(ranges, pa.binary())],
                ["doc_id", "size", "hash1", "hash2", "rare", "ranges"])
    return sign


def _shingle_sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([own.tobytes() for _, own in _sets(words, batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "value"])
    return sets


def _filtered(similar, dtype):
    """Keep the (a, b, x, y) rows whose arrays x and y pass ``similar``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            array = lambda v: np.frombuffer(v.as_buffer(), dtype)
            passed = pa.array([similar(array(x), array(y)) for x, y in zip(batch.column(2), batch.column(3))],
                              pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(passed) for i in (0, 1)], ["a", "b"])
    return keep


def _ranges_allow(percent: int):
    """Suffix filter: shingles by which a range's counts differ are not shared."""
    def allow(x: np.ndarray, y: np.ndarray) -> bool:
        x, y = x.astype(np.int64), y.astype(np.int64)
        if max(x.max(), y.max()) == 255:  # full counters may hide what differs
            return True
        # The larger set may have finer ranges; they add up to those of the other.
        n = min(len(x), len(y))
        apart = np.abs(x.reshape(n, -1).sum(axis=1) - y.reshape(n, -1).sum(axis=1)).sum()
        total = int(x.sum() + y.sum())
        return (100 + percent) * (total - int(apart)) >= 2 * percent * total
    return allow


def _sets_similar(percent: int):
    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        shared = int(np.count_nonzero(y[at] == x))
        return 100 * shared >= percent * (len(x) + len(y) - shared)
    return similar


def _joined(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """(a, b) pairs with the ``value`` of each side's id, as x and y."""
    return (pairs.join(values.select(F.col("id").alias("a"), F.col("value").alias("x")), "a")
            .join(values.select(F.col("id").alias("b"), F.col("value").alias("y")), "b")
            .select("a", "b", "x", "y"))


def _may_link(n: Column, i: Column, m: Column, j: Column, percent: int) -> Column:
    """Length and positional filter for sets of n and m shingles sharing their i-th and j-th."""
    most = F.least(n - i, m - j)
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * most >= percent * (n + m)))


def _linked(spark: SparkSession, docs: DataFrame, signed: DataFrame, pairs: DataFrame,
            words: int, percent: int) -> DataFrame:
    """Verify (a, b) pairs by their documents' whole sets, read again from the texts."""
    ranges = signed.select(F.col("doc_id").alias("id"), F.col("ranges").alias("value"))
    pairs = written(spark, _joined(pairs.distinct(), ranges).mapInArrow(
        _filtered(_ranges_allow(percent), np.uint8), "a long, b long"))
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = written(spark, docs.join(ids, "doc_id", "left_semi")
                   .mapInArrow(_shingle_sets(words), "id long, value binary"))
    return written(spark, _joined(pairs, sets).mapInArrow(
        _filtered(_sets_similar(percent), np.uint64), "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Per document: its set's size and the smallest doc_id it is connected with by links."""
    ship_package(spark)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    levels = spark.sparkContext.broadcast(shingle_levels(docs, words))
    signed = written(spark, docs.mapInArrow(
        _signatures(words, percent, levels),
        "doc_id long, size int, hash1 long, hash2 long, rare array<long>, ranges binary"))
    levels.destroy()
    same = ["size", "hash1", "hash2"]
    classes = written(spark, signed.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("id")))
    placed = (signed.where("size > 0").join(classes, same).where("doc_id = id")
              .select("id", "size", F.posexplode("rare").alias("i", "shingle")))
    spot = F.struct("i", "size", "id")
    shared = placed.groupBy("shingle").agg(F.min(spot).alias("first"), F.max("id").alias("most"),
                                           F.min("id").alias("least"))
    shared = shared.where("most > least").select("shingle", "first")
    candidates = written(spark, placed.join(shared, "shingle"))
    first = F.col("first")
    links = _linked(spark, docs, signed, candidates.where(
        (first["id"] != F.col("id"))
        & _may_link(F.col("size"), F.col("i"), first["size"], first["i"], percent))
        .select(F.greatest("id", first["id"]).alias("a"), F.least("id", first["id"]).alias("b")),
        words, percent)
    component = written(spark, connected_components(spark, links))
    rest = (candidates.drop("first").join(component, "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
    split = (rest.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("shingle"))
    rest = written(spark, rest.join(split, "shingle", "left_semi"))
    other = rest.select("shingle", *[F.col(c).alias(f"{c}2") for c in ("id", "size", "i", "component")])
    crossing = rest.join(other, "shingle").where(
        (F.col("id") > F.col("id2")) & (F.col("component") != F.col("component2"))
        & _may_link(F.col("size"), F.col("i"), F.col("size2"), F.col("i2"), percent))
    more = _linked(spark, docs, signed, crossing.select(F.col("id").alias("a"), F.col("id2").alias("b")),
                   words, percent)
    component = connected_components(spark, links.union(more)).withColumnRenamed("id", "class_id")
    classed = (signed.join(classes.withColumnRenamed("id", "class_id"), same, "left")
               .join(component, "class_id", "left"))
    return classed.select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                          F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS,
                            percent: int = PERCENT) -> DataFrame:
    """The documents, with one of each group of near duplicates: that with the smallest doc_id."""
    dropped = (near_duplicates(spark, docs, words, percent)
               .where("component_id < doc_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
