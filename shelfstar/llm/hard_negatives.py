"""Mine hard negatives: rows of other labels that score a little below an anchor's positives.

An anchor's positives are its best rows of the same label. The hard negatives of a positive score
at most as high as it does, and at least ``least_percent`` of that. These ranges overlap, so each
row is looked at once: the positives' scores, as upper limits, split all scores into slots that do
not overlap. Every task keeps the best few rows of each slot. Going through the slots from the
lowest score up, the best rows so far are merged with those of the next slot, which gives the best
rows below each limit.

Rows are dealt into slices that fit in memory, and every anchor meets every slice once. Anchors
pass by in small blocks; none are collected or broadcast.

Defined results for odd input: rows with a null label or vector, or with a null or infinite
component, take no part; vectors are only compared with those of their own length; repeated rows
are rows of their own, also where they repeat the anchor; ties go to the smaller id; an anchor
without positives, and a positive without negatives, has no result. Scores must fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.scratch import ship_package, written

SLICE_ROWS = 50_000
SCORES_AT_ONCE = 2_000_000
EXACT = 2.0**53


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of usable rows, each component rounded down after scaling."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col("label").isNotNull() & usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < EXACT else a @ b.T


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row; ties go to earlier columns."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    by = np.lexsort((column, -scores[row, column], row))
    row, column = row[by], column[by]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < k], column[nth < k]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut batches where (size, slice, is_anchor) changes."""
    for batch in batches:
        keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1 if len(batch) else []
        for begin, end in zip([0, *cuts], [*cuts, len(batch)] if len(batch) else []):
            yield tuple(k[begin] for k in keys), batch.slice(begin, end - begin)


def _matrix(batch: pa.RecordBatch | pa.Table, size: int) -> np.ndarray:
    return pc.list_flatten(batch.column("vector")).to_numpy().reshape(len(batch), size)


def _tile(k: int):
    """Best rows of a slice for each anchor: of its label, or of others in each slot between limits."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for (size, number, is_anchor), part in _parts(batches):
            if current != (size, number):
                current, held, matrix = (size, number), [], None
            if not is_anchor:
                held.append(part)
            if not is_anchor or not held:
                continue
            if matrix is None:
                rows = pa.Table.from_batches(held).combine_chunks()
                matrix = _matrix(rows, size)
                place, ids, label = (rows.column(c).to_numpy() for c in ("place", "vec_id", "label"))
            step = max(1, SCORES_AT_ONCE // len(matrix))
            for begin in range(0, len(part), step):
                anchors = part.slice(begin, step)
                anchor, own = anchors.column("place").to_numpy(), anchors.column("label").to_numpy()[:, None]
                scores = _inner_products(_matrix(anchors, size), matrix)
                limits = anchors.column("limits").to_pylist()
                slots = max(len(x or []) for x in limits)
                if not slots:
                    found = [(0, *_best(scores, (label == own) & (place != anchor[:, None]), k))]
                else:
                    lowest = np.iinfo(np.int64).min
                    upper = np.array([x + [lowest] * (slots + 1 - len(x)) for x in limits])
                    found = [(i, *_best(scores, (label != own) & (scores <= upper[:, i, None])
                                        & (scores > upper[:, i + 1, None]), k)) for i in range(slots)]
                for slot, row, column in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (anchor[row], np.full(len(row), slot, np.int32), ids[column],
                                               scores[row, column])], ["anchor", "slot", "vec_id", "score"])
    return compare


def _best_rows(rows: DataFrame, anchors: DataFrame, slices: int, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot: (anchor, slot, vec_id, score)."""
    columns = ["size", "slice", "is_anchor", "place", "vec_id", "label", "vector", "limits"]
    rows = rows.select(F.size("vector").alias("size"), F.expr(f"place % {slices}").alias("slice"),
                       F.lit(False).alias("is_anchor"), "*", F.lit(None).cast("array<long>").alias("limits"))
    anchors = anchors.select(
        F.size("vector").alias("size"), F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"),
        F.lit(True).alias("is_anchor"), "*")
    met = rows.select(columns).union(anchors.select(columns)).repartition(slices, "size", "slice")
    found = met.sortWithinPartitions("size", "slice", "is_anchor", "vec_id", "place").mapInArrow(
        _tile(k), "anchor long, slot int, vec_id long, score long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k)


def mine_hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, scale: int = 256,
                        positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor's positives, from ``rows`` (vec_id, embedding, label).

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    ship_package(spark)
    rows = written(spark, whole_vectors(rows, scale).withColumn("place", F.monotonically_increasing_id()))
    slices = max(spark.sparkContext.defaultParallelism, -(-rows.count() // SLICE_ROWS))
    anchors = rows.where(is_anchor)
    pairs = written(spark, _best_rows(rows, anchors.withColumn("limits", F.lit(None).cast("array<long>")), slices, positives))
    limits = pairs.groupBy("anchor").agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
    anchors = anchors.join(limits, anchors.place == limits.anchor).drop("anchor")
    below = _best_rows(rows, anchors, slices, negatives).groupBy("anchor", "slot").agg(
        F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")).alias("best"))
    # One row for each limit, with its positives; then the best rows of its slot and all lower ones.
    slots = pairs.groupBy("anchor", "score").agg(F.collect_list("vec_id").alias("positive_ids"))
    slots = slots.withColumn("slot", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"))) - 1)
    upwards = Window.partitionBy("anchor").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, 0)
    merged = slots.join(below, ["anchor", "slot"], "left").withColumn(
        "best", F.slice(F.sort_array(F.flatten(F.collect_list("best").over(upwards))), 1, negatives))
    wide = "decimal(20,0)"  # percentages of large scores need more than 64 bits
    hard = F.filter("best", lambda x: F.col("score").cast(wide) * least_percent <= x.minus.cast(wide) * -100)
    return (merged.withColumn("positive_id", F.explode("positive_ids"))
            .select("anchor", "positive_id", "score", F.posexplode(hard))
            .join(rows.select(F.col("place").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"),
                    F.col("col.vec_id").alias("negative_id"), F.col("score").alias("positive_score"),
                    (-F.col("col.minus")).alias("negative_score")))
