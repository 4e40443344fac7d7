"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that never changes
between runs. A document's virtual finish time is the number of words its source
has sent up to and including it, divided by the source's target. Sorting all
documents by finish time and stopping at the total budget gives every source its
target share, whatever the sources' sizes. A source whose target exceeds its size is
queued again, up to ``max_repeats`` times.

Running totals over all rows are taken in two levels: sums of small slices of the
order, then a running sum inside each slice. So no task ever sorts a whole source.
Because a source's documents leave its queue in order, the result of the global
sort is one cut per source, and the texts themselves are never moved.

Defined results for odd input: a null text has size 0 and is never taken; a null
source is a source of its own and comes last; sources without words have target 0;
equal rows share one place in the order; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.scratch import written

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SLICES = 1024
PLACE = ("round", "place", "doc_id")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target of each source: (source, source_size) with ``target`` added.

    Sources in the order of their names weigh ``weights``, repeating. A target stops
    at ``max_repeats`` times the source's size. What is cut off goes to the others by
    weight: with sources sorted by limit per weight, those that reach their limit
    come first, and the first source that doesn't sets the level for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.get(
        F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
    limited = ranked.withColumn("limit", F.col("source_size") * max_repeats)
    everything = Window.partitionBy(F.lit(1))
    by_limit = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("source_size").over(everything)
    level = ((total - F.coalesce(F.sum("limit").over(by_limit), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0))))
    levelled = (limited.withColumn("level", level)
                .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
                .withColumn("level", F.min(F.when(F.col("open"), F.struct(
                    (F.col("limit") / F.col("weight")).alias("at"), "level"))).over(everything)["level"]))
    target = F.least(F.col("limit").cast("double"),
                     F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double")))
    return levelled.select("source", "source_size", target.alias("target"))


def running_total(rows: DataFrame, keys: list[str], slice_: str, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``size`` over earlier rows of the same ``keys``.

    ``slice_`` rises with ``order``; only rows of one slice are sorted together.
    """
    slices = rows.groupBy(*keys, slice_).agg(F.sum(size).alias("in_slice"))
    earlier = Window.partitionBy(*keys or [F.lit(1)]).orderBy(slice_).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.select(*keys, slice_, F.coalesce(
        F.sum("in_slice").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*keys, slice_).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(offsets, [*keys, slice_])
            .withColumn("before", F.col("inside") + F.col("offset")).drop("inside", "offset"))


def queue_key(source: Column) -> Column:
    """A source's name as a join key that tells null from every text."""
    return F.when(source.isNull(), "-").otherwise(F.concat(F.lit("+"), source))


def plan_mix(spark: SparkSession, sizes: DataFrame, seed: int = 0,
             weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Where each source's queue is cut: (queue, source_size, target, last).

    ``sizes`` has (doc_id, source, size). ``last`` is the place of the last document
    taken, or null where none is; places order a source's documents, round by round.
    """
    targets = written(spark, source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
        .withColumn("queue", queue_key(F.col("source"))).drop("source"))
    place = shuffled_place(seed)
    queued = (sizes.where(F.col("size") > 0)
              .select(queue_key(F.col("source")).alias("queue"), "doc_id", "size", place.alias("place"))
              .withColumn("slice", F.shiftright("place", 64 - SLICES.bit_length() + 1)))
    placed = running_total(queued, ["queue"], "slice", ["place", "doc_id"], "size")
    finish = ((F.col("before") + F.col("size") + F.col("round") * F.col("source_size")) / F.col("target"))
    timed = (placed.join(targets.where(F.col("target") > 0), "queue")
             .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .withColumn("finish", finish)
             # All queues have sent their targets at time 1, and with them the whole
             # budget, so documents that start later are never reached.
             .where(F.col("finish") - F.col("size") / F.col("target") < 1)
             .withColumn("slice", F.floor(F.least(F.col("finish"), F.lit(2.0)) * SLICES))
             .select("queue", "round", "place", "doc_id", "size", "finish", "slice"))
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("budget"))
    sent = running_total(timed, [], "slice", ["finish", "queue", *PLACE], "size")
    last = (sent.join(F.broadcast(budget), F.col("before") + F.col("size") <= F.col("budget"))
            .groupBy("queue").agg(F.max(F.struct(*PLACE)).alias("last")))
    return written(spark, targets.join(last, "queue", "left"))


def shuffled_place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def times_taken(max_repeats: int = MAX_REPEATS, seed: int = 0) -> Column:
    """How often the mix holds a document, given its source's cut ``last``."""
    place = F.struct(shuffled_place(seed).alias("place"), F.col("doc_id"))
    in_last_round = place <= F.struct(F.col("last.place"), F.col("last.doc_id"))
    return F.when(F.col("last").isNull() | (F.col("size") == 0), 0).otherwise(
        F.col("last.round") + in_last_round.cast("int"))


def mix_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken from it."""
    sizes = written(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    cuts = plan_mix(spark, sizes)
    return (sizes.withColumn("queue", queue_key(F.col("source"))).join(cuts, "queue")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * times_taken()).alias("taken"), "source"))


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it."""
    sizes = written(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    cuts = plan_mix(spark, sizes).select(F.col("queue").alias("mix_queue"), "last")
    counted = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id",
                          word_count(F.col("text")).alias("size"),
                          queue_key(F.col("source")).alias("mix_queue"))
    return (counted.join(cuts, "mix_queue").withColumn("times", times_taken())
            .where(F.col("times") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*"))
