"""Temporal joins: facts to the version valid at their time, and to date ranges.

Point-in-time join
    An equi-join on the item followed by a range filter does work proportional
    to lines x versions for each item, and puts every line of a hot item in one
    task. Instead, each version is copied into the (item, month) buckets of the
    months it is valid in, and lines and versions are unioned and sorted by time
    inside those buckets: each line takes the latest version that started at
    or before it (a running ``last``). That is one shuffle and one sort, linear
    in lines plus versions plus items x months. A hot item's bucket holds one
    month of its lines with only the versions valid in that month. The number of
    tasks follows from the number of rows, so a task sorts its share in memory. Months
    come first in that sort, so files partitioned by month need no other.

Date-range join
    Each promotion is expanded into the days it covers, clipped to the days the
    lines actually span, and joined on (item, day) by plain equality. Spans are
    bounded by the line dates, so a badly entered end date cannot blow up. Where
    a line takes only the best promotion of its day, the days of a month lie in
    one map, which is joined to the lines where the point-in-time join left them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.functions.dates import month_start

# Orders (or order lines) whose lines one task sorts.
ROWS_PER_TASK = 250_000
# With fewer of them a further task does not pay, even if a core is free.
FEWEST_PER_TASK = 20_000


def point_in_time_join(
    lines: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    valid_from: str = "record_valid_from",
    valid_to: str = "record_valid_to",
    version_id: str = "log_item_id",
    version_cols: Sequence[str] = (),
    line_key: str | None = None,
    span: tuple | None = None,
    keep_month: str | None = None,
) -> DataFrame:
    """Attach to each line the version of its key valid at ``lines[at]``.

    A version matches when ``valid_from <= at`` and (``valid_to`` is NULL or
    ``at <= valid_to``); when two versions match at a change instant, the later
    ``valid_from`` wins. Versions of one key must not overlap, as in a type-2
    history. Unmatched lines keep NULL version columns. Output: the line
    columns plus ``version_id``, ``valid_from`` and ``version_cols``.

    ``span`` is the (first, last) day of the lines' times and how many rows they come
    from (see :func:`date_span`); open versions are copied up to its last month. It is
    computed from the lines when not given. ``keep_month`` adds the month of each line's
    time under that name; the result is partitioned and sorted by that month and the line's key.
    """
    line_key = line_key or key
    month = keep_month or "_month"
    line_cols = [*lines.columns, *([month] if keep_month else [])]
    out_vcols = [version_id, valid_from, *version_cols]
    lo, hi, rows = span if span is not None else date_span(
        lines.select(F.to_date(at).alias("_d")), "_d")
    lines = lines.withColumn(month, month_start(at))
    if lo is None:
        return lines.select(*line_cols, *[F.lit(None).cast(versions.schema[c].dataType).alias(c)
                                          for c in out_vcols])
    # Each version is copied into every month it is valid in (clipped to the
    # lines' span), so a line's own (key, month) bucket holds every candidate.
    first = F.greatest(month_start(valid_from), month_start(F.lit(lo)))
    last = F.least(F.coalesce(month_start(valid_to), month_start(F.lit(hi))), month_start(F.lit(hi)))
    starts = versions.filter(F.col(valid_from).isNotNull()).select(
        F.col(key).alias(line_key),
        F.col(valid_from).alias(at),
        F.lit(0).alias("_kind"),
        F.struct(valid_to, *out_vcols).alias("_ver"),
        F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).alias(month),
    )
    # The lines' columns stay apart, so those that are not used later are not shuffled.
    u = lines.withColumn("_kind", F.lit(1)).unionByName(starts, allowMissingColumns=True).repartition(
        tasks_for(lines.sparkSession, rows), month, line_key)
    # Versions sort before lines at the same instant, so a line at a change
    # instant sees the version that starts there.
    w = Window.partitionBy(month, line_key).orderBy(at, "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    got = u.withColumn("_v", F.last("_ver", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    hit = F.col("_v").isNotNull() & (
        F.col(f"_v.{valid_to}").isNull() | (F.col(at) <= F.col(f"_v.{valid_to}"))
    )
    got = got.withColumn("_v", F.when(hit, F.col("_v")))
    return got.select(*line_cols, *[F.col(f"_v.{c}").alias(c) for c in out_vcols])


def date_span(lines: DataFrame, day_col: str) -> tuple:
    """The first and last day of the lines, and their number (one small aggregate job)."""
    return tuple(lines.agg(F.min(day_col), F.max(day_col), F.count("*")).first())


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks join the lines of ``rows`` orders or lines: all cores if it pays, more if
    a task would hold too many."""
    cores = min(spark.sparkContext.defaultParallelism, rows // FEWEST_PER_TASK)
    return max(1, cores, -(-rows // ROWS_PER_TASK))


def expand_to_days(
    ranges: DataFrame,
    start: str,
    end: str,
    lo,
    hi,
    day_col: str = "day",
) -> DataFrame:
    """One row per range and day ``start <= day <= end``, clipped to ``[lo, hi]``.

    Ranges with end before start cover no day. ``lo`` and ``hi`` are dates
    (or NULL, giving no rows), so output size is bounded by the clip window.
    """
    if lo is None or hi is None:
        return ranges.withColumn(day_col, F.lit(None).cast("date")).filter(F.lit(False))
    a = F.greatest(F.col(start), F.lit(lo))
    b = F.least(F.col(end), F.lit(hi))
    days = F.when(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (a <= b),
        F.sequence(a, b, F.expr("INTERVAL 1 DAY")),
    )
    return ranges.withColumn(day_col, F.explode(days))


def best_of_days(
    ranges: DataFrame, key: str, start: str, end: str, lo, hi, rank_desc: str, tiebreak: str,
    keep: Sequence[str], tasks: int, month_col: str = "month",
) -> DataFrame:
    """Per key and month a map ``best`` from each covered day to that day's best range.

    The best range of a day has the highest ``rank_desc`` (NULL lowest), then the
    smallest ``tiebreak``; the map holds its ``keep`` columns. Ranges are shuffled
    by month and key to so many ``tasks``, and only then expanded to days, clipped to
    ``[lo, hi]`` (NULL gives no rows).
    """
    order = F.struct(
        F.col(rank_desc).isNull().alias("_n"),
        (-F.col(rank_desc).cast("bigint")).alias("_r"),
        F.col(tiebreak).alias("_t"),
        F.struct(*keep).alias("_keep"),
    )
    first, last = F.greatest(F.col(start), F.lit(lo)), F.least(F.col(end), F.lit(hi))
    covers = F.lit(lo is not None) & F.col(start).isNotNull() & F.col(end).isNotNull() & (first <= last)
    months = F.when(covers, F.sequence(month_start(first), month_start(last), F.expr("INTERVAL 1 MONTH")))
    monthly = ranges.select(key, first.alias("_first"), last.alias("_last"), order.alias("_order"),
                            F.explode(months).alias(month_col)).repartition(tasks, month_col, key)
    days = monthly.select(key, month_col, "_order", F.explode(F.sequence(
        F.greatest("_first", month_col), F.least("_last", F.last_day(month_col)),
        F.expr("INTERVAL 1 DAY"))).alias("_day"))
    best = days.groupBy(month_col, key, "_day").agg(F.min("_order").alias("_b"))
    return best.groupBy(month_col, key).agg(
        F.map_from_entries(F.collect_list(F.struct("_day", "_b._keep"))).alias("best"))
