"""Type-2 version history built from a change log, safe for hot keys.

A version of an item runs from its log time to the next surviving log time of
the same item. The textbook plan is a window partitioned by item and ordered
by time, but that sends every log of an item to one task, and a few items are
changed far more often than the rest. Here each item's timeline is cut into
day buckets instead:

1. One window partitioned by (item, day) finds tie survivors, the next log
   time inside the day, and within-day previous values.
2. A per-(item, day) aggregate, computed on the same partitioning with no new
   shuffle, holds the day's first log time and its last priced values.
3. A small window over those per-day rows (at most one row per item and day)
   links each day to the next and carries values from earlier days.
4. The per-day links are joined back on (item, day).

Every task then holds at most one item-day, and the per-day link table is
bounded by the number of item-days, not by the number of logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.schemas import columns_of

KEY, TS, ID = "item_key", "log_time", "log_item_id"
PRICE, EX_VAT = "product_base_price", "product_base_price_ex_vat"


def _day_window():
    return Window.partitionBy(KEY, "_day").orderBy(TS, ID)


def tie_survivors(flat: DataFrame) -> DataFrame:
    """Logs that survive the tie rule, with ``_next``: the next log time that day.

    Among logs of one item at one instant only the greatest ``log_item_id``
    survives; exact copies collapse to one. Ordering by (time, id), a row
    survives when the next row of its day has a later time or there is none.
    For a survivor, that next time is the next survivor's time.
    """
    w = _day_window()
    nxt = F.lead(TS).over(w)
    return (
        flat.withColumn("_day", F.to_date(TS))
        .withColumn("_next", nxt)
        .filter(F.col("_next").isNull() | (F.col("_next") != F.col(TS)))
    )


def _day_links(surv: DataFrame) -> DataFrame:
    """Per item and day: the next day's first log time, and values carried in.

    ``_prev_priced`` is the last priced survivor before the day (its ex-VAT
    value may be NULL); ``_prev_price`` / ``_prev_ex_vat`` are the last
    non-NULL values before the day, however far back.
    """
    per_day = surv.groupBy(KEY, "_day").agg(
        F.min(TS).alias("_first"),
        F.max(F.when(F.col(PRICE).isNotNull(),
                     F.struct(F.col(TS).alias("t"), F.col(EX_VAT).alias("v")))).alias("_last_priced"),
        F.max(F.when(F.col(PRICE).isNotNull(),
                     F.struct(F.col(TS).alias("t"), F.col(PRICE).alias("v")))).alias("_last_price"),
        F.max(F.when(F.col(EX_VAT).isNotNull(),
                     F.struct(F.col(TS).alias("t"), F.col(EX_VAT).alias("v")))).alias("_last_ex_vat"),
    )
    wd = Window.partitionBy(KEY).orderBy("_day")
    before = wd.rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        KEY,
        "_day",
        F.lead("_first").over(wd).alias("_next_day_first"),
        F.last("_last_priced", ignorenulls=True).over(before).alias("_prev_priced"),
        F.last("_last_price", ignorenulls=True).over(before).alias("_prev_price"),
        F.last("_last_ex_vat", ignorenulls=True).over(before).alias("_prev_ex_vat"),
    )


def _valid_to() -> Column:
    return F.coalesce(F.col("_next"), F.col("_next_day_first"))


def linked_survivors(flat: DataFrame) -> DataFrame:
    """Tie survivors with ``record_valid_to`` and ``is_latest`` (last of item)."""
    surv = tie_survivors(flat)
    links = _day_links(surv)
    out = surv.join(links, [KEY, "_day"])
    return out.withColumn("record_valid_to", _valid_to()).withColumn(
        "is_latest", F.col("record_valid_to").isNull()
    )


def version_history(flat: DataFrame, missing_price: str = "drop") -> DataFrame:
    """The item version history in the staging contract.

    ``missing_price='drop'``: survivors without a price are removed after the
    intervals are set, leaving gaps; a NULL ex-VAT price takes the previous
    remaining row's value, one step back only.
    ``missing_price='carry'``: unpriced survivors stay, and the price and the
    ex-VAT price each take the latest earlier non-NULL value of the item.
    """
    surv = tie_survivors(flat)
    links = _day_links(surv)
    w = _day_window()
    if missing_price == "drop":
        priced = surv.filter(F.col(PRICE).isNotNull()).withColumn(
            "_lag", F.lag(F.struct(F.col(EX_VAT).alias("v"))).over(w)
        )
        out = priced.join(links, [KEY, "_day"])
        prev = F.when(F.col("_lag").isNotNull(), F.col("_lag.v")).otherwise(
            F.col("_prev_priced.v")
        )
        out = out.withColumn(EX_VAT, F.coalesce(F.col(EX_VAT), prev))
    elif missing_price == "carry":
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        carried = surv.withColumn(
            "_lp", F.last(PRICE, ignorenulls=True).over(upto)
        ).withColumn("_lx", F.last(EX_VAT, ignorenulls=True).over(upto))
        out = carried.join(links, [KEY, "_day"])
        out = out.withColumn(
            PRICE, F.coalesce(F.col("_lp"), F.col("_prev_price.v"))
        ).withColumn(EX_VAT, F.coalesce(F.col("_lx"), F.col("_prev_ex_vat.v")))
    else:
        raise ValueError(f"missing_price must be 'drop' or 'carry', not {missing_price!r}")
    out = out.withColumn("record_valid_from", F.col(TS)).withColumn(
        "record_valid_to", _valid_to()
    )
    return out.select(*columns_of("staging_item_logs"))


def tied_logs(flat: DataFrame) -> DataFrame:
    """Logs dropped because a log of the same item and instant has a greater id.

    The window is partitioned by (item, instant), so even a hot item spreads
    over as many tasks as it has distinct change times.
    """
    w = Window.partitionBy(KEY, TS)
    return (
        flat.withColumn("kept_log_item_id", F.max(ID).over(w))
        .filter(F.col(ID) < F.col("kept_log_item_id"))
        .select(ID, KEY, TS, "kept_log_item_id")
    )


def current_versions(scd: DataFrame) -> DataFrame:
    """Open versions: no end of validity."""
    return scd.filter(F.col("record_valid_to").isNull())


def versions_as_of(scd: DataFrame, at: Column) -> DataFrame:
    """Per item, the version containing the instant ``at``.

    A version contains it when ``from <= at`` and (``to`` is NULL or
    ``at <= to``). Two versions touch at a change instant; the later one
    wins. The aggregation keeps at most two candidates per item and combines
    them map-side, so hot items cost nothing extra.
    """
    contains = (F.col("record_valid_from") <= at) & (
        F.col("record_valid_to").isNull() | (at <= F.col("record_valid_to"))
    )
    cols = [c for c in scd.columns if c not in (KEY,)]
    best = scd.filter(contains).groupBy(KEY).agg(
        F.max_by(F.struct(*cols), F.struct("record_valid_from", ID)).alias("_v")
    )
    return best.select(KEY, *[F.col(f"_v.{c}").alias(c) for c in cols])


def neighbour_in_time(df: DataFrame, key: str, ts: str, tiebreak: str,
                      cols, direction: str = "next") -> DataFrame:
    """Add ``_neighbour``: the next (or previous) row of the same key in
    (ts, tiebreak) order, as a struct of ``cols``; NULL when there is none.

    The hot-key-safe form of ``lead``/``lag`` over a key: neighbours inside a
    day come from a window over (key, day); the neighbour across a day
    boundary is the first (or last) row of the adjacent day that has rows,
    found through a per-(key, day) table.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    d = df.withColumn("_day", F.to_date(ts))
    w = Window.partitionBy(key, "_day").orderBy(ts, tiebreak)
    payload = F.struct(*[F.col(c) for c in cols])
    inday = F.lead(payload).over(w) if direction == "next" else F.lag(payload).over(w)
    d = d.withColumn("_in", inday)
    edge = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"), payload.alias("v"))
    pick = F.min(edge) if direction == "next" else F.max(edge)
    per_day = d.groupBy(key, "_day").agg(pick.alias("_edge"))
    wd = Window.partitionBy(key).orderBy("_day")
    adj = F.lead("_edge").over(wd) if direction == "next" else F.lag("_edge").over(wd)
    links = per_day.select(key, "_day", adj.alias("_adj"))
    out = d.join(links, [key, "_day"])
    return out.withColumn("_neighbour", F.coalesce(F.col("_in"), F.col("_adj.v"))).drop(
        "_in", "_adj", "_day")


def previous_version_changes(scd: DataFrame) -> DataFrame:
    """Each version next to the item's previous version (by validity start)."""
    linked = neighbour_in_time(scd, KEY, "record_valid_from", ID, [ID, PRICE], direction="prev")
    out = linked.filter(F.col("_neighbour").isNotNull()).select(
        ID, KEY, "record_valid_from",
        F.col(f"_neighbour.{ID}").alias("previous_log_item_id"),
        F.col(f"_neighbour.{PRICE}").alias("previous_price"),
        F.col(PRICE).alias("price"),
    )
    ratio = F.when(
        F.col("previous_price") != 0,
        F.col("price").cast("double") / F.col("previous_price").cast("double") - F.lit(1.0),
    )
    return out.withColumn("change_ratio", ratio)


AUDITED = ["brand_name", "item_category", "product_name", "number_of_units",
           "weight_in_grams", "currency", PRICE, "vat_rate"]


def change_audit(flat: DataFrame) -> DataFrame:
    """Every log's number among its item's logs, and the attributes that it changed.

    Days are numbered apart, then shifted by the item's earlier logs. Attributes are
    compared with the log before, also a tied or unpriced one; an item's first log has
    no list of changes, and a log that changes nothing an empty one.
    """
    values = F.struct(*AUDITED)
    days = flat.withColumn("_day", F.to_date(TS))
    w, wd = _day_window(), Window.partitionBy(KEY).orderBy("_day")
    earlier = days.groupBy(KEY, "_day").agg(
        F.count("*").alias("_logs"), F.max_by(values, F.struct(TS, ID)).alias("_last"),
    ).select(
        KEY, "_day",
        F.coalesce(F.sum("_logs").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_logs"),
        F.lag("_last").over(wd).alias("_last"),
    )
    numbered = days.withColumn("_n", F.row_number().over(w)).withColumn("_before", F.lag(values).over(w))
    before = F.coalesce("_before", "_last")
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in AUDITED])
    return numbered.join(earlier, [KEY, "_day"]).select(
        ID, KEY, TS, (F.col("_logs") + F.col("_n")).cast("int").alias("version_number"),
        F.when(before.isNotNull(), changed).alias("changed_attributes"))
