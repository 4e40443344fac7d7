"""The star schema's tables, each a pure function from DataFrames to a DataFrame.

Lineage::

    item_logs      -> raw_item_logs      -> staging_item_logs -> dim_items_scd -> dim_items
    promotions     -> raw_promotions     -> staging_promotions -> dim_promotions
    purchase_logs  -> raw_purchase_logs  -> staging_purchase_logs -> fact_order -> dim_customer
    dim_items_scd + dim_promotions + staging_purchase_logs -> fact_order_item
    (calendar bounds) -> dim_time

Functions take their upstream tables and return the table in its column
contract; they do no I/O. ``at`` is the load time stamped on the rows of one
run (``loaded_timestamp``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.dates import date_spine, day_of_week_sunday0, month_start
from shelfstar.functions.keys import packed, surrogate_key, timestamp_text, unpacked, with_ids
from shelfstar.operators import baskets, payload, scd, temporal, validation
from shelfstar.operators.quality import enforce_contract

CALENDAR_START = "2020-01-01"
CALENDAR_END_EXCLUSIVE = "2024-12-31"


def load_time(at: _dt.datetime | None = None) -> Column:
    """The run's load time as a ``timestamp`` literal, one value per run."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


# -- raw layer ----------------------------------------------------------------

def raw_table(feed: DataFrame, at: Column, table: str) -> DataFrame:
    """The feed unchanged, every row kept, stamped with the load time."""
    return enforce_contract(feed.withColumn("loaded_timestamp", at), table)


# -- staging layer ------------------------------------------------------------

def staging_purchase_logs(purchases: DataFrame, at: Column) -> DataFrame:
    """Typed purchase messages that validation does not quarantine.

    Repeated and re-sent messages are all kept; the basket stays text.
    """
    typed = validation.loadable(validation.typed_purchases(purchases, quarantine_only=True),
                               "purchase_logs")
    out = typed.select(
        F.col("_time").alias("time_order_received_utc"),
        "purchase_key",
        "customer_key",
        F.col("_delivery_distance_line_meters").alias("delivery_distance_line_meters"),
        F.col("_service_fee").alias("service_fee"),
        F.col("_courier_base_fee").alias("courier_base_fee"),
        F.col("_total_basket_value").alias("total_basket_value"),
        F.col("item_basket_description").alias("basket_items"),
        at.alias("loaded_timestamp"),
    )
    return enforce_contract(out, "staging_purchase_logs")


def staging_promotions(promotions: DataFrame, at: Column) -> DataFrame:
    """Typed promotions that validation does not quarantine; repeats kept."""
    typed = validation.loadable(validation.typed_promotions(promotions), "promotions")
    out = typed.select(
        F.col("_start").alias("promo_start_date"),
        F.col("_end").alias("promo_end_date"),
        "item_key",
        "promo_type",
        F.col("_discount").alias("discount_in_percentage"),
        at.alias("loaded_timestamp"),
    )
    return enforce_contract(out, "staging_promotions")


def flat_item_logs(item_logs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted item logs with typed attributes read from their payload."""
    typed = validation.loadable(validation.typed_item_logs(item_logs), "item_logs")
    flat = payload.flatten_payload(typed)
    return payload.distinct_logs(flat) if dedupe else flat


def staging_item_logs(item_logs: DataFrame, missing_price: str = "drop") -> DataFrame:
    """The item version history.

    Exact copies need no separate deduplication: the history's tie rule keeps
    one row per item and instant, which also collapses copies.
    """
    flat = flat_item_logs(item_logs, dedupe=False)
    return enforce_contract(scd.version_history(flat, missing_price), "staging_item_logs")


# -- core dimensions ------------------------------------------------------------

def dim_items_scd(staged_items: DataFrame) -> DataFrame:
    """Every item version. ``log_item_id`` is unique in staging (checked before
    publishing), so staging rows are already distinct and no shuffle is spent
    on a ``distinct``."""
    return enforce_contract(staged_items, "dim_items_scd")


def dim_items(items_scd: DataFrame) -> DataFrame:
    """The current catalogue: each item's open version."""
    current = scd.current_versions(items_scd).drop("log_item_id", "record_valid_to")
    return enforce_contract(current, "dim_items")


def dim_promotions(staged_promos: DataFrame, at: Column) -> DataFrame:
    """Distinct promotions with ``promo_id`` = MD5(start, type, item).

    Promotions that share start, type and item share an id; both rows stay
    and the key check reports them.
    """
    distinct = staged_promos.drop("loaded_timestamp").distinct()
    out = distinct.select(
        surrogate_key(F.date_format("promo_start_date", "yyyy-MM-dd"), "promo_type", "item_key").alias("promo_id"),
        "*",
    ).withColumn("loaded_timestamp", at)
    return enforce_contract(out, "dim_promotions")


def dim_time(spark: SparkSession, start: str = CALENDAR_START,
             end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end_exclusive``,
    with year, month, day and day of week (Sunday = 0)."""
    days = date_spine(spark, start, end_exclusive)
    out = days.select(
        "calendar_date",
        F.year("calendar_date").cast("bigint").alias("year"),
        F.month("calendar_date").cast("bigint").alias("month"),
        F.dayofmonth("calendar_date").cast("bigint").alias("day"),
        day_of_week_sunday0("calendar_date").alias("day_of_week"),
    )
    return enforce_contract(out, "dim_time")


# -- core facts -----------------------------------------------------------------

def latest_orders(staged_purchases: DataFrame, headers_only: bool = False) -> DataFrame:
    """Each order's latest purchase message, with header columns renamed
    (and the basket text unless ``headers_only``)."""
    latest = baskets.latest_message_per_order(staged_purchases, with_basket=not headers_only)
    cols = [] if headers_only else ["basket_items"]
    return latest.select(
        F.col("purchase_key").alias("order_id"),
        F.col("customer_key").alias("customer_id"),
        F.to_date("time_order_received_utc").alias("order_date"),
        F.col("time_order_received_utc").alias("order_timestamp"),
        "delivery_distance_line_meters",
        "service_fee",
        "courier_base_fee",
        "total_basket_value",
        *cols,
    )


def message_span(staged_purchases: DataFrame) -> tuple:
    """First and last order date among staged purchase messages, and their number.

    The dates of the orders built from these messages lie within it, so it
    bounds the temporal joins of their lines; it is read from the messages
    directly, without grouping them into orders (a shuffle) first.
    """
    return temporal.date_span(staged_purchases.select(
        F.to_date("time_order_received_utc").alias("order_date")), "order_date")


def fact_order(orders: DataFrame, at: Column) -> DataFrame:
    """One header per order from its latest message (``orders`` is
    :func:`latest_orders`)."""
    headers = orders.drop("basket_items") if "basket_items" in orders.columns else orders
    return enforce_contract(headers.withColumn("loaded_timestamp", at), "fact_order")


def dim_customer(orders: DataFrame) -> DataFrame:
    """First order date, order count, repeat flag and spend per customer.

    ``order_id`` is the key of ``fact_order``, so counting it counts distinct
    orders without a second, distinct-aggregation shuffle. A customer with a
    large share of all orders is combined map-side by the partial aggregate.
    """
    agg = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.count("order_id").alias("total_orders"),
        F.sum("total_basket_value").cast("decimal(38,2)").alias("total_spent"),
    )
    out = agg.select(
        "customer_id",
        "first_order_date",
        "total_orders",
        (F.col("total_orders") > 1).alias("is_repeat_customer"),
        "total_spent",
    )
    return enforce_contract(out, "dim_customer")


def basket_lines(orders: DataFrame) -> DataFrame:
    """One row per basket element of each order's latest message."""
    return baskets.basket_elements(
        orders, keep=("order_id", "customer_id", "order_timestamp")
    ).select("order_id", "customer_id", "order_timestamp", "position", "item_key", "item_count")


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per order and item: repeated basket items merged, counts summed."""
    return baskets.basket_item_totals(
        orders, keep=("order_id", "customer_id", "order_date", "order_timestamp")
    )


ITEM_ATTRS = ["product_name", "brand_name", "item_category", "currency",
              "weight_in_grams", "product_base_price", "product_base_price_ex_vat"]


# Shuffled in their short form.
LINE_IDS = ("order_id", "customer_id", "item_id")


def line_item_version(lines: DataFrame, items_scd: DataFrame, version_cols=(),
                      span: tuple | None = None, keep_month: str | None = None) -> DataFrame:
    """Each of ``lines`` with the item version valid at its order time."""
    span = span if span is not None else temporal.date_span(lines, "order_date")
    return temporal.point_in_time_join(
        lines, items_scd, key="item_key", at="order_timestamp",
        line_key="item_id", version_cols=version_cols, span=span,
        keep_month=keep_month,
    )


def order_line_item_version(orders: DataFrame, items_scd: DataFrame,
                            span: tuple | None = None) -> DataFrame:
    """Each order line with the item version valid at its order time."""
    span = span if span is not None else temporal.date_span(orders, "order_date")
    lines = with_ids(packed, order_lines(orders), *LINE_IDS)
    return with_ids(unpacked, line_item_version(lines, with_ids(packed, items_scd, "item_key"), span=span), *LINE_IDS)


def promotion_days(promos: DataFrame, lo, hi) -> DataFrame:
    """Promotions expanded to the days they run, clipped to ``[lo, hi]``."""
    return temporal.expand_to_days(promos, "promo_start_date", "promo_end_date", lo, hi,
                                   day_col="order_date")


def order_line_promotion(orders: DataFrame, items_scd: DataFrame,
                         promos: DataFrame, span: tuple | None = None) -> DataFrame:
    """Every (line, active promotion of its item on the order date) pair."""
    span = span if span is not None else temporal.date_span(orders, "order_date")
    lo, hi, _ = span
    lines = order_line_item_version(orders, items_scd, span=span)
    days = promotion_days(promos, lo, hi).select(
        F.col("item_key").alias("item_id"), "order_date", "promo_id",
        "promo_start_date", "promo_end_date", "discount_in_percentage",
    )
    return lines.select("order_id", "item_id", "order_date").join(
        days, ["item_id", "order_date"]
    ).select("order_id", "item_id", "order_date", "promo_id", "promo_start_date",
             "promo_end_date", "discount_in_percentage")


def fact_order_item(orders: DataFrame, items_scd: DataFrame, promos: DataFrame,
                    at: Column, span: tuple | None = None, with_month: bool = False) -> DataFrame:
    """One row per order and item, built from the orders' baskets."""
    span = span if span is not None else temporal.date_span(orders, "order_date")
    return enriched_lines(order_lines(orders), items_scd, promos, at, span, with_month)


def enriched_lines(lines: DataFrame, items_scd: DataFrame, promos: DataFrame,
                   at: Column, span: tuple | None = None, with_month: bool = False) -> DataFrame:
    """``lines`` with the item's attributes and list price at order time, and the
    best active promotion of a matched line.

    The best promotion per (item, day) is chosen before the join (highest
    discount, NULL lowest, then smallest ``promo_id``), so the join adds at
    most one promotion to a line. It joins a month of days at once, by the item and
    month that the lines are already partitioned by. The discount is reported,
    never applied. ``with_month`` adds the ``order_month`` that the table is stored by; the
    lines are sorted by it already.
    """
    span = span if span is not None else temporal.date_span(lines, "order_date")
    lo, hi, rows = span
    day = F.to_date("order_timestamp")  # worked out again, which is less to shuffle
    lines, items_scd, promos = (with_ids(packed, df, *LINE_IDS, "item_key") for df in (lines, items_scd, promos))
    lines = line_item_version(lines.drop("order_date"), items_scd, version_cols=ITEM_ATTRS, span=span,
                              keep_month="month")
    best = temporal.best_of_days(
        promos, "item_key", "promo_start_date", "promo_end_date", lo, hi,
        rank_desc="discount_in_percentage", tiebreak="promo_id",
        keep=("promo_id", "discount_in_percentage"), tasks=temporal.tasks_for(lines.sparkSession, rows),
    ).withColumnRenamed("item_key", "item_id")
    joined = lines.join(best, ["month", "item_id"], "left").withColumn("_promo", F.col("best")[day])
    joined = with_ids(unpacked, joined, *LINE_IDS)
    matched = F.col("log_item_id").isNotNull()
    had = matched & F.col("_promo.promo_id").isNotNull()
    out = joined.select(
        "customer_id",
        "order_id",
        surrogate_key("order_id", "item_id", timestamp_text("order_timestamp")).alias("order_item_id"),
        "item_id",
        day.alias("order_date"),
        "order_timestamp",
        "product_name",
        "brand_name",
        "item_category",
        "item_count",
        "currency",
        F.col("product_base_price").alias("product_price"),
        F.col("product_base_price_ex_vat").alias("product_price_ex_vat"),
        "weight_in_grams",
        had.alias("had_promotion"),
        F.when(had, F.col("_promo.promo_id")).alias("promo_id"),
        F.when(had, F.col("_promo.discount_in_percentage")).otherwise(F.lit(0)).alias("discount"),
        at.alias("loaded_timestamp"),
        F.col("month").alias("order_month"),
    )
    lines = enforce_contract(out.drop("order_month"), "fact_order_item")
    return out.select(*lines.columns, "order_month") if with_month else lines


def order_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add the order month used to partition the facts."""
    return df.withColumn("order_month", month_start(date_col))
