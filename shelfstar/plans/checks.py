"""The data-quality checks of the star schema.

Every check takes the built tables (a mapping from table name to DataFrame)
and returns its offending rows. The column contracts are checked on the stored
files' own schemas, by ``loads.check``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.keys import packed, unpacked, with_ids
from shelfstar.operators import quality as Q
from shelfstar.operators import temporal
from shelfstar.operators.scd import neighbour_in_time
from shelfstar.schemas import CONTRACTED_TABLES, NOT_NULL, PRIMARY_KEYS

Tables = Mapping[str, DataFrame]

CALENDAR_FIRST = "2020-01-01"
CALENDAR_LAST = "2024-12-30"
HEX32 = r"^[0-9a-f]{32}\z"
UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def check_primary_keys(t: Tables) -> DataFrame:
    parts = [Q.duplicate_or_null_keys(t[n], n, k) for n, k in PRIMARY_KEYS.items()]
    return _union(parts)


def check_not_null(t: Tables) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for table, col in NOT_NULL:
        by_table.setdefault(table, []).append(col)
    return _union([Q.null_counts(t[n], n, cols) for n, cols in by_table.items()])


def check_dim_customer(t: Tables) -> DataFrame:
    return Q.check_rows(t["dim_customer"], Q.dim_customer_rules(), ["customer_id"])


def check_dim_items(t: Tables) -> DataFrame:
    return Q.check_rows(t["dim_items"], Q.item_rules(), ["item_key"])


def check_dim_items_scd(t: Tables) -> DataFrame:
    return Q.check_rows(t["dim_items_scd"], Q.item_version_rules(), ["log_item_id", "item_key"])


def check_dim_promotions(t: Tables) -> DataFrame:
    return Q.check_rows(t["dim_promotions"], Q.promotion_rules(),
                        ["promo_id", "item_key", "promo_start_date"])


def check_fact_order(t: Tables) -> DataFrame:
    return Q.check_rows(t["fact_order"], Q.order_rules(), ["order_id"])


def check_fact_order_item(t: Tables) -> DataFrame:
    return Q.check_rows(t["fact_order_item"], Q.order_line_rules(),
                        ["order_item_id", "order_id"])


def check_scd2_versions(t: Tables) -> DataFrame:
    """Inverted versions, overlaps with the next version, and items with more
    than one open version.

    The next version comes from the hot-key-safe neighbour lookup; counting
    open versions looks only at open rows, at most a few per item.
    """
    scd = t["dim_items_scd"]
    frm, to = F.col("record_valid_from"), F.col("record_valid_to")
    linked = neighbour_in_time(scd, "item_key", "record_valid_from", "log_item_id",
                               ["record_valid_from"], direction="next")
    nxt = F.col("_neighbour.record_valid_from")
    rules = [
        ("inverted", to.isNotNull() & (to <= frm)),
        ("overlap", (F.col("_neighbour").isNotNull() & to.isNotNull() & (nxt < to))
         | (to.isNull() & F.col("_neighbour").isNotNull())),
    ]
    per_version = Q.check_rows(linked, rules, ["item_key", "log_item_id"])
    open_rows = scd.filter(to.isNull()).select("item_key", "log_item_id")
    many = open_rows.withColumn("_n", F.count("*").over(Window.partitionBy("item_key"))) \
        .filter(F.col("_n") > 1).select("item_key", "log_item_id", F.lit("many_open").alias("rule"))
    return per_version.unionByName(many)


def check_version_coverage(t: Tables) -> DataFrame:
    ids = ("order_item_id", "order_id", "item_id")
    lines = with_ids(packed, t["fact_order_item"].select(*ids, "order_timestamp"), *ids)
    span = temporal.date_span(t["fact_order"], "order_date")
    matched = temporal.point_in_time_join(lines, with_ids(packed, t["dim_items_scd"], "item_key"), key="item_key",
                                          at="order_timestamp", line_key="item_id", span=span)
    return with_ids(unpacked, matched.filter(F.col("log_item_id").isNull()).select(*ids, "order_timestamp"), *ids)


def check_references(t: Tables) -> DataFrame:
    foi, fo = t["fact_order_item"], t["fact_order"]
    parts = [
        Q.missing_references(foi, "order_id", fo, "order_id", "fact_order_item.order_id"),
        Q.missing_references(foi, "item_id", t["dim_items_scd"], "item_key", "fact_order_item.item_id"),
        Q.missing_references(foi, "promo_id", t["dim_promotions"], "promo_id", "fact_order_item.promo_id"),
        Q.missing_references(foi, "order_date", t["dim_time"], "calendar_date", "fact_order_item.order_date"),
        Q.missing_references(fo, "customer_id", t["dim_customer"], "customer_id", "fact_order.customer_id"),
        Q.missing_references(fo, "order_date", t["dim_time"], "calendar_date", "fact_order.order_date"),
    ]
    return _union(parts)


def check_domain(t: Tables) -> DataFrame:
    fo, scd, foi, promos = t["fact_order"], t["dim_items_scd"], t["fact_order_item"], t["dim_promotions"]

    def in_calendar(c):
        return F.col(c).between(F.lit(CALENDAR_FIRST).cast("date"), F.lit(CALENDAR_LAST).cast("date"))

    parts = [
        Q.failing_values(fo, "fact_order", "order_id", F.col("order_id").rlike(HEX32)),
        Q.failing_values(fo, "fact_order", "customer_id", F.col("customer_id").rlike(HEX32)),
        Q.failing_values(scd, "dim_items_scd", "item_key", F.col("item_key").rlike(HEX32)),
        Q.failing_values(foi, "fact_order_item", "item_id", F.col("item_id").rlike(HEX32)),
        Q.failing_values(promos, "dim_promotions", "item_key", F.col("item_key").rlike(HEX32)),
        Q.failing_values(scd, "dim_items_scd", "log_item_id", F.col("log_item_id").rlike(UUID_TEXT)),
        Q.failing_values(promos, "dim_promotions", "promo_type", F.col("promo_type") == F.lit("discount")),
        Q.failing_values(scd, "dim_items_scd", "currency", F.col("currency") == F.lit("EUR")),
        Q.failing_values(fo, "fact_order", "order_date", in_calendar("order_date")),
        Q.failing_values(promos, "dim_promotions", "promo_start_date", in_calendar("promo_start_date")),
        Q.failing_values(promos, "dim_promotions", "promo_end_date", in_calendar("promo_end_date")),
    ]
    return _union(parts)


# The checks, and the tables that each one reads.
CHECKED_TABLES = {
    "check_contracts": CONTRACTED_TABLES,
    "check_primary_keys": list(PRIMARY_KEYS),
    "check_not_null": ["dim_items_scd", "fact_order", "fact_order_item"],
    "check_dim_customer": ["dim_customer"],
    "check_dim_items": ["dim_items"],
    "check_dim_items_scd": ["dim_items_scd"],
    "check_dim_promotions": ["dim_promotions"],
    "check_fact_order": ["fact_order"],
    "check_fact_order_item": ["fact_order_item"],
    "check_scd2_versions": ["dim_items_scd"],
    "check_version_coverage": ["fact_order_item", "dim_items_scd", "fact_order"],
    "check_references": ["fact_order_item", "fact_order", "dim_items_scd", "dim_promotions",
                         "dim_time", "dim_customer"],
    "check_domain": ["fact_order", "dim_items_scd", "fact_order_item", "dim_promotions"],
}
CHECKS = list(CHECKED_TABLES)


def run_check(name: str, t: Tables) -> DataFrame:
    return globals()[name](t)


def failing_count(name: str, rows: DataFrame) -> DataFrame:
    """How many rows a check's result counts as failures (one-row DataFrame)."""
    if name == "check_contracts":
        n = F.count_if(~F.col("matches"))
    elif name == "check_not_null":
        n = F.coalesce(F.sum("null_rows"), F.lit(0))
    elif name in ("check_primary_keys", "check_references"):
        n = F.coalesce(F.sum("rows"), F.lit(0))
    else:
        n = F.count("*")
    return rows.agg(n.cast("bigint").alias("failing_rows")).select(
        F.lit(name).alias("check_name"), "failing_rows",
        (F.col("failing_rows") == 0).alias("passed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
