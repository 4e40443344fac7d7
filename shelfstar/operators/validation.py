"""Feed validation: which raw rows can be typed, and which are quarantined.

Each feed gets one typed projection that parses every column once and lists
the rules the row breaks. Validation reports, quarantine tables, staging and
the feed summaries are all derived from that one projection, so every job
agrees on which rows are loadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions import parsing as P
from shelfstar.operators.rules import broken_rules

RULES = {
    "item_logs": ["bad_time", "bad_payload"],
    "promotions": ["bad_date", "bad_discount"],
    "purchase_logs": ["bad_time", "bad_number", "bad_basket"],
}

# Rules that keep a row out of staging. A purchase with an unreadable basket
# is still a loadable order header; it simply has no lines.
QUARANTINE_RULES = {
    "item_logs": {"bad_time", "bad_payload"},
    "promotions": {"bad_date", "bad_discount"},
    "purchase_logs": {"bad_time", "bad_number"},
}


def typed_purchases(feed: DataFrame, quarantine_only: bool = False) -> DataFrame:
    """Purchase feed with typed columns and the list of broken rules.

    With ``quarantine_only`` the basket rule, which parses the whole basket,
    is not evaluated: staging needs only the rules that keep a row out.
    """
    t = P.parse_utc_time("time_order_received_utc")
    dist = P.parse_int("delivery_distance_line_meters")
    fees = {c: P.parse_money(c) for c in
            ("service_fee", "courier_base_fee", "total_basket_value")}
    bad_number = P.text_rejected("delivery_distance_line_meters", dist)
    for c, parsed in fees.items():
        bad_number = bad_number | P.text_rejected(c, parsed)
    basket = F.col("item_basket_description")
    rules = [
        ("bad_time", t.isNull()),
        ("bad_number", bad_number),
    ]
    if not quarantine_only:
        rules.append(("bad_basket", basket.isNotNull()
                      & ~F.coalesce(P.is_json_object_array(basket, "struct<item_key:string>"), F.lit(False))))
    return feed.select(
        "*",
        t.alias("_time"),
        dist.alias("_delivery_distance_line_meters"),
        *[parsed.alias("_" + c) for c, parsed in fees.items()],
        broken_rules(rules).alias("broken_rules"),
    )


def typed_item_logs(feed: DataFrame) -> DataFrame:
    """Item log feed with the parsed log time and the list of broken rules."""
    t = P.parse_utc_time("time_log_created_utc")
    rules = [
        ("bad_time", t.isNull()),
        ("bad_payload", ~F.coalesce(P.is_json_object("payload"), F.lit(False))),
    ]
    return feed.select("*", t.alias("_time"), broken_rules(rules).alias("broken_rules"))


def typed_promotions(feed: DataFrame) -> DataFrame:
    """Promotion feed with typed dates and discount and the broken rules."""
    start = P.parse_day("promo_start_date")
    end = P.parse_day("promo_end_date")
    discount = P.parse_int("discount_in_percentage")
    rules = [
        ("bad_date", start.isNull() | end.isNull()),
        ("bad_discount", P.text_rejected("discount_in_percentage", discount)),
    ]
    return feed.select(
        "*",
        start.alias("_start"),
        end.alias("_end"),
        discount.alias("_discount"),
        broken_rules(rules).alias("broken_rules"),
    )


TYPED = {
    "item_logs": typed_item_logs,
    "promotions": typed_promotions,
    "purchase_logs": typed_purchases,
}


def loadable(typed: DataFrame, feed: str) -> DataFrame:
    """Rows that break no quarantining rule."""
    quarantine = sorted(QUARANTINE_RULES[feed])
    blocked = F.arrays_overlap(
        F.col("broken_rules"), F.array(*[F.lit(r) for r in quarantine])
    )
    return typed.filter(~blocked)


def accepted(typed: DataFrame) -> DataFrame:
    """Rows that break no rule at all."""
    return typed.filter(F.size("broken_rules") == 0)


def rule_rows(typed: DataFrame, feed: str, keep: list[str]) -> DataFrame:
    """One row per feed row and broken rule, with a quarantine flag."""
    quarantine = sorted(QUARANTINE_RULES[feed])
    exploded = typed.select(*keep, F.explode("broken_rules").alias("rule"))
    return exploded.withColumn(
        "quarantined", F.col("rule").isin(*quarantine)
    )


def validate_purchase_feed(feed: DataFrame) -> DataFrame:
    rows = rule_rows(typed_purchases(feed), "purchase_logs",
                     ["purchase_key", "time_order_received_utc"])
    return rows.select("purchase_key", "time_order_received_utc", "rule", "quarantined")


def validate_item_log_feed(feed: DataFrame) -> DataFrame:
    rows = rule_rows(typed_item_logs(feed), "item_logs",
                     ["log_item_id", "item_key", "time_log_created_utc"])
    return rows.select("log_item_id", "item_key", "time_log_created_utc", "rule")


def validate_promotion_feed(feed: DataFrame) -> DataFrame:
    rows = rule_rows(typed_promotions(feed), "promotions",
                     ["promo_start_date", "promo_end_date", "item_key"])
    return rows.select("promo_start_date", "promo_end_date", "item_key", "rule")


def feed_quality_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and rule, how many rows break it, plus the accepted rows.

    One aggregation per feed: every rule is counted with ``count_if`` in a
    single pass, then unpivoted. Rules nobody broke still appear with 0.
    """
    parts = []
    for feed, rules in RULES.items():
        typed = TYPED[feed](feeds[feed])
        aggs = [F.count_if(F.array_contains("broken_rules", r)).alias(r) for r in rules]
        aggs.append(F.count_if(F.size("broken_rules") == 0).alias("accepted"))
        counts = typed.agg(*aggs)
        names = rules + ["accepted"]
        stacked = counts.select(
            F.lit(feed).alias("feed"),
            F.explode(F.array(*[
                F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n in names
            ])).alias("r"),
        )
        parts.append(stacked.select("feed", "r.rule", "r.rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
