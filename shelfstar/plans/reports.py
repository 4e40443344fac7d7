"""Analytics over the star schema: sales, customers, promotions, prices.

Each report takes the tables it reads and returns a DataFrame. Aggregations
are plain ``groupBy`` aggregates, which Spark combines map-side before the
shuffle, so a hot customer, item or day never gathers its raw rows in one
task. Top-k uses a ranking window that Spark limits per partition before the
shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.dates import month_start
from shelfstar.functions.keys import packed, unpacked, with_ids
from shelfstar.functions.parsing import parse_utc_time
from shelfstar.operators import scd as S
from shelfstar.operators import temporal


def _mean(col: str) -> Column:
    """Mean of a decimal column as a double; ``avg`` would round to the decimal's scale first."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def _list_value():
    """Sum of count x list price over lines where both are known; NULL if none."""
    v = F.col("item_count").cast("decimal(10,0)") * F.col("product_price")
    return F.sum(v).cast("decimal(38,4)")


def top_items_monthly(lines: DataFrame, k: int = 10) -> DataFrame:
    units = lines.groupBy(month_start("order_date").alias("month"), "item_id").agg(
        F.sum("item_count").alias("units")
    ).filter(F.col("units").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("units").desc(), F.col("item_id").asc())
    ranked = units.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "item_id", F.col("units").cast("bigint"))


def weekday_profile(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    joined = orders.join(calendar.select(F.col("calendar_date").alias("order_date"), "day_of_week"),
                         "order_date")
    return joined.groupBy("day_of_week").agg(
        F.count("*").alias("orders"),
        _mean("total_basket_value").alias("avg_basket_value"),
        F.avg(F.col("delivery_distance_line_meters").cast("double")).alias("avg_distance"),
    )


def distance_band_fees(orders: DataFrame) -> DataFrame:
    band = F.floor(F.col("delivery_distance_line_meters") / F.lit(1000)).cast("int")
    return orders.groupBy(band.alias("band_km")).agg(
        F.count("*").alias("orders"),
        _mean("courier_base_fee").alias("avg_courier_fee"),
        _mean("service_fee").alias("avg_service_fee"),
    )


def item_price_daily_snapshot(items_scd: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Each item's version at 23:59:59.999999 of every day of the period.

    Each version is expanded to the days whose end instant it contains, bounded
    by the period. When a version ends exactly at a day's end instant and the
    next one starts there, the later one wins: the earlier one's last day is
    taken off before it is expanded, so versions are joined, never days.
    """
    eod_tail = F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
    frm, to = F.col("record_valid_from"), F.col("record_valid_to")
    starts_at_eod = items_scd.filter(
        frm == F.to_date(frm).cast("timestamp_ntz") + eod_tail
    ).select("item_key", frm.alias("record_valid_to"), F.lit(True).alias("_superseded")).distinct()
    versions = items_scd.select(
        "item_key", "log_item_id", "product_base_price", "record_valid_from", "record_valid_to",
    ).join(starts_at_eod, ["item_key", "record_valid_to"], "left")
    # last day whose end instant is <= to, and not the start of a later version
    to_day = F.to_date(to)
    whole = (to >= to_day.cast("timestamp_ntz") + eod_tail) & F.col("_superseded").isNull()
    last = F.when(to.isNull(), F.lit(last_day).cast("date")).otherwise(
        F.when(whole, to_day).otherwise(F.date_sub(to_day, 1)))
    lo = F.greatest(F.to_date(frm), F.lit(first_day).cast("date"))
    hi = F.least(last, F.lit(last_day).cast("date"))
    days = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
    return versions.select("item_key", F.explode(days).alias("calendar_date"), "log_item_id", "product_base_price")


def item_catalogue_as_of(items_scd: DataFrame, at: str) -> DataFrame:
    t = F.lit(at).cast("timestamp_ntz")
    out = S.versions_as_of(items_scd, t)
    return out.select(
        "item_key", "log_item_id", "brand_name", "item_category", "product_name",
        "number_of_units", "weight_in_grams", "currency", "product_base_price",
        "product_base_price_ex_vat", "vat_rate", "record_valid_from",
    )


def item_price_changes(items_scd: DataFrame) -> DataFrame:
    return S.previous_version_changes(items_scd)


def co_purchased_item_pairs(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Unordered item pairs bought in the same order, in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each of its items does, so items
    below the threshold are removed first (an exact prune). Pairs are formed
    inside each order from its sorted distinct items, so the work per order is
    bounded by its basket; only pair counts are shuffled, after a map-side
    partial count.
    """
    order_items = lines.filter(F.col("item_id").isNotNull()).select(
        packed("order_id").alias("order_id"), packed("item_id").alias("item_id")).distinct()
    frequent = order_items.groupBy("item_id").agg(F.count("*").alias("_n")).filter(
        F.col("_n") >= min_orders).select("item_id")
    kept = order_items.join(frequent, "item_id", "left_semi")
    baskets = kept.groupBy("order_id").agg(
        F.array_sort(F.collect_list("item_id")).alias("_items"))
    n = F.size("_items")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.transform(
            F.slice("_items", i + 2, F.greatest(n - i - 1, F.lit(0))),
            lambda b: F.struct(F.get("_items", i).alias("item_a"), b.alias("item_b")),
        ),
    ))
    exploded = baskets.filter(n >= 2).select(F.explode(pairs).alias("_p"))
    counted = exploded.groupBy("_p.item_a", "_p.item_b").agg(F.count("*").alias("orders"))
    a, b = unpacked("item_a"), unpacked("item_b")
    return counted.filter(F.col("orders") >= min_orders).select(
        F.least(a, b).alias("item_a"), F.greatest(a, b).alias("item_b"), "orders")


def promotion_calendar(calendar: DataFrame, promos: DataFrame) -> DataFrame:
    """Active promotions and promoted items per calendar day, zeros included.

    Promotions are expanded only over the calendar's own days.
    """
    first, last = calendar.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    days = temporal.expand_to_days(promos, "promo_start_date", "promo_end_date",
                                   first, last, day_col="calendar_date")
    per_day = days.groupBy("calendar_date").agg(
        F.count("*").alias("active_promotions"),
        F.count_distinct("item_key").alias("promoted_items"),
    )
    out = calendar.select("calendar_date").join(per_day, "calendar_date", "left")
    return out.select(
        "calendar_date",
        F.coalesce("active_promotions", F.lit(0)).cast("bigint").alias("active_promotions"),
        F.coalesce("promoted_items", F.lit(0)).cast("bigint").alias("promoted_items"),
    )


def daily_order_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_basket_value").cast("decimal(38,2)").alias("basket_value"),
        F.sum("service_fee").cast("decimal(38,2)").alias("service_fees"),
        F.sum("courier_base_fee").cast("decimal(38,2)").alias("courier_fees"),
    )


def daily_item_sales(lines: DataFrame) -> DataFrame:
    sales = with_ids(packed, lines, "item_id").groupBy("order_date", "item_id").agg(
        F.count("*").alias("lines"),
        F.sum("item_count").cast("bigint").alias("units"),
        _list_value().alias("list_value"),
        F.coalesce(F.sum(F.when(F.col("had_promotion"), F.col("item_count"))), F.lit(0))
        .cast("bigint").alias("promo_units"),
    )
    return with_ids(unpacked, sales, "item_id")


def monthly_category_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(month_start("order_date").alias("month"), "item_category").agg(
        F.count_distinct(packed("order_id")).alias("orders"),
        F.sum("item_count").cast("bigint").alias("units"),
        _list_value().alias("list_value"),
    )


def promotion_performance(promos: DataFrame, lines: DataFrame) -> DataFrame:
    sold = lines.filter(F.col("promo_id").isNotNull()).groupBy("promo_id").agg(
        F.count("*").alias("lines"),
        F.sum("item_count").alias("units"),
        _list_value().alias("list_value"),
    )
    ids = promos.select("promo_id").distinct()
    out = ids.join(sold, "promo_id", "left")
    return out.select(
        "promo_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        "list_value",
    )


def promotion_uplift(promos: DataFrame, lines: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Average daily units on an item's promotion days against its other days.

    Promotion days are the distinct (item, day) pairs covered by any
    promotion within the period; lines are flagged by an equi-join on
    (item, day), never by a range join.
    """
    n_days = (_dt.date.fromisoformat(last_day) - _dt.date.fromisoformat(first_day)).days + 1
    pdays = temporal.expand_to_days(
        promos, "promo_start_date", "promo_end_date",
        _dt.date.fromisoformat(first_day), _dt.date.fromisoformat(last_day), day_col="order_date",
    ).select(F.col("item_key").alias("item_id"), "order_date").distinct()
    promo_day_counts = pdays.groupBy("item_id").agg(F.count("*").cast("int").alias("promo_days"))
    flagged = lines.select("item_id", "order_date", "item_count").join(
        pdays.withColumn("_promo", F.lit(True)), ["item_id", "order_date"], "left")
    units = flagged.groupBy("item_id").agg(
        F.coalesce(F.sum(F.when(F.col("_promo"), F.col("item_count"))), F.lit(0)).cast("bigint").alias("promo_units"),
        F.coalesce(F.sum(F.when(F.col("_promo").isNull(), F.col("item_count"))), F.lit(0)).cast("bigint").alias("other_units"),
    )
    out = units.join(promo_day_counts, "item_id")
    other_days = (F.lit(n_days) - F.col("promo_days")).cast("int")
    uplift = F.when(
        (F.col("other_units") != 0) & (other_days != 0),
        (F.col("promo_units") / F.col("promo_days")) / (F.col("other_units") / other_days),
    )
    return out.select("item_id", "promo_days", other_days.alias("other_days"), "promo_units",
                      "other_units", uplift.cast("double").alias("uplift"))


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    cohort = customers.select("customer_id", month_start("first_order_date").alias("cohort_month"))
    active = orders.select("customer_id", month_start("order_date").alias("order_month")).distinct()
    joined = active.join(cohort, "customer_id")
    offset = (F.months_between("order_month", "cohort_month")).cast("int")
    per = joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count("*").alias("active_customers"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return per.filter(F.col("month_offset") >= 0).join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size")


def customer_rfm(orders: DataFrame, as_of: str) -> DataFrame:
    agg = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").alias("frequency"),
        F.sum("total_basket_value").cast("decimal(38,2)").alias("monetary"),
    )
    return agg.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(as_of).cast("date"), "last_order_date").cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def repeat_rate_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    first = customers.select("customer_id", month_start("first_order_date").alias("_first_month"))
    joined = active.join(first, "customer_id", "left")
    per = joined.groupBy("month").agg(
        F.count("*").alias("ordering_customers"),
        F.count_if(F.col("_first_month") == F.col("month")).alias("new_customers"),
    )
    returning = F.col("ordering_customers") - F.col("new_customers")
    return per.select(
        "month", "ordering_customers", "new_customers", returning.alias("returning_customers"),
        (returning / F.col("ordering_customers")).cast("double").alias("repeat_share"),
    )


def basket_size_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, lines and units per month; lines are counted per order first,
    so the join adds one small row to each order."""
    orders, lines = with_ids(packed, orders, "order_id"), with_ids(packed, lines, "order_id")
    per_order = lines.groupBy("order_id").agg(
        F.count("*").alias("_lines"), F.sum("item_count").alias("_units"))
    joined = orders.select("order_id", "order_date").join(per_order, "order_id", "left")
    agg = joined.groupBy(month_start("order_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.count_if(F.col("_lines").isNull()).alias("orders_without_lines"),
    )
    return agg.select("month", "orders", "lines", "units",
                      (F.col("lines") / F.col("orders")).cast("double").alias("avg_lines_per_order"),
                      "orders_without_lines")


def order_value_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    orders, lines = with_ids(packed, orders, "order_id"), with_ids(packed, lines, "order_id")
    per_order = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("product_price").isNotNull() & F.col("item_count").isNotNull()).alias("priced_lines"),
        _list_value().alias("list_value"),
    )
    joined = orders.select("order_id", F.col("total_basket_value").alias("basket_value")).join(
        per_order, "order_id", "left")
    return joined.select(
        unpacked("order_id").alias("order_id"), "basket_value",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("priced_lines", F.lit(0)).cast("bigint").alias("priced_lines"),
        "list_value",
        (F.col("basket_value") - F.col("list_value")).cast("decimal(38,4)").alias("difference"),
    )


def promotion_overlap_days(calendar: DataFrame, promos: DataFrame) -> DataFrame:
    """Item-days on which two or more promotions of the item run, with the
    promotion an order line of that day gets.

    The applying promotion follows the order-line rule: highest discount
    (NULL lowest), then smallest ``promo_id``. Promotions are expanded only
    over the calendar's days and grouped by (item, day); the count and the
    best promotion are one plain aggregate, combined map-side.
    """
    first, last = calendar.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    days = temporal.expand_to_days(promos, "promo_start_date", "promo_end_date",
                                   first, last, day_col="calendar_date")
    order = F.struct(
        F.col("discount_in_percentage").isNull().alias("_n"),
        (-F.col("discount_in_percentage").cast("bigint")).alias("_r"),
        F.col("promo_id").alias("promo_id"),
        F.col("discount_in_percentage").alias("discount_in_percentage"),
    )
    per = days.groupBy("item_key", "calendar_date").agg(
        F.count("*").alias("active_promotions"), F.min(order).alias("_b"))
    return per.filter(F.col("active_promotions") >= 2).select(
        "item_key", "calendar_date", "active_promotions",
        F.col("_b.promo_id").alias("promo_id"),
        F.col("_b.discount_in_percentage").alias("discount_in_percentage"),
    )


def category_price_monthly(items_scd: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per month and item category: how many items have a list price at the
    month's last instant, their average price, and how many price changes
    took effect in the month.

    The month-end price is the version containing 23:59:59.999999 of the
    month's last day (the later one when two touch there); its category is
    that version's. A price change is a version whose price differs from
    the item's previous version, counted in the month and category where it
    starts. Each version is expanded to the months it spans, so the work is
    bounded by versions plus items x months; the previous version comes from
    the hot-key-safe neighbour lookup, and both parts meet in one aggregate.
    """
    lo = F.lit(first_month).cast("date")
    hi = F.lit(last_month).cast("date")
    frm, to = F.col("record_valid_from"), F.col("record_valid_to")
    m_first = F.greatest(F.trunc(frm, "month"), lo)
    m_last = F.least(F.coalesce(F.trunc(to, "month"), hi), hi)
    months = F.when(m_first <= m_last, F.sequence(m_first, m_last, F.expr("INTERVAL 1 MONTH")))
    spans = items_scd.select("item_key", "log_item_id", "item_category", "product_base_price",
                             "record_valid_from", "record_valid_to",
                             F.explode(months).alias("month"))
    month_end = F.last_day("month").cast("timestamp_ntz") + F.expr(
        "INTERVAL '23:59:59.999999' HOUR TO SECOND")
    contains = (frm <= month_end) & (to.isNull() | (month_end <= to))
    at_end = spans.filter(contains).groupBy("item_key", "month").agg(
        F.max_by(F.struct("item_category", "product_base_price"),
                 F.struct("record_valid_from", "log_item_id")).alias("_v"))
    priced = at_end.select(
        "month", F.col("_v.item_category").alias("item_category"),
        F.col("_v.product_base_price").alias("_price"),
        F.lit(1).alias("_item"), F.lit(0).alias("_change"),
    )
    linked = S.neighbour_in_time(items_scd, "item_key", "record_valid_from", "log_item_id",
                                 ["product_base_price"], direction="prev")
    start_month = F.trunc(frm, "month")
    changes = linked.filter(
        F.col("_neighbour").isNotNull()
        & (F.col("_neighbour.product_base_price") != F.col("product_base_price"))
        & start_month.between(lo, hi)
    ).select(
        start_month.alias("month"), "item_category",
        F.lit(None).cast("decimal(10,4)").alias("_price"),
        F.lit(0).alias("_item"), F.lit(1).alias("_change"),
    )
    out = priced.unionByName(changes).groupBy("month", "item_category").agg(
        F.sum("_item").cast("bigint").alias("priced_items"),
        F.sum("_price").alias("_total"),
        F.sum("_change").cast("bigint").alias("price_changes"),
    )
    avg_price = F.when(F.col("priced_items") > 0,
                       F.col("_total").cast("double") / F.col("priced_items").cast("double"))
    return out.select("month", "item_category", "priced_items",
                      avg_price.alias("avg_list_price"), "price_changes")


def hourly_order_profile(orders: DataFrame) -> DataFrame:
    """Orders, average basket value and average distance by hour of day of
    the order time (0 to 23), showing the lunch and evening peaks."""
    return orders.groupBy(F.hour("order_timestamp").cast("int").alias("hour")).agg(
        F.count("*").alias("orders"),
        _mean("total_basket_value").alias("avg_basket_value"),
        F.avg(F.col("delivery_distance_line_meters").cast("double")).alias("avg_distance"),
    )


def monthly_net_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month with orders: line value, discounts, revenue with and without VAT, and fees.

    Both facts are summed by month before they are joined.
    """
    month = month_start("order_date").alias("month")
    discount = F.coalesce("discount", F.lit(0))
    value = F.col("item_count").cast("decimal(10,0)") * F.col("product_price")
    ex_vat = (F.col("item_count") * F.col("product_price_ex_vat")
              * (F.lit(1.0) - discount.cast("double") / F.lit(100.0)))
    sold = lines.where("item_count IS NOT NULL AND product_price IS NOT NULL").groupBy(month).agg(
        F.sum(value).cast("decimal(38,4)").alias("list_value"),
        (F.sum(value * discount) * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,6)").alias("discount_value"),
        F.sum(ex_vat).alias("revenue_ex_vat"),
    )
    fees = orders.groupBy(month).agg(
        F.sum("service_fee").cast("decimal(38,2)").alias("service_fees"),
        F.sum("courier_base_fee").cast("decimal(38,2)").alias("courier_fees"),
    )
    return fees.join(sold, "month", "left").select(
        "month", "list_value", "discount_value",
        (F.col("list_value") - F.col("discount_value")).cast("decimal(38,6)").alias("revenue"),
        "revenue_ex_vat", "service_fees", "courier_fees")


def item_repurchase(lines: DataFrame) -> DataFrame:
    """Per item: its buyers, those who ordered it again, and the median days between orders.

    A buyer's orders of one day become one row with their number, so a window holds at
    most the days of the calendar, and the median is taken over counted gaps.
    """
    buyer = ["item_id", "customer_id"]
    days = (lines.select(*buyer, "order_id", "order_date").distinct()
            .groupBy(*buyer, "order_date").agg(F.count("*").alias("orders")))
    w = Window.partitionBy(*buyer).orderBy("order_date")
    linked = days.select("item_id", "order_date", "orders", F.lag("order_date").over(w).alias("before"),
                         F.lead("order_date").over(w).alias("after"))
    first = F.col("before").isNull()
    gaps = linked.select(
        "item_id", first.alias("first"),
        (first & (F.col("after").isNotNull() | (F.col("orders") > 1))).alias("again"),
        F.posexplode(F.array(
            F.struct(F.date_diff("order_date", "before").alias("days"), F.lit(1).cast("bigint").alias("times")),
            F.struct(F.lit(0).alias("days"), (F.col("orders") - 1).alias("times")))).alias("part", "gap"))
    counted = gaps.groupBy("item_id").agg(
        F.count_if((F.col("part") == 0) & F.col("first")).alias("buyers"),
        F.count_if((F.col("part") == 0) & F.col("again")).alias("repeat_buyers"),
        F.percentile("gap.days", 0.5, F.col("gap.times")).alias("median_gap_days"))
    return counted.select("item_id", "buyers", "repeat_buyers",
                          (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"), "median_gap_days")


def late_purchase_report(arrivals: DataFrame) -> DataFrame:
    """Purchase messages that arrived after messages with later order times, and by how much.

    The latest order time seen before each arrival is a running maximum over all
    messages. It is taken over days, then over the minutes of a day, then over the
    instants of a minute, so no task sorts more than one of these.
    """
    rows = arrivals.select(
        "purchase_key", parse_utc_time("time_order_received_utc").alias("order_time"),
        parse_utc_time("arrived_utc").alias("arrived_at"),
    ).where("order_time IS NOT NULL AND arrived_at IS NOT NULL")
    instants = rows.groupBy("arrived_at").agg(F.max("order_time").alias("latest")).select(
        "*", F.to_date("arrived_at").alias("day"),
        (F.hour("arrived_at") * 60 + F.minute("arrived_at")).alias("minute"))
    minutes = instants.groupBy("day", "minute").agg(F.max("latest").alias("latest"))
    days = minutes.groupBy("day").agg(F.max("latest").alias("latest"))

    def seen(window):
        return F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    days = days.select("day", seen(Window.orderBy("day")).alias("by_day"))
    minutes = minutes.select("day", "minute", seen(Window.partitionBy("day").orderBy("minute")).alias("by_minute"))
    instants = instants.select(
        "arrived_at", "day", "minute",
        seen(Window.partitionBy("day", "minute").orderBy("arrived_at")).alias("by_instant"))
    latest = instants.join(minutes, ["day", "minute"]).join(days, "day").select(
        "arrived_at", F.greatest("by_day", "by_minute", "by_instant").alias("latest_seen_time"))
    late = rows.join(latest, "arrived_at").where("order_time < latest_seen_time")
    delay = F.expr("latest_seen_time - order_time")
    seconds = (F.extract(F.lit("DAY"), delay).cast("bigint") * 86_400 + F.extract(F.lit("HOUR"), delay) * 3_600
               + F.extract(F.lit("MINUTE"), delay) * 60 + F.floor(F.extract(F.lit("SECOND"), delay)))
    return late.select("purchase_key", "order_time", "arrived_at", "latest_seen_time",
                       seconds.cast("bigint").alias("delay_seconds"))
