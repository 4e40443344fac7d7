"""Job entry points: each takes a session and the folder holding the feeds.

``feeds_dir`` holds ``item_logs.parquet``, ``promotions.parquet`` and
``purchase_logs.parquet`` (text columns). Jobs that publish tables write them
to a fresh warehouse under the cluster's ``spark.checkpoint.dir`` and return
the published result; the others return a lazily planned DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.parsing import parse_utc_time
from shelfstar.operators import baskets, scd, validation
from shelfstar.plans import checks as C
from shelfstar.plans import corrections
from shelfstar.plans import models as M
from shelfstar.plans import loads as PL
from shelfstar.plans import reports as R
from shelfstar.plans.star import StarSchema
from shelfstar.schemas import FEEDS
from shelfstar.sources.feeds import read_feed, read_feeds, read_table

# Period of the order data used by the period reports.
ORDER_PERIOD = ("2022-01-01", "2024-12-30")
CATALOGUE_AS_OF = "2023-06-30 23:59:59"
RFM_AS_OF = "2024-12-31"
PURCHASE_MARK = "2024-06-30 12:00:00"
MIN_PAIR_ORDERS = 10
# First and last month of the calendar; months without a valid price give no rows.
PRICE_MONTHS = ("2020-01-01", "2024-12-01")


def _star(spark: SparkSession, feeds_dir: str) -> StarSchema:
    return StarSchema.from_dir(spark, feeds_dir)


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish one table to a fresh warehouse (with its checks) and read it back."""
    store = PL.new_warehouse(spark, name)
    PL.publish_table(store, name, df, batch="full")
    return store.read(name)


def _staged(spark: SparkSession, feeds_dir: str, name: str, feed: str) -> DataFrame:
    """Publish a feed's staging table, and its unusable rows as a quarantine table."""
    feeds = {feed: read_feed(spark, feeds_dir, feed)}
    store = PL.new_warehouse(spark, name)
    for write in PL.quarantine_tasks(store, feeds, batch="full"):
        write()
    PL.publish_table(store, name, StarSchema(spark, feeds).table(name), batch="full")
    return store.read(name)


# -- raw, validation and staging ----------------------------------------------------

def raw_item_logs(spark, feeds_dir):
    return _published(spark, "raw_item_logs", _star(spark, feeds_dir).raw_item_logs)


def raw_promotions(spark, feeds_dir):
    return _published(spark, "raw_promotions", _star(spark, feeds_dir).raw_promotions)


def raw_purchase_logs(spark, feeds_dir):
    return _published(spark, "raw_purchase_logs", _star(spark, feeds_dir).raw_purchase_logs)


def load_csv_feeds(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the feeds' CSV files into the raw tables; returns the loaded rows of all three."""
    store = PL.new_warehouse(spark, "csv")
    PL.load_csv(spark, csv_dir, store)
    loaded = [store.read(f"raw_{feed}").drop("loaded_timestamp").select(F.lit(feed).alias("feed"), "*")
              for feed in FEEDS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)


def _validated(spark, feeds_dir, feed, fn, keep_quarantine_flag):
    rows = fn(read_feed(spark, feeds_dir, feed))
    store = PL.new_warehouse(spark, f"validate-{feed}")
    q = rows.filter("quarantined").drop("quarantined") if keep_quarantine_flag else rows
    store.publish(f"quarantine_{feed}", q, batch="full")
    return rows


def validate_purchase_feed(spark, feeds_dir):
    return _validated(spark, feeds_dir, "purchase_logs", validation.validate_purchase_feed, True)


def validate_item_log_feed(spark, feeds_dir):
    return _validated(spark, feeds_dir, "item_logs", validation.validate_item_log_feed, False)


def validate_promotion_feed(spark, feeds_dir):
    return _validated(spark, feeds_dir, "promotions", validation.validate_promotion_feed, False)


def staging_purchase_logs(spark, feeds_dir):
    return _staged(spark, feeds_dir, "staging_purchase_logs", "purchase_logs")


def staging_promotions(spark, feeds_dir):
    return _staged(spark, feeds_dir, "staging_promotions", "promotions")


def flatten_item_payload(spark, feeds_dir):
    return M.flat_item_logs(read_feed(spark, feeds_dir, "item_logs"))


def staging_item_logs(spark, feeds_dir):
    return _staged(spark, feeds_dir, "staging_item_logs", "item_logs")


# -- core tables --------------------------------------------------------------------

def dim_items_scd(spark, feeds_dir):
    return _published(spark, "dim_items_scd", _star(spark, feeds_dir).dim_items_scd)


def dim_items(spark, feeds_dir):
    return _published(spark, "dim_items", _star(spark, feeds_dir).dim_items)


def dim_promotions(spark, feeds_dir):
    return _published(spark, "dim_promotions", _star(spark, feeds_dir).dim_promotions)


def fact_order(spark, feeds_dir):
    return _published(spark, "fact_order", _star(spark, feeds_dir).fact_order)


def dim_customer(spark, feeds_dir):
    return _published(spark, "dim_customer", _star(spark, feeds_dir).dim_customer)


def basket_element_counts(spark, feeds_dir):
    """Number of basket elements of every order, from its latest message."""
    return baskets.element_counts(_star(spark, feeds_dir).orders)


def basket_lines(spark, feeds_dir):
    return M.basket_lines(_star(spark, feeds_dir).orders)


def order_line_item_version(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return M.order_line_item_version(s.orders, s.dim_items_scd, span=s.order_span).select(
        "order_id", "item_id", "order_timestamp", "item_count", "log_item_id", "record_valid_from")


def order_line_promotion(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return M.order_line_promotion(s.orders, s.dim_items_scd, s.dim_promotions, span=s.order_span)


def fact_order_item(spark, feeds_dir):
    return _published(spark, "fact_order_item", _star(spark, feeds_dir).monthly_order_lines)


# -- whole-schema jobs -------------------------------------------------------------

def build_star_schema(spark, feeds_dir):
    """Build and publish every table, then audit them; one row per table."""
    store = PL.new_warehouse(spark, "build")
    counts = PL.build(spark, read_feeds(spark, feeds_dir), store)
    PL.audit(spark, store).collect()
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def audit_star_schema(spark, feeds_dir):
    store = PL.new_warehouse(spark, "audit")
    PL.build(spark, read_feeds(spark, feeds_dir), store)
    return PL.audit(spark, store)


def _check(name):
    def job(spark, feeds_dir):
        store = PL.new_warehouse(spark, name)
        PL.build(spark, read_feeds(spark, feeds_dir), store, wanted=C.CHECKED_TABLES[name])
        return PL.check(spark, store, name)
    job.__name__ = name
    job.__doc__ = f"Publish the tables that {name} reads, and run it over them."
    return job


check_contracts = _check("check_contracts")
check_primary_keys = _check("check_primary_keys")
check_not_null = _check("check_not_null")
check_dim_customer = _check("check_dim_customer")
check_dim_items = _check("check_dim_items")
check_dim_items_scd = _check("check_dim_items_scd")
check_dim_promotions = _check("check_dim_promotions")
check_fact_order = _check("check_fact_order")
check_fact_order_item = _check("check_fact_order_item")
check_scd2_versions = _check("check_scd2_versions")
check_version_coverage = _check("check_version_coverage")
check_references = _check("check_references")
check_domain = _check("check_domain")


# -- feed reports ------------------------------------------------------------------

def item_change_audit(spark, feeds_dir):
    return scd.change_audit(M.flat_item_logs(read_feed(spark, feeds_dir, "item_logs")))


def late_purchase_report(spark, feeds_dir):
    return R.late_purchase_report(read_table(spark, feeds_dir, "purchase_arrivals"))


def distinct_item_logs(spark, feeds_dir):
    """Exact repeated deliveries removed; all four text columns compared."""
    return read_feed(spark, feeds_dir, "item_logs").distinct()


def tied_item_logs(spark, feeds_dir):
    return scd.tied_logs(M.flat_item_logs(read_feed(spark, feeds_dir, "item_logs")))


def unpriced_item_logs(spark, feeds_dir):
    flat = M.flat_item_logs(read_feed(spark, feeds_dir, "item_logs"))
    linked = scd.linked_survivors(flat)
    return linked.filter(F.col("product_base_price").isNull()).select(
        "log_item_id", "item_key", "log_time", "is_latest")


def item_price_carry_forward(spark, feeds_dir):
    return M.staging_item_logs(read_feed(spark, feeds_dir, "item_logs"), missing_price="carry")


def duplicate_purchase_messages(spark, feeds_dir):
    """Orders whose message arrived more than once, and whether copies differ.

    Messages are counted first, by key alone, and only those of repeated orders are compared.
    """
    feed = read_feed(spark, feeds_dir, "purchase_logs")
    typed = validation.typed_purchases(feed)
    whole = F.struct(*[F.col(c) for c in feed.columns])
    repeated = typed.groupBy("purchase_key").count().filter("count > 1").select(F.col("purchase_key").alias("_key"))
    copies = typed.join(repeated, F.col("purchase_key").eqNullSafe(F.col("_key")), "left_semi")
    return copies.groupBy("purchase_key").agg(
        F.count("*").alias("messages"),
        F.count_distinct(whole).alias("distinct_messages"),
        F.min("_time").alias("first_time"),
        F.max("_time").alias("last_time"),
        (F.count_distinct("item_basket_description") > 1).alias("basket_changed"),
    )


def feed_high_water_marks(spark, feeds_dir):
    feeds = read_feeds(spark, feeds_dir)
    parts = []
    for feed, time_col in (("item_logs", F.col("_time")), ("promotions", F.col("_start").cast("timestamp_ntz")),
                           ("purchase_logs", F.col("_time"))):
        ok = validation.accepted(validation.TYPED[feed](feeds[feed]))
        parts.append(ok.agg(F.count("*").alias("accepted_rows"), F.max(time_col).alias("max_event_time"))
                     .select(F.lit(feed).alias("feed"), "accepted_rows", "max_event_time"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feed_quality_summary(spark, feeds_dir):
    return validation.feed_quality_summary(read_feeds(spark, feeds_dir))


def purchases_after_mark(spark, feeds_dir, mark: str | None = PURCHASE_MARK):
    staged = _star(spark, feeds_dir).staging_purchase_logs.drop("loaded_timestamp")
    if mark is None:
        return staged
    return staged.filter(F.col("time_order_received_utc") > F.lit(mark).cast("timestamp_ntz"))


# -- reports -----------------------------------------------------------------------

def top_items_monthly(spark, feeds_dir):
    return R.top_items_monthly(_star(spark, feeds_dir).fact_order_item)


def monthly_net_revenue(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.monthly_net_revenue(s.fact_order, s.fact_order_item)


def item_repurchase(spark, feeds_dir):
    return R.item_repurchase(_star(spark, feeds_dir).fact_order_item)


def weekday_profile(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.weekday_profile(s.fact_order, s.dim_time)


def distance_band_fees(spark, feeds_dir):
    return R.distance_band_fees(_star(spark, feeds_dir).fact_order)


def item_price_daily_snapshot(spark, feeds_dir):
    return R.item_price_daily_snapshot(_star(spark, feeds_dir).dim_items_scd, *ORDER_PERIOD)


def item_catalogue_as_of(spark, feeds_dir):
    return R.item_catalogue_as_of(_star(spark, feeds_dir).dim_items_scd, CATALOGUE_AS_OF)


def item_price_changes(spark, feeds_dir):
    return R.item_price_changes(_star(spark, feeds_dir).dim_items_scd)


def co_purchased_item_pairs(spark, feeds_dir):
    return R.co_purchased_item_pairs(_star(spark, feeds_dir).fact_order_item, MIN_PAIR_ORDERS)


def promotion_calendar(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.promotion_calendar(s.dim_time, s.dim_promotions)


def promotion_overlap_days(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.promotion_overlap_days(s.dim_time, s.dim_promotions)


def category_price_monthly(spark, feeds_dir):
    return R.category_price_monthly(_star(spark, feeds_dir).dim_items_scd, *PRICE_MONTHS)


def hourly_order_profile(spark, feeds_dir):
    return R.hourly_order_profile(_star(spark, feeds_dir).fact_order)


def daily_order_totals(spark, feeds_dir):
    return R.daily_order_totals(_star(spark, feeds_dir).fact_order)


def daily_item_sales(spark, feeds_dir):
    return R.daily_item_sales(_star(spark, feeds_dir).fact_order_item)


def monthly_category_sales(spark, feeds_dir):
    return R.monthly_category_sales(_star(spark, feeds_dir).fact_order_item)


def promotion_performance(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.promotion_performance(s.dim_promotions, s.fact_order_item)


def promotion_uplift(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.promotion_uplift(s.dim_promotions, s.fact_order_item, *ORDER_PERIOD)


def customer_cohorts(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.customer_cohorts(s.fact_order, s.dim_customer)


def customer_rfm(spark, feeds_dir):
    return R.customer_rfm(_star(spark, feeds_dir).fact_order, RFM_AS_OF)


def repeat_rate_by_month(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.repeat_rate_by_month(s.fact_order, s.dim_customer)


def basket_size_by_month(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.basket_size_by_month(s.fact_order, s.fact_order_item)


def order_value_reconciliation(spark, feeds_dir):
    s = _star(spark, feeds_dir)
    return R.order_value_reconciliation(s.fact_order, s.fact_order_item)


# -- batch loads -------------------------------------------------------------------

# Two time-ordered batches: before the cutoff, and from the overlap start on.
BATCH_CUTOFF = "2024-01-01"
BATCH_OVERLAP_FROM = "2023-12-01"


def _batches(spark, feeds_dir):
    feeds = read_feeds(spark, feeds_dir)
    il1, il2 = PL.split_batches(feeds["item_logs"], "time_log_created_utc",
                                BATCH_CUTOFF, BATCH_OVERLAP_FROM)
    pl1, pl2 = PL.split_batches(feeds["purchase_logs"], "time_order_received_utc",
                                BATCH_CUTOFF, BATCH_OVERLAP_FROM)
    b1 = {"item_logs": il1, "purchase_logs": pl1, "promotions": feeds["promotions"]}
    b2 = {"item_logs": il2, "purchase_logs": pl2, "promotions": feeds["promotions"]}
    return feeds, b1, b2


def _two_batch_load(spark, feeds_dir, only=None):
    store = PL.new_warehouse(spark, "incremental")
    _, b1, b2 = _batches(spark, feeds_dir)
    PL.load_batch(spark, store, b1, "B1", only=only)
    PL.load_batch(spark, store, b2, "B2", only=only)
    return store


def incremental_purchase_append(spark, feeds_dir):
    store = _two_batch_load(spark, feeds_dir, only={"staging_purchase_logs"})
    return store.read("staging_purchase_logs")


def incremental_item_history(spark, feeds_dir):
    store = _two_batch_load(spark, feeds_dir, only={"staging_item_logs", "dim_items_scd"})
    return store.read("dim_items_scd")


def incremental_fact_order(spark, feeds_dir):
    store = _two_batch_load(spark, feeds_dir, only={"fact_order"})
    return store.read("fact_order")


def incremental_fact_order_item(spark, feeds_dir):
    store = _two_batch_load(spark, feeds_dir, only={"fact_order_item"})
    return store.read("fact_order_item")


def _against_full_build(spark, feeds_dir, store, col="rows_differing"):
    full = PL.new_warehouse(spark, "full")
    PL.build(spark, read_feeds(spark, feeds_dir), full)

    def compare(name):
        def run():
            got = store.read(name)
            return name, got.count(), PL.table_differences(got, full.read(name))
        return run

    rows = PL.run_concurrently([compare(n) for n in PL.STAGING_AND_CORE])
    return spark.createDataFrame(rows, f"table_name string, row_count bigint, {col} bigint")


def incremental_star_schema(spark, feeds_dir):
    """Load B1 then B2 and compare every staging and core table with a full build."""
    return _against_full_build(spark, feeds_dir, _two_batch_load(spark, feeds_dir))


def resume_after_stop(spark, feeds_dir, stop_table: str = "fact_order", stop_phase: str = "commit"):
    """Stop the B2 load while ``stop_table`` is being published, then restart it."""
    store = PL.new_warehouse(spark, "resume")
    _, b1, b2 = _batches(spark, feeds_dir)
    PL.load_batch(spark, store, b1, "B1")

    def stop(table, phase):
        if table == stop_table and phase == stop_phase:
            raise PL.StopLoad(f"stopped while publishing {table}")

    try:
        PL.load_batch(spark, store, b2, "B2", stop=stop)
    except PL.StopLoad:
        pass
    PL.load_batch(spark, store, b2, "B2")
    return _against_full_build(spark, feeds_dir, store)


def replay_batch_noop(spark, feeds_dir):
    """Load B2 a second time and count the rows it changed in every table."""
    store = PL.new_warehouse(spark, "replay")
    _, b1, b2 = _batches(spark, feeds_dir)
    PL.load_batch(spark, store, b1, "B1")
    PL.load_batch(spark, store, b2, "B2")
    before = {n: store.latest_seq(n) for n in PL.STAGING_AND_CORE}
    PL.load_batch(spark, store, b2, "B2", resume=False)

    def compare(name):
        def run():
            after = store.read(name)
            return name, after.count(), PL.table_differences(after, store.read(name, before[name]))
        return run

    rows = PL.run_concurrently([compare(n) for n in PL.STAGING_AND_CORE])
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rows_changed bigint")


# -- corrections -------------------------------------------------------------------

MISSED_PURCHASES = ("2023-03-01", "2023-04-01")
LATE_ITEM_LOGS = ("2023-07-01", "2023-10-01")


def _held_back(feed, time_col, period):
    """A feed without its rows timed in ``period`` (end excluded), and these rows."""
    first, end = (F.lit(day).cast("timestamp_ntz") for day in period)
    time = parse_utc_time(time_col)
    inside = F.coalesce((time >= first) & (time < end), F.lit(False))
    return feed.where(~inside), feed.where(inside)


def backfill_missed_purchases(spark, feeds_dir, period=MISSED_PURCHASES):
    """Build without the purchases of one period, load them afterwards, and count what changed."""
    feeds = read_feeds(spark, feeds_dir)
    rest, missed = _held_back(feeds["purchase_logs"], "time_order_received_utc", period)
    store = PL.new_warehouse(spark, "backfill")
    PL.build(spark, feeds | {"purchase_logs": rest}, store)
    names = ("staging_purchase_logs", "fact_order", "fact_order_item", "dim_customer")
    before = {n: store.latest_seq(n) for n in names}
    corrections.backfill_purchases(spark, store, missed, "backfill")

    def compare(name):
        def run():
            now = store.read(name)
            return name, now.count(), *PL.rows_changed(now, store.read(name, before[name]))
        return run

    rows = PL.run_concurrently([compare(n) for n in names])
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rows_added bigint, rows_removed bigint")


def restate_order_lines(spark, feeds_dir, period=LATE_ITEM_LOGS):
    """Build without the item logs of one period, load them afterwards, and list the lines that changed."""
    feeds = read_feeds(spark, feeds_dir)
    rest, late = _held_back(feeds["item_logs"], "time_log_created_utc", period)
    store = PL.new_warehouse(spark, "restate")
    PL.build(spark, feeds | {"item_logs": rest}, store, wanted=["fact_order_item", "dim_items"])
    return corrections.restate_order_lines(spark, store, late, "late-logs")


def reload_quarantined_rows(spark, feeds_dir):
    """Build, then repair and load the quarantined rows whose bad values have one evident reading."""
    store = PL.new_warehouse(spark, "repair")
    PL.build(spark, read_feeds(spark, feeds_dir), store)
    return corrections.reload_quarantined(store)


def erase_inactive_customers(spark, feeds_dir, cutoff="2023-01-01"):
    """Build, then erase the customers who have not ordered since the cut-off date."""
    store = PL.new_warehouse(spark, "erase")
    PL.build(spark, read_feeds(spark, feeds_dir), store)
    return corrections.erase_inactive_customers(spark, store, cutoff)[0]


def refresh_sales_reports(spark, feeds_dir):
    """Store the sales reports after B1, refresh them after B2, and compare them with a full build."""
    store = PL.new_warehouse(spark, "reports")
    feeds, b1, b2 = _batches(spark, feeds_dir)
    for name, batch in (("B1", b1), ("B2", b2)):
        PL.load_batch(spark, store, batch, name, only={"fact_order", "fact_order_item"})
        corrections.refresh_reports(store)
    full = PL.new_warehouse(spark, "full")
    PL.build(spark, feeds, full, wanted=["fact_order", "fact_order_item"])
    orders, lines = full.read("fact_order"), full.read("fact_order_item")

    def compare(name, report):
        def run():
            stored = store.read(f"report_{name}")
            return name, stored.count(), PL.table_differences(stored, report(orders, lines))
        return run

    rows = PL.run_concurrently([compare(n, report) for n, (report, _) in corrections.STORED_REPORTS.items()])
    return spark.createDataFrame(rows, "report string, row_count bigint, rows_differing bigint")


# -- streaming ---------------------------------------------------------------------

# Bytes of files that the stream jobs merge at once.
STREAM_BATCH = 1 << 30


def _stream(spark, feeds_dir, tables, with_lines=False):
    from shelfstar.streaming.orders import run_order_stream
    store = PL.new_warehouse(spark, "stream")
    scd_df = promos = None
    if with_lines:
        s = _star(spark, feeds_dir)
        side = PL.new_warehouse(spark, "stream-dims")
        PL.publish_table(side, "dim_items_scd", s.dim_items_scd, "full")
        PL.publish_table(side, "dim_promotions", s.dim_promotions, "full")
        scd_df, promos = side.read("dim_items_scd"), side.read("dim_promotions")
    run_order_stream(spark, f"{feeds_dir.rstrip('/')}/purchase_logs.parquet", store, tables,
                     scd_df, promos, bytes_per_batch=STREAM_BATCH)
    return store


def stream_fact_order(spark, feeds_dir):
    return _stream(spark, feeds_dir, ("fact_order",)).read("fact_order")


def stream_fact_order_item(spark, feeds_dir):
    return _stream(spark, feeds_dir, ("fact_order_item",), with_lines=True).read("fact_order_item")


def stream_daily_order_totals(spark, feeds_dir):
    return _stream(spark, feeds_dir, ("daily_order_totals",)).read("daily_order_totals")
