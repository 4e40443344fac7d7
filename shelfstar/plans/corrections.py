"""Correct a published warehouse: missed purchases, late item logs, quarantined rows, stored reports.

Batch loads take what is newer than their targets. The jobs here repair what that leaves out.
Each compares what a table should hold with what it holds, and rewrites only the order months
that differ. A stopped correction is therefore finished by running it again, and one that has
been applied already changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.dates import month_start
from shelfstar.functions.keys import packed, row_digest
from shelfstar.operators import repair, validation
from shelfstar.operators.incremental import changed_rows, touched_values
from shelfstar.plans import loads as PL
from shelfstar.plans import models as M
from shelfstar.plans import reports as R
from shelfstar.schemas import FEEDS
from shelfstar.sources.store import TableStore


def _values(df: DataFrame) -> Column:
    """What all columns but the load time hold, as a digest."""
    return F.struct(*row_digest(sorted(c for c in df.columns if c != "loaded_timestamp")))


def _differing(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that ``old`` does not hold, or holds with other values.

    Of ``old``, only keys and digests are shuffled.
    """
    was = old.select(packed(key).alias("_key"), _values(old).alias("_was"))
    return (new.join(was, packed(key) == F.col("_key"), "left")
            .where(~_values(new).eqNullSafe(F.col("_was"))).select(*new.columns))


def _kept(store: TableStore, name: str, df: DataFrame, batch: str) -> DataFrame:
    """``df``, written once because several steps read it."""
    store.publish(name, df, batch=batch)
    return store.read(name)


def _append_missing(store: TableStore, name: str, rows: DataFrame, batch: str, at: Column) -> None:
    """Append those of ``rows`` that the table lacks; repeated rows count each time."""
    columns = [c for c in rows.columns if c != "loaded_timestamp"]
    stored = store.read(name).join(rows.select("purchase_key").distinct(), "purchase_key", "left_semi")
    missing = rows.select(columns).exceptAll(stored.select(columns))
    if not missing.isEmpty():
        PL.publish_table(store, name, missing.withColumn("loaded_timestamp", at), batch,
                         replace_parts=[PL.own_partition(store, name, batch)])


def _unusable(purchases: DataFrame) -> DataFrame:
    """What the quarantine holds of these purchase rows."""
    return validation.validate_purchase_feed(purchases).where("quarantined").drop("quarantined")


def backfill_purchases(spark: SparkSession, store: TableStore, purchases: DataFrame,
                       batch: str, at: Column | None = None) -> None:
    """Load purchase messages that were missed, however old they are.

    Of each order the latest message counts, whether it was stored before or comes now.
    """
    PL.guard_feeds({"purchase_logs": purchases})
    at = at if at is not None else M.load_time()
    quarantine = "quarantine_purchase_logs"
    unusable = _unusable(purchases).exceptAll(store.read(quarantine))
    if not unusable.isEmpty():
        part = PL.own_partition(store, quarantine, batch)
        store.publish(quarantine, unusable.withColumn("load_batch", F.lit(part)), batch=batch,
                      partition_by="load_batch", hide_partition=True, replace_parts=[part])
    staged = M.staging_purchase_logs(purchases, at)
    _append_missing(store, "raw_purchase_logs", M.raw_table(purchases, at, "raw_purchase_logs"), batch, at)
    _append_missing(store, "staging_purchase_logs", staged, batch, at)
    _update_orders(store, staged.select("purchase_key").distinct(), batch, at)


def _update_orders(store: TableStore, keys: DataFrame, batch: str, at: Column) -> None:
    """Bring headers, customers and lines up to date with the staged messages of some orders."""
    def put(name: str, df: DataFrame, replace_parts=None) -> None:
        PL.publish_table(store, name, df, batch, replace_parts=replace_parts)

    messages = store.read("staging_purchase_logs").join(keys, "purchase_key", "left_semi")
    orders = _kept(store, "updated_orders", M.latest_orders(messages), batch)
    old = store.read("fact_order")
    headers = _kept(store, "updated_headers", _differing(M.fact_order(orders, at), old, "order_id"), batch)
    PL.upsert_months(store, "fact_order", old, headers, put)
    customers, old = M.dim_customer(store.read("fact_order")), store.read("dim_customer")
    if PL.table_differences(customers, old):
        put("dim_customer", customers)

    old = store.read("fact_order_item")
    lines = _kept(store, "updated_lines", M.fact_order_item(
        orders, store.read("dim_items_scd"), store.read("dim_promotions"), at), batch)
    held = old.join(orders.select("order_id"), "order_id", "left_semi")
    changed = _differing(lines, held, "order_item_id").select("order_id").union(
        held.join(lines, "order_item_id", "left_anti").select("order_id")).distinct()
    changed = _kept(store, "updated_line_orders", changed, batch)
    PL.replace_order_lines(store, old, changed, lines.join(changed, "order_id", "left_semi").select(*old.columns), put)


def restate_order_lines(spark: SparkSession, store: TableStore, late_logs: DataFrame,
                        batch: str, at: Column | None = None) -> DataFrame:
    """Load late item logs and correct the order lines that they change; returns those lines.

    A late log can change its item's versions from its own time on, so lines of that item
    ordered since are matched again.
    """
    at = at if at is not None else M.load_time()
    nothing = {f: spark.createDataFrame([], FEEDS[f]) for f in ("promotions", "purchase_logs")}
    PL.load_batch(spark, store, {"item_logs": late_logs} | nothing, batch, at, resume=False, only={"dim_items"})
    late = validation.loadable(validation.typed_item_logs(late_logs), "item_logs")
    since = late.groupBy(F.col("item_key").alias("item_id")).agg(F.min("_time").alias("since"))
    lines = store.read("fact_order_item").join(since, "item_id").where("order_timestamp >= since")
    return _match_again(store, lines, batch, at)


def _match_again(store: TableStore, lines: DataFrame, batch: str, at: Column) -> DataFrame:
    """Match published lines with today's versions and promotions; returns the lines that changed."""
    old = store.read("fact_order_item")
    lines = lines.select("order_id", "customer_id", "order_date", "order_timestamp", "item_id", "item_count")
    new = M.enriched_lines(lines, store.read("dim_items_scd"), store.read("dim_promotions"), at)
    new = _kept(store, "restated_lines", _differing(new, old, "order_item_id"), batch)
    months = touched_values(new.select(month_start("order_date").alias("m")), "m")
    changed = _kept(store, "restated_prices", new.join(
        old.select("order_item_id", F.col("product_price").alias("old_price")), "order_item_id").select(
        "order_item_id", "order_id", "item_id", "order_timestamp", "old_price",
        F.col("product_price").alias("new_price")), batch)
    if months:
        kept = store.read("fact_order_item", only_parts=months).join(new, "order_item_id", "left_anti")
        PL.publish_table(store, "fact_order_item", kept.unionByName(new), batch, replace_parts=[str(m) for m in months])
    return changed


def reload_quarantined(store: TableStore, batch: str = "repaired", at: Column | None = None) -> DataFrame:
    """Repair quarantined promotions and purchases, load them, and report every failing value.

    The raw tables keep all rows as delivered, so staged and quarantined rows both follow from
    them: repaired purchases fill one partition of the staging table, and what cannot be repaired
    is the new quarantine. A stop in between neither loses nor repeats a row.
    """
    at = at if at is not None else M.load_time()
    raw = {f: store.read(f"raw_{f}").drop("loaded_timestamp") for f in ("promotions", "purchase_logs")}
    report = _kept(store, "repair_report", repair.failing_values(raw["promotions"], "promotions").unionByName(
        repair.failing_values(raw["purchase_logs"], "purchase_logs")), batch)

    purchases = repair.repaired_rows(raw["purchase_logs"], "purchase_logs")
    PL.publish_table(store, "staging_purchase_logs", M.staging_purchase_logs(purchases, at), batch, replace_parts=[batch])
    promotions = repair.repaired_rows(raw["promotions"], "promotions")
    PL.publish_table(store, "staging_promotions", M.staging_promotions(
        validation.loadable(validation.typed_promotions(raw["promotions"]), "promotions")
        .select(*promotions.columns).unionByName(promotions), at), batch)
    PL.publish_table(store, "dim_promotions", M.dim_promotions(store.read("staging_promotions"), at), batch)
    _update_orders(store, purchases.select("purchase_key").distinct(), batch, at)
    days = M.staging_promotions(promotions, at).select(
        F.col("item_key").alias("item_id"), "promo_start_date", "promo_end_date").distinct()
    promoted = store.read("fact_order_item").join(days, "item_id").where(
        "order_date BETWEEN promo_start_date AND promo_end_date")
    _match_again(store, promoted.select(store.read("fact_order_item").columns).distinct(), batch, at)
    for feed, rows in raw.items():
        for write in PL.quarantine_tasks(store, {feed: repair.unrepaired_rows(rows, feed)}, batch, replace_all=True):
            write()
    return report


CUSTOMER_TABLES = ["raw_purchase_logs", "staging_purchase_logs", "fact_order", "fact_order_item", "dim_customer"]


def erase_inactive_customers(spark: SparkSession, store: TableStore, cutoff: str,
                             batch: str = "erasure") -> tuple[DataFrame, list[str]]:
    """Erase customers whose latest order is older than ``cutoff`` from all tables and older versions.

    Returns the rows removed from and left in each table, and the folders with older versions that
    an earlier run wrote, which are for the operator to remove. The order headers, which say who is
    inactive, go last: a stopped erasure finds the same customers again. The purchase quarantine
    has no customer column; it loses what validation finds in the customers' raw rows.
    """
    inactive = store.read("fact_order").groupBy("customer_id").agg(F.max("order_date").alias("last")).where(
        F.col("last") < F.lit(cutoff).cast("date")).select("customer_id")
    rows, raw = {}, store.read("raw_purchase_logs")
    erased = raw.join(inactive, raw.customer_key == inactive.customer_id, "left_semi")
    held = store.read("quarantine_purchase_logs")
    store.publish("quarantine_purchase_logs", held.exceptAll(_unusable(erased)).withColumn(
        "load_batch", F.lit(batch)), batch=batch, partition_by="load_batch", hide_partition=True)
    for name in sorted(store.tables(), key="fact_order".__eq__):
        held = store.read(name)
        customer = next((c for c in ("customer_key", "customer_id") if c in held.columns), None)
        if customer is None:
            continue
        kept = held.join(inactive.withColumnRenamed("customer_id", "_gone"), F.col(customer) == F.col("_gone"), "left_anti")
        if name in CUSTOMER_TABLES:
            before = held.count()
            PL.publish_table(store, name, kept, batch)
            left = store.commit_record(name)["rows"]
            rows[name] = (name, before - left, left)
        else:  # what an earlier correction or check wrote down
            store.publish(name, kept, batch=batch)
    older = [path for name in store.tables() for path in store.forget_older_versions(name)]
    return spark.createDataFrame(
        [rows[n] for n in CUSTOMER_TABLES], "table_name string, rows_removed bigint, rows_left bigint"), older


# Stored reports: how each follows from order headers and lines, and the column that holds its period.
STORED_REPORTS: dict[str, tuple[Callable[[DataFrame, DataFrame], DataFrame], str]] = {
    "daily_order_totals": (lambda orders, lines: R.daily_order_totals(orders), "order_date"),
    "daily_item_sales": (lambda orders, lines: R.daily_item_sales(lines), "order_date"),
    "monthly_category_sales": (lambda orders, lines: R.monthly_category_sales(lines), "month"),
    "top_items_monthly": (lambda orders, lines: R.top_items_monthly(lines), "month"),
    "basket_size_by_month": (R.basket_size_by_month, "month"),
}
_FACTS = ("fact_order", "fact_order_item")


def _touched_days(store: TableStore, since: list[int]) -> list:
    """Order dates with rows that the facts got or lost since these commits."""
    days = []
    for name, seq in zip(_FACTS, since):
        before, after = (store.commit_record(name, s)["parts"] for s in (seq, None))
        months = None if before.get("*") != after.get("*") else [m for m in after if before.get(m) != after[m]]
        if months == []:
            continue
        key = ["order_id" if name == "fact_order" else "order_item_id", "order_date", "loaded_timestamp"]
        new, old = (store.read(name, s, only_parts=months).select(key) for s in (None, seq))
        days.append(changed_rows(new, old, "order_date").select("order_date"))
    return sorted({d for df in days for d in touched_values(df, "order_date")})


def refresh_reports(store: TableStore) -> None:
    """Bring the stored reports up to date with the order tables.

    Only days and months in which an order came, changed or left are computed again. Each report
    remembers the commits of the order tables that it was computed from.
    """
    now = [store.latest_seq(name) for name in _FACTS]
    orders, lines = (store.read(name) for name in _FACTS)
    touched: dict[str, list] = {}

    def put(name: str, df: DataFrame, period: str, months=None) -> None:
        store.publish(f"report_{name}", df.withColumn("report_month", month_start(period)),
                      batch="-".join(map(str, now)), partition_by="report_month", hide_partition=True,
                      replace_parts=months)

    for name, (report, period) in STORED_REPORTS.items():
        made_from = store.committed_batch(f"report_{name}")
        if made_from is None:
            put(name, report(orders, lines), period)
            continue
        if made_from not in touched:
            touched[made_from] = _touched_days(store, [int(s) for s in made_from.split("-")])
        days = touched[made_from]
        months = sorted({d.replace(day=1) for d in days})
        if not days:
            continue
        if period == "month":
            new = report(*(store.read(f, only_parts=months) for f in _FACTS))
        else:
            on_days = F.col("order_date").isin(days)
            new = report(*(store.read(f, only_parts=months).where(on_days) for f in _FACTS))
            new = store.read(f"report_{name}", only_parts=months).where(~on_days).unionByName(new)
        put(name, new, period, [str(m) for m in months])
