"""Missed purchases, late item logs and stored reports, on small feeds with results worked out by hand."""

from __future__ import annotations

import handmade
import pytest
from pyspark.sql import functions as F

from shelfstar.operators.quality import ContractError
from shelfstar.plans import corrections, jobs
from shelfstar.plans import loads as PL

TABLES = ["raw_purchase_logs", *PL.STAGING_AND_CORE]


def _same_tables(store, full):
    for name in TABLES:
        assert PL.table_differences(store.read(name), full.read(name)) == 0, name


@pytest.fixture(scope="module")
def purchases():
    """The small feed, with a missed message repeated, one that is older than a stored one, and one that is newer."""
    basket = '[{"item_key": "C", "item_count": 4}]'
    return handmade.PURCHASES + [
        handmade.PURCHASES[3],
        ("2023-05-07T08:00:00Z", "o1", "c1", "1", "0.10", "0.10", "1.00", basket),
        ("2023-05-07T09:00:00Z", "o3", "c9", "1", "0.10", "0.10", "8.56", basket)]


def test_backfill_equals_a_full_build(spark, purchases):
    feeds = handmade.feeds(spark, purchases=purchases)
    rest, missed = jobs._held_back(feeds["purchase_logs"], "time_order_received_utc", ("2023-05-06", "2023-05-08"))
    assert (rest.count(), missed.count()) == (3, 5)
    store, full = PL.new_warehouse(spark, "test-backfill"), PL.new_warehouse(spark, "test-backfill-full")
    PL.build(spark, feeds | {"purchase_logs": rest}, store)
    PL.build(spark, feeds, full)
    corrections.backfill_purchases(spark, store, missed, "late")
    _same_tables(store, full)
    orders = {r.order_id: r for r in store.read("fact_order").collect()}
    assert str(orders["o1"].order_timestamp) == "2023-05-08 12:00:00"
    assert (orders["o3"].customer_id, str(orders["o3"].order_date)) == ("c9", "2023-05-07")
    before = {name: store.latest_seq(name) for name in TABLES}
    corrections.backfill_purchases(spark, store, missed, "again")
    assert before == {name: store.latest_seq(name) for name in TABLES}


def test_stopped_backfill_is_finished_by_the_next_run(spark, purchases, monkeypatch):
    feeds = handmade.feeds(spark, purchases=purchases)
    rest, missed = jobs._held_back(feeds["purchase_logs"], "time_order_received_utc", ("2023-05-06", "2023-05-08"))
    store, full = PL.new_warehouse(spark, "test-stop"), PL.new_warehouse(spark, "test-stop-full")
    PL.build(spark, feeds | {"purchase_logs": rest}, store)
    PL.build(spark, feeds, full)

    def stop(*args):
        raise PL.StopLoad("stopped before the lines")

    with monkeypatch.context() as patched:
        patched.setattr(PL, "replace_order_lines", stop)
        with pytest.raises(PL.StopLoad):
            corrections.backfill_purchases(spark, store, missed, "late")
    corrections.backfill_purchases(spark, store, missed, "late")
    _same_tables(store, full)


def test_late_item_log_changes_only_the_lines_ordered_since(spark):
    feeds = handmade.feeds(spark)
    late = feeds["item_logs"].where("log_item_id = 'l2'")
    store, full = PL.new_warehouse(spark, "test-restate"), PL.new_warehouse(spark, "test-restate-full")
    PL.build(spark, feeds | {"item_logs": feeds["item_logs"].where("log_item_id != 'l2'")}, store)
    PL.build(spark, feeds, full)
    changed = corrections.restate_order_lines(spark, store, late, "late").collect()
    assert {(r.order_id, r.item_id, str(r.old_price), str(r.new_price)) for r in changed} == {
        ("o1", "A", "1.1900", "2.3800"), ("o2", "A", "1.1900", "2.3800")}
    _same_tables(store, full)
    assert corrections.restate_order_lines(spark, store, late, "again").count() == 0


def test_reports_follow_an_order_that_moves_to_another_month(spark):
    store = PL.new_warehouse(spark, "test-reports")
    moved = [("2023-06-02T10:00:00Z", "o3", "c2", "500", "0.49", "1.90", "4.28", handmade._basket(("C", 2)))]
    for name, rows in (("B1", handmade.PURCHASES), ("B2", moved), ("B3", moved)):
        PL.load_batch(spark, store, handmade.feeds(spark, purchases=rows), name, only={"fact_order", "fact_order_item"})
        corrections.refresh_reports(store)
        if name == "B2":
            seqs = [store.latest_seq(f"report_{r}") for r in corrections.STORED_REPORTS]
    daily = {str(r.order_date): r.orders for r in store.read("report_daily_order_totals").collect()}
    assert daily == {"2023-05-06": 1, "2023-05-07": 1, "2023-05-08": 1, "2023-05-14": 1, "2023-06-02": 1}
    top = store.read("report_top_items_monthly").where(F.col("rank") == 1).collect()
    assert {(str(r.month), r.item_id, r.units) for r in top} == {("2023-05-01", "A", 3), ("2023-06-01", "C", 2)}
    orders, lines = store.read("fact_order"), store.read("fact_order_item")
    for name, (report, _) in corrections.STORED_REPORTS.items():
        assert PL.table_differences(store.read(f"report_{name}"), report(orders, lines)) == 0, name
    assert seqs == [store.latest_seq(f"report_{r}") for r in corrections.STORED_REPORTS]


def test_history_with_two_open_versions_and_null_promo_id_are_not_published(spark):
    store = PL.new_warehouse(spark, "test-open")
    PL.build(spark, handmade.feeds(spark), store, wanted=["dim_items_scd", "dim_promotions"])
    history, promotions = store.read("dim_items_scd"), store.read("dim_promotions")
    before = store.latest_seq("dim_items_scd")
    with pytest.raises(ContractError, match="several open versions"):
        PL.publish_table(store, "dim_items_scd", history.withColumn(
            "record_valid_to", F.lit(None).cast("timestamp_ntz")), "bad")
    with pytest.raises(ContractError, match="promo_id is null"):
        PL.publish_table(store, "dim_promotions", promotions.withColumn("promo_id", F.lit(None).cast("string")), "bad")
    assert store.latest_seq("dim_items_scd") == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_lines_are_those_that_differ_between_two_builds(spark, data_root, folder):
    feeds_dir = f"{data_root}/{folder}"
    found = {r.order_item_id: (r.old_price, r.new_price) for r in jobs.restate_order_lines(spark, feeds_dir).collect()}
    feeds = jobs.read_feeds(spark, feeds_dir)
    rest, _ = jobs._held_back(feeds["item_logs"], "time_log_created_utc", jobs.LATE_ITEM_LOGS)
    lines = []
    for logs in (rest, feeds["item_logs"]):
        store = PL.new_warehouse(spark, "test-two-builds")
        PL.build(spark, feeds | {"item_logs": logs}, store, wanted=["fact_order_item"])
        lines.append({r.order_item_id: r for r in store.read("fact_order_item").drop("loaded_timestamp").collect()})
    old, new = lines
    assert old.keys() == new.keys()
    assert found == {k: (old[k].product_price, new[k].product_price) for k in old if old[k] != new[k]}


def test_quarantined_rows_with_one_evident_reading_are_loaded_once(spark):
    # Made-up bad values: repairable, not repairable, and both in one row.
    row = handmade.PURCHASES[0]
    bad = [("2023-05-09T10:00:00Z", "p1", "c7", "1234.0", *row[4:]), ("2023-05-09T11:00:00Z", "p2", "c7", "12.5", *row[4:]),
           (None, "p3", "c7", "7.00", *row[4:]), ("2023-05-09T12:00:00Z", "p4", "c7", "99999999999.0", *row[4:]),
           ("2023-05-09T10:00:00Z", "p1", "c7", "1234", *row[4:])]
    promotions = [("08.05.2023", "2023-05-14", "C", "discount", "10%"), ("31.02.2023", "2023-05-14", "C", "discount", "5"),
                  ("2023-05-06", "06.05.2023", "C", "discount", "50%")]
    feeds = handmade.feeds(spark, purchases=handmade.PURCHASES + bad, promotions=handmade.PROMOTIONS + promotions)
    store = PL.new_warehouse(spark, "test-repair")
    PL.build(spark, feeds, store)
    for _ in range(2):
        report = corrections.reload_quarantined(store)
        assert {tuple(r) for r in report.collect()} == {
            ("promotions", "promo_start_date", "08.05.2023", "2023-05-08", 1, 1),
            ("promotions", "promo_start_date", "31.02.2023", None, 1, 0),
            ("promotions", "promo_end_date", "06.05.2023", "2023-05-06", 1, 1),
            ("promotions", "discount_in_percentage", "10%", "10", 1, 1),
            ("promotions", "discount_in_percentage", "50%", "50", 1, 1),
            ("purchase_logs", "delivery_distance_line_meters", "1234.0", "1234", 1, 1),
            ("purchase_logs", "delivery_distance_line_meters", "12.5", None, 1, 0),
            ("purchase_logs", "time_order_received_utc", None, None, 1, 0),
            ("purchase_logs", "delivery_distance_line_meters", "7.00", "7", 1, 0),
            ("purchase_logs", "delivery_distance_line_meters", "99999999999.0", None, 1, 0)}
        assert sorted(r.purchase_key for r in store.read("quarantine_purchase_logs").collect()) == ["p2", "p3", "p3", "p4"]
        repaired = [(bad[0][:3] + ("1234",) + bad[0][4:]), *bad[1:]]
        fixed = [("2023-05-08", "2023-05-14", "C", "discount", "10"), promotions[1], ("2023-05-06", "2023-05-06", "C", "discount", "50")]
        full = PL.new_warehouse(spark, "test-repair-full")
        PL.build(spark, handmade.feeds(spark, purchases=handmade.PURCHASES + repaired, promotions=handmade.PROMOTIONS + fixed), full)
        for name in PL.STAGING_AND_CORE:
            assert PL.table_differences(store.read(name), full.read(name)) == 0, name
    line = store.read("fact_order_item").where("order_id = 'o4'").first()
    assert (line.item_id, line.discount) == ("C", 50)


def test_inactive_customers_leave_no_trace(spark):
    # c2 ordered in April only; z1 is a made-up unusable message of c2, and so is z2, which c3 sent too.
    bad = [("bad time", "z1", "c2", "1", *["1.00"] * 3, "[]"), ("bad time", "z2", "c2", "1", *["1.00"] * 3, "[]"),
           ("bad time", "z2", "c3", "1", *["1.00"] * 3, "[]"), ("bad time", "z3", "c8", "1", *["1.00"] * 3, "[]")]
    feeds = handmade.feeds(spark, purchases=handmade.PURCHASES + bad)
    store = PL.new_warehouse(spark, "test-erase")
    PL.build(spark, feeds, store)
    corrections.backfill_purchases(spark, store, feeds["purchase_logs"], "older versions")
    found, older = corrections.erase_inactive_customers(spark, store, "2023-05-01")
    assert [tuple(r) for r in found.collect()] == [
        ("raw_purchase_logs", 3, 6), ("staging_purchase_logs", 1, 4), ("fact_order", 1, 4),
        ("fact_order_item", 1, 5), ("dim_customer", 1, 2)]
    assert older == []
    assert sorted(r.purchase_key for r in store.read("quarantine_purchase_logs").collect()) == ["z2", "z3"]
    for name in (*corrections.CUSTOMER_TABLES, "updated_orders", "updated_lines"):
        files = spark.read.option("recursiveFileLookup", True).parquet(f"{store.root}/{name}/data")
        (column,) = {"customer_key", "customer_id"} & set(files.columns)
        assert files.where(F.col(column) == "c2").count() == 0, name
    again, _ = corrections.erase_inactive_customers(spark, store, "2023-05-01")
    assert [r.rows_removed for r in again.collect()] == [0] * 5
    reopened = PL.TableStore(spark, store.root)
    PL.publish_table(reopened, "fact_order", reopened.read("fact_order"), "new object")
    assert len(reopened.forget_older_versions("fact_order")) == 1


def test_stored_rows_are_compared_by_digest(spark):
    """A row differs if any value does, or if another column is null; the load time does not count."""
    schema = "order_id string, a int, b int, loaded_timestamp int"
    old = spark.createDataFrame([("o1", 1, None, 1), ("o2", 2, 2, 1), ("o3", None, None, 1), ("o4", 4, 4, 1)], schema)
    new = spark.createDataFrame([("o1", None, 1, 2), ("o2", 2, 2, 2), ("o3", None, None, 2), ("o5", None, None, 2)], schema)
    differing = corrections._differing(new, old, "order_id")
    assert "named_struct(a" not in differing._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.order_id for r in differing.collect()) == ["o1", "o5"]
