"""Batch loads: two time-ordered batches equal one full build; replays and
restarts change nothing; a batch with a changed schema is rejected."""

from __future__ import annotations

import datetime as dt
import re

import handmade
import pytest
from pyspark.sql import functions as F

from shelfstar.operators.incremental import SchemaChangeError, changed_rows
from shelfstar.plans import loads as PL


def _split(spark, cutoff="2023-05-08", overlap="2023-05-05"):
    feeds = handmade.feeds(spark)
    il1, il2 = PL.split_batches(feeds["item_logs"], "time_log_created_utc", cutoff, overlap)
    pl1, pl2 = PL.split_batches(feeds["purchase_logs"], "time_order_received_utc", cutoff, overlap)
    b1 = {"item_logs": il1, "purchase_logs": pl1, "promotions": feeds["promotions"]}
    b2 = {"item_logs": il2, "purchase_logs": pl2, "promotions": feeds["promotions"]}
    return feeds, b1, b2


@pytest.fixture(scope="module")
def loaded(spark):
    feeds, b1, b2 = _split(spark)
    full = PL.new_warehouse(spark, "test-full")
    PL.build(spark, feeds, full)
    inc = PL.new_warehouse(spark, "test-inc")
    PL.load_batch(spark, inc, b1, "B1")
    PL.load_batch(spark, inc, b2, "B2")
    return full, inc, b2


def test_two_batches_equal_full_build(loaded):
    full, inc, _ = loaded
    for name in PL.STAGING_AND_CORE:
        assert PL.table_differences(inc.read(name), full.read(name)) == 0, name


def test_closed_versions_after_second_batch(loaded):
    _, inc, _ = loaded
    open_ids = {r.log_item_id for r in inc.read("dim_items_scd").filter("record_valid_to IS NULL").collect()}
    assert open_ids == {"l2", "l7"}


def test_append_writes_only_the_new_rows(spark, loaded):
    _, inc, b2 = loaded
    rec = inc.commit_record("staging_purchase_logs")
    # The second batch went to its own partition; the first stays in the base.
    (own,) = set(rec["parts"]) - {"*"}
    assert own.startswith("B2-")
    b2_only = spark.read.parquet(f"{inc.root}/staging_purchase_logs/data/{rec['parts'][own]}")
    mark = "2023-05-08 00:00:00"
    assert sorted(r.purchase_key for r in b2_only.collect()) == sorted(
        r.purchase_key for r in b2["purchase_logs"].collect()
        if r.time_order_received_utc.replace("T", " ").rstrip("Z") >= mark)


def test_batch_rewrites_only_the_buckets_of_its_items(spark):
    feeds, b1, b2 = _split(spark)
    store = PL.new_warehouse(spark, "test-buckets")
    names = ["staging_item_logs", "dim_items_scd"]
    PL.load_batch(spark, store, b1, "B1", only=names)
    one = b1["item_logs"].where("item_key = 'A'")
    (bucket,) = {str(r[0]) for r in one.select(PL.item_bucket("item_key")).collect()}
    before = {n: store.commit_record(n)["parts"]["*"] for n in names}
    PL.load_batch(spark, store, b1 | {"item_logs": one}, "again", only=names)
    for name in names:
        parts = store.commit_record(name)["parts"]
        assert set(parts) == {"*", bucket} and parts["*"] == before[name], name
    PL.load_batch(spark, store, b1 | {"item_logs": one.limit(0)}, "nothing", only=names)
    full = PL.new_warehouse(spark, "test-buckets-full")
    PL.load_batch(spark, full, b1, "B1", only=names)
    for name in names:
        assert PL.table_differences(store.read(name), full.read(name)) == 0, name


@pytest.mark.parametrize("batch", ["B2", "B1", "B2-again"])
def test_replay_changes_nothing(spark, loaded, batch):
    _, inc, b2 = loaded
    rows = _split(spark)[1] if batch == "B1" else b2
    tables = ["raw_item_logs", *PL.STAGING_AND_CORE]
    before = {n: inc.latest_seq(n) for n in tables}
    PL.load_batch(spark, inc, rows, batch, resume=False)
    for name in tables:
        assert PL.table_differences(inc.read(name), inc.read(name, before[name])) == 0, name


@pytest.mark.parametrize("table,phase", [("fact_order", "commit"), ("dim_items_scd", "write"),
                                         ("fact_order_item", "commit")])
def test_restart_after_stop(spark, loaded, table, phase):
    full, _, _ = loaded
    _, b1, b2 = _split(spark)
    store = PL.new_warehouse(spark, "test-resume")
    PL.load_batch(spark, store, b1, "B1")

    def stop(t, p):
        if (t, p) == (table, phase):
            raise PL.StopLoad(t)

    with pytest.raises(PL.StopLoad):
        PL.load_batch(spark, store, b2, "B2", stop=stop)
    PL.load_batch(spark, store, b2, "B2")
    for name in PL.STAGING_AND_CORE:
        assert PL.table_differences(store.read(name), full.read(name)) == 0, name


def test_late_order_is_skipped_and_resent_order_replaces(spark, loaded):
    _, inc, _ = loaded
    late = [("2023-05-14T23:59:59Z", "o9", "c9", "1", "0.10", "0.10", "1.00", "[]")]
    resent = [("2023-05-20T00:00:00Z", "o1", "c1", "1200", "0.99", "2.90", "2.38",
               '[{"item_key": "A", "item_count": 1}]')]
    feeds = handmade.feeds(spark, purchases=late + resent)
    PL.load_batch(spark, inc, {"item_logs": feeds["item_logs"].limit(0),
                               "purchase_logs": feeds["purchase_logs"],
                               "promotions": feeds["promotions"]}, "B3")
    orders = {r.order_id: r for r in inc.read("fact_order").collect()}
    assert "o9" not in orders
    assert str(orders["o1"].order_timestamp) == "2023-05-20 00:00:00"
    lines = inc.read("fact_order_item").filter("order_id = 'o1'").collect()
    assert [(r.item_id, r.item_count) for r in lines] == [("A", 1)]


def test_late_item_log_reaches_the_history(spark):
    feeds, b1, b2 = _split(spark)
    late = b1["item_logs"].orderBy("time_log_created_utc").limit(1)
    late = spark.createDataFrame(late.collect(), late.schema)
    rest = b1["item_logs"].join(late.select("log_item_id"), "log_item_id", "left_anti").select(*late.columns)
    store, full = PL.new_warehouse(spark, "test-late"), PL.new_warehouse(spark, "test-late-full")
    only = {"staging_item_logs", "dim_items_scd"}
    PL.load_batch(spark, store, b1 | {"item_logs": rest}, "B1", only=only)
    PL.load_batch(spark, store, b2 | {"item_logs": late}, "B2", only=only)
    PL.load_batch(spark, full, b1, "B1", only=only)
    for name in only:
        assert PL.table_differences(store.read(name), full.read(name)) == 0, name


@pytest.mark.parametrize("change", [
    lambda f: f.withColumn("extra", F.lit("x")), lambda f: f.drop("service_fee"),
    lambda f: f.withColumn("service_fee", F.col("service_fee").cast("double"))])
def test_batch_with_changed_feed_columns_writes_nothing(spark, change):
    _, b1, _ = _split(spark)
    store = PL.new_warehouse(spark, "test-columns")
    with pytest.raises(SchemaChangeError):
        PL.load_batch(spark, store, b1 | {"purchase_logs": change(b1["purchase_logs"])}, "B1")
    assert not any(store.exists(name) for name in ["quarantine_purchase_logs", *PL.BUILD_ORDER])


def test_changed_schema_rejected(spark):
    store = PL.new_warehouse(spark, "test-guard")
    batch = spark.createDataFrame([(1, "a")], "k int, v string").withColumn(
        "order_date", F.current_date())
    PL.append_newer(store, "t", batch, "k", "B1",
                    put=lambda n, df: store.publish(n, df, batch="B1"))
    seq = store.latest_seq("t")
    with pytest.raises(SchemaChangeError):
        PL.append_newer(store, "t", batch.withColumn("extra", F.lit(1)), "k", "B2",
                        put=lambda n, df: store.publish(n, df, batch="B2"))
    assert store.latest_seq("t") == seq


def test_new_lines_are_worked_out_once(spark):
    store, day = PL.new_warehouse(spark, "once"), dt.date(2023, 3, 5)
    old = spark.createDataFrame([("o1", day), ("o2", day)], "order_id string, order_date date")
    store.publish("fact_order_item", old.withColumn("order_month", F.trunc("order_date", "month")),
                  partition_by="order_month", hide_partition=True)
    orders = spark.createDataFrame([("o1", dt.date(2023, 4, 1))], "order_id string, order_date date")
    new = orders.withColumn("order_id", F.raise_error(F.lit("read before it is written")).cast("string"))
    put = []
    PL.replace_order_lines(store, store.read("fact_order_item"), orders, new,
                           lambda name, df, replace_parts: put.append(replace_parts), dates=orders)
    assert put == [["2023-03-01", "2023-04-01"]]


def test_compared_tables_shuffle_digests_not_rows(spark):
    """Rows are told apart by every value, by which column is null, and by how often they occur."""
    schema = "id int, a string, b string, loaded_timestamp int"
    before = spark.createDataFrame([(1, "x", None, 1), (2, "y", "z", 1), (2, "y", "z", 1), (3, None, None, 1)], schema)
    now = spark.createDataFrame([(1, None, "x", 2), (2, "y", "z", 2), (3, None, None, 2), (4, "w", "w", 2), (4, "w", "w", 2)],
                                schema)
    assert PL.rows_changed(now, before) == (3, 2)
    assert PL.rows_changed(before, before.withColumn("loaded_timestamp", F.lit(9))) == (0, 0)
    assert PL.rows_changed(now.limit(0), now.limit(0)) == (0, 0)
    now, before = now.drop("loaded_timestamp"), before.drop("loaded_timestamp")
    changed = changed_rows(now, before, "id")
    shuffled_by = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", changed._jdf.queryExecution().executedPlan().toString())
    assert len(shuffled_by) == 1 and not re.search(r"\b[ab]#", shuffled_by[0])
    assert sorted(map(tuple, changed.collect())) == [(1, -1), (1, 1), (2, -1), (4, 2)]
