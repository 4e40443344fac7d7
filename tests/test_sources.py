"""Feeds read from CSV (JSON inside quoted cells) equal the Parquet feeds."""

from __future__ import annotations

import time

from compare import rows_of_spark
from pyspark.sql import functions as F

from shelfstar.plans.loads import new_warehouse
from shelfstar.sources.feeds import read_csv_feed, read_feed


def test_csv_feed_round_trip(spark, small_dir, tmp_path):
    for name in ("item_logs", "promotions", "purchase_logs"):
        parquet = read_feed(spark, small_dir, name)
        out = str(tmp_path / name)
        parquet.write.option("header", True).option("escape", '"').csv(out)
        back = read_csv_feed(spark, out, name)
        assert rows_of_spark(back)[1] == rows_of_spark(parquet)[1], name


def test_partition_restricted_read_prunes_directories(spark, tmp_path):
    import datetime as dt

    from shelfstar.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "wh"))
    rows = [(i, dt.date(2023, 1 + i % 3, 1)) for i in range(30)]
    df = spark.createDataFrame(rows, "n int, order_month date")
    store.publish("t", df, batch="b1", partition_by="order_month", hide_partition=True)
    # Replace one month in a second version; the others stay in the first.
    store.publish("t", spark.createDataFrame([(100, dt.date(2023, 2, 1))], "n int, order_month date"),
                  batch="b2", partition_by="order_month", hide_partition=True,
                  replace_parts=["2023-02-01"])
    got = store.read("t", only_parts=["2023-02-01", "2023-03-01"])
    assert got.columns == ["n"]
    assert sorted(r.n for r in got.collect()) == sorted([100] + [i for i in range(30) if i % 3 == 2])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "order_month" in plan.split("PartitionFilters: [")[1]


def test_many_appends_are_read_in_one_scan(spark, tmp_path):
    from shelfstar.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "wh"))
    for i, part in enumerate(["a", "b", "c", "d", "e", "d"]):  # the last load replaces the fourth
        rows = spark.createDataFrame([(i, part)], "n int, load_batch string")
        store.publish("t", rows, partition_by="load_batch", hide_partition=True, replace_parts=[part])
    got = store.read("t")
    assert sorted(r.n for r in got.collect()) == [0, 1, 2, 4, 5]
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(r.n for r in store.read("t", seq=4).collect()) == [0, 1, 2, 3]


def test_greatest_time_is_kept_with_the_commit(spark, tmp_path):
    import datetime as dt

    from shelfstar.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "wh"))

    def load(day, batch, parts):
        rows = spark.createDataFrame([(dt.datetime(2023, 5, day), batch)] if day else [],
                                     "t timestamp_ntz, load_batch string")
        store.publish("t", rows, partition_by="load_batch", replace_parts=parts, mark="t")
        return store.greatest("t", "t")

    assert load(None, "a", None) is None
    assert load(7, "b", ["b"]) == dt.datetime(2023, 5, 7)
    assert load(3, "c", ["c"]) == dt.datetime(2023, 5, 7)
    assert load(None, "d", ["d"]) == dt.datetime(2023, 5, 7)
    assert load(2, "e", None) == dt.datetime(2023, 5, 2)  # a whole new version starts again
    store.publish("unmarked", store.read("t"))
    assert store.greatest("unmarked", "t") == dt.datetime(2023, 5, 2)


def test_published_tables_leave_no_shuffle_files(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    store, before = new_warehouse(spark, "shuffles"), shuffles()
    store.publish("t", spark.range(1000).groupBy("id").count())
    store.publish("t", store.read("t").groupBy("count").agg(F.count("id").alias("n")))
    for _ in range(50):
        if not (left := shuffles() - before):
            break
        time.sleep(0.1)
    assert not left
    assert store.read("t").collect() == [(1, 1000)]
