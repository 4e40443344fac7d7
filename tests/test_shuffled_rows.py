"""How many rows the jobs shuffle: in proportion to their input, not to the days it spans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfstar.functions.keys import packed, unpacked
from shelfstar.operators import baskets, temporal
from shelfstar.plans import jobs
from shelfstar.plans import reports as R
from shelfstar.plans.star import StarSchema
from shelfstar.schemas import FEEDS


@pytest.fixture
def shuffled_rows(spark):
    """Runs a DataFrame; returns its rows and the number of records of its largest shuffle."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def run(df):
        rows = df.collect()
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        sent, nodes = [0], [execution.executedPlan()]
        while nodes:
            node = nodes.pop()
            metric = node.metrics().get("shuffleRecordsWritten")
            if metric.isDefined():
                sent.append(metric.get().value())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return rows, max(sent)

    yield run
    for k, v in old.items():
        spark.conf.set(k, v)


VERSION = ("item_key string, log_item_id string, product_base_price decimal(10,4), "
           "record_valid_from timestamp_ntz, record_valid_to timestamp_ntz")


def test_versions_are_not_copied_into_every_day(spark, shuffled_rows):
    change = dt.datetime(2023, 5, 8, 10)
    versions = spark.createDataFrame([("a", "v1", Decimal(1), dt.datetime(2022, 1, 1), change),
                                      ("a", "v2", Decimal(2), change, None)], VERSION)
    times = [dt.datetime(2021, 12, 31), dt.datetime(2022, 1, 31, 23), change - dt.timedelta(seconds=1), change,
             dt.datetime(2024, 12, 30)]
    lines = spark.createDataFrame([(i, "a", t) for i, t in enumerate(times)], "n int, item_id string, at timestamp_ntz")
    joined = temporal.point_in_time_join(lines, versions, key="item_key", at="at", line_key="item_id")
    rows, sent = shuffled_rows(joined)
    assert {r["n"]: r["log_item_id"] for r in rows} == {0: None, 1: "v1", 2: "v1", 3: "v2", 4: "v2"}
    assert sent <= 50  # five lines, and each version once in every month


def test_price_snapshot_shuffles_versions_not_days(spark, shuffled_rows):
    end = dt.datetime(2023, 1, 10, 23, 59, 59, 999999)
    versions = spark.createDataFrame([("a", "v1", Decimal(1), dt.datetime(2022, 1, 1), end),
                                      ("a", "v2", Decimal(2), end, None)], VERSION)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows, sent = shuffled_rows(R.item_price_daily_snapshot(versions, "2022-01-01", "2024-12-30"))
    day = {r["calendar_date"]: r["log_item_id"] for r in rows}
    assert len(rows) == len(day) == 1095
    assert (day[dt.date(2023, 1, 9)], day[dt.date(2023, 1, 10)]) == ("v1", "v2")
    assert sent <= 2


ORDERS = "time_order_received_utc timestamp_ntz, purchase_key string, customer_key string, " \
         "delivery_distance_line_meters int, service_fee int, courier_base_fee int, total_basket_value int, " \
         "basket_items string"


@pytest.mark.parametrize("most", [0, 100])
def test_only_messages_of_repeated_orders_are_shuffled(spark, shuffled_rows, monkeypatch, most):
    def message(n, hour=10):
        return (dt.datetime(2023, 1, 1, hour), None if n is None else f"o{n}", "c", 1, 1, 1, 1, f"[{hour}]")

    monkeypatch.setattr(baskets, "MOST_REPEATED", most)
    staged = spark.createDataFrame([*map(message, range(300)), message(7, 12), message(8, 9), message(None, 8)], ORDERS)
    rows, sent = shuffled_rows(baskets.latest_message_per_order(staged))
    assert len(rows) == len({r["purchase_key"] for r in rows}) == 301
    assert {r["purchase_key"]: r["basket_items"] for r in rows if r["basket_items"] != "[10]"} == {"o7": "[12]", None: "[8]"}
    assert sent <= (10 if most else 303)


def test_short_ids_give_the_ids_back(spark):
    ids = ["", "a", "a" * 15, "a" * 16, "0f" * 16, "0F" * 16, "0f" * 17, "\0" * 16, "é" * 8, "é" * 9, None]
    rows = (spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed("id").alias("short"))
            .withColumn("again", unpacked("short")).collect())
    assert [r["again"] for r in rows] == ids
    assert len({r["short"] and bytes(r["short"]) for r in rows}) == len(ids)
    assert len(rows[4]["short"]) == 16


def test_only_repeated_messages_are_compared(spark, shuffled_rows, tmp_path):
    def message(n, value="3.00"):
        return ("2023-01-01 10:00:00", f"o{n}", "c", "100", "1.00", "2.00", value, "[]")

    feed = [message(n) for n in range(300)] + [message(7), message(8, "4.00")]
    spark.createDataFrame(feed, FEEDS["purchase_logs"]).write.parquet(f"{tmp_path}/purchase_logs.parquet")
    rows, sent = shuffled_rows(jobs.duplicate_purchase_messages(spark, str(tmp_path)))
    assert {(r["purchase_key"], r["messages"], r["distinct_messages"]) for r in rows} == {("o7", 2, 1), ("o8", 2, 2)}
    assert sent <= 302  # one record for a message


def _order_feeds(spark, folder, orders=60):
    # made-up shop: one item, a changed price, a promotion, and orders over three months
    payload = '{"price_attributes": [{"currency": "EUR", "product_base_price": %s, "vat_rate_in_percent": 19}]}'
    logs = [(f"{n:08x}-0000-0000-0000-000000000000", "hot", f"2023-0{n}-10 00:00:00", payload % n) for n in (1, 2)]
    promotions = [("2023-02-20", "2023-03-05", "hot", "discount", "10")]
    purchases = [(f"2023-0{1 + n % 3}-{1 + n % 28:02} 10:00:00", f"o{n}", "c", "100", "1.00", "2.00", "3.00",
                  '[{"item_key": "hot", "item_count": 1}]') for n in range(orders)]
    for name, rows in (("item_logs", logs), ("promotions", promotions), ("purchase_logs", purchases)):
        columns = {"item_logs": "log_item_id string, item_key string, time_log_created_utc string, payload string",
                   "promotions": "promo_start_date string, promo_end_date string, item_key string, promo_type string, "
                                 "discount_in_percentage string"}.get(name, FEEDS[name])
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")


def test_order_lines_come_sorted_by_month_in_tasks_of_bounded_size(spark, shuffled_rows, tmp_path, monkeypatch):
    monkeypatch.setattr(temporal, "ROWS_PER_TASK", 3)
    _order_feeds(spark, tmp_path)
    lines = StarSchema.from_dir(spark, str(tmp_path)).monthly_order_lines
    plan = lines._jdf.queryExecution().executedPlan()
    # Otherwise writing by month sorts the whole lines once more.
    assert plan.outputOrdering().head().toString().startswith("order_month")
    assert lines.rdd.getNumPartitions() == 20
    rows = lines.collect()
    assert len(rows) == 60
    assert all(r["order_month"] == r["order_date"].replace(day=1) == r["order_timestamp"].date().replace(day=1) for r in rows)
    assert all(r["had_promotion"] == (dt.date(2023, 2, 20) <= r["order_date"] <= dt.date(2023, 3, 5)) for r in rows)
