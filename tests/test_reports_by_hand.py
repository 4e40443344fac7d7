"""Reports on small made-up rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfstar.operators.scd import change_audit
from shelfstar.plans import reports as R

DAY = dt.date(2023, 5, 1)


def test_late_purchases(spark):
    rows = [("a", "2023-05-01T10:00:00Z", "2023-05-01T10:00:05Z"),
            ("b", "2023-05-01T09:59:58.5Z", "2023-05-01T10:00:05Z"),   # same instant: not late
            ("c", "2023-05-01T09:00:00Z", "2023-05-01T10:00:06Z"),
            ("d", "2023-05-01T09:59:59.5Z", "2023-05-03T00:00:00Z"),   # half a second, days later
            ("e", "2023-05-01T10:00:00Z", "2023-05-03T00:00:01Z"),     # equal to the latest: not late
            ("f", "no time", "2023-05-03T00:00:01Z")]
    df = spark.createDataFrame(rows, "purchase_key string, time_order_received_utc string, arrived_utc string")
    assert {r.purchase_key: r.delay_seconds for r in R.late_purchase_report(df).collect()} == {"c": 3600, "d": 0}


def test_item_repurchase(spark):
    lines = [("A", "x", "o1", 0), ("A", "x", "o1", 0), ("A", "x", "o2", 0), ("A", "x", "o3", 5),
             ("A", "y", "o4", 1), ("B", "y", "o4", 1)]
    df = spark.createDataFrame([(i, c, o, DAY + dt.timedelta(d)) for i, c, o, d in lines],
                               "item_id string, customer_id string, order_id string, order_date date")
    got = sorted(tuple(r) for r in R.item_repurchase(df).collect())
    assert got == [("A", 2, 1, 0.5, 2.5), ("B", 1, 0, 0.0, None)]


def test_monthly_net_revenue(spark):
    orders = spark.createDataFrame(
        [(DAY, Decimal("1.00"), None), (DAY, Decimal("0.50"), None), (dt.date(2023, 6, 2), None, Decimal("2.00"))],
        "order_date date, service_fee decimal(10,2), courier_base_fee decimal(10,2)")
    lines = spark.createDataFrame(
        [(DAY, 2, Decimal("10.0000"), 8.0, 25), (DAY, 1, Decimal("1.0000"), None, None), (DAY, 3, None, 1.0, 5)],
        "order_date date, item_count int, product_price decimal(10,4), product_price_ex_vat double, discount int")
    may, june = sorted(tuple(r) for r in R.monthly_net_revenue(orders, lines).collect())
    assert may == (DAY, Decimal(21), Decimal(5), Decimal(16), 12.0, Decimal("1.50"), None)
    assert june == (dt.date(2023, 6, 1), None, None, None, None, None, Decimal("2.00"))


def test_change_audit(spark):
    def log(name, at, brand, price):
        return (name, "A", at, brand, "c", "p", 1, None, "EUR", price, None)
    first = dt.datetime(2023, 5, 1, 8)
    rows = [log("l1", first, "Acme", Decimal(1)), log("l2", first, "acme", Decimal(1)),
            log("l3", first + dt.timedelta(3), "acme", Decimal(1)),
            log("l4", first + dt.timedelta(9), None, Decimal(2))]
    df = spark.createDataFrame(rows, "log_item_id string, item_key string, log_time timestamp_ntz, "
                               "brand_name string, item_category string, product_name string, number_of_units int, "
                               "weight_in_grams int, currency string, product_base_price decimal(10,4), "
                               "vat_rate decimal(10,2)")
    got = {r.log_item_id: (r.version_number, r.changed_attributes) for r in change_audit(df).collect()}
    assert got == {"l1": (1, None), "l2": (2, "brand_name"), "l3": (3, ""),
                   "l4": (4, "brand_name,product_base_price")}
