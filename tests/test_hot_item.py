"""A hot item with many changes a day, ties and unpriced logs: the day-bucket
history and point-in-time join equal the plain single-window formulation."""

from __future__ import annotations

import datetime as dt
import json
import random

from compare import diff, duck

from shelfstar.plans import jobs
from shelfstar.plans import reference_sql as RS


def _write_feeds(spark, folder):
    rnd = random.Random(7)
    logs, purchases = [], []
    t0 = dt.datetime(2023, 1, 1)
    for i in range(600):
        # made-up hot item: several logs per day, some at the same instant
        t = t0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 30))
        if i % 17 == 0 and logs:
            t = dt.datetime.fromisoformat(logs[-1][2].replace("T", " ").rstrip("Z"))
        price = None if i % 11 == 0 else round(rnd.uniform(0.5, 9.5), 2)
        vat = None if i % 7 == 0 else 19
        payload = json.dumps({"brand_name": "B", "item_category": "C", "number_of_units": 1,
                              "weight_in_grams": 100, "name": [{"lang": "en", "value": "Hot"}],
                              "price_attributes": [{"currency": "EUR", "product_base_price": price,
                                                    "vat_rate_in_percent": vat}]})
        logs.append((f"{i:08x}-0000-0000-0000-000000000000", "hot", t.isoformat() + "Z", payload))
    logs += logs[:20]  # exact repeated deliveries
    for j in range(400):
        t = t0 + dt.timedelta(minutes=rnd.randrange(-60 * 24 * 3, 60 * 24 * 33))
        basket = json.dumps([{"item_key": "hot", "item_count": 1 + j % 3}])
        purchases.append((t.isoformat(), f"o{j}", f"c{j % 9}", "100", "1.00", "2.00", "3.00", basket))
    spark.createDataFrame(logs, "log_item_id string, item_key string, time_log_created_utc string, payload string") \
        .write.mode("overwrite").parquet(f"{folder}/item_logs.parquet")
    spark.createDataFrame(purchases, "time_order_received_utc string, purchase_key string, customer_key string, "
                          "delivery_distance_line_meters string, service_fee string, courier_base_fee string, "
                          "total_basket_value string, item_basket_description string") \
        .write.mode("overwrite").parquet(f"{folder}/purchase_logs.parquet")
    spark.createDataFrame([("2023-01-02", "2023-01-08", "hot", "discount", "10")],
                          "promo_start_date string, promo_end_date string, item_key string, "
                          "promo_type string, discount_in_percentage string") \
        .write.mode("overwrite").parquet(f"{folder}/promotions.parquet")


def test_hot_item_matches_plain_windows(spark, tmp_path):
    folder = str(tmp_path)
    _write_feeds(spark, folder)
    con = duck(folder)
    for name in ("staging_item_logs", "item_price_carry_forward", "unpriced_item_logs",
                 "order_line_item_version", "item_price_changes", "fact_order_item"):
        a, b = diff(getattr(jobs, name)(spark, folder), con, getattr(RS, name.upper() + "_SQL"))
        assert not a and not b, (name, list(a)[:2], list(b)[:2])
