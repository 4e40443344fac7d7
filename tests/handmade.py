"""Small hand-made feeds with exactly known results.

All values are made up for the tests: three items (A, B, C), two customers'
worth of orders and three promotions in May 2023.
"""

from __future__ import annotations

import json

from shelfstar.schemas import FEEDS


def _payload(price, vat, names):
    return json.dumps({
        "brand_name": "Acme", "item_category": "Snacks", "number_of_units": 1,
        "weight_in_grams": 150,
        "name": [{"lang": lang, "value": value} for lang, value in names],
        "price_attributes": [{"currency": " EUR", "product_base_price": price,
                              "vat_rate_in_percent": vat}],
        "time_item_created_in_source_utc": "2023-01-01 00:00:00",
    })


ITEM_LOGS = [
    ("l1", "A", "2023-05-01T00:00:00Z", _payload(1.19, 19, [("de", "Chips"), ("en", "Crisps")])),
    ("l2", "A", "2023-05-08T12:00:00Z", _payload(-2.38, 19, [("en", "Crisps")])),
    ("l3", "B", "2023-05-01T00:00:00Z", _payload(9.99, 7, [("de", "Wasser")])),
    ("l4", "B", "2023-05-01 00:00:00", _payload(1.07, 7, [("de", "Wasser")])),
    ("l5", "B", "2023-05-10T00:00:00Z", _payload(None, 7, [("de", "Wasser")])),
    ("l6", "C", "2023-05-01T00:00:00", _payload(2.14, 7, [("de", "Nuss"), ("fr", "Noix"), ("en", "Nut")])),
    ("l7", "C", "2023-05-05T00:00:00.000Z", _payload(3.21, None, [("en", "Nut")])),
]

PROMOTIONS = [
    ("2023-05-08", "2023-05-14", "A", "discount", "10"),
    ("2023-05-08", "2023-05-14", "B", "discount", "30"),
    ("2023-05-12", "2023-05-18", "A", "discount", "30"),
]


def _basket(*items):
    return json.dumps([{"item_key": k, "item_count": n} for k, n in items])


PURCHASES = [
    ("2023-05-08T12:00:00Z", "o1", "c1", "1200", "0.99", "2.90", "5.83", _basket(("A", 2), ("B", 1))),
    ("2023-05-14T23:59:59Z", "o2", "c1", "800", "0.99", "2.90", "3.45", _basket(("A", 1), ("B", 1))),
    ("2023-04-30T09:00:00Z", "o3", "c2", "500", "0.49", "1.90", "2.14", _basket(("C", 1))),
    ("2023-05-06T10:00:00Z", "o4", "c3", "300", "0.49", "1.90", "9.63", _basket(("C", 1), ("C", 2))),
    ("2023-05-07T10:00:00Z", "o5", "c3", "300", "0.49", "1.90", "0.00", "[]"),
]


def feeds(spark, item_logs=ITEM_LOGS, promotions=PROMOTIONS, purchases=PURCHASES):
    return {
        "item_logs": spark.createDataFrame(item_logs, FEEDS["item_logs"]),
        "promotions": spark.createDataFrame(promotions, FEEDS["promotions"]),
        "purchase_logs": spark.createDataFrame(purchases, FEEDS["purchase_logs"]),
    }
