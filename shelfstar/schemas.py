"""Column contracts of the feeds and of every published table.

A contract is the exact list of column names and Spark types a table is
stored with. Contracts are written as Spark DDL so they read like the table
definitions a warehouse user would write.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Feeds arrive as text: every column is a string.
ITEM_LOG_FEED = (
    "log_item_id string, item_key string, time_log_created_utc string, payload string"
)
PROMOTION_FEED = (
    "promo_start_date string, promo_end_date string, item_key string, "
    "promo_type string, discount_in_percentage string"
)
PURCHASE_FEED = (
    "time_order_received_utc string, purchase_key string, customer_key string, "
    "delivery_distance_line_meters string, service_fee string, courier_base_fee string, "
    "total_basket_value string, item_basket_description string"
)

FEEDS = {
    "item_logs": ITEM_LOG_FEED,
    "promotions": PROMOTION_FEED,
    "purchase_logs": PURCHASE_FEED,
}

# The JSON payload of one item change, parsed with text leaves so that numbers
# written as text, or with a fraction, can be typed by explicit rules.
ITEM_PAYLOAD = (
    "struct<brand_name:string, item_category:string, number_of_units:string, "
    "weight_in_grams:string, name:array<struct<lang:string, value:string>>, "
    "price_attributes:array<struct<currency:string, product_base_price:string, "
    "vat_rate_in_percent:string>>, time_item_created_in_source_utc:string>"
)

# One basket element; the count stays text until typed.
BASKET = "array<struct<item_key:string, item_count:string>>"

_ITEM_ATTRIBUTES = (
    "brand_name string, item_category string, product_name string, "
    "number_of_units int, weight_in_grams int, currency string, "
    "product_base_price decimal(10,4), product_base_price_ex_vat double, "
    "vat_rate decimal(10,2)"
)

CONTRACTS: dict[str, str] = {
    "raw_item_logs": ITEM_LOG_FEED + ", loaded_timestamp timestamp",
    "raw_promotions": PROMOTION_FEED + ", loaded_timestamp timestamp",
    "raw_purchase_logs": PURCHASE_FEED + ", loaded_timestamp timestamp",
    "staging_item_logs": (
        "log_item_id string, item_key string, "
        + _ITEM_ATTRIBUTES
        + ", record_valid_from timestamp_ntz, record_valid_to timestamp_ntz"
    ),
    "staging_promotions": (
        "promo_start_date date, promo_end_date date, item_key string, "
        "promo_type string, discount_in_percentage int, loaded_timestamp timestamp"
    ),
    "staging_purchase_logs": (
        "time_order_received_utc timestamp_ntz, purchase_key string, "
        "customer_key string, delivery_distance_line_meters int, "
        "service_fee decimal(10,2), courier_base_fee decimal(10,2), "
        "total_basket_value decimal(10,2), basket_items string, "
        "loaded_timestamp timestamp"
    ),
    "dim_items_scd": (
        "log_item_id string, item_key string, "
        + _ITEM_ATTRIBUTES
        + ", record_valid_from timestamp_ntz, record_valid_to timestamp_ntz"
    ),
    "dim_items": (
        "item_key string, " + _ITEM_ATTRIBUTES + ", record_valid_from timestamp_ntz"
    ),
    "dim_promotions": (
        "promo_id string, promo_start_date date, promo_end_date date, "
        "item_key string, promo_type string, discount_in_percentage int, "
        "loaded_timestamp timestamp"
    ),
    "dim_time": (
        "calendar_date date, year bigint, month bigint, day bigint, day_of_week bigint"
    ),
    "dim_customer": (
        "customer_id string, first_order_date date, total_orders bigint, "
        "is_repeat_customer boolean, total_spent decimal(38,2)"
    ),
    "fact_order": (
        "order_id string, customer_id string, order_date date, "
        "order_timestamp timestamp_ntz, delivery_distance_line_meters int, "
        "service_fee decimal(10,2), courier_base_fee decimal(10,2), "
        "total_basket_value decimal(10,2), loaded_timestamp timestamp"
    ),
    "fact_order_item": (
        "customer_id string, order_id string, order_item_id string, item_id string, "
        "order_date date, order_timestamp timestamp_ntz, product_name string, "
        "brand_name string, item_category string, item_count int, currency string, "
        "product_price decimal(10,4), product_price_ex_vat double, "
        "weight_in_grams int, had_promotion boolean, promo_id string, discount int, "
        "loaded_timestamp timestamp"
    ),
}

# Tables whose column contract is checked by the contract audit.
CONTRACTED_TABLES = [
    "staging_item_logs",
    "staging_promotions",
    "staging_purchase_logs",
    "dim_items_scd",
    "dim_items",
    "dim_promotions",
    "dim_time",
    "dim_customer",
    "fact_order",
    "fact_order_item",
]

# Primary keys of the seven core tables.
PRIMARY_KEYS = {
    "dim_items_scd": "log_item_id",
    "dim_items": "item_key",
    "dim_promotions": "promo_id",
    "dim_time": "calendar_date",
    "dim_customer": "customer_id",
    "fact_order": "order_id",
    "fact_order_item": "order_item_id",
}

# Columns the model declares not null, in declaration order.
NOT_NULL = [
    ("dim_items_scd", "item_key"),
    ("dim_items_scd", "record_valid_from"),
    ("fact_order", "customer_id"),
    ("fact_order", "order_date"),
    ("fact_order", "order_timestamp"),
    ("fact_order_item", "customer_id"),
    ("fact_order_item", "order_id"),
    ("fact_order_item", "item_id"),
    ("fact_order_item", "order_date"),
    ("fact_order_item", "order_timestamp"),
]


def schema_of(table: str) -> StructType:
    """The contract of a table as a ``StructType``."""
    return StructType.fromDDL(CONTRACTS[table])


def columns_of(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]
