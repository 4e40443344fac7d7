"""Flatten the JSON item snapshot of each change log into typed attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions import parsing as P
from shelfstar.schemas import ITEM_PAYLOAD

FLAT_COLUMNS = [
    "log_item_id", "item_key", "log_time", "brand_name", "item_category",
    "product_name", "number_of_units", "weight_in_grams", "currency",
    "product_base_price", "product_base_price_ex_vat", "vat_rate",
]


def localized_name(names, lang: str = "en"):
    """Value of the first name entry in ``lang``, else of the first entry.

    Every entry is searched, wherever the wanted language stands. The value
    is returned untrimmed; no entries give NULL.
    """
    wanted = F.filter(names, lambda n: n["lang"] == F.lit(lang))
    return F.when(F.size(wanted) > 0, F.get(wanted, 0)["value"]).otherwise(
        F.get(names, 0)["value"]
    )


def flatten_payload(logs: DataFrame, payload: str = "payload",
                    time_col: str = "_time") -> DataFrame:
    """Typed item attributes of each log, read from its JSON payload.

    ``from_json`` is called once per row with text leaves; numbers are typed
    afterwards by explicit rules (numeric text accepted, rounding half away
    from zero), so a quoted number or ``3.0`` is read rather than silently
    dropped. Only the first price entry is the shop's price.
    """
    p = F.from_json(F.col(payload), ITEM_PAYLOAD)
    price0 = F.get(p["price_attributes"], 0)
    price = F.abs(P.round_number_text(price0["product_base_price"], 4, "decimal(10,4)"))
    vat = P.round_number_text(price0["vat_rate_in_percent"], 2, "decimal(10,2)")
    return logs.select(
        "log_item_id",
        "item_key",
        F.col(time_col).alias("log_time"),
        p["brand_name"].alias("brand_name"),
        p["item_category"].alias("item_category"),
        localized_name(p["name"]).alias("product_name"),
        P.round_number_text(p["number_of_units"], 0, "int").alias("number_of_units"),
        P.round_number_text(p["weight_in_grams"], 0, "int").alias("weight_in_grams"),
        P.strip_space(price0["currency"]).alias("currency"),
        price.alias("product_base_price"),
        vat.alias("vat_rate"),
    ).select(
        *FLAT_COLUMNS[:-2],
        F.try_divide(
            F.col("product_base_price").cast("double"),
            F.lit(1.0) + F.col("vat_rate").cast("double") / F.lit(100.0),
        ).alias("product_base_price_ex_vat"),
        "vat_rate",
    )


def distinct_logs(flat: DataFrame) -> DataFrame:
    """One row per ``log_item_id``.

    Repeated deliveries of a change are exact copies, so the id identifies the
    row. Deduplicating after parsing shuffles the narrow typed row, not the
    payload text, and the aggregate combines copies map-side first.
    """
    return flat.dropDuplicates(["log_item_id"])
