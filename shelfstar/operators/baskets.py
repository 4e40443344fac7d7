"""Order headers and basket explosion.

Each order is kept from its latest purchase message. Baskets are parsed once
per order with ``from_json`` and turned into rows with ``posexplode``; every
element counts, however many the basket holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions import parsing as P
from shelfstar.schemas import BASKET

MESSAGE_COLS = [
    "time_order_received_utc", "customer_key", "delivery_distance_line_meters",
    "service_fee", "courier_base_fee", "total_basket_value", "basket_items",
]

# Up to so many repeated orders are known to every task, as 8 bytes each; with more of
# them, all messages are shuffled.
MOST_REPEATED = 4_000_000


def latest_message_per_order(staged: DataFrame, with_basket: bool = True) -> DataFrame:
    """One row per ``purchase_key``: its message with the latest time.

    Most orders have one message, which needs no comparison and stays where it is.
    Orders are counted by a hash of their key first, and only messages whose hash
    occurs again are shuffled (see :data:`MOST_REPEATED`).

    A ``max`` over a struct led by the time is a plain aggregate, so it is
    combined map-side before the shuffle: a customer or order with very many
    messages never gathers them all in one task. Ties at the latest time are
    broken by the remaining fields, so the choice is deterministic. The basket
    comes last in that order, so leaving it out (``with_basket=False``, for
    headers only) picks the same header without moving basket text.
    """
    cols = MESSAGE_COLS if with_basket else MESSAGE_COLS[:-1]

    def latest(messages: DataFrame) -> DataFrame:
        best = messages.groupBy("purchase_key").agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_m"))
        return best.select("purchase_key", *[F.col(f"_m.{c}").alias(c) for c in cols])

    key = F.xxhash64("purchase_key")
    repeated = staged.groupBy(key.alias("_order")).count().where("count > 1").select("_order").persist()
    if repeated.count() > MOST_REPEATED:
        repeated.unpersist()
        return latest(staged)
    again, known = F.broadcast(repeated), key == F.col("_order")
    return staged.join(again, known, "left_anti").select("purchase_key", *cols).unionByName(
        latest(staged.join(again, known, "left_semi")))


def parsed_basket(basket: str = "basket_items"):
    """The basket as an array of (item_key, item_count text); NULL if not a
    JSON array of objects."""
    return P.json_array_of(basket, BASKET[len("array<"):-1])


def basket_elements(orders: DataFrame, basket: str = "basket_items",
                    keep: tuple = ()) -> DataFrame:
    """One row per basket element with its 0-based ``position``.

    ``item_count`` accepts a JSON integer or integer text; anything else is
    NULL. Null, empty and invalid baskets give no rows.
    """
    exploded = orders.select(*keep, F.posexplode(parsed_basket(basket)).alias("position", "_e"))
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("_e.item_key").alias("item_key"),
        P.parse_int(F.col("_e.item_count")).alias("item_count"),
    )


def element_counts(orders: DataFrame, basket: str = "basket_items") -> DataFrame:
    """(order_id, elements): the size of each order's basket; NULL for an unusable one."""
    # size() of NULL is -1 or NULL, depending on the session's settings.
    parsed = orders.select("order_id", parsed_basket(basket).alias("_elements"))
    return parsed.select("order_id", F.when(F.col("_elements").isNotNull(), F.size("_elements")).alias("elements"))


def basket_item_totals(orders: DataFrame, basket: str = "basket_items",
                       keep: tuple = ()) -> DataFrame:
    """One row per order and distinct item key, counts summed.

    The grouping is done inside each basket with array functions, so no
    shuffle is needed: work per order is quadratic in its basket length,
    which is bounded by what one order can hold. Elements without a key are
    skipped; NULL counts are ignored, and all-NULL counts give NULL.
    A sum beyond the ``int`` range stops the job.
    """
    # A column of its own, used several times, is computed once an order.
    orders = orders.select(*keep, F.transform(
        parsed_basket(basket),
        lambda e: F.struct(e["item_key"].alias("k"), P.parse_int(e["item_count"]).alias("c")),
    ).alias("_elements"))
    elems = F.col("_elements")
    keys = F.array_distinct(F.transform(F.filter(elems, lambda e: e["k"].isNotNull()),
                                        lambda e: e["k"]))

    def total(k):
        counted = F.filter(elems, lambda e: (e["k"] == k) & e["c"].isNotNull())
        s = F.aggregate(counted, F.lit(None).cast("bigint"),
                        lambda acc, e: F.coalesce(acc, F.lit(0).cast("bigint")) + e["c"].cast("bigint"))
        return F.struct(k.alias("item_id"), s.cast("int").alias("item_count"))

    lines = F.transform(keys, total)
    return orders.select(*keep, F.explode(lines).alias("_l")).select(
        *keep, "_l.item_id", "_l.item_count"
    )
