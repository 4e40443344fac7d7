"""The star schema as one lazily built set of DataFrames.

``StarSchema`` wires the models of :mod:`shelfstar.plans.models` in lineage
order over the three feeds. Nothing runs until a table is used; each table is
planned once per instance and shared by the tables that read it, so a
report that needs several tables plans them from one graph.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from shelfstar.plans import models as M
from shelfstar.sources.feeds import read_feeds


class StarSchema:
    """Raw, staging and core tables over the given feeds."""

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame],
                 at: Column | None = None, missing_price: str = "drop"):
        self.spark = spark
        self.feeds = feeds
        self.at = at if at is not None else M.load_time()
        self.missing_price = missing_price

    @classmethod
    def from_dir(cls, spark: SparkSession, feeds_dir: str, **kw) -> StarSchema:
        return cls(spark, read_feeds(spark, feeds_dir), **kw)

    # raw
    @cached_property
    def raw_item_logs(self) -> DataFrame:
        return M.raw_table(self.feeds["item_logs"], self.at, "raw_item_logs")

    @cached_property
    def raw_promotions(self) -> DataFrame:
        return M.raw_table(self.feeds["promotions"], self.at, "raw_promotions")

    @cached_property
    def raw_purchase_logs(self) -> DataFrame:
        return M.raw_table(self.feeds["purchase_logs"], self.at, "raw_purchase_logs")

    # staging
    @cached_property
    def staging_item_logs(self) -> DataFrame:
        return M.staging_item_logs(self.feeds["item_logs"], self.missing_price)

    @cached_property
    def staging_promotions(self) -> DataFrame:
        return M.staging_promotions(self.feeds["promotions"], self.at)

    @cached_property
    def staging_purchase_logs(self) -> DataFrame:
        return M.staging_purchase_logs(self.feeds["purchase_logs"], self.at)

    # core
    @cached_property
    def dim_items_scd(self) -> DataFrame:
        return M.dim_items_scd(self.staging_item_logs)

    @cached_property
    def dim_items(self) -> DataFrame:
        return M.dim_items(self.dim_items_scd)

    @cached_property
    def dim_promotions(self) -> DataFrame:
        return M.dim_promotions(self.staging_promotions, self.at)

    @cached_property
    def dim_time(self) -> DataFrame:
        return M.dim_time(self.spark)

    @cached_property
    def orders(self) -> DataFrame:
        """Each order's latest message (header columns plus basket text)."""
        return M.latest_orders(self.staging_purchase_logs)

    @cached_property
    def fact_order(self) -> DataFrame:
        return M.fact_order(M.latest_orders(self.staging_purchase_logs, headers_only=True), self.at)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return M.dim_customer(self.fact_order)

    @cached_property
    def order_span(self) -> tuple:
        """First and last order date (bounds for expanding promotions to days), and the number of messages."""
        return M.message_span(self.staging_purchase_logs)

    @cached_property
    def monthly_order_lines(self) -> DataFrame:
        """``fact_order_item`` with the order month that it is stored by."""
        return M.fact_order_item(self.orders, self.dim_items_scd, self.dim_promotions,
                                 self.at, span=self.order_span, with_month=True)

    @cached_property
    def fact_order_item(self) -> DataFrame:
        return self.monthly_order_lines.drop("order_month")

    TABLES = [
        "raw_item_logs", "raw_promotions", "raw_purchase_logs",
        "staging_item_logs", "staging_promotions", "staging_purchase_logs",
        "dim_items_scd", "dim_items", "dim_promotions", "dim_time",
        "dim_customer", "fact_order", "fact_order_item",
    ]

    def table(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            raise KeyError(name)
        return getattr(self, name)
