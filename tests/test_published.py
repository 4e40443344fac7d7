"""Stored tables: their files' own columns, quarantine, shared promotion keys and CSV loads."""

from __future__ import annotations

import handmade
import pytest
from pyspark.sql import functions as F

from shelfstar.plans import loads
from shelfstar.schemas import FEEDS, schema_of
from shelfstar.sources.feeds import read_csv_feed


def test_contract_check_reads_the_files(spark):
    store = loads.new_warehouse(spark)
    loads.build(spark, handmade.feeds(spark), store)
    assert all(r.matches for r in loads.check(spark, store, "check_contracts").collect())
    # Files of another type than the commit record says.
    version = store.commit_record("dim_customer")["version"]
    (spark.createDataFrame([], schema_of("dim_customer"))
     .withColumn("total_orders", F.col("total_orders").cast("string"))
     .write.mode("overwrite").parquet(f"{store.root}/dim_customer/data/{version}"))
    bad = [r for r in loads.check(spark, store, "check_contracts").collect() if not r.matches]
    assert [(r.table_name, r.column_name, r.actual_type) for r in bad] == [
        ("dim_customer", "total_orders", "string")]


def test_only_wanted_tables_are_built(spark):
    store = loads.new_warehouse(spark)
    counts = loads.build(spark, handmade.feeds(spark), store, wanted=["dim_customer"])
    assert list(counts) == ["raw_purchase_logs", "staging_purchase_logs", "fact_order", "dim_customer"]


def test_shared_promotion_keys_are_reported(spark):
    longer = ("2023-05-08", "2023-05-20", "A", "discount", "20")
    feeds = handmade.feeds(spark, promotions=[*handmade.PROMOTIONS, longer])
    store = loads.new_warehouse(spark)
    loads.build(spark, feeds, store, wanted=["dim_promotions"])
    assert [r.rows for r in store.read("dim_promotions_shared_keys").collect()] == [2]


def test_csv_cells_come_back_as_they_are(spark, tmp_path):
    # Made-up cells that CSV readers often change.
    texts = [None, "", " ", '"', '{"a": "b, c"}', "x\ny", "\\", '\\"', "a\r\nb", " é ", "#", "null", "\r", ","]
    rows = [(str(i), "k", t, t) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, FEEDS["item_logs"])
    path = str(tmp_path / "item_logs.csv")
    (feed.toDF(*[c.upper() for c in feed.columns]).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_csv_feed(spark, path, "item_logs").collect()
    assert sorted(map(tuple, back), key=lambda r: int(r[0])) == rows


def test_csv_with_other_header_is_rejected(spark, tmp_path):
    path = str(tmp_path / "promotions.csv")
    spark.createDataFrame([("1",) * 5], FEEDS["promotions"]).withColumnRenamed(
        "promo_type", "kind").write.option("header", True).csv(path)
    with pytest.raises(Exception, match="header"):
        read_csv_feed(spark, path, "promotions").collect()
