"""Every data-quality rule fires on a row that breaks it, and only then."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import handmade
import pytest
from pyspark.sql import functions as F

from shelfstar.operators import quality as Q
from shelfstar.operators.incremental import SchemaChangeError, guard_schema
from shelfstar.plans import checks as C
from shelfstar.plans.star import StarSchema
from shelfstar.schemas import schema_of


def _rules(df, rules, key):
    return {(r[key], r.rule) for r in Q.check_rows(df, rules, [key]).collect()}


def test_item_rules_fire(spark):
    schema = schema_of("dim_items")
    base = dict(item_key="x", brand_name="b", item_category="c", product_name="n",
                number_of_units=1, weight_in_grams=100, currency="EUR",
                product_base_price=Decimal("2.0000"), product_base_price_ex_vat=1.5,
                vat_rate=Decimal("19.00"), record_valid_from=dt.datetime(2023, 1, 1))
    cases = {
        "price_negative": dict(product_base_price=Decimal("-1.0000"), product_base_price_ex_vat=-2.0),
        "price_zero": dict(product_base_price=Decimal("0.0000"), product_base_price_ex_vat=-1.0),
        "price_too_high": dict(product_base_price=Decimal("1001.0000")),
        "ex_vat_not_below_price": dict(product_base_price_ex_vat=2.0),
        "currency_not_eur": dict(currency=" EUR"),
        "weight_not_positive": dict(weight_in_grams=0),
        "weight_too_high": dict(weight_in_grams=10001),
        "vat_negative": dict(vat_rate=Decimal("-1.00")),
        "vat_too_high": dict(vat_rate=Decimal("51.00")),
    }
    rows = [dict(base, item_key="ok")]
    rows += [dict(base, item_key=name, **change) for name, change in cases.items()]
    rows.append(dict(base, item_key="nulls", currency=None, weight_in_grams=None, vat_rate=None))
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = _rules(df, Q.item_rules(), "item_key")
    for name in cases:
        assert (name, name) in got
    assert not any(k in ("ok", "nulls") for k, _ in got)


def test_order_and_promotion_rules_fire(spark):
    orders = spark.createDataFrame(
        [("a", Decimal("-1.00"), None, None, 10), ("b", None, Decimal("-0.50"), None, 300000),
         ("c", None, None, Decimal("-1.00"), -5), ("d", Decimal("1.00"), None, None, None)],
        "order_id string, total_basket_value decimal(10,2), service_fee decimal(10,2), "
        "courier_base_fee decimal(10,2), delivery_distance_line_meters int",
    ).withColumn("loaded_timestamp", F.current_timestamp() + F.expr("INTERVAL 1 DAY"))
    got = _rules(orders, Q.order_rules(), "order_id")
    assert ("a", "basket_value_negative") in got and ("b", "service_fee_negative") in got
    assert ("c", "courier_fee_negative") in got and ("c", "distance_negative") in got
    assert ("b", "distance_over_250000") in got and ("d", "loaded_in_future") in got
    promos = spark.createDataFrame(
        [("p1", dt.date(2023, 5, 8), dt.date(2023, 5, 1), "A", "discount", 10),
         ("p2", dt.date(2023, 5, 8), dt.date(2023, 5, 9), None, None, 101),
         (None, dt.date(2023, 5, 8), dt.date(2023, 5, 9), "A", "discount", -1),
         ("p4", dt.date(2023, 5, 8), dt.date(2023, 5, 9), "A", "discount", None)],
        "promo_id string, promo_start_date date, promo_end_date date, item_key string, "
        "promo_type string, discount_in_percentage int")
    got = {(r.promo_id, r.rule) for r in
           Q.check_rows(promos, Q.promotion_rules(), ["promo_id"]).collect()}
    assert got == {("p1", "end_before_start"), ("p2", "item_null"), ("p2", "type_null"),
                   ("p2", "discount_over_100"), (None, "discount_negative"), (None, "promo_id_null")}


def test_scd2_check_fires(spark):
    scd = StarSchema(spark, handmade.feeds(spark)).dim_items_scd
    bad = scd.unionByName(scd.filter("log_item_id = 'l2'").withColumn("log_item_id", F.lit("l2b"))
                          .withColumn("record_valid_from", F.lit(dt.datetime(2023, 5, 9))))
    bad = bad.unionByName(scd.filter("log_item_id = 'l6'").withColumn("log_item_id", F.lit("l6b"))
                          .withColumn("record_valid_to", F.lit(dt.datetime(2023, 4, 1))))
    clean = C.check_scd2_versions({"dim_items_scd": scd}).collect()
    assert clean == []
    got = {(r.log_item_id, r.rule) for r in C.check_scd2_versions({"dim_items_scd": bad}).collect()}
    assert ("l2", "many_open") in got and ("l2b", "many_open") in got
    assert ("l2", "overlap") in got
    assert ("l6b", "inverted") in got


def test_star_checks_on_handmade(spark):
    star = StarSchema(spark, handmade.feeds(spark))
    t = {n: star.table(n) for n in StarSchema.TABLES}
    coverage = {(r.order_id, r.item_id) for r in C.check_version_coverage(t).collect()}
    assert coverage == {("o2", "B"), ("o3", "C")}
    assert C.check_primary_keys(t).count() == 0
    nulls = C.check_not_null(t).collect()
    assert len(nulls) == 10 and all(r.null_rows == 0 for r in nulls)
    assert C.check_references(t).collect() == []
    without_b = t | {"dim_items_scd": t["dim_items_scd"].where("item_key != 'B'")}
    refs = {(r.relation, r.key_value) for r in C.check_references(without_b).collect()}
    assert refs == {("fact_order_item.item_id", "B")}
    domain = {(r.column_name, r.value) for r in C.check_domain(t).collect()}
    assert ("order_id", "o1") in domain and ("item_key", "A") in domain


def test_contract_enforcement(spark):
    df = spark.createDataFrame([(1,)], "calendar_date int")
    with pytest.raises(Q.ContractError):
        Q.enforce_contract(df, "dim_time")
    with pytest.raises(SchemaChangeError):
        guard_schema(df.withColumn("extra", F.lit(1)), df)
