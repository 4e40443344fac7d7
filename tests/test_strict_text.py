"""Text that looks acceptable but is not exactly what a feed may hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfstar.functions import parsing as P
from shelfstar.operators import baskets


def _value(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t")).alias("v")).first().v


@pytest.mark.parametrize("parse,text", [
    (P.parse_utc_time, "2023-05-08T10:00:00Z"), (P.parse_day, "2023-05-08"),
    (P.parse_int, "12"), (P.parse_money, "1.50")])
def test_trailing_line_break_is_rejected(spark, parse, text):
    assert _value(spark, text, parse) is not None
    assert _value(spark, text + "\n", parse) is None


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' {"a":{"b":[1]}} ', True), ("{'a':1}", False), ('{"a":1} x}', False),
    ('{"a":1}{"b":2}', False), ('[{"a":1}]', False), ("", False)])
def test_json_object(spark, text, valid):
    assert bool(_value(spark, text, P.is_json_object)) is valid


@pytest.mark.parametrize("text,n", [
    ('[{"item_key":"a"},{"item_key":"a"}]', 2), ("[]", 0), ('[{"item_key":"a"}] x]', None),
    ('{"item_key":"a"}', None), ("[{'item_key':'a'}]", None), ("[1]", None), (None, None)])
def test_basket_elements_are_counted(spark, text, n):
    orders = spark.createDataFrame([("o", text)], "order_id string, basket_items string")
    assert baskets.element_counts(orders).first().elements == n


def test_basket_is_parsed_once(spark):
    orders = spark.createDataFrame([("o", "[]")], "order_id string, basket_items string")
    plan = baskets.basket_item_totals(orders, keep=("order_id",))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2
