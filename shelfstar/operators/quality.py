"""Data-quality operators over built tables.

Each check returns the offending rows (or offending values with their row
counts); an empty result is a pass. Rule sets are evaluated in one pass per
table, key checks aggregate first so only offending keys travel, and
reference checks pre-aggregate the fact side before the anti join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfstar.functions.keys import packed, unpacked
from shelfstar.operators.rules import violations
from shelfstar.schemas import schema_of


class ContractError(ValueError):
    """A table's columns or types differ from its contract."""


def enforce_contract(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` with its columns in contract order, or raise.

    Columns are matched by name, never by position; a missing or extra column
    or a different type is an error. No cast is applied silently.
    """
    contract = schema_of(table)
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in contract.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing {name}")
        elif have[name] != dtype:
            problems.append(f"{name} is {have[name].simpleString()}, not {dtype.simpleString()}")
    problems += [f"unexpected {n}" for n in have if n not in want]
    if problems:
        raise ContractError(f"{table}: " + "; ".join(problems))
    return df.select(*[f.name for f in contract.fields])


def contract_report(spark: SparkSession, stored: Mapping[str, StructType]) -> DataFrame:
    """One row per table and column found in the stored table or its contract.

    Compares metadata only (schemas), so it reads no data.
    """
    rows = []
    for table, schema in stored.items():
        contract = schema_of(table)
        pos = {f.name: i + 1 for i, f in enumerate(contract.fields)}
        want = {f.name: f.dataType.simpleString() for f in contract.fields}
        have = {f.name: f.dataType.simpleString() for f in schema.fields}
        for name in list(want) + [n for n in have if n not in want]:
            e, a = want.get(name), have.get(name)
            rows.append((table, name, pos.get(name), e, a, e is not None and e == a))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, position int, expected_type string, "
        "actual_type string, matches boolean",
    )


def key_text(c: Column) -> Column:
    """A key value as text; dates print as ``YYYY-MM-DD``."""
    return c.cast("string")


def _shorter(df: DataFrame, column: str) -> tuple[Column, Callable]:
    """A column as it is best shuffled, and the function that gives its values back."""
    if df.schema[column].dataType == StringType():
        return packed(column).alias(column), unpacked
    return F.col(column), F.col


def duplicate_or_null_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, and the NULL key, with row counts."""
    short, whole = _shorter(df, key)
    counted = df.groupBy(short).count()
    bad = counted.filter(F.col(key).isNull() | (F.col("count") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        key_text(whole(key)).alias("key_value"),
        F.col("count").alias("rows"),
    )


def assert_unique_key(df: DataFrame, table: str, keys: Sequence[str],
                      not_null: Sequence[str] = ()) -> int:
    """Raise if a key is repeated or NULL, or a not-null column holds NULL;
    return the number of rows.

    One aggregation job counts rows per hash of the key, so 8 bytes a row are
    shuffled. Keys themselves are only compared if a hash is repeated.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    any_null = null_key
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    summary = df.groupBy(F.xxhash64(*keys).alias("_key")).agg(
        F.count("*").alias("_n"), F.count_if(any_null).alias("_nulls"),
    ).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("_n") > 1).alias("repeated"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls"),
    ).first()
    if summary["repeated"] or summary["nulls"]:
        per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"))
        if sample := per_key.filter(null_key | (F.col("_n") > 1)).take(3):
            raise ContractError(f"{table}: key {keys} repeated or null, e.g. {sample}")
    if summary["nulls"]:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]).first().asDict()
        nulls = {c: n for c, n in counts.items() if n}
        raise ContractError(f"{table}: nulls in not-null columns {nulls}")
    return int(summary["rows"])


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per column with its number of NULL rows, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols
    ]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("r")).select(
        "table_name", "r.column_name", "r.null_rows"
    )


def missing_references(fact: DataFrame, fact_col: str, target: DataFrame,
                       target_col: str, relation: str) -> DataFrame:
    """Distinct non-NULL fact values absent from the target, with fact row counts.

    The fact side is aggregated to one row per value before the anti join,
    so the join shuffles values, not fact rows.
    """
    short, whole = _shorter(fact, fact_col)
    values = fact.filter(F.col(fact_col).isNotNull()).groupBy(short).count()
    keys = target.select(_shorter(target, target_col)[0].alias(fact_col)).filter(F.col(fact_col).isNotNull())
    absent = values.join(keys, [fact_col], "left_anti")
    return absent.select(
        F.lit(relation).alias("relation"),
        key_text(whole(fact_col)).alias("key_value"),
        F.col("count").alias("rows"),
    )


def failing_values(df: DataFrame, table: str, column: str, ok: Column) -> DataFrame:
    """Distinct values of ``column`` for which ``ok`` is false, with row counts.

    NULL values pass.
    """
    bad = df.filter(F.col(column).isNotNull() & ~ok).groupBy(column).count()
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        key_text(F.col(column)).alias("value"),
        F.col("count").alias("rows"),
    )


# -- rule sets over the core tables -------------------------------------------

def _c(name: str) -> Column:
    return F.col(name)


def dim_customer_rules():
    return [
        ("first_order_date_null", _c("first_order_date").isNull()),
        ("repeat_with_one_order", _c("is_repeat_customer") & (_c("total_orders") <= 1)),
        ("not_repeat_with_many_orders", ~_c("is_repeat_customer") & (_c("total_orders") > 1)),
        ("negative_spend", _c("total_spent") < 0),
    ]


def item_rules():
    """Plausibility of an item version's price, currency, weight and VAT."""
    price = _c("product_base_price")
    return [
        ("price_negative", price < 0),
        ("price_zero", price == 0),
        ("price_too_high", price > 1000),
        ("ex_vat_not_below_price", _c("product_base_price_ex_vat") >= price),
        ("currency_not_eur", _c("currency") != F.lit("EUR")),
        ("weight_not_positive", _c("weight_in_grams") <= 0),
        ("weight_too_high", _c("weight_in_grams") > 10000),
        ("vat_negative", _c("vat_rate") < 0),
        ("vat_too_high", _c("vat_rate") > 50),
    ]


def item_version_rules():
    return item_rules() + [("price_null", _c("product_base_price").isNull())]


def promotion_rules():
    return [
        ("end_before_start", _c("promo_end_date") < _c("promo_start_date")),
        ("type_null", _c("promo_type").isNull()),
        ("discount_negative", _c("discount_in_percentage") < 0),
        ("discount_over_100", _c("discount_in_percentage") > 100),
        ("item_null", _c("item_key").isNull()),
        ("promo_id_null", _c("promo_id").isNull()),
    ]


def order_rules():
    return [
        ("basket_value_negative", _c("total_basket_value") < 0),
        ("service_fee_negative", _c("service_fee") < 0),
        ("courier_fee_negative", _c("courier_base_fee") < 0),
        ("distance_negative", _c("delivery_distance_line_meters") < 0),
        ("distance_over_250000", _c("delivery_distance_line_meters") > 250000),
        ("loaded_in_future", _c("loaded_timestamp") > F.current_timestamp()),
    ]


def order_line_rules():
    return [
        ("count_negative", _c("item_count") < 0),
        ("count_over_1000", _c("item_count") > 1000),
        ("price_negative", _c("product_price") < 0),
        ("price_over_10000", _c("product_price") > 10000),
        ("ex_vat_above_price", _c("product_price_ex_vat") > _c("product_price")),
        ("weight_negative", _c("weight_in_grams") < 0),
        ("weight_over_10000", _c("weight_in_grams") > 10000),
        ("currency_not_eur", _c("currency") != F.lit("EUR")),
        ("discount_negative", _c("discount") < 0),
        ("discount_over_100", _c("discount") > 100),
    ]


def check_rows(df: DataFrame, rules, keep: Sequence[str]) -> DataFrame:
    return violations(df, rules, keep)
