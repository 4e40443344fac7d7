"""Named row rules: evaluate many predicates in one pass over a table.

A rule is a name and a boolean ``Column``. A row breaks a rule when the
predicate is true; a predicate that evaluates to NULL is not a break. All
rules are evaluated in one projection, so a rule set of any size costs a
single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    flags = [F.when(pred, F.lit(name)) for name, pred in rules]
    return F.array_compact(F.array(*flags))


def with_broken_rules(df: DataFrame, rules: Sequence[Rule],
                      name: str = "broken_rules") -> DataFrame:
    return df.withColumn(name, broken_rules(rules))


def violations(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str],
               rule_col: str = "rule") -> DataFrame:
    """One row per input row and broken rule, carrying the ``keep`` columns."""
    return df.select(*keep, F.explode(broken_rules(rules)).alias(rule_col))
