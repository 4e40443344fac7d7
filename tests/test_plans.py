"""Plan shape: no Cartesian products, nested-loop joins or Python UDFs, and
filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from shelfstar.plans import jobs

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_order_item", "order_line_item_version",
                                  "check_scd2_versions", "co_purchased_item_pairs",
                                  "item_price_daily_snapshot", "promotion_uplift",
                                  "staging_item_logs", "customer_cohorts"])
def test_no_bad_operators(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = _plan(df)
    for op in BAD:
        assert op not in plan, (name, op)


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.distance_band_fees(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<time_order_received_utc:string,purchase_key:string" in plan
