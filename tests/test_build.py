"""The full build runs in lineage waves and stops at a table that fails."""

from __future__ import annotations

import handmade
import pytest

from shelfstar.operators.quality import ContractError
from shelfstar.plans import loads as PL


def test_waves_follow_lineage():
    waves = PL.lineage_waves(PL.BUILD_ORDER, PL.BUILD_INPUTS)
    seen: set[str] = set()
    for wave in waves:
        for name in wave:
            assert set(PL.BUILD_INPUTS[name]) <= seen, name
        seen |= set(wave)
    assert seen == set(PL.BUILD_ORDER)
    with pytest.raises(ValueError):
        PL.lineage_waves(["a", "b"], {"a": ("b",), "b": ("a",)})


def test_concurrent_tasks_all_finish_before_the_failure_is_raised():
    finished = []

    def ok(i):
        return lambda: finished.append(i)

    def bad():
        raise RuntimeError("boom")

    with pytest.raises(RuntimeError, match="boom"):
        PL.run_concurrently([ok(1), bad, ok(2), ok(3)], workers=2)
    assert sorted(finished) == [1, 2, 3]


def test_failing_table_stops_the_build(spark):
    # Made up for the test: a second change message reuses log id l1 for
    # another item, so the item history's key check fails.
    logs = handmade.ITEM_LOGS + [("l1", "C", "2023-05-09T00:00:00Z", handmade.ITEM_LOGS[5][3])]
    store = PL.new_warehouse(spark, "test-stop")
    with pytest.raises(ContractError):
        PL.build(spark, handmade.feeds(spark, item_logs=logs), store)
    # The failing table's wave finished; nothing after it was built.
    assert not store.exists("staging_item_logs")
    assert store.exists("staging_promotions") and store.exists("staging_purchase_logs")
    for later in ("dim_items_scd", "dim_items", "fact_order", "fact_order_item"):
        assert not store.exists(later), later
