"""Order stream: any split into micro-batches gives the batch result."""

from __future__ import annotations

import tempfile

from compare import rows_of_spark

from shelfstar.plans import jobs
from shelfstar.plans import models as M
from shelfstar.plans.star import StarSchema
from shelfstar.sources.feeds import read_feeds


def test_stream_job_merges_a_backlog_of_small_files_at_once(spark, small_dir, tmp_path):
    feed = read_feeds(spark, small_dir)["purchase_logs"]
    feed.repartition(5).write.parquet(f"{tmp_path}/purchase_logs.parquet")
    store = jobs._stream(spark, str(tmp_path), ("fact_order",))
    assert store.committed_batch("order_state") == "epoch-0"
    expected = StarSchema(spark, {"purchase_logs": feed}).fact_order
    assert rows_of_spark(store.read("fact_order"))[1] == rows_of_spark(expected)[1]


def test_stream_works_out_changed_messages_once(spark, small_dir, tmp_path, monkeypatch):
    feed = read_feeds(spark, small_dir)["purchase_logs"]
    feed.write.parquet(f"{tmp_path}/purchase_logs.parquet")
    read = []
    monkeypatch.setattr("shelfstar.plans.models.fact_order", lambda orders, at, make=M.fact_order: (
        read.extend(orders.inputFiles()), make(orders, at))[1])
    jobs._stream(spark, str(tmp_path), ("fact_order",))
    assert read and all("/order_changes/" in f for f in read)
