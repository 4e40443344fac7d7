"""Building, auditing and incrementally loading the star schema in a warehouse.

``build`` runs the models in lineage order over whole feeds. Each table is
written as a new version, checked on the written files (contract, key and
not-null checks), and only then published; a failing table stops the run and
leaves the previously published version readable. Every table reads its
upstream tables back from the warehouse, which cuts the lineage at each layer
so no plan grows with the depth of the lineage.

``load_batch`` applies one time-ordered batch of feed rows to an existing
warehouse: appends above the high-water mark, rebuilds the histories of items
that received logs, upserts order headers and replaces the lines of reloaded
orders, rewriting only the order months touched. Each table's commit records
the batch it holds, so a stopped load can be restarted with the same batch:
tables already committed for it are skipped, the rest are redone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.dates import month_start
from shelfstar.operators import quality as Q
from shelfstar.operators import validation
from shelfstar.operators.incremental import (
    changed_rows, guard_schema, newer_than, touched_values,
)
from shelfstar.plans import checks as C
from shelfstar.plans import models as M
from shelfstar.schemas import FEEDS, PRIMARY_KEYS
from shelfstar.session import checkpoint_root, shuffles_removed
from shelfstar.sources.feeds import read_csv_feed
from shelfstar.sources.store import TableStore

BUILD_ORDER = [
    "raw_item_logs", "raw_promotions", "raw_purchase_logs",
    "staging_item_logs", "staging_promotions", "staging_purchase_logs",
    "dim_items_scd", "dim_items", "dim_promotions", "dim_time",
    "fact_order", "dim_customer", "fact_order_item",
]

STAGING_AND_CORE = [
    "staging_item_logs", "staging_promotions", "staging_purchase_logs",
    "dim_items_scd", "dim_items", "dim_promotions", "dim_time",
    "dim_customer", "fact_order", "fact_order_item",
]

# Not-null columns checked before publishing, beyond the key.
_NOT_NULL = {
    "dim_items_scd": ["item_key", "record_valid_from"],
    "fact_order": ["customer_id", "order_date", "order_timestamp"],
    "fact_order_item": ["customer_id", "order_id", "item_id", "order_date", "order_timestamp"],
}
_KEYS = dict(PRIMARY_KEYS, staging_item_logs="log_item_id")
# Promotions sharing start, type and item share a promo_id by design; the
# shared keys are written to a table of their own instead of stopping the load.
_REPORTED_KEYS = {"dim_promotions"}
# Item histories, in which each item has one open version at most.
_HISTORIES = {"staging_item_logs", "dim_items_scd"}
_PARTITIONED = {"fact_order", "fact_order_item"}
# The time up to which each of these tables is loaded, kept with every commit.
_MARKS = {"staging_purchase_logs": "time_order_received_utc", "fact_order": "order_timestamp",
          "fact_order_item": "order_timestamp"}
# Item histories are partitioned by a hash of the item, so a batch rewrites only
# the buckets of the items it touches.
HISTORY_BUCKETS = 64
# Append-only tables: partitioned by the load batch that added the rows, so
# an append writes only its own rows and re-running a batch replaces only
# that batch's partition.
_BY_LOAD_BATCH = {"raw_item_logs", "raw_purchase_logs", "staging_purchase_logs"}


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> TableStore:
    """A fresh warehouse folder under the cluster's checkpoint directory."""
    root = f"{checkpoint_root(spark)}/shelfstar/{label}-{uuid.uuid4().hex[:12]}"
    return TableStore(spark, root)


def _table_checks(name: str) -> Callable[[DataFrame], int]:
    """Contract, key and not-null checks on the written files; returns the
    row count, recorded in the commit."""
    def run(written: DataFrame) -> int:
        Q.enforce_contract(written, name)
        key = _KEYS.get(name)
        if name in _REPORTED_KEYS and not written.where(F.col(key).isNull()).isEmpty():
            raise Q.ContractError(f"{name}: key {key} is null")
        if name in _HISTORIES:
            open_versions = written.where("record_valid_to IS NULL").groupBy("item_key").count()
            if twice := open_versions.where("count > 1").take(3):
                raise Q.ContractError(f"{name}: items with several open versions, e.g. {twice}")
        if key is not None and name not in _REPORTED_KEYS:
            return Q.assert_unique_key(written, name, [key], _NOT_NULL.get(name, ()))
        return written.count()
    return run


def item_bucket(key: str) -> Column:
    """The bucket of an item's history."""
    return F.pmod(F.xxhash64(key), F.lit(HISTORY_BUCKETS)).cast("int")


def publish_table(store: TableStore, name: str, df: DataFrame, batch: str,
                  replace_parts=None,
                  before_commit: Callable[[str], None] | None = None) -> None:
    """Write, check and atomically publish one contracted table.

    A fact may bring the ``order_month`` that it is stored by. If it is sorted by that
    column, its rows are not sorted again.
    """
    part = None
    if name in _PARTITIONED:
        part = "order_month"
        monthly = df if part in df.columns else M.order_month(df)
        df = monthly.select(*Q.enforce_contract(monthly.drop(part), name).columns, part)
    else:
        df = Q.enforce_contract(df, name)
    if name in _BY_LOAD_BATCH:
        df = df.withColumn("load_batch", F.lit(replace_parts[0] if replace_parts else batch))
        part = "load_batch"
    elif name in _HISTORIES:
        # Rebalancing gives a bucket few files, and a large one several tasks.
        df, part = df.withColumn("item_bucket", item_bucket("item_key")).hint("rebalance", "item_bucket"), "item_bucket"
    store.publish(name, df, batch=batch, partition_by=part, hide_partition=True,
                  replace_parts=replace_parts, checks=_table_checks(name),
                  before_commit=before_commit, mark=_MARKS.get(name))
    if name in _REPORTED_KEYS:
        shared = Q.duplicate_or_null_keys(store.read(name), name, _KEYS[name])
        store.publish(f"{name}_shared_keys", shared, batch=batch)


# The tables each table of a full build reads.
BUILD_INPUTS = {
    "raw_item_logs": (), "raw_promotions": (), "raw_purchase_logs": (),
    "staging_item_logs": ("raw_item_logs",),
    "staging_promotions": ("raw_promotions",),
    "staging_purchase_logs": ("raw_purchase_logs",),
    "dim_items_scd": ("staging_item_logs",),
    "dim_items": ("dim_items_scd",),
    "dim_promotions": ("staging_promotions",),
    "dim_time": (),
    "fact_order": ("staging_purchase_logs",),
    "dim_customer": ("fact_order",),
    "fact_order_item": ("staging_purchase_logs", "dim_items_scd", "dim_promotions"),
}

# How many tables (or checks) are written at the same time: independent
# writes are submitted from several driver threads and Spark runs their jobs
# side by side, which keeps executors busy while small tables are written.
CONCURRENCY = 4


def lineage_waves(order: list[str], inputs: dict[str, tuple]) -> list[list[str]]:
    """Split ``order`` into waves: each table comes in the first wave after
    all the tables it reads."""
    done: set[str] = set()
    waves = []
    pending = list(order)
    while pending:
        wave = [n for n in pending if set(inputs.get(n, ())) <= done]
        if not wave:
            raise ValueError(f"tables {pending} read each other")
        waves.append(wave)
        done |= set(wave)
        pending = [n for n in pending if n not in done]
    return waves


def with_inputs(wanted: Iterable[str]) -> list[str]:
    """The wanted tables and all that they are built from, in lineage order."""
    needed = set(wanted)
    for name in reversed(BUILD_ORDER):
        if name in needed:
            needed.update(BUILD_INPUTS[name])
    return [n for n in BUILD_ORDER if n in needed]


def run_concurrently(tasks: list[Callable[[], object]], workers: int = CONCURRENCY) -> list:
    """Run independent writes from several driver threads.

    Every task runs to its end, so no table is left half done by a failing
    neighbour; the first failure is raised once all have finished.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    for f in futures:
        if f.exception() is not None:
            raise f.exception()
    return [f.result() for f in futures]


def quarantine_tasks(store: TableStore, feeds: dict[str, DataFrame], batch: str,
                     replace_all: bool = False) -> list:
    """Writes of the rows staging must not load, with the rule they break.

    Each batch has its own partition, so loading it again replaces its own rows. With
    ``replace_all`` the rows take the place of all batches.
    """
    def task(feed, fn):
        def run():
            rows = fn(feeds[feed])
            if "quarantined" in rows.columns:
                rows = rows.filter("quarantined").drop("quarantined")
            store.publish(f"quarantine_{feed}", rows.withColumn("load_batch", F.lit(batch)), batch=batch,
                          partition_by="load_batch", hide_partition=True,
                          replace_parts=None if replace_all else [batch])
        return run
    return [task(feed, fn) for feed, fn in (("item_logs", validation.validate_item_log_feed),
                                            ("promotions", validation.validate_promotion_feed),
                                            ("purchase_logs", validation.validate_purchase_feed))
            if feed in feeds]


def build(spark: SparkSession, feeds: dict[str, DataFrame], store: TableStore,
          at: Column | None = None, batch: str = "full",
          concurrency: int = CONCURRENCY, wanted: Iterable[str] = BUILD_ORDER) -> dict[str, int]:
    """Build tables over whole feeds, in lineage order; return row counts.

    Builds the ``wanted`` tables (all by default) and those that they read.

    Tables are built in waves: a table starts once every table it reads is
    published, and the tables of one wave are written concurrently. If a
    table fails its checks, the rest of its wave finishes and the run stops.
    """
    at = at if at is not None else M.load_time()
    r = store.read
    steps: dict[str, Callable[[], DataFrame]] = {
        "raw_item_logs": lambda: M.raw_table(feeds["item_logs"], at, "raw_item_logs"),
        "raw_promotions": lambda: M.raw_table(feeds["promotions"], at, "raw_promotions"),
        "raw_purchase_logs": lambda: M.raw_table(feeds["purchase_logs"], at, "raw_purchase_logs"),
        "staging_item_logs": lambda: M.staging_item_logs(r("raw_item_logs").drop("loaded_timestamp")),
        "staging_promotions": lambda: M.staging_promotions(r("raw_promotions").drop("loaded_timestamp"), at),
        "staging_purchase_logs": lambda: M.staging_purchase_logs(
            r("raw_purchase_logs").drop("loaded_timestamp"), at),
        "dim_items_scd": lambda: M.dim_items_scd(r("staging_item_logs")),
        "dim_items": lambda: M.dim_items(r("dim_items_scd")),
        "dim_promotions": lambda: M.dim_promotions(r("staging_promotions"), at),
        "dim_time": lambda: M.dim_time(spark),
        "fact_order": lambda: M.fact_order(M.latest_orders(r("staging_purchase_logs"), headers_only=True), at),
        "dim_customer": lambda: M.dim_customer(r("fact_order")),
        "fact_order_item": lambda: M.fact_order_item(
            M.latest_orders(r("staging_purchase_logs")), r("dim_items_scd"),
            r("dim_promotions"), at, span=M.message_span(r("staging_purchase_logs")), with_month=True),
    }
    def task(name):
        return lambda: publish_table(store, name, steps[name](), batch)

    order = with_inputs(wanted)
    for i, wave in enumerate(lineage_waves(order, BUILD_INPUTS)):
        loaded = {f: feeds[f] for f in FEEDS if f"raw_{f}" in order}
        extra = quarantine_tasks(store, loaded, batch) if i == 0 else []
        run_concurrently(extra + [task(n) for n in wave], concurrency)
    return {name: store.commit_record(name)["rows"] for name in order}


def check(spark: SparkSession, store: TableStore, name: str) -> DataFrame:
    """Offending rows of one check over the published tables."""
    if name == "check_contracts":
        return Q.contract_report(spark, {n: store.stored_schema(n) for n in C.CHECKED_TABLES[name]})
    return C.run_check(name, {n: store.read(n) for n in C.CHECKED_TABLES[name]})


def audit(spark: SparkSession, store: TableStore, batch: str = "audit",
          concurrency: int = CONCURRENCY) -> DataFrame:
    """Run every check over the published tables.

    Each check's offending rows are written to ``audit_<check>`` for
    inspection (the checks are independent and written concurrently); the
    result has one row per check with its failing-row count.
    """
    def task(name):
        return lambda: store.publish(f"audit_{name}", check(spark, store, name), batch=batch)

    run_concurrently([task(n) for n in C.CHECKS], concurrency)
    rows = [C.failing_count(name, store.read(f"audit_{name}")) for name in C.CHECKS]
    out = rows[0]
    for x in rows[1:]:
        out = out.unionByName(x)
    return out


def load_csv(spark: SparkSession, csv_dir: str, store: TableStore,
             at: Column | None = None, batch: str = "full") -> None:
    """Load ``<csv_dir>/<feed>.csv`` of all three feeds into the raw tables."""
    at = at if at is not None else M.load_time()
    for feed in FEEDS:
        rows = read_csv_feed(spark, f"{csv_dir}/{feed}.csv", feed)
        publish_table(store, f"raw_{feed}", M.raw_table(rows, at, f"raw_{feed}"), batch)


# -- incremental loads ----------------------------------------------------------

def split_batches(feed: DataFrame, time_col: str, cutoff: str, overlap_from: str):
    """Two time-ordered batches of a feed by parsed event time: before
    ``cutoff``, and on or after ``overlap_from`` (they overlap in between)."""
    from shelfstar.functions.parsing import parse_utc_time
    t = parse_utc_time(time_col)
    b1 = feed.filter(t < F.lit(cutoff).cast("timestamp_ntz"))
    b2 = feed.filter(t >= F.lit(overlap_from).cast("timestamp_ntz"))
    return b1, b2


class StopLoad(RuntimeError):
    """Raised by a stop hook to interrupt a load, as a crash would."""


# Tables each table's load reads, so a partial load can include them.
_NEEDS = {
    "staging_item_logs": {"raw_item_logs"},
    "dim_items_scd": {"raw_item_logs", "staging_item_logs"},
    "dim_items": {"dim_items_scd"},
    "dim_promotions": {"staging_promotions"},
    "dim_customer": {"fact_order"},
    "fact_order_item": {"dim_items_scd", "dim_promotions"},
}


def _closure(tables) -> set[str]:
    out = set(tables)
    while True:
        more = set().union(*[_NEEDS.get(t, set()) for t in out]) - out
        if not more:
            return out
        out |= more


def own_partition(store: TableStore, name: str, batch: str) -> str:
    """A partition value no earlier append has used, also if ``batch`` was loaded before."""
    return f"{batch}-{(store.latest_seq(name) or 0) + 1}"


def guard_feeds(feeds: dict[str, DataFrame]) -> None:
    """Reject a batch in which a feed has extra, missing or retyped columns."""
    for name, feed in feeds.items():
        guard_schema(feed, feed.sparkSession.createDataFrame([], FEEDS[name]))


def append_newer(store: TableStore, name: str, batch: DataFrame, ts: str, batch_id: str,
                 put: Callable | None = None) -> None:
    """Append the batch rows strictly after the target's high-water mark.

    An empty or missing target takes every row. A batch whose columns or
    types differ from the target is rejected and the target is unchanged.
    Only the new rows are written, as the batch's own partition; the rows
    already stored are neither read nor rewritten.
    """
    put = put or (lambda n, df, replace_parts=None: publish_table(
        store, n, df, batch_id, replace_parts=replace_parts))
    if not store.exists(name):
        put(name, batch)
        return
    old = store.read(name)
    guard_schema(batch, old)
    mark = store.greatest(name, ts)
    put(name, newer_than(batch, ts, mark), replace_parts=[own_partition(store, name, batch_id)])


def load_batch(spark: SparkSession, store: TableStore, batch_feeds: dict[str, DataFrame],
               batch: str, at: Column | None = None, resume: bool = True,
               stop: Callable[[str, str], None] | None = None,
               only=None) -> None:
    """Apply one batch of feed rows to the warehouse.

    ``batch_feeds`` holds the batch's item logs and purchases and the whole
    promotions feed. With ``resume``, tables whose latest commit already
    holds ``batch`` are skipped, so re-running a stopped load finishes it.
    ``stop(table, phase)`` is called before writing (``'write'``) and before
    committing (``'commit'``) each table, and may raise to interrupt.
    ``only`` limits the load to some tables (and the tables they read).
    """
    guard_feeds(batch_feeds)
    at = at if at is not None else M.load_time()
    wanted = None if only is None else _closure(only)

    def done(name: str) -> bool:
        if wanted is not None and name not in wanted:
            return True
        return resume and store.committed_batch(name) == batch

    def hook(name: str, phase: str) -> None:
        if stop is not None:
            stop(name, phase)

    def put(name: str, df: DataFrame, replace_parts=None) -> None:
        hook(name, "write")
        publish_table(store, name, df, batch, replace_parts=replace_parts,
                      before_commit=lambda n: hook(n, "commit"))

    exists = store.exists

    # Unusable rows of this batch, kept with the rule they break.
    if wanted is None:
        for write in quarantine_tasks(store, batch_feeds, batch):
            write()

    # raw item logs: keep every log whose id is not stored yet, however late it
    # arrives; item histories are rebuilt from all of them.
    items_typed = validation.typed_item_logs(batch_feeds["item_logs"])
    if not done("raw_item_logs"):
        if exists("raw_item_logs"):
            old = store.read("raw_item_logs")
            new_logs = items_typed.join(old.select("log_item_id"), "log_item_id", "left_anti")
            new = new_logs.select(*[c for c in old.columns if c != "loaded_timestamp"]).withColumn(
                "loaded_timestamp", at)
            guard_schema(new, old)
            put("raw_item_logs", new, replace_parts=[own_partition(store, "raw_item_logs", batch)])
        else:
            put("raw_item_logs", M.raw_table(batch_feeds["item_logs"], at, "raw_item_logs"))

    # item history: rebuild the items that received logs in this batch
    if not done("staging_item_logs") or not done("dim_items_scd"):
        raw_logs = store.read("raw_item_logs").drop("loaded_timestamp")
        if exists("staging_item_logs"):
            # Items touched by this batch. Rebuilding an item from all of its
            # logs is idempotent, so overlap rows and restarts are harmless.
            touched = validation.loadable(items_typed, "item_logs").select("item_key").distinct()
            rebuilt_all = M.staging_item_logs(raw_logs.join(touched, "item_key", "left_semi"))
            buckets = touched_values(touched.select(item_bucket("item_key").alias("b")), "b")
            for name in ("staging_item_logs", "dim_items_scd"):
                if done(name):
                    continue
                old = store.read(name, only_parts=buckets)
                kept = old.join(touched, "item_key", "left_anti")
                new = M.dim_items_scd(rebuilt_all) if name == "dim_items_scd" else rebuilt_all
                guard_schema(new, old)
                put(name, kept.unionByName(new), replace_parts=buckets)
        else:
            staged = M.staging_item_logs(raw_logs)
            if not done("staging_item_logs"):
                put("staging_item_logs", staged)
            if not done("dim_items_scd"):
                put("dim_items_scd", M.dim_items_scd(store.read("staging_item_logs")))
    if not done("dim_items"):
        put("dim_items", M.dim_items(store.read("dim_items_scd")))

    # promotions and calendar: whole at every load
    if not done("staging_promotions"):
        put("staging_promotions", M.staging_promotions(batch_feeds["promotions"], at))
    if not done("dim_promotions"):
        put("dim_promotions", M.dim_promotions(store.read("staging_promotions"), at))
    if not done("dim_time"):
        put("dim_time", M.dim_time(spark))

    # purchases: append above the staging mark
    staged_batch = M.staging_purchase_logs(batch_feeds["purchase_logs"], at)
    if not done("staging_purchase_logs"):
        append_newer(store, "staging_purchase_logs", staged_batch, "time_order_received_utc",
                     batch, put=put)

    # order headers: upsert by order_id, rewriting touched months only
    if not done("fact_order"):
        if exists("fact_order"):
            old = store.read("fact_order")
            mark = store.greatest("fact_order", "order_timestamp")
            orders = M.latest_orders(newer_than(staged_batch, "time_order_received_utc", mark))
            new = M.fact_order(orders, at)
            guard_schema(new, old)
            upsert_months(store, "fact_order", old, new, put)
        else:
            put("fact_order", M.fact_order(M.latest_orders(staged_batch), at))
    if not done("dim_customer"):
        put("dim_customer", M.dim_customer(store.read("fact_order")))

    # order lines: replace all lines of every reloaded order
    if not done("fact_order_item"):
        scd_now, promos_now = store.read("dim_items_scd"), store.read("dim_promotions")
        if exists("fact_order_item"):
            old = store.read("fact_order_item")
            mark = store.greatest("fact_order_item", "order_timestamp")
            messages = newer_than(staged_batch, "time_order_received_utc", mark)
            orders = M.latest_orders(messages)
            new = M.fact_order_item(orders, scd_now, promos_now, at, span=M.message_span(messages))
            guard_schema(new, old)
            replace_order_lines(store, old, orders, new, put, dates=orders)
        else:
            put("fact_order_item", M.fact_order_item(M.latest_orders(staged_batch),
                                                     scd_now, promos_now, at,
                                                     span=M.message_span(staged_batch), with_month=True))


def _touched_months(old: DataFrame, keys: DataFrame, new: DataFrame) -> list:
    """The order months of ``new`` and of the stored rows of the orders in ``keys``.

    Orders are compared by a hash, which is less to shuffle; two orders with
    equal hashes could at most add a month.
    """
    order, month = F.xxhash64("order_id").alias("_order"), month_start("order_date").alias("m")
    replaced = old.select(order, month).join(keys.select(order), "_order", "left_semi")
    return touched_values(new.select(month).unionByName(replaced.select("m")), "m")


def upsert_months(store, name, old, new, put) -> None:
    """Replace rows of ``old`` whose ``order_id`` is in ``new``; rewrite only the
    months that hold new rows or replaced rows."""
    keys = new.select("order_id")
    months = _touched_months(old, keys, new)
    if not months:
        return
    kept = store.read(name, only_parts=months).join(keys, "order_id", "left_anti")
    put(name, kept.unionByName(new), replace_parts=[str(m) for m in months])


def replace_order_lines(store, old, orders, new, put, dates=None) -> None:
    """Delete every line of the reloaded orders and insert their new lines.

    ``dates`` has the order dates of the new lines, if these are not stored yet, so
    that they are worked out once.
    """
    keys = orders.select(F.col("order_id"))
    months = _touched_months(old, keys, new if dates is None else dates)
    if not months:
        return
    kept = store.read("fact_order_item", only_parts=months).join(keys, "order_id", "left_anti")
    put("fact_order_item", kept.unionByName(new), replace_parts=[str(m) for m in months])


def rows_changed(now: DataFrame, before: DataFrame) -> tuple[int, int]:
    """How many rows a table got and how many it lost (multiset), ignoring load time."""
    more = F.col("more")
    changed = changed_rows(now.drop("loaded_timestamp"), before.drop("loaded_timestamp"))
    with shuffles_removed(now.sparkSession):
        return tuple(changed.agg(*[F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (more, -more)]).first())


def table_differences(a: DataFrame, b: DataFrame) -> int:
    """Rows present in one table but not the other (multiset), ignoring load time."""
    return sum(rows_changed(a, b))

