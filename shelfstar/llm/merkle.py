"""Hash trees over a dataset: one root for all rows, and a proof for each row.

Leaves are row digests. Each group's leaves, in order of their id, form a tree in which every
``fanout`` consecutive nodes have a parent: the SHA-256 of their digests, as hex text. The last
parent of a level can have fewer. The groups' roots, in order of the group, form the last tree.

Trees are built in blocks of up to ``BLOCK`` neighbouring nodes, each of which fits in a task; the
blocks' roots are the nodes of the next round. Within a block every parent keeps a copy of its hash
state in front of each child. Folding a row up to the root resumes the state in front of the row's
slot, and hashes only the replaced digest and the siblings to its right.

Defined results for odd input: a null group is a group of its own and comes first; rows without an
id come first in their group; rows with equal ids are leaves of their own, in order of their digest;
a table without rows has no result; a row without a received digest cannot be verified: its
``folded_root`` is null and ``verified`` false.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.scratch import ship_package, written

BLOCK = 4096
PATH = "left array<string>, right array<string>, subroot string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and its text; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(spark: SparkSession, rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``nth``, their place in their group from 0, and the group's ``total``.

    Rows are sorted by range, so that a large group is spread over many tasks. What a group's
    earlier tasks hold is added from a table with one row for each task and group.
    """
    placed = written(spark, rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
                     .withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("task", F.shiftright("place", 33))
    held = placed.groupBy("grp", "task").agg(F.min("place").alias("least"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")
    held = held.select("grp", "task", F.sum("n").over(group).alias("total"),
                       (F.sum("n").over(group.orderBy("task")) - F.col("n") - F.col("least")).alias("shift"))
    return placed.join(held, ["grp", "task"]).withColumn("nth", F.expr("place + shift")).select(
        *rows.columns, "nth", "total")


class Block:
    """Some neighbouring nodes of one level, and all their ancestors up to one node."""

    def __init__(self, nodes: list[str], total: int, fanout: int, size: int):
        self.fanout, self.levels, most = fanout, [], 1
        while total > 1 and most < size:
            parents, above = [], []
            for begin in range(0, len(nodes), fanout):
                state, before = sha256(), []
                for child in nodes[begin:begin + fanout]:
                    before.append(state.copy())
                    state.update(child.encode())
                parents.append((before, nodes[begin:begin + fanout]))
                above.append(state.hexdigest())
            self.levels.append(parents)
            nodes, total, most = above, -(-total // fanout), most * fanout
        self.root = nodes[0]

    def siblings(self, nth: int) -> Iterator[tuple[str, str]]:
        """Digests to the left and right of a node and of each of its ancestors."""
        for parents in self.levels:
            (_, children), slot = parents[nth // self.fanout], nth % self.fanout
            yield "".join(children[:slot]), "".join(children[slot + 1:])
            nth //= self.fanout

    def folded(self, nth: int, node: str) -> str:
        """The block's root if ``node`` replaces a node."""
        for parents in self.levels:
            (before, children), slot = parents[nth // self.fanout], nth % self.fanout
            state = before[slot].copy()
            state.update("".join([node, *children[slot + 1:]]).encode())
            node, nth = state.hexdigest(), nth // self.fanout
        return node


def _block_size(fanout: int) -> int:
    size = fanout
    while size * fanout <= BLOCK:
        size *= fanout
    return size


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows sorted by their first two columns, one list for each value of these."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, block in groupby(rows, lambda row: row[:2]):
        yield list(block)


def _block_roots(fanout: int, size: int):
    """(grp, nth, node, total) of each block's root, from (grp, block, nth, node, total)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            grp, nth, _, _, total = block[0]
            root = Block([row[3] for row in block], total, fanout, size).root
            yield pa.RecordBatch.from_pydict({"grp": [grp], "nth": [nth], "node": [root], "total": [-(-total // size)]})
    return build


def _rounds(spark: SparkSession, nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """``nodes`` (grp, nth, node, total), their blocks' roots, the roots of those, up to one for each group."""
    size, rounds = _block_size(fanout), [nodes]
    while rounds[-1].where("total > 1").take(1):
        blocks = rounds[-1].select("grp", F.expr(f"nth DIV {size}").alias("block"), "nth", "node", "total")
        rounds.append(written(spark, blocks.repartition("grp", "block").sortWithinPartitions("grp", "block", "nth")
                              .mapInArrow(_block_roots(fanout, size), "grp string, nth long, node string, total long")))
    return rounds


def _with_paths(nodes: DataFrame, paths: DataFrame, size: int) -> DataFrame:
    """Rows of each block of ``nodes``, after a row that holds the path from the block's root upwards."""
    path = ["left", "right", "subroot"]
    rows = nodes.withColumn("block", F.expr(f"nth DIV {size}"))
    rows = rows.unionByName(paths.select("grp", F.col("nth").alias("block"), *path), allowMissingColumns=True)
    others = [c for c in rows.columns if c not in ("grp", "block", "nth", "node", "total", *path)]
    return rows.select("grp", "block", "nth", "node", "total", *path, *others).repartition(
        "grp", "block").sortWithinPartitions("grp", "block", F.col("nth").asc_nulls_first())


def _paths_down(fanout: int, size: int):
    """(grp, nth, left, right, subroot) of every node: its siblings on each level up to the last root."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, _, _, _, left, right, subroot), *rows in _blocks(batches):
            block, out = Block([row[3] for row in rows], rows[0][4], fanout, size), []
            for i, row in enumerate(rows):
                own = list(block.siblings(i))
                out.append((row[0], row[2], [x for x, _ in own] + left, [x for _, x in own] + right, subroot))
            yield pa.RecordBatch.from_arrays([
                pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.int64()),
                pa.array([x[2] for x in out], pa.list_(pa.string())),
                pa.array([x[3] for x in out], pa.list_(pa.string())), pa.array([x[4] for x in out], pa.string()),
            ], ["grp", "nth", "left", "right", "subroot"])
    return descend


def _proofs(root: str, fanout: int, size: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, left, right, subroot, _, _), *rows in _blocks(batches):
            block = Block([row[3] for row in rows], rows[0][4], fanout, size)
            above = "".join(x for pair in zip(left, right) for x in pair).encode()
            states, ends = [sha256(x.encode()) for x in left], {None: None}

            def to_the_top(node: str | None) -> str | None:
                if node not in ends:
                    top = node
                    for state, rest in zip(states, right):
                        state = state.copy()
                        state.update((top + rest).encode())
                        top = state.hexdigest()
                    ends[node] = top
                return ends[node]

            proofs, folded = [], []
            for i, row in enumerate(rows):
                proof = sha256("".join(x for pair in block.siblings(i) for x in pair).encode())
                proof.update(above)
                proofs.append(proof.hexdigest())
                folded.append(to_the_top(row[9] and block.folded(i, row[9])))
            n = len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[8] for row in rows], pa.int64()), *(pa.array(x, pa.string()) for x in (
                    [row[3] for row in rows], [subroot] * n, [root] * n, proofs, folded)),
                 pa.array([x == root for x in folded])],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
    return fold


def verify_rows(spark: SparkSession, rows: DataFrame, fanout: int = 2) -> DataFrame:
    """Prove for every row whether what was received belongs to the dataset.

    ``rows`` has (doc_id, grp, leaf, received): the digest of each row of the dataset, and of the row
    that was received in its place. Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified): the roots of the row's group and of the dataset, the digest of the row's proof (all
    siblings from the row up to the root), and the root that follows from the received digest.
    """
    ship_package(spark)
    size = _block_size(fanout)
    # A null group gets the empty key and others start with a dot, so that keys sort like groups.
    rows = written(spark, rows.select(
        "doc_id", F.coalesce(F.concat(F.lit("."), F.col("grp").cast("string")), F.lit("")).alias("grp"),
        F.col("leaf").alias("node"), "received"))
    groups = _rounds(spark, written(spark, _numbered(spark, rows, "doc_id", "node")), fanout)
    subroots = written(spark, _numbered(
        spark, groups[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "node"), "name"))
    dataset = _rounds(spark, subroots.drop("name"), fanout)
    top = dataset[-1].select("grp", "nth", "node").first()
    if top is None:
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, "
                                         "proof_sha256 string, folded_root string, verified boolean")
    nothing = F.array().cast("array<string>")
    paths = dataset[-1].select("grp", "nth", nothing.alias("left"), nothing.alias("right"), F.lit("").alias("subroot"))
    for nodes in reversed(dataset[:-1]):
        paths = _with_paths(nodes, paths, size).mapInArrow(_paths_down(fanout, size), f"grp string, nth long, {PATH}")
    paths = written(spark, paths.join(subroots.select("nth", "name", "node"), "nth").select(
        F.col("name").alias("grp"), F.lit(0).cast("long").alias("nth"), "left", "right", F.col("node").alias("subroot")))
    for nodes in reversed(groups[1:-1]):
        paths = written(spark, _with_paths(nodes, paths, size).mapInArrow(
            _paths_down(fanout, size), f"grp string, nth long, {PATH}"))
    return _with_paths(groups[0], paths, size).mapInArrow(
        _proofs(top.node, fanout, size), "doc_id long, leaf string, subroot string, root string, "
                                         "proof_sha256 string, folded_root string, verified boolean")
