"""Hash trees against a plain recursion."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfstar.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and each leaf's siblings to the left and right on every level."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % fanout
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + fanout])))
        at = [i // fanout for i in at]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    """From (doc_id, grp, leaf, received), sorted."""
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [plain_tree([r[2] for r in g], fanout) for g in groups.values()]
    root, tops = plain_tree([t[0] for t in trees], fanout)
    for group, (subroot, paths), top in zip(groups.values(), trees, tops):
        for (doc_id, _, leaf, node), path in zip(group, paths):
            path = path + top
            for left, right in path if node else ():
                node = digest(left, node, right)
            yield doc_id, leaf, subroot, root, digest(*(x for pair in path for x in pair)), node, node == root


@pytest.mark.parametrize(("fanout", "block"), [(2, 4096), (2, 4), (3, 9)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    rows = [(i, "en", digest(str(i)), digest(str(i) if i % 3 else "other")) for i in range(37)]
    rows += [(i, None, digest(str(i)), None) for i in range(50, 55)] + [(60, "é", "a" * 64, "a" * 64)]
    rows += [(61, "z", "b" * 64, "b" * 64), (61, "z", "b" * 64, "b" * 64), (None, "z", "c" * 64, "b" * 64)]
    found = merkle.verify_rows(spark, spark.createDataFrame(
        [(*r, "extra") for r in rows], "doc_id long, grp string, leaf string, received string, nth string"), fanout)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows, fanout), key=key)


def test_one_group_one_row_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "en", "a" * 64, "a" * 64)], "doc_id long, grp string, leaf string, received string")
    assert merkle.verify_rows(spark, rows).collect()[0][1:] == (*["a" * 64] * 3, digest(), "a" * 64, True)
    assert merkle.verify_rows(spark, rows.limit(0)).count() == 0


def test_row_digest_tells_null_from_text_and_counts_bytes(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "-")], "a long, b string, c string")
    assert [r[0] for r in rows.select(merkle.row_digest(*map(F.col, "abc"))).collect()] == [
        digest("1:1", "2:é", "-"), digest("-", "0:", "1:-")]
