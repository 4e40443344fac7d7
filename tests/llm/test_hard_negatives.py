"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shelfstar.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string"


def expected(rows):
    usable = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, _ in rows
              if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for a, (anchor, v, label) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l == label)
                        for b, (i, w, l) in enumerate(usable) if a != b and len(v) == len(w))
        for s, positive, _ in [x for x in scored if x[2]][:5]:
            hard = [(t, i) for t, i, same in scored if not same and -80 * s <= -100 * t <= -100 * s][:5]
            for rank, (t, i) in enumerate(hard, 1):
                yield anchor, positive, rank, i, -s, -t


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 100)
    rng = random.Random(1)
    rows = [(i, [rng.choice((-0.2, 0.1, 0.5, 0.9)) for _ in range(4)], rng.randrange(3), "extra") for i in range(300)]
    rows += rows[:3] + [(400, None, 1, None), (410, [0.1, None, 0.2, 0.3], 1, None), (420, [float("inf")] * 4, 1, None),
                        (430, [0.5] * 4, None, None), (440, [0.5, 0.5], 1, None), (441, [0.5, 0.4], 1, None),
                        (442, [0.5, 0.38], 2, None), (450, [], 1, None), (460, [-0.5] * 4, 7, None), (461, [0.5] * 4, 7, None)]
    found = hard_negatives.mine_hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_large_components_are_exact_and_no_rows_give_none(spark):
    rows = [(0, [2.0**20, 3.0], 1, None), (1, [2.0**21, 1.0], 1, None), (2, [2.0**21, 0.5], 2, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(spark, table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 2**57 + 3 * 2**16, 2**57 + 3 * 2**15)]
    assert hard_negatives.mine_hard_negatives(spark, table.limit(0), F.col("vec_id") == 0).count() == 0
