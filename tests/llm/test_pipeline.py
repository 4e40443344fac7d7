"""The pipeline's stages on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def long_prose(rng: random.Random, words: int) -> str:
    """Words as long as those of ``prose``, with a vocabulary that a long text doesn't use up."""
    return " ".join("w" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=4)) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], DOCUMENT)


def test_quality_stage_judges_documents_without_an_id_one_by_one(spark):
    rng = random.Random(3)
    good = [prose(rng, 200) for _ in range(70)]
    rows = [*enumerate(good), (5, good[5]), (None, good[6] + " end"), (None, "too short"), (None, None),
            (70, "too short"), (71, None)]
    kept = corpus_pipeline.keep_good(spark, table(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(r.text for r in kept.collect()) == Counter([*good, good[5], good[6] + " end"])


def test_whole_run_drops_copies_leaks_and_bad_texts(spark, tmp_path):
    rng = random.Random(4)
    good = [prose(rng, 200) for _ in range(70)]
    passage = prose(rng, 30)
    odd = {70: f"{prose(rng, 100)} {passage} {prose(rng, 100)}", 71: good[0] + " end", 72: "too short", 73: None,
           74: long_prose(rng, 400_000)}  # longer than one chunk of hashed bytes
    table(spark, [*enumerate(good), *odd.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert len(odd[74]) > 2_000_000
    places = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in places} == {*range(70), 74}


def test_stages_take_an_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
