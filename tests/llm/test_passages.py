"""Removal of repeated passages and byte strings against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from test_corpus import ODD, prose, words_of

from shelfstar.llm import copies, passages, repeats


def shared_texts(rng: random.Random) -> list[str | None]:
    shared, other = prose(rng, 60), prose(rng, 26)
    near = shared.split()
    near[30] = "changed"
    return [*ODD, shared, f"{prose(rng, 20)} {shared}\n{prose(rng, 5)}", " ".join(near), f"{shared} \t{shared}", "É " + shared,
            *(f"{prose(rng, rng.randrange(4))} {other} {prose(rng, rng.randrange(9))}" for _ in range(12)),
            f"{'a b ' * 40}c {'a b ' * 40}", shared.upper(), f"{prose(rng, 19)}", f"{prose(rng, 20)}"]


def expected(texts):
    seen = set()
    for text in texts:
        words = words_of(text)
        cut = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                cut[i:i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, c in zip(words, cut) if not c)
        yield len(words), sum(cut), hashlib.sha256(kept.encode()).hexdigest(), kept


@pytest.mark.parametrize("most", [10_000, 3])
def test_passages_that_occur_earlier_are_removed(spark, documents, most):
    texts = shared_texts(random.Random(8))
    found = passages.without_repeated_passages(spark, documents(texts), most).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in found] == list(expected(texts))


@pytest.mark.parametrize("operator", [repeats.without_repeats, passages.without_repeated_passages])
def test_a_nearly_full_bit_array_does_not_change_what_is_removed(spark, documents, monkeypatch, operator):
    long = prose(random.Random(13), 60_000).split()
    changed = [f"new{i}" if i % 70 == 0 and i < 30_000 else w for i, w in enumerate(long)]
    docs = documents([" ".join(long), " ".join(changed), " ".join(long[100:])])
    plain = operator(spark, docs).orderBy("doc_id").collect()
    monkeypatch.setattr(copies, "FEWEST_BITS", 15)
    monkeypatch.setattr(copies, "MOST_BITS", 15)
    assert operator(spark, docs).orderBy("doc_id").collect() == plain


def test_frequent_grams_do_not_change_what_is_removed(spark, documents):
    docs = documents(shared_texts(random.Random(9)))
    few, many = (repeats.without_repeats(spark, docs, most).orderBy("doc_id").collect() for most in (3, 10_000))
    assert few == many and sum(r.n_removed for r in few) > 1000


def test_passages_in_repeated_rows_rows_without_id_and_no_rows(spark, documents):
    text = prose(random.Random(10), 40)
    docs = documents([text, f"before {text}"])
    odd = docs.union(docs.limit(1)).union(docs.selectExpr("CAST(NULL AS LONG)", "text", "lang", "source", "n_chars", "size"))
    found = passages.without_repeated_passages(spark, odd).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.n_removed) for r in found if r.doc_id is not None) == [
        (False, 0, 0), (False, 0, 0), (False, 1, 40)]
    assert [r.n_removed for r in found if r.doc_id is None] == [0, 0]
    assert passages.without_repeated_passages(spark, docs.limit(0)).count() == 0


def test_passages_in_a_text_longer_than_a_chunk(spark, documents):
    rng = random.Random(11)
    texts = [prose(rng, 500_000, 10**6), "short", None]
    texts.append(texts[0][-400:])
    found = passages.without_repeated_passages(spark, documents(texts)).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [0, 0, 0, len(texts[3].split()) - (texts[0][-401] != " ")]
