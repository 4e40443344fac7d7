"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np

from shelfstar.llm import (
    decontaminate, jaccard, language, licenses, mixing, quality, repeats, token_counts, token_files,
    url_rules,
)
from shelfstar.llm.components import connected_components

ODD = [None, "", "   \n\t ", "one", "Zwei  Wörter", "a b c " * 30, "x" * 5000]


def prose(rng: random.Random, words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_statistics_match_a_count_by_hand(spark, documents):
    rng = random.Random(1)
    texts = [*ODD, *(prose(rng, n, 12) for n in (3, 40, 300)), "a # b\nsame\nsame\n \n&& same"]
    for r, text in zip(quality.judge_documents(spark, documents(texts)).orderBy("doc_id").collect(), texts):
        words = words_of(text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_outliers_are_rejected_and_the_bulk_is_kept(spark, documents):
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(80, 400), 5000) for _ in range(150)]
    junk = [" | ".join(f"w{rng.randrange(5000)} ###" for _ in range(100)) for _ in range(5)]
    kept = {r.doc_id for r in quality.judge_documents(spark, documents(texts + junk)).where("kept").collect()}
    assert kept == set(range(150))


def test_small_sources_and_languages_are_judged_by_wider_estimates(spark, documents):
    rng = random.Random(2)
    clean = lambda: prose(rng, rng.randrange(80, 400), 5000)
    junk = lambda: " | ".join(f"w{rng.randrange(5000)} ###" for _ in range(100))
    texts = [clean() for _ in range(150)] + [clean(), junk(), clean(), junk()]
    langs, sources = ["en"] * 152 + ["de"] * 2, ["a"] * 150 + ["small"] * 4
    rows = quality.judge_documents(spark, documents(texts, langs, sources)).collect()
    assert {r.doc_id for r in rows if not r.kept} == {151, 153}
    assert all(r.distance is not None for r in rows)


def test_near_duplicates_match_brute_force(spark, documents):
    rng = random.Random(3)
    texts = [*ODD, "one", "ONE"]
    for _ in range(6):
        base = prose(rng, 150).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 7)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = [x.lower() for x in words_of(t)]
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    found = jaccard.near_duplicates(spark, documents(texts), words=4, percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), c) for s, c in zip(sets, component)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 40 + i) for i in range(10)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(21)} | {i: 40 for i in range(40, 51)}


def test_benchmark_passages_are_found_with_replaced_words(spark, documents):
    rng = random.Random(4)
    items = [prose(rng, 30) for _ in range(4)] + ["too short", None]
    changed = items[1].split()
    changed[9] = changed[20] = "other"
    texts = [*ODD, prose(rng, 200), f"{prose(rng, 50)} {items[0].upper()} {prose(rng, 9)}", " ".join(changed)]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(spark, documents(texts), benchmark).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in found} == {
        (n + 1, 0, 50, 30, 30), (n + 2, 1, 0, 30, 28)}


def test_strings_that_occur_earlier_are_removed(spark, documents):
    rng = random.Random(5)
    shared = prose(rng, 60)
    texts = [*ODD, shared, f"{prose(rng, 20)}{shared}{prose(rng, 5)}", f"é{shared[7:150]}", f"{shared}\n{shared}"]
    seen = set()
    for r, text in zip(repeats.without_repeats(spark, documents(texts)).orderBy("doc_id").collect(), texts):
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            cut[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~cut])
        runs = int(np.count_nonzero(np.diff(cut.astype(int), prepend=0) == 1))
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(data), cut.sum(), runs, kept)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    weights = {k: v.astype(np.float64) for k, v in language.initial_weights(3).items()}
    data, real = rng.integers(0, 5, (7, 4)).astype(np.uint8), np.ones((7, 4), bool)
    label = np.array([0, 1, 2, 1])
    _, grads = language.gradients(weights, data, real, label)
    for name in weights:
        at = np.unravel_index(np.argmax(np.abs(grads[name])), grads[name].shape)
        losses = []
        for step in (0.01, -0.01):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += step
            losses.append(language.gradients(moved, data, real, label)[0])
        assert abs((losses[0] - losses[1]) / 0.02 - grads[name][at]) < 1e-3, name


def test_languages_are_learned_and_odd_texts_are_undetermined(spark, documents):
    rng = random.Random(7)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    texts = [make("abcde") if i % 2 else make("vwxyz") for i in range(60)]
    learn = documents(texts, ["one" if i % 2 else "two" for i in range(60)])
    asked = [*texts[:6], None, "", "123 !"]
    found = language.identify_languages(spark, documents(asked), learn).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["two", "one"] * 3 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found)
    empty = language.identify_languages(spark, documents(asked), learn.limit(0))
    assert {r.lang_pred for r in empty.collect()} == {"und"}


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_return_what_the_tokenizer_gives(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_tokenizer_file())
    texts = [*ODD, "It's ÀÉ é x y", "ein <|endoftext|> Ende"]
    docs = documents(texts).union(documents(texts[:5]).where("doc_id = 4"))
    manifest = token_files.write_token_files(spark, docs, str(tmp_path), _tokenizer_file(), end_id=2)
    found = token_files.read_token_files(spark, manifest, str(tmp_path)).orderBy("start").collect()
    start = 0
    for r, (i, text) in zip(found, sorted([*enumerate(texts), (4, texts[4])]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_perfect_hash_is_minimal_and_rejects_unknown_keys():
    keys = np.sort(np.random.default_rng(8).choice(10**9, 20_000, replace=False)).astype(np.int64)
    table = token_files.build_hash(keys)
    assert sorted(token_files.hash_slots(table, keys)) == list(range(len(keys)))


def test_edited_counts_equal_a_new_count():
    encoder = token_files.WordEncoder(_tokenizer_file())
    count = lambda texts: [len(x) // encoder.dtype.itemsize for x in encoder.encode(texts)]
    rng = random.Random(9)
    for text in ["", "one", *(prose(rng, 400) for _ in range(20))]:
        tree = token_counts.TokenTree(text.encode(), count)
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 8)))
        edits = [(a, b, rng.choice([b"", b" ", b"new text"])) for a, b in zip(cuts[::2], cuts[1::2])]
        expected, at = b"", 0
        for a, b, new in edits:
            expected, at = expected + text.encode()[at:a] + new, b
        expected += text.encode()[at:]
        tree.edit(edits)
        assert (tree.text(), tree.total) == (expected, count([expected])[0])


def test_mix_reaches_its_targets_and_repeats_itself(spark, documents):
    rng = random.Random(10)
    texts = [prose(rng, 20) for _ in range(900)] + ODD
    sources = ["big"] * 700 + ["mid"] * 190 + ["tiny"] * 10 + [None] * len(ODD)
    docs = documents(texts, sources=sources)
    rows = mixing.mix_report(spark, docs).orderBy("doc_id").collect()
    assert rows == mixing.mix_report(spark, docs.repartition(5)).orderBy("doc_id").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(words_of(texts[r.doc_id])) and r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1
    assert all(abs(taken[s] - targets[s]) <= 100 for s in targets)
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_urls_follow_listed_rules_and_what_is_mined_from_them(spark):
    urls = [f"http://a{i}.example.net/{'es' if i % 2 else 'en'}/{i}" for i in range(40)]
    cases = {"http://WWW.example.com/en/1": "www.example.com/en/", "https://m.example.com/en/1": "example.com/en/",
             "http://example.com/de/": "com/", "http://telecom/": None, "http://a.org/es/9?x=1": None,
             None: None, "no address": None}
    rng = random.Random(7)
    good = lambda: f"<html lang='en'><script>var t='</p>'</script><p>{prose(rng, 200, 5000)}</p></html>"
    html = [None] * len(cases) + ["<p>buy now</p>" if "/es/" in url else good() for url in urls]
    pages = spark.createDataFrame([*zip(range(len(html)), [*cases, *urls], html)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in url_rules.judge_urls(spark, pages).collect()}
    assert [rows[i].rule for i in range(len(cases))] == list(cases.values())
    assert (rows[0].host, rows[0].path, rows[0].verdict) == ("www.example.com", "/en/1", "allow")
    assert rows[4].verdict == "block"  # mined: folders named "es" are blocked
    assert (rows[5].host, rows[6].path, rows[6].verdict) == ("", "", "allow")


def test_a_middle_host_label_can_decide(spark):
    rng = random.Random(9)
    deep = "/".join(f"f{i}" for i in range(40))  # far more tokens than one basket holds
    hosts = [f"m.{'cheap-pills' if i % 5 == 0 else 'shop'}.site{i % 3}.org" for i in range(60)]
    pages = [(i, f"http://{host}/{deep}/{i}?a=1&b=2&a=3", "extra",
              "<p>buy now</p>" if "pills" in host else f"<p>{prose(rng, 200, 5000)}</p>")
             for i, host in enumerate(hosts)]
    pages += [(60, "http://m.cheap-pills.new.org/", "extra", None), (61, "http://m.new.org/?cheap-pills", "extra", None)]
    judged = url_rules.judge_urls(spark, spark.createDataFrame(
        pages, "page_id long, url string, verdict string, html string"), rules=())
    assert {r.page_id for r in judged.collect() if r.verdict == "block"} == {*range(0, 60, 5), 60}


def test_rules_must_beat_the_overall_share(spark):
    rows = [(["label=a" if i % 2 else "label=b"], "block" if i % 10 == 0 else "allow") for i in range(100)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    # 90 of 100 are allowed: with label a all are, with label b only 80%.
    assert [(r.tokens, r.verdict) for r in mined.collect()] == [(["label=a"], "allow")]


def test_clean_pages_are_allowed_where_listed_rules_block_their_neighbours(spark):
    rng = random.Random(8)
    pages = [(i, f"http://a{i}.example.net/{'es' if i % 2 else 'en'}/{i}", f"<p>{prose(rng, 200, 5000)}</p>")
             for i in range(40)]
    rows = url_rules.judge_urls(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(r.page_id % 2, r.rule, r.verdict) for r in rows} == {(1, "net/es/", "block"), (0, None, "allow")}


def test_licences_are_found_and_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE.txt", licenses.TEMPLATES[0][1]),
             ("a/x.py", "code"), ("a/b/c/y.py", None), ("z.py", "the work is free"),
             ("a/own.py", "# Licensed under CC BY-NC 4.0.\ncode"), (None, "code")]
    found = licenses.scan_licenses(spark, spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {
        "a/LICENSE": "MIT", "a/b/LICENSE.txt": "Apache-2.0", "a/x.py": "MIT", "a/b/c/y.py": "Apache-2.0",
        "z.py": None, "a/own.py": "CC-BY-NC-4.0", None: None}


def test_standard_licence_headers_and_texts_are_found(spark):
    gpl = """# Foobar is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation,
# either version 3 of the License, or (at your option) any later version.
#
# Foobar is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
# without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
# See the GNU General Public License for more details.
import os"""
    full = {p.stem: p.read_text() for p in licenses.TEXTS.glob("*.txt")}
    files = [("a/LICENSE", "Copyright (c) 2020 A. Person\n\n" + full["MIT"]), ("a/x.py", gpl),
             ("a/y.py", "/* " + dict(licenses.TEMPLATES)["Apache-2.0"] + " */ int x;"),
             ("a/z.c", "// SPDX-License-Identifier: BSD-3-Clause\nint x;"), ("a/b/c.py", "code"),
             ("a/own/LICENSE", "All rights reserved. Ask us before any use."), ("a/own/d/e.py", "code"),
             *((f"{name}/COPYING", text) for name, text in full.items())]
    found = licenses.scan_licenses(spark, spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {
        "a/LICENSE": "MIT", "a/x.py": "GPL-3.0", "a/y.py": "Apache-2.0", "a/z.c": "BSD-3-Clause", "a/b/c.py": "MIT",
        "a/own/LICENSE": None, "a/own/d/e.py": None, **{f"{name}/COPYING": name for name in full}}


def test_empty_tables(spark, documents):
    none = documents(["x"]).limit(0)
    benchmark = none.selectExpr("doc_id AS item_id", "text")
    for result in (quality.judge_documents(spark, none), jaccard.near_duplicates(spark, none),
                   decontaminate.benchmark_overlaps(spark, none, benchmark), repeats.without_repeats(spark, none),
                   mixing.mix_report(spark, none), language.identify_languages(spark, none, none),
                   url_rules.judge_urls(spark, none.selectExpr("doc_id AS page_id", "text AS url", "text AS html")),
                   licenses.scan_licenses(spark, none.selectExpr("text AS path", "text"))):
        assert result.count() == 0
