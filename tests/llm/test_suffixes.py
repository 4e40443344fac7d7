"""Strings found in column-wise sorted suffixes, compared with a search by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfstar.llm import suffixes


@pytest.mark.parametrize("block", [7, 64, 2**17])
def test_first_strings_match_a_search_by_hand(monkeypatch, block):
    monkeypatch.setattr(suffixes, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(40):
        size = rng.randrange(1, 6)
        texts = [bytes(rng.choice(b"ab\0\xf4") for _ in range(rng.randrange(30))) for _ in range(rng.randrange(1, 20))]
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        found = suffixes.first_strings(np.frombuffer(b"".join(texts), np.uint8), offsets, size)
        first = {}
        for i, text in enumerate(texts):
            for at in range(len(text) - size + 1):
                first.setdefault(text[at:at + size], i)
        expected = {(i, at) for i, text in enumerate(texts) for at in range(len(text) - size + 1)
                    if first[text[at:at + size]] == i}
        assert {(int(i), at) for rows, at in found for i in rows} == expected


def test_texts_that_are_too_long_are_refused():
    with pytest.raises(ValueError):
        list(suffixes.first_strings(np.zeros(300, np.uint8), np.array([0, 300]), 100))
    assert not list(suffixes.first_strings(np.zeros(0, np.uint8), np.array([0]), 100))
