"""Remove passages that occur earlier in the corpus, found in suffix trees split by prefixes.

A word is removed if a window of ``LENGTH`` words that covers it also starts earlier. Suffixes of
documents are put into trees at places chosen by content, so that every window holds such a place
and equal windows hold it at the same word (see ``copies``).

* The suffixes are split by their first words. A prefix of ``PREFIX`` words heads a group that fits
  in memory. One with too many suffixes is lengthened to a whole window, where no tree is needed.
* Each group's tree grows by one word a round, for all groups of a task at once. A second tree
  holds the words in front of the suffixes, read backwards.
* A node of the first tree and one of the second are the two ends of a repeat. If they are a
  window's length apart, the leaves that share both hold equal windows, of which the first stays.
* A group in which all suffixes are equal for a window's length has no branches, so that its
  words need not be sent.

Defined results for odd input: null and empty texts have no words, texts with fewer than ``LENGTH``
words stay whole, what stays of one row also stays of other rows with its id, documents without an
id are neither searched nor changed, extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfstar.llm.copies import MOST, Copies, Strings, find_copies, spread
from shelfstar.llm.texts import word_spans

LENGTH = 20
PREFIX = 10
WORDS = Strings(LENGTH, gram=PREFIX, words=True)


def _grown(nodes: np.ndarray, words: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Nodes one word further down: leaves stay together while node and next word are equal.

    Nodes have numbers from 0. Leaves that end get -1.
    """
    out = np.full(len(nodes), -1)
    by = np.flatnonzero(there)
    by = by[np.lexsort((words[by], nodes[by]))]
    new = np.ones(len(by), np.int64)
    new[1:] = (nodes[by][1:] != nodes[by][:-1]) | (words[by][1:] != words[by][:-1])
    out[by] = np.cumsum(new) - 1
    return out


def _first_windows(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places [begin, end) of windows without an earlier copy."""
    key, doc, begin, before = (table.column(i).to_numpy() for i in range(4))
    before = before.astype(np.int64)
    size = pc.binary_length(table.column(4)).to_numpy().astype(np.int64) // 8
    words = np.append(np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint64), np.uint64(0))
    prefix = np.cumsum(size) - size + before  # the first word after each suffix's prefix
    groups = np.unique(key, return_inverse=True)[1]
    fronts = [groups]
    for depth in range(1, WORDS.around + 1):
        there = (before >= depth) & (fronts[-1] >= 0)
        fronts.append(_grown(fronts[-1], words[np.where(there, prefix - depth, -1)], there))
    nodes = groups
    for depth in range(WORDS.around + 1):
        if depth:
            there = (size - before >= depth) & (nodes >= 0)
            nodes = _grown(nodes, words[np.where(there, prefix + depth - 1, -1)], there)
        front = fronts[WORDS.around - depth]
        whole = np.flatnonzero((nodes >= 0) & (front >= 0))
        first = whole[np.unique(nodes[whole] * (len(nodes) + 1) + front[whole], return_index=True)[1]]
        start = begin[first] + before[first] - (WORDS.around - depth)
        yield doc[first], start, start + 1


def _cleaned(found: Copies):
    """Cut later copies out of each text: counts, and the words that are left."""
    kind, marks = found.kind, found.marks

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets, rows, cut in Copies(kind, marks, None).cuts(batch):
                starts, ends, _ = word_spans(data, offsets)
                stays = np.flatnonzero(~cut)
                removed = np.diff(np.append(0, np.cumsum(cut))[rows])
                # A word that another one of its document follows keeps the byte behind it, as a space.
                row = np.repeat(np.arange(len(removed)), np.diff(rows))[stays]
                more = np.append(row[1:] == row[:-1], False)[:len(stays)]
                text = data.copy()
                text[ends[stays[more]] + 1] = ord(" ")
                left = spread(starts[stays], ends[stays] + 1 + more, len(data))
                sizes = np.append(0, np.cumsum(left))[offsets]
                text = text[left].tobytes()
                kept = [text[a:b] for a, b in zip(sizes[:-1], sizes[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_row, len(kept)), pa.array(np.diff(rows)), pa.array(removed),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])
    return clean


def without_repeated_passages(spark: SparkSession, docs: DataFrame, most: int = MOST) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept) of every document.

    ``kept`` has the words that stay, joined by single spaces. A prefix heads a group of ``most``
    suffixes at most.
    """
    found = find_copies(spark, docs, WORDS, _first_windows, most)
    return found.docs.mapInArrow(
        _cleaned(found), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
