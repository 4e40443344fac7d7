"""Remove byte strings that occur earlier in the corpus, across and within documents.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts earlier. Where the
stretches of text around one gram differ (see ``copies``), the stretches of some grams form a
collection, with a short code in place of each gram, which all its strings hold. Its suffixes are
sorted column by column, for many short texts instead of one long one; those that share a string's
length are copies of it, of which the first one stays.

Defined results for odd input: null and empty texts have nothing to remove, texts shorter than
``LENGTH`` stay whole, what stays of one row also stays of other rows with its id, documents
without an id are neither searched nor changed, extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfstar.llm.copies import MOST, Copies, Strings, find_copies
from shelfstar.llm.suffixes import first_strings

LENGTH = 100
BYTES = Strings(LENGTH, gram=66, words=False)


def _codes(numbers: np.ndarray) -> np.ndarray:
    """Equally long codes of numbers, of the seven bytes from 248 on, which UTF-8 never has."""
    width = 1
    while 7**width <= numbers.max(initial=0):
        width += 1
    return (248 + numbers[:, None] // 7 ** np.arange(width) % 7).astype(np.uint8)


def _first_copies(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places [begin, end) of strings without an earlier copy, found in sorted suffixes."""
    key, doc, start, before = (table.column(i).to_numpy() for i in range(4))
    size = pc.binary_length(table.column(4)).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint8)
    codes = _codes(np.unique(key, return_inverse=True)[1])
    ends, width = np.append(0, np.cumsum(size)), codes.shape[1]
    data = np.insert(data, np.repeat(ends[:-1] + before, width), codes.reshape(-1))
    since = np.full(len(size), -1)  # where each stretch's open run of first copies begins
    for text, at in first_strings(data, ends + width * np.arange(len(ends)), BYTES.around + width):
        stays = np.zeros(len(size), bool)
        stays[text] = True
        ended = np.flatnonzero(~stays & (since >= 0))
        yield doc[ended], (start + since)[ended], start[ended] + at
        since[ended] = -1
        since[stays & (since < 0)] = at
    still = np.flatnonzero(since >= 0)
    yield doc[still], (start + since)[still], (start + size)[still] - BYTES.around + 1


def _cleaned(found: Copies):
    """Cut later copies out of each text: counts, and the text that is left."""
    kind, marks = found.kind, found.marks

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets, _, cut in Copies(kind, marks, None).cuts(batch):
                opens = cut & ~np.append(False, cut[:-1])[:len(cut)]
                inner = offsets[:-1][offsets[:-1] < len(data)]
                opens[inner] = cut[inner]
                removed, spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (cut, opens))
                left = data[~cut].tobytes()
                ends = offsets - np.append(0, np.cumsum(removed))
                kept = [left[a:b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_row, len(kept)), pa.array(np.diff(offsets)), pa.array(removed),
                     pa.array(spans), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                     pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return clean


def without_repeats(spark: SparkSession, docs: DataFrame, most: int = MOST) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every document.

    Groups of stretches around one gram have ``most`` members at most; larger ones are split.
    """
    found = find_copies(spark, docs, BYTES, _first_copies, most)
    return found.docs.mapInArrow(
        _cleaned(found), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
