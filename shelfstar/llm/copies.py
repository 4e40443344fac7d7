"""Find strings of a fixed number of units (bytes or words) that occur earlier in a corpus.

1. Every string is represented by its anchor, the short gram in it with the smallest hash. Equal
   strings have equal anchors at the same place, and neighbouring strings share one: a run.
2. A string whose anchor occurs once in the corpus has no copy. The other anchors are marked in a
   bit array that grows with their number. Full or not, it only decides how much is compared.
3. Runs are first compared by hashes. If all runs around an anchor are equal, only the first one
   keeps its strings, and no text is sent.
4. Where the runs around an anchor differ, the first of all equal runs sends its text. A bit array
   finds most of the other runs before their text is cut out, a join the rest. A function
   given by the caller finds the first copy of each string in these texts.
5. An anchor with more than ``MOST`` occurrences would make too large a group. Its strings are
   compared one by one, by hashes of the whole string, which Spark combines before it shuffles them.
6. Documents lose the strings around marked anchors that are not listed as first copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.scratch import ship_package, written
from shelfstar.llm.texts import SpanHashes, chunks, mixed, word_hashes

MOST = 10_000
FEWEST_BITS, MOST_BITS = 20, 30
PLACE_BITS = 28
CACHED_BYTES = 150_000  # text for which the arrays made of it stay in a processor's cache


class Strings(NamedTuple):
    """Strings of ``length`` units, with anchors of ``gram`` units."""

    length: int
    gram: int
    words: bool

    @property
    def around(self) -> int:
        """Units that a string can have before or after its anchor."""
        return self.length - self.gram


class Runs(NamedTuple):
    """Runs of neighbouring strings that share an anchor: places in one chunk of documents."""

    row: np.ndarray
    anchor: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, keep: np.ndarray) -> Runs:
        return Runs(*(x[keep] for x in self))


class Marks(NamedTuple):
    """Bit arrays of anchors: those that occur more than once, and those that occur too often."""

    repeated: np.ndarray
    hot: np.ndarray


def units_of(kind: Strings, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, byte offsets, units, unit offsets) of a few documents at a time."""
    for first_row, data, offsets in chunks(column, CACHED_BYTES):
        yield first_row, data, offsets, *(word_hashes(data, offsets, lower=False) if kind.words else (data, offsets))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width + width, np.uint64(2**64 - 1))
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def _anchor_places(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` neighbouring hashes."""
    found, step, low = [np.zeros(0, np.int64)], 2 ** (PLACE_BITS - 1), np.uint64(PLACE_BITS)
    for begin in range(0, len(grams) - width + 1, step):
        part = grams[begin:begin + step + width - 1]
        keyed = (part >> low << low) | np.arange(len(part), dtype=np.uint64)
        found.append((_sliding_minimum(keyed, width) & np.uint64(2**PLACE_BITS - 1)).astype(np.int64) + begin)
    return np.concatenate(found)


def _runs(kind: Strings, hashes: SpanHashes, offsets: np.ndarray) -> Runs:
    grams = hashes.grams(kind.gram)
    at = _anchor_places(grams, kind.around + 1)
    crossing = (offsets[1:, None] - np.arange(1, kind.length)).reshape(-1)
    whole = np.ones(len(at), bool)  # whether the string that starts here lies in one document
    whole[crossing[(crossing >= 0) & (crossing < len(at))]] = False
    joined = whole[1:] & whole[:-1] & (at[1:] == at[:-1])
    first = np.flatnonzero(whole & ~np.append(False, joined)[:len(at)])
    last = np.flatnonzero(whole & ~np.append(joined, False)[:len(at)])
    return Runs(np.searchsorted(offsets, first, "right") - 1, mixed(grams[at[first]]), at[first], first, last)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - (len(bits).bit_length() + 2))
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bits(keys: DataFrame) -> np.ndarray:
    """Bit array of the leading bits of the column ``key``, with some 16 bits for each."""
    size = min(MOST_BITS, max(FEWEST_BITS, (16 * keys.count()).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - size) + 1
    rows = (keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    bits = np.zeros((2**size // 32_768, 4096), np.uint8)
    for r in rows.toLocalIterator():
        bits[r.bucket - 1] = np.frombuffer(r.bits, np.uint8)
    return bits.reshape(-1)


def _anchors(kind: Strings):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, units, offsets in units_of(kind, batch.column(0)):
                anchor = _runs(kind, SpanHashes(units), offsets).anchor
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64))], ["key"])
    return find


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Index of the first of all entries that are equal in ``keys``, in order of appearance."""
    by = np.lexsort(keys)
    new = np.ones(len(by), bool)
    new[1:] = np.any([k[by][1:] != k[by][:-1] for k in keys], axis=0)
    return np.sort(by[new])


def _run_hashes(kind: Strings, hashes: SpanHashes, runs: Runs) -> np.ndarray:
    """Hashes of the runs' units and of the place of their anchor in them."""
    return hashes.between(runs.first, runs.last + kind.length) + (runs.at - runs.first).astype(np.uint64)


def _text_key(run, doc_id, begin):
    """What says, of 64 bits, whether a run's text is wanted. Its leading bits differ between places."""
    return run ^ (doc_id << np.uint64(44)) ^ (begin << np.uint64(50))


def _hashed_runs(kind: Strings, marks: Broadcast):
    """(key, run, doc_id, begin, n): hashes of runs, or of single strings around hot anchors."""
    def hashed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for first_row, _, _, units, offsets in units_of(kind, batch.column(1)):
            hashes = SpanHashes(units)
            runs = _runs(kind, hashes, offsets)
            runs = runs.take(_has(marks.value.repeated, runs.anchor))
            hot = _has(marks.value.hot, runs.anchor)
            plain, often = runs.take(~hot), runs.take(hot)
            counts = often.last - often.first + 1
            single = np.repeat(often.first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            row = np.concatenate((plain.row, np.repeat(often.row, counts)))
            yield (np.concatenate((plain.anchor, hashes.between(single, single + kind.length))),
                   np.concatenate((_run_hashes(kind, hashes, plain), np.zeros(len(single), np.uint64))),
                   batch.column(0).to_numpy()[first_row + row],
                   np.concatenate((plain.first, single)) - offsets[row],
                   np.concatenate((plain.last - plain.first + 1, np.ones(len(single), np.int64))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                key, run, doc, begin, n = (np.concatenate(x) for x in zip(*hashed(batch)))
                by = np.lexsort((begin, doc))
                keep = by[_first_of_each(key[by], run[by])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[keep]) for x in (key.view(np.int64), run.view(np.int64), doc, begin, n)],
                    ["key", "run", "doc_id", "begin", "n"])
    return find


def _texts(kind: Strings, marks: Broadcast, wanted: Broadcast):
    """(key, doc_id, begin, before, text): units of wanted runs, without their anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, _, _, units, offsets in units_of(kind, batch.column(1)):
                hashes = SpanHashes(units)
                runs = _runs(kind, hashes, offsets)
                runs = runs.take(_has(marks.value.repeated, runs.anchor) & ~_has(marks.value.hot, runs.anchor))
                doc, begin = batch.column(0).to_numpy()[first_row + runs.row], runs.first - offsets[runs.row]
                keep = _has(wanted.value, _text_key(
                    _run_hashes(kind, hashes, runs), doc.astype(np.uint64), begin.astype(np.uint64)))
                runs, doc, begin = runs.take(keep), doc[keep], begin[keep]
                sizes = runs.last + kind.around - runs.first
                ends = np.append(0, np.cumsum(sizes))
                nth = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
                at = (np.repeat(runs.first, sizes) + nth
                      + kind.gram * (nth >= np.repeat(runs.at - runs.first, sizes)))
                text = pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer((ends * units.itemsize).astype(np.int32)), pa.py_buffer(units[at])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.anchor.view(np.int64)), pa.array(doc), pa.array(begin),
                     pa.array((runs.at - runs.first).astype(np.int32)), text],
                    ["key", "doc_id", "begin", "before", "text"])
    return cut


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by key into tables that hold all rows of their keys."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut or held and held[-1].column(0)[-1].as_py() != key[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


Solver = Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def _solved(solve: Solver):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            for found in solve(table) if len(table) else ():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc_id", "begin", "end"])
    return run


def spread(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a range [begin, end)."""
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


class Copies(NamedTuple):
    """Documents with their first copies, and what tasks need to find the later ones."""

    kind: Strings
    marks: Broadcast
    docs: DataFrame

    def cuts(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (first row, bytes, byte offsets, unit offsets, whether each unit is in a later copy)."""
        parent = pc.list_parent_indices(batch.column(2)).to_numpy()
        begin, end = (x.to_numpy() for x in pc.list_flatten(batch.column(2)).flatten())
        known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        for first_row, data, byte_offsets, units, offsets in units_of(self.kind, batch.column(1)):
            runs = _runs(self.kind, SpanHashes(units), offsets)
            runs = runs.take(_has(self.marks.value.repeated, runs.anchor) & known[first_row + runs.row])
            later = spread(runs.first, runs.last + 1, len(units))
            x, y = np.searchsorted(parent, (first_row, first_row + len(offsets) - 1))
            base, limit = offsets[parent[x:y] - first_row], offsets[parent[x:y] - first_row + 1]
            later &= ~spread(np.minimum(base + begin[x:y], limit), np.minimum(base + end[x:y], limit), len(units))
            later = np.flatnonzero(later)
            yield first_row, data, byte_offsets, offsets, spread(later, later + self.kind.length, len(units))


def find_copies(spark: SparkSession, docs: DataFrame, kind: Strings, solve: Solver, most: int = MOST) -> Copies:
    """Search ``docs`` (doc_id, text) for copies; ``docs`` of the result has (doc_id, text, stays).

    ``solve`` gets a table (key, doc_id, begin, before, text) with all different runs of some keys,
    in order of key, doc_id and begin. It yields (doc_id, begin, end): ranges of places where
    strings start that are first copies.
    """
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    known, context = docs.where("doc_id IS NOT NULL"), spark.sparkContext
    counts = written(spark, known.select("text").mapInArrow(_anchors(kind), "key long")
                     .groupBy("key").count().where("count > 1"))
    marks = context.broadcast(Marks(_bits(counts), _bits(counts.where(F.col("count") > most))))
    runs = known.mapInArrow(_hashed_runs(kind, marks), "key long, run long, doc_id long, begin long, n long")
    runs = runs.repartition("key").groupBy("key", "run").agg(F.min(F.struct("doc_id", "begin", "n")).alias("first"))
    runs = written(spark, runs.select(
        "run", "first.*", (F.count("*").over(Window.partitionBy("key")) > 1).alias("differ")))
    wanted = context.broadcast(_bits(runs.where("differ").select(F.col("run").bitwiseXOR(
        F.shiftleft("doc_id", 44)).bitwiseXOR(F.shiftleft("begin", 50)).alias("key"))))
    texts = known.mapInArrow(_texts(kind, marks, wanted), "key long, doc_id long, begin long, before int, text binary")
    texts = texts.join(runs.where("differ").select("doc_id", "begin"), ["doc_id", "begin"], "left_semi")
    texts = texts.select("key", "doc_id", "begin", "before", "text")
    stays = written(spark, texts.repartition("key").sortWithinPartitions("key", "doc_id", "begin")
                    .mapInArrow(_solved(solve), "doc_id long, begin long, end long"))
    stays = stays.union(runs.where("NOT differ").select("doc_id", "begin", F.col("begin") + F.col("n")))
    stays = stays.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("stays"))
    return Copies(kind, marks, docs.join(stays, "doc_id", "left").select("doc_id", "text", "stays"))
