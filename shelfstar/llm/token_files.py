"""Write documents as token-id files with a keyed index, and read them back.

A data set is a folder of shards in ascending doc_id order. A shard has two files:

* ``.ids``: the raw ids of its documents, one after another, as little-endian unsigned
  integers of 16 bits, or of 32 where the vocabulary needs them.
* ``.idx``: a NumPy archive with each document's key and end, and a minimal perfect hash
  from key to document. Each level of the hash is a bit array in which a bit is set where
  exactly one key lands; the other keys go on to the next level. A key's slot is the
  number of set bits before its own. A stored fingerprint tells unknown keys apart.
  A lookup reads a fixed number of entries, whatever the shard's size.

Each task writes files under names of its own, and only files that a finished task
reports are listed in the manifest. So repeated or lost tasks leave no half shard in use.
Files are opened through Arrow's file systems, which reach local and shared folders
and object stores by their URI.

Defined results for odd input: a null text is an empty one and holds the end id only;
repeated keys are stored next to each other, and a lookup gives the first and their number;
documents without a key come first and are reached by position only; no documents give an
empty manifest; extra columns are ignored.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.scratch import ship_package, written
from shelfstar.llm.texts import mixed

MANIFEST = "shard int, file string, wide boolean, n_docs long, n_tokens long"
KNOWN_WORDS = 1_500_000
LOAD = 1.3
_encoders: dict[tuple, "WordEncoder"] = {}


class _Known(dict):
    """Ids by word; words beyond the limit are held for one batch only."""

    def __init__(self) -> None:
        self.passing: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        return self.passing[word]


class WordEncoder:
    """Encode texts word by word, each distinct word once.

    Only for tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.wide = self.tokenizer.get_vocab_size() > 65_536
        self.dtype = np.dtype("<u4" if self.wide else "<u2")
        self.known = _Known()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        known = self.known
        fresh = self._encode_words([w for w in set().union(*split) if w not in known])
        if len(self.known) < KNOWN_WORDS:
            self.known.update(fresh)
            fresh = {}
        self.known.passing = fresh
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words as one text, and tell their ids apart by where each begins."""
        if not words:
            return {}
        texts = [w.decode() for w in words]
        found = self.tokenizer.encode("\n".join(texts), add_special_tokens=False)
        begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
        ids = np.array(found.ids, self.dtype)
        at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        cut = (np.searchsorted(at, begin) * self.dtype.itemsize).tolist()
        packed = ids.tobytes()
        return {w: packed[a:b] for w, a, b in zip(words, cut, cut[1:])}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The process's encoder for a file; its known words serve all tasks that follow."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _batches_of_text(column: pa.Array, most: int = 1_000_000) -> Iterator[list[bytes]]:
    texts, size = [], 0
    for value in column:
        texts.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(texts[-1])
        if size >= most:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def build_hash(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Minimal perfect hash of distinct 64-bit keys: bits of all levels, their sizes and ranks."""
    levels, sizes, rest = [], [], keys.view(np.uint64)
    while len(rest):
        size = int(len(rest) * LOAD / 64 + 1) * 64
        at = mixed(rest + np.uint64(len(sizes) + 1)) % np.uint64(size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        sizes.append(size)
        rest = rest[~alone[at]]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
    return {"bits": words, "sizes": np.array(sizes, np.int64), "ranks": ranks}


def hash_slots(index, keys: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1 where no level has a bit for it."""
    keys = np.ascontiguousarray(keys).view(np.uint64)
    slots, begin = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(index["sizes"]):
        at = (mixed(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64) + begin
        word, bit = index["bits"][at >> 6], (at & 63).astype(np.uint64)
        hit = (slots < 0) & ((word >> bit) & np.uint64(1)).astype(bool)
        before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[hit] = (index["ranks"][at >> 6] + before)[hit]
        begin += size
    return slots


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(np.ascontiguousarray(keys).view(np.uint64) ^ np.uint64(0x5BD1E995)) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray, valid: np.ndarray, ends: np.ndarray) -> bytes:
    """The ``.idx`` file of documents with sorted ``keys``, whose ids end at ``ends``."""
    distinct, first, copies = np.unique(keys[valid], return_index=True, return_counts=True)
    table = build_hash(distinct)
    slots = hash_slots(table, distinct)
    by_slot = {"documents": first + np.flatnonzero(valid)[:1].sum(), "copies": copies,
               "fingerprints": fingerprints(distinct)}
    for name, values in by_slot.items():
        table[name] = np.zeros(len(distinct), values.dtype)
        table[name][slots] = values
    out = io.BytesIO()
    np.savez(out, keys=keys, valid=valid, ends=ends, **table)
    return out.getvalue()


def locate(index, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First document and number of documents of each key; -1 and 0 for unknown keys."""
    slots = hash_slots(index, keys)
    known = slots >= 0
    known[known] = index["fingerprints"][slots[known]] == fingerprints(keys[known])
    at = np.where(known, slots, 0)
    if not len(index["documents"]):
        return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
    return (np.where(known, index["documents"][at], -1), np.where(known, index["copies"][at], 0))


def _shard_writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_encoder(tokenizer_file)
        store, root = pa.fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}"
        keys, valid, counts = [], [], []
        end = np.array([end_id], encoder.dtype).tobytes()
        out = None
        for batch in batches:
            column = batch.column(0)
            keys.append(column.fill_null(0).to_numpy().astype(np.int64))
            valid.append(column.is_valid().to_numpy(zero_copy_only=False))
            if out is None and len(batch):
                out = store.open_output_stream(f"{root}/{name}.ids")
            for texts in _batches_of_text(batch.column(1)):
                for ids in encoder.encode(texts):
                    out.write(ids)
                    out.write(end)
                    counts.append(len(ids) // encoder.dtype.itemsize + 1)
        if out is None:
            return
        out.close()
        ends = np.cumsum(np.array(counts, np.int64))
        with store.open_output_stream(f"{root}/{name}.idx") as index:
            index.write(build_index(np.concatenate(keys), np.concatenate(valid), ends))
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name],
            "wide": [encoder.wide], "n_docs": [len(counts)], "n_tokens": [int(ends[-1])]})
    return write


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str,
                      end_id: int) -> DataFrame:
    """Encode ``docs`` into shards below ``folder``; returns their manifest, one row a shard."""
    ship_package(spark)
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    store, root = pa.fs.FileSystem.from_uri(uri)
    store.create_dir(root, recursive=True)
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return written(spark, ordered.mapInArrow(_shard_writer(uri, tokenizer_file, end_id), MANIFEST))


def _shard_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                with store.open_input_file(f"{root}/{shard['file']}.idx") as f:
                    index = dict(np.load(io.BytesIO(f.read())))
                keys, valid, ends = index["keys"], index["valid"], index["ends"]
                # Every keyed document is found through the hash; copies follow their first.
                number = np.arange(len(keys))
                first, copies = locate(index, keys[valid])
                nth = number[valid] - np.searchsorted(keys[valid], keys[valid]) - (~valid).sum()
                if np.any(nth >= copies):
                    raise ValueError(f"{shard['file']}: a key is missing from the index")
                number[valid] = first + nth
                starts = np.concatenate(([0], ends[:-1]))[number]
                ends = ends[number]
                width = 4 if shard["wide"] else 2
                checks = np.zeros(len(keys), np.int64)
                with store.open_input_file(f"{root}/{shard['file']}.ids") as f:
                    for i in range(len(keys)):
                        f.seek(int(starts[i]) * width)
                        ids = np.frombuffer(f.read(int(ends[i] - starts[i]) * width), f"<u{width}")
                        checks[i] = zlib.crc32(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys, pa.int64(), mask=~valid),
                    "start": starts + shard["before"], "n_tokens": ends - starts, "ids_crc32": checks})
    return read


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Per document: where its ids begin in the whole data set, their number and checksum."""
    ship_package(spark)
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.withColumn("before", F.coalesce(before, F.lit(0)))
    # One task a shard: spread the manifest's rows, which lie in few files.
    return (shards.repartition(spark.sparkContext.defaultParallelism * 4, "shard")
            .mapInArrow(_shard_reader(uri), "doc_id long, start long, n_tokens long, ids_crc32 long"))
