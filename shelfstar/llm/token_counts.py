"""Keep token counts of documents up to date while their texts are edited.

A document's text is cut at white space into leaves of a few hundred bytes. A segment tree
holds the number of tokens of each leaf, and sums of them above. An edit touches one or
more neighbouring leaves; only those are put together, edited and encoded again, with the
leaf before or after when the edit could join a word with its neighbour. Then the sums
above them are updated. The rest of the text is never encoded twice.

Defined results for odd input: null and empty texts count 0 tokens; edits that overlap an
earlier one are ignored; a text without white space is one leaf; repeated rows count alike;
extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfstar.llm.scratch import ship_package
from shelfstar.llm.token_files import word_encoder

LEAF_BYTES = 256
# Mail addresses, and runs of letters and digits that look like numbers or keys.
# Possessive runs that begin at a run's start keep the search linear.
PRIVATE = re.compile(rb"(?<![\w.+-])[\w.+-]++@[\w-]++\.[\w.-]+|\b[A-Za-z_]*+\d\w{5,}+|\b\d{1,3}(?:\.\d{1,3}){3}\b")
_WHITE = re.compile(rb"[ \t-\r]")


class TokenTree:
    """Token counts of one text by leaf, with their sums in a segment tree."""

    def __init__(self, text: bytes, count: Callable[[list[bytes]], list[int]]) -> None:
        self.count = count
        self.encoded = 0
        self.leaves = self._cut(text)
        self.width = 1 << max(len(self.leaves) - 1, 0).bit_length()
        self.sums = [0] * (2 * self.width)
        self.sums[self.width:self.width + len(self.leaves)] = self._counted(self.leaves)
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @staticmethod
    def _cut(text: bytes) -> list[bytes]:
        leaves, start = [], 0
        while start < len(text):
            white = _WHITE.search(text, start + LEAF_BYTES)
            end = white.end() if white else len(text)
            leaves.append(text[start:end])
            start = end
        return leaves or [b""]

    def _counted(self, leaves: list[bytes]) -> list[int]:
        self.encoded += sum(map(len, leaves))
        return self.count(leaves)

    @property
    def total(self) -> int:
        return self.sums[1]

    def text(self) -> bytes:
        return b"".join(self.leaves)

    def edit(self, edits: Iterable[tuple[int, int, bytes]]) -> None:
        """Replace bytes [start, end) of the text as it was before the call; edits are in order."""
        groups: list[tuple[int, int, int, list]] = []  # first leaf, last leaf, offset, edits
        leaf, offset, done = 0, 0, 0
        for start, end, new in edits:
            if start < done:
                continue
            done = end
            # Boundary context: the leaves of the bytes just before and after the edit.
            while leaf < len(self.leaves) - 1 and offset + len(self.leaves[leaf]) < start:
                offset += len(self.leaves[leaf])
                leaf += 1
            last, reach = leaf, offset + len(self.leaves[leaf])
            while last < len(self.leaves) - 1 and reach <= end:
                last += 1
                reach += len(self.leaves[last])
            if groups and leaf <= groups[-1][1]:
                first, upto, begin, own = groups.pop()
                groups.append((first, max(upto, last), begin, [*own, (start, end, new)]))
            else:
                groups.append((leaf, last, offset, [(start, end, new)]))
        for first, last, begin, own in groups:
            old, parts, at = b"".join(self.leaves[first:last + 1]), [], 0
            for start, end, new in own:
                parts += [old[at:start - begin], new]
                at = end - begin
            # The first leaf takes the edited text; the others stay, empty.
            self.leaves[first:last + 1] = [b"".join([*parts, old[at:]])] + [b""] * (last - first)
        for (first, last, _, _), n in zip(groups, self._counted([self.leaves[g[0]] for g in groups])):
            for leaf in range(first, last + 1):
                self._update(leaf, n if leaf == first else 0)

    def _update(self, leaf: int, n: int) -> None:
        node = leaf + self.width
        change = n - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2


def _recounter(tokenizer_file: str, pattern: re.Pattern, mask: bytes):
    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        count = lambda leaves: [len(ids) // encoder.dtype.itemsize for ids in encoder.encode(leaves)]
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                tree = TokenTree(text, count)
                before, tree.encoded = tree.total, 0
                edits = [(m.start(), m.end(), mask) for m in pattern.finditer(text)]
                if edits:
                    tree.edit(edits)
                rows.append((before, len(edits), len(text), tree.encoded, tree.total))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [
                "doc_id", "n_tokens", "n_edits", "n_bytes", "n_bytes_encoded_again", "n_tokens_after"])
    return recount


def count_after_masking(spark: SparkSession, docs: DataFrame, tokenizer_file: str,
                        pattern: re.Pattern = PRIVATE, mask: bytes = b"#") -> DataFrame:
    """Token counts of every document before and after private data in it is masked."""
    ship_package(spark)
    return docs.select("doc_id", "text").mapInArrow(
        _recounter(tokenizer_file, pattern, mask),
        "doc_id long, n_tokens long, n_edits long, n_bytes long, n_bytes_encoded_again long, n_tokens_after long")
