"""Find equal strings in many short texts by building their sorted suffixes column by column.

All texts are read from their ends at once. Each round puts one symbol of every text into the
Burrows-Wheeler transform of the collection: a suffix with one more symbol in front goes where
the symbol's rank says. The length of the prefix it shares with the suffix before follows from
the smallest shared length since the same symbol was last seen.

The transform and the shared lengths lie in files that each round reads in order and writes
anew. Files stay in memory while they are small. Besides them, memory holds the texts and a few
numbers for each.

Symbols are bytes + 1, and 0 where a text begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import SpooledTemporaryFile, TemporaryFile

import numpy as np

LONGEST = 255
BLOCK = 2**17
IN_MEMORY = 2**26


class Column:
    """A file of bytes, written once and then read in order."""

    def __init__(self, blocks: Iterator[np.ndarray] | list[np.ndarray]):
        self.file = SpooledTemporaryFile(IN_MEMORY)
        for block in blocks:
            self.file.write(block)

    def blocks(self) -> Iterator[np.ndarray]:
        self.file.seek(0)
        while block := self.file.read(BLOCK):
            yield np.frombuffer(block, np.uint8)

    def inserted(self, places: np.ndarray, values: np.ndarray, changed=None, to=None) -> Column:
        """A copy with ``values`` at ``places`` of the copy, then ``to`` at the places ``changed``."""
        older = places - np.arange(len(places))  # bytes of this file in front of each added one

        def merged() -> Iterator[np.ndarray]:
            read = a = 0
            for block in self.blocks():
                begin, read = read + a, read + len(block)
                b = int(np.searchsorted(older, read))
                yield placed(block, begin, a, b)
                a = b
            yield placed(np.zeros(0, np.uint8), read + a, a, len(places))

        def placed(block: np.ndarray, begin: int, a: int, b: int) -> np.ndarray:
            out, stays = np.empty(len(block) + b - a, np.uint8), np.ones(len(block) + b - a, bool)
            stays[places[a:b] - begin] = False
            out[stays] = block
            out[places[a:b] - begin] = values[a:b]
            if changed is not None:
                x, y = np.searchsorted(changed, (begin, begin + len(out)))
                out[changed[x:y] - begin] = to[x:y]
            return out

        return Column(merged())


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least of ``values[low:high + 1]`` for each pair."""
    out = np.empty(len(low), np.uint8)
    by = np.argsort(-low)  # later ranges first, so that the gaps between ranges cost nothing
    pairs = np.stack((low[by], high[by] + 1), axis=1).reshape(-1)
    if len(pairs):
        out[by] = np.minimum.reduceat(np.append(values, np.uint8(255)), pairs)[::2]
    return out


def _extended(symbols: Column, shared: Column, start: np.ndarray, newest: np.ndarray):
    """Where the suffixes at the places ``newest`` go with one more symbol in front.

    Returns (place, shared length, index into ``newest``) in order of place. The index is -1 for
    a suffix that is there already and only gets a new neighbour.
    """
    seen = np.zeros(256, np.int64)
    # Each symbol's last entry so far: symbol, least shared length since the one before, newest or not.
    past = np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.int64)
    found, begin = [], 0
    for symbol, common in zip(symbols.blocks(), shared.blocks()):
        old = len(past[0])
        a, b = np.searchsorted(newest, (begin, begin + len(symbol)))
        new = np.concatenate((past[2], newest[a:b] - begin + old))
        begin += len(symbol)
        added = np.bincount(symbol, minlength=256)
        symbol, common = np.concatenate((past[0], symbol)), np.concatenate((past[1], common))
        counts = added + (seen > 0)
        head = np.cumsum(counts) - counts
        order = np.argsort(symbol, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        kind = symbol[new]
        r = rank[new[kind > 0]].astype(np.int64)
        kind = kind[kind > 0]
        r = np.sort(np.concatenate((r, r[r + 1 < (head + counts)[kind]] + 1)))
        r = r[np.diff(r, prepend=-1) > 0]
        r = r[order[r] >= old]
        at = order[r]
        kind = symbol[at]
        follows = r > head[kind]
        low = np.where(follows, order[r - 1] + 1, at)
        is_new = np.zeros(len(symbol), bool)
        is_new[new] = True
        nth = a + np.searchsorted(new[len(past[2]):], at)
        found.append((start[kind] + seen[kind] - (seen[kind] > 0) + r - head[kind],
                      np.where(follows, _range_minimum(common, low, at) + 1, 0),
                      np.where(is_new[at], nth, -1)))
        last = np.sort(order[(head + counts - 1)[counts > 0]])
        past = (symbol[last], np.minimum.reduceat(common, np.append(0, last[:-1] + 1)),
                np.flatnonzero(is_new[last]))
        seen += added
    place, common, nth = (np.concatenate(x) for x in zip(*found))
    by = np.argsort(place)
    return place[by], common[by].astype(np.uint8), nth[by]


def _numbers(n: int) -> np.ndarray:
    """``n`` integers that need not fit in memory."""
    with TemporaryFile() as file:
        return np.memmap(file, np.int64, "w+", shape=(n,))


def first_strings(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (texts, place): texts whose string of ``size`` bytes at that place is in no earlier text.

    Text i is ``data[offsets[i]:offsets[i + 1]]``, of at most ``LONGEST`` bytes, without the byte 255,
    which UTF-8 never has. A string that occurs twice in one text counts as in no earlier text.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    if sizes.max(initial=0) > LONGEST:
        raise ValueError(f"texts may have {LONGEST} bytes at most")
    if sizes.max(initial=0) < size:
        return

    def in_front(text: np.ndarray, length: int) -> np.ndarray:
        at = offsets[text + 1] - length - 1
        return np.where(at >= offsets[text], data[np.maximum(at, 0)] + np.uint8(1), np.uint8(0))

    newest = text = np.arange(n)
    added = in_front(text, 0)
    symbols, shared, total = Column([added]), Column([np.zeros(n, np.uint8)]), np.bincount(added, minlength=256)
    whole, whose = newest[added == 0], text[added == 0]  # places of texts that are in completely
    for length in range(1, int(sizes.max()) + 1):
        start = n + np.cumsum(total) - total - total[0]
        place, common, nth = _extended(symbols, shared, start, newest)
        newest, text = place[nth >= 0], text[nth[nth >= 0]]
        added = in_front(text, length)
        symbols = symbols.inserted(newest, added)
        shared = shared.inserted(newest, added, place, common)
        whole = whole + np.searchsorted(newest - np.arange(len(newest)), whole, "right")
        whole, whose = np.append(whole, newest[added == 0]), np.append(whose, text[added == 0])
        total += np.bincount(added, minlength=256)

    # Suffixes that share ``size`` bytes are one class; the next shorter suffix of each is listed.
    classes, shorter = _numbers(int(total.sum())), _numbers(int(total.sum()))
    goes, begin, count = n + np.cumsum(total) - total - total[0], 0, 0
    for symbol, common in zip(symbols.blocks(), shared.blocks()):
        classes[begin:begin + len(symbol)] = count + np.cumsum(common < size)
        count = int(classes[begin + len(symbol) - 1])
        order = np.argsort(symbol, kind="stable")
        counts = np.bincount(symbol, minlength=256)
        order, kind = order[counts[0]:], symbol[order[counts[0]:]]
        shorter[goes[kind] + np.arange(len(order)) + counts[0] - (np.cumsum(counts) - counts)[kind]] = order + begin
        goes += counts
        begin += len(symbol)
    first = _numbers(count + 1)
    first[:] = n
    for find in (True, False):
        at, text = whole, whose
        for place in range(int(sizes.max()) - size + 1):
            long = sizes[text] - place >= size
            at, text = at[long], text[long]
            if find:
                np.minimum.at(first, classes[at], text)
            else:
                yield text[first[classes[at]] == text], place
            at = shorter[at]
