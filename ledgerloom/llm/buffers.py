"""Texts of an Arrow batch as one byte buffer, with word and window hashes in numpy.

Hashes are polynomials modulo 2**64 over random codes, so the hash of any
stretch follows from two prefix sums.  They depend on content alone and are
the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20  # of text that is worked on at once; a longer text is a part of its own
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(20240607).integers(1, 1 << 64, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Part:
    """Rows ``first`` to ``first + rows`` of a batch: their bytes and where each text starts."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def parts(column: pa.BinaryArray, size: int = PART_BYTES) -> Iterator[Part]:
    """Split a binary column without nulls into parts of about ``size`` bytes."""
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Part(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    out = hashes ^ (hashes >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    return out ^ (out >> np.uint64(33))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Stretches:
    """Hashes of any stretches of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes)), out=self.sums[1:])
        self.back = powers(INVERSE, len(codes) + 1)

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def windows(self, size: int) -> np.ndarray:
        """The raw hash of every stretch of ``size``."""
        count = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:count]) * self.back[:count]


@dataclass
class Words:
    """Words of a part, by default between ASCII white space."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return mixed(Stretches(CODES[data]).raw(self.starts, self.ends))


def words(part: Part, apart: np.ndarray = SPACE) -> Words:
    """Runs of bytes that ``apart`` does not mark."""
    inside = ~apart[part.data]
    edges = np.zeros(len(inside) + 1, bool)  # a text's first byte never continues a word
    edges[part.offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edges[1:-1]
    closes[:-1] &= ~inside[1:] | edges[1:-1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.offsets))


def numbered(data: np.ndarray, found: Words) -> tuple[pa.BinaryArray, np.ndarray]:
    """The distinct words and, for each word, its place among them."""
    lengths = found.ends - found.starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    letters = data[np.repeat(found.starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    column = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
    coded = column.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of every window of ``size``."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Anchors:
    """Runs of windows that chose the same anchor."""

    lows: np.ndarray  # start of the first window of each run
    highs: np.ndarray  # start of the last one
    seeds: np.ndarray  # hash of the anchor's content


def anchors(stretches: Stretches, first: np.ndarray, window: int, seed: int) -> Anchors:
    """Winnow the windows of ``window`` units that lie inside one text.

    Every window chooses the least hash among the runs of ``seed`` units in
    it, the leftmost of equals.  The choice depends on the window's content
    alone, so equal windows choose equal anchors at the same place in them.
    ``first`` holds the first unit of each text and the end of the last.
    """
    units = len(stretches.sums) - 1
    if units < window:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none.astype(np.uint64))
    grams = mixed(stretches.windows(seed))
    low = np.uint64(0xFFFFFFFF)
    owner = (sliding_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - seed + 1) & low).astype(np.int64)
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(ends[: len(owner)] - np.arange(len(owner)) >= window)
    chosen = owner[starts]
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(new[1:], len(starts)) - 1
    return Anchors(starts[new], starts[last[: len(new)]], grams[chosen[new]])


def covered(starts: np.ndarray, size: int, units: int) -> np.ndarray:
    """Which of ``units`` units lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(units + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0
