"""Words and rolling hashes of whole Arrow text columns, as NumPy arrays.

A hash of values v[i..j) is sum(v[t] * BASE**(t-i)) modulo 2**64, taken from one running sum, so that
every window of a text costs the same few operations however long the window is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLOCK = 1 << 20
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)

# Bytes that separate words: tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[int(base)] = known
    return known[:n]


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end) for each pair."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(UNBASE, len(values) + 1)[starts])


def windows_hash(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; empty if there are fewer."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(UNBASE, n))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins, with the end last."""
    data = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset: data.offset + len(data) + 1]
    held = data.buffers()[2]
    held = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return held[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of about ``limit`` bytes of text, to bound memory; a long text stands alone."""
    for batch in batches:
        column = batch.column(text)
        sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


class Words:
    """The words of several texts: where they start and end, their hashes, and each text's first word."""

    def __init__(self, column: pa.Array, lower: bool = False):
        data, offsets = text_bytes(column)
        self.data = LOWER[data] if lower else data
        inside = ~IS_SPACE[data]
        after = np.zeros(len(data) + 1, bool)   # a word can't go on over this place
        after[offsets] = True
        after[:-1] |= ~inside
        before = np.zeros(len(data) + 1, bool)
        before[offsets] = True
        before[1:] |= ~inside
        self.starts = np.flatnonzero(inside & before[:-1])
        self.ends = np.flatnonzero(inside & after[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            out = np.empty(len(self.starts), np.uint64)
            at = 0
            while at < len(out):
                upto = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + BLOCK, "right")))
                low, high = self.starts[at], self.ends[upto - 1]
                out[at:upto] = spans_hash(BYTE_VALUES[self.data[low:high]], self.starts[at:upto] - low, self.ends[at:upto] - low)
                at = upto
            self._hashes = out
        return self._hashes

    def text_of(self, items: int) -> np.ndarray:
        """For the first ``items`` words, the number of the text that holds each."""
        return np.repeat(np.arange(len(self.counts)), self.counts)[:items]

    def whole(self, length: int) -> np.ndarray:
        """For each place where ``length`` words can start, whether they all lie in one text."""
        n = max(0, len(self.starts) - length + 1)
        return np.arange(n) + length <= self.first[1:][self.text_of(n)]


def mask_spans(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie within ``length`` places of one of the starts."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
