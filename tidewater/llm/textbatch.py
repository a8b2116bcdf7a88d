"""Vectorised text measures over Arrow batches.

The operators that must look at every byte of a corpus read it as Arrow
batches and work on the raw UTF-8 buffer with numpy, a few megabytes at a
time, so a task's memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, CR.
SPACES = b" \t\n\v\f\r"
#: Text bytes handled at once, unless one text alone is longer.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def lower_ascii() -> np.ndarray:
    """A byte table that maps A-Z to a-z and leaves the rest."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        size = max(size, SLICE_BYTES + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 16 * SLICE_BYTES:
            _powers[base] = known
    return known[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """Some consecutive texts of a batch: their bytes and where each begins."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first = first          # row of the batch that the first text is
        self.data = data            # UTF-8 bytes of all texts, without gaps
        self.offsets = offsets      # len(self) + 1 positions in data
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are set in a mask over ``data``."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray,
                   table: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the byte strings [start, end) of ``data``.

        Equal strings have equal hashes wherever they lie. ``table`` maps bytes
        first, for example to lower case.
        """
        sums = self._running_sums(table)
        back = _power_table(_INVERSE, len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def hash_runs(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` bytes, across texts too."""
        sums = self._running_sums(None)
        back = _power_table(_INVERSE, len(self.data) + 1)[:len(self.data) - size + 1]
        return mix((sums[size:] - sums[:-size]) * back + np.uint64(size))

    def _running_sums(self, table: np.ndarray | None) -> np.ndarray:
        if self._sums is None:
            coded = _BYTES[self.data if table is None else table[self.data]]
            coded *= _power_table(_BASE, len(self.data) + 1)[:len(coded)]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(coded, dtype=np.uint64)))
        return self._sums

    def words(self, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every run of bytes without a separator."""
        apart = np.zeros(256, dtype=bool)
        apart[list(separators)] = True
        inside = ~apart[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(begins)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, start, side="right") - 1


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and the text of each.

    A text with fewer words, but at least one, gives its whole sequence as one.
    """
    n = len(words)
    salts = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    if n >= size:
        total = words[:n - size + 1] * salts[0]
        for i in range(1, size):
            total += words[i:n - size + 1 + i] * salts[i]
        whole = owner[:n - size + 1] == owner[size - 1:]
        out, of = mix(total[whole]), owner[:n - size + 1][whole]
    else:
        out, of = np.zeros(0, np.uint64), np.zeros(0, owner.dtype)
    if n:
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        count = np.diff(np.concatenate((first, [n])))
        short = first[count < size]
        left = count[count < size]
        total = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            there = left > i
            total[there] += words[short[there] + i] * salts[i]
        extra = mix(total + left.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        if len(extra):
            out, of = np.concatenate((out, extra)), np.concatenate((of, owner[short]))
            order = np.argsort(of, kind="stable")
            out, of = out[order], of[order]
    return out, of
