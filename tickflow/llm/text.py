"""Whole texts as byte arrays: words, word hashes and shingle sets without Python strings.

Arrow hands a text column over as one UTF-8 buffer with row offsets.  The helpers
here find and hash words on that buffer directly, a few megabytes at a time, so
memory does not depend on batch size and a very long text is never copied twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)

# White space of the word rule: space and the control characters tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes (a longer row stands alone).

    Yields (first row, row after the last, bytes, row offsets into them).  Null is empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(27))


class WordHasher:
    """64-bit hashes of the words of many texts at once.

    A word's hash is a polynomial over its bytes, taken as a difference of prefix
    sums.  ``lower`` folds A-Z first.
    """

    def __init__(self, lower: bool = True):
        self.fold = np.arange(256, dtype=np.uint8)
        if lower:
            self.fold[65:91] += 32
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _prepare(self, n: int) -> None:
        if len(self.powers) <= n:
            n = max(n, CHUNK_BYTES) + 1
            for name, factor in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash of each word, its length in bytes, word offsets of the rows)."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        self._prepare(len(data))
        inside = ~SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.fold[data].astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        return hashes, ends - starts, np.searchsorted(starts, offsets)


def _sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    total = np.full(len(parts[0]), len(parts), dtype=np.uint64)
    for part in parts:
        total = mix(total * np.uint64(_BASE) + part)
    return total


def shingle_sets(column: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words gives its whole word sequence as one shingle; a text
    without words gives none.
    """
    for low, high, data, offsets in text_chunks(column):
        words, _, bounds = hasher.words(data, offsets)
        count = len(words) - width + 1
        runs = _sequence_hash([words[i : i + count] for i in range(width)]) if count > 0 else None
        for row in range(high - low):
            first, last = int(bounds[row]), int(bounds[row + 1])
            if last - first >= width:
                yield np.unique(runs[first : last - width + 1])
            elif last > first:
                yield _sequence_hash([words[i : i + 1] for i in range(first, last)])
            else:
                yield np.zeros(0, np.uint64)
