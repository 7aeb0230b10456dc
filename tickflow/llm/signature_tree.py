"""Signature trees: find linked sets without comparing all pairs.

A set's signature is a bitmap of its hashed members.  Nodes above the sets hold the OR
of their bitmaps and the range of their sizes, which bound the overlap of any two sets
below them.  A dual traversal walks pairs of nodes and turns back where the largest
possible overlap is too small, or where everything below is already connected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEAF, FAN = 16, 4


def signature_bits(size: float) -> int:
    """Bitmap width for sets of this size: a power of two, at least twice the size."""
    return 1 << int(np.clip(np.ceil(np.log2(max(2 * size, 64))), 6, 16))


def signature(members: np.ndarray, width: int) -> np.ndarray:
    """Bitmap of 64-bit hashes as 64-bit words.  Halves can be ORed to get a narrower one."""
    flags = np.zeros(width, dtype=np.uint8)
    flags[(members & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def fold(bits: np.ndarray, width: int) -> np.ndarray:
    while len(bits) * 64 > width:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def _possible(cap: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``total`` size together that share ``cap`` members at most can link."""
    return 100 * cap >= percent * (total - cap)


def link_groups(
    bits: np.ndarray, sizes: np.ndarray, percent: int, linked: Callable[[int, int], bool] | None = None
) -> np.ndarray:
    """Group number of each set: sets joined by links share one.

    ``bits`` has a row of bitmap words per set.  ``linked`` decides a pair that the
    bitmaps allow; without it such pairs count as links, which can only join too much.
    """
    order = np.lexsort((bits[:, 0], sizes))
    bits, sizes = bits[order], sizes[order].astype(np.int64)
    group = np.arange(len(order))
    # Members of a set that share a bit with another of its members.
    extra = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)

    edges = [*range(0, len(order), LEAF), len(order)]
    levels = []
    while True:
        low = np.array(edges[:-1])
        levels.append(
            (edges, np.bitwise_or.reduceat(bits, low), sizes[low], np.maximum.reduceat(sizes, low), np.maximum.reduceat(extra, low))
        )
        if len(low) <= 1:
            break
        edges = [*edges[:-1:FAN], len(order)]

    def compare(a: slice, b: slice) -> None:
        x, y = bits[a], bits[b]
        both = np.bitwise_count(x[:, None, :] & y[None, :, :]).sum(2, dtype=np.int64)
        cap = both + np.minimum(extra[a][:, None], extra[b][None, :])
        cap = np.minimum(cap, np.minimum(sizes[a][:, None], sizes[b][None, :]))
        fits = _possible(cap, sizes[a][:, None] + sizes[b][None, :], percent)
        for i, j in zip(*np.nonzero(fits), strict=True):
            i, j = i + a.start, j + b.start
            if i < j and group[i] != group[j] and (linked is None or linked(int(order[i]), int(order[j]))):
                group[group == group[j]] = group[i]

    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        level, a, b = stack.pop()
        edges, joined, least, most, surplus = levels[level]
        if a != b:
            cap = int(np.bitwise_count(joined[a] & joined[b]).sum()) + int(min(surplus[a], surplus[b]))
            cap = min(cap, int(most[a]), int(most[b]))
            if not _possible(cap, max(least[a], cap) + max(least[b], cap), percent):
                continue
        left, right = slice(edges[a], edges[a + 1]), slice(edges[b], edges[b + 1])
        first = group[left.start]
        if (group[left] == first).all() and (group[right] == first).all():
            continue
        if level == 0:
            compare(left, right)
            continue
        below = len(levels[level - 1][2])
        left_kids = range(a * FAN, min((a + 1) * FAN, below))
        right_kids = range(b * FAN, min((b + 1) * FAN, below))
        pairs = [(i, j) for i in left_kids for j in right_kids if i <= j]
        stack += [(level - 1, i, j) for i, j in sorted(pairs, key=lambda p: p[0] - p[1])]
    result = np.empty_like(group)
    result[order] = group
    return result
