"""A tree of token bitmaps that finds the pairs of sets which can be similar enough."""

from __future__ import annotations

import numpy as np

FANOUT = 16
BITS = 1024
_PAIRS_AT_ONCE = 1 << 12


def long_bitmap(hashes: np.ndarray) -> bytes:
    """A bitmap of one set with 8 to 16 bits for each token, and at least ``BITS`` in all."""
    size = max(BITS, 1 << (8 * len(hashes)).bit_length())
    flags = np.zeros(size, np.uint8)
    flags[(hashes >> np.uint64(17)).astype(np.int64) % size] = 1
    return np.packbits(flags, bitorder="little").tobytes()


def folded(bitmap: bytes, width: int) -> np.ndarray:
    """The same set's bitmap of only ``width`` bits, as 64-bit words."""
    return np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width // 64))


def widths(size: int, percent: int, token_bits: int = 2) -> list[int]:
    """The bitmap widths at which a set of ``size`` tokens is compared with others.

    The last one has ``token_bits`` (8 at most) or more for each token, so that the bitmap doesn't fill up. The
    others are those of smaller sets that can be similar to this one. So any two similar sets meet
    at one width at least.
    """
    low, high = ((token_bits * n - 1).bit_length() for n in (max(1, -(-size * percent // 100)), size))
    return sorted({max(BITS, 1 << k) for k in range(low, high + 1)})


def can_be_similar(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> bool:
    """Whether two sets with these long bitmaps can reach the similarity; never false for a pair that does."""
    words = min(len(a), len(b)) // 8
    bits_a, bits_b = (folded(x, 64 * words) for x in (a, b))
    slack = min(size_a - int(np.bitwise_count(bits_a).sum()), size_b - int(np.bitwise_count(bits_b).sum()))
    shared = int(np.bitwise_count(bits_a & bits_b).sum()) + slack
    return (100 + percent) * shared >= percent * (size_a + size_b)


class _Level:
    """Nodes side by side: OR of the bitmaps below, smallest and largest size, and slack.

    The slack of a set is its size less its bitmap's ones. Two sets share at most as many
    tokens as their bitmaps share ones, plus the smaller slack.
    """

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, slack: np.ndarray):
        self.bits, self.low, self.high, self.slack = bits, low, high, slack

    def parents(self) -> _Level:
        at = np.arange(0, len(self.low), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at),
                      np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.slack, at))

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set below node ``a`` can reach the similarity with one below ``b``."""
        shared = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64)
        shared = np.minimum(shared + np.minimum(self.slack[a], self.slack[b]), np.minimum(self.high[a], self.high[b]))
        return (100 + percent) * shared >= percent * (self.low[a] + self.low[b])


def similar_pairs(sizes: np.ndarray, bits: np.ndarray, groups: np.ndarray, percent: int):
    """Yield arrays (i, j) of all pairs whose Jaccard similarity can be ``percent`` or more.

    No pair that reaches it is missing. Pairs of the same ``groups`` value are left out.
    The sets are ordered by size and joined into nodes of ``FANOUT``; the tree is then
    walked against itself from the root, dropping pairs of nodes that cannot hold a pair.
    """
    order = np.lexsort((groups, sizes))
    sizes, bits, groups = sizes[order].astype(np.int64), bits[order], groups[order]
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].parents())
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    step = np.arange(FANOUT)
    while stack:
        depth, a, b = stack.pop()
        if len(a) > _PAIRS_AT_ONCE:
            stack += [(depth, a[k:k + _PAIRS_AT_ONCE], b[k:k + _PAIRS_AT_ONCE]) for k in range(0, len(a), _PAIRS_AT_ONCE)]
            continue
        if depth:
            keep = levels[depth].possible(a, b, percent)
            a, b = a[keep], b[keep]
            below = len(levels[depth - 1].low)
            a, b = (np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(a)),
                    np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(step, FANOUT * len(b)))
            keep = (a <= b) & (b < below)
            if len(a):
                stack.append((depth - 1, a[keep], b[keep]))
            continue
        keep = groups[a] != groups[b]
        a, b = a[keep], b[keep]
        keep = levels[0].possible(a, b, percent)
        if keep.any():
            yield order[a[keep]], order[b[keep]]
