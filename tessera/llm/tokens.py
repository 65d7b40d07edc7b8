"""Vectorised tokenising and hashing of Arrow text columns.

Spark hands text to Python in Arrow batches. The functions here work on the
batch's bytes as one NumPy array, a few megabytes at a time, so no Python code
runs per word and memory stays flat whatever the batch holds. Letters A-Z are
lower-cased; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes to classes: a token is a maximal run of bytes of one class, 0 separates.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
# Punctuation marks apart from letters, digits and anything beyond ASCII.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


class Tokens(NamedTuple):
    """Tokens of consecutive documents: ``hashes[starts[i]:starts[i + 1]]`` are those of document i."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def byte_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, plain: bool = True) -> np.ndarray:
    """Hashes of stretches of ``data``; equal bytes have equal hashes wherever they lie."""
    powers, inverse = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((data.astype(np.uint64) if plain else _LOWER[data]) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them) for runs of whole rows of a binary column."""
    if column.null_count:
        column = column.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def tokenize(column: pa.Array, classes: np.ndarray = WORDS) -> Iterator[Tokens]:
    """Hash every token of a binary column, in slices of whole documents."""
    for first, data, offsets in text_slices(column):
        n = len(data)
        if not n:
            none = np.empty(0, np.int64)
            yield Tokens(first, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), data, none, none)
            continue
        kinds = classes[data]
        edge = np.empty(n + 1, bool)
        edge[0] = edge[n] = True
        np.not_equal(kinds[1:], kinds[:-1], out=edge[1:n])
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        begins, ends = edges[:-1], edges[1:]
        keep = kinds[begins] > 0
        begins, ends = begins[keep], ends[keep]
        hashes = byte_hashes(data, begins, ends, plain=False)
        yield Tokens(first, hashes, np.searchsorted(begins, offsets), data, begins, ends)


def ngram_hashes(tokens: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-token runs within documents, and where each document's begin.

    A document with fewer than ``n`` tokens, but at least one, has its whole sequence as its only run.
    """
    hashes, starts = tokens.hashes, tokens.starts
    sizes = np.diff(starts)
    total = len(hashes)
    runs = np.zeros(total, np.uint64)
    left = np.repeat(starts[1:], sizes) - np.arange(total)
    for k in range(n):
        ahead = np.zeros(total, np.uint64)
        ahead[:max(total - k, 0)] = hashes[k:]
        ahead[left <= k] = 0
        runs = mix(runs * np.uint64(_BASE) + ahead)
    keep = left >= n
    keep[starts[:-1][(sizes > 0) & (sizes < n)]] = True
    at = np.concatenate([[0], np.cumsum(keep)])
    return runs[keep], at[starts]


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, starts): each row's distinct ``n``-token runs in ascending order."""
    for tokens in tokenize(column):
        hashes, starts = ngram_hashes(tokens, n)
        for begin, end in zip(starts[:-1], starts[1:], strict=True):
            hashes[begin:end].sort()
        keep = np.ones(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
        keep[starts[:-1][starts[:-1] < len(hashes)]] = True
        at = np.concatenate([[0], np.cumsum(keep)])
        yield tokens.first, hashes[keep], at[starts]
