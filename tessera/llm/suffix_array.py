"""Sorts the suffixes of a text in two stages and finds its repeated strings."""

from __future__ import annotations

import numpy as np


def _strings(text: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes from each place on, as a view; ``text`` has as many zeros at its end."""
    return np.ndarray((len(text) - length,), f"S{length}", text, strides=(1,))


def suffix_array(text: np.ndarray, length: int) -> np.ndarray:
    """Places of ``text`` (bytes, 0 for none) in the order of what follows, compared over ``length`` bytes.

    Only suffixes smaller than the one after them are sorted directly. The others follow from
    a scan through the buckets of first bytes: a suffix greater than its successor comes in the
    order of the successors, which by then have their places.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    padded = np.concatenate([text, np.zeros(length + 1, np.uint8)])
    change = np.flatnonzero(padded[:n] != padded[1:n + 1])
    nearest = np.searchsorted(change, np.arange(n))
    ends = np.append(change, n)[nearest]
    smaller = padded[ends] < padded[np.minimum(ends + 1, n)]  # a run's suffixes compare as its end does

    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(_strings(padded, length)[direct], kind="stable")]
    first = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))  # nothing follows the last suffix, so it is greater than that
    out = []
    for byte in range(256):
        if not waiting[byte] and first[byte] == first[byte + 1]:
            continue
        parts = waiting[byte]
        step = np.concatenate(parts) if parts else np.empty(0, np.int64)
        parts = [step]
        while len(step):
            step = step[step > 0] - 1
            step = step[text[step] == byte]
            parts.append(step)
        bucket = np.concatenate([*parts, direct[first[byte]:first[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        heads = text[before]
        order = np.argsort(heads, kind="stable")
        before, heads = before[order], heads[order]
        edges = np.flatnonzero(np.diff(heads)) + 1
        for part in np.split(before, edges) if len(before) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_strings(segments: list[bytes], order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, place) of each string of ``length`` bytes that also begins at a lower ``order``.

    ``order`` ranks the first bytes of the segments; a string's rank is that of its segment plus
    its place in it. Strings lie within one segment. Segments hold no byte 255.
    """
    sizes = np.array([len(s) for s in segments])
    text = np.frombuffer(b"\xff".join([*segments, b""]), np.uint8) + np.uint8(1)
    starts = np.concatenate([[0], np.cumsum(sizes[:-1] + 1)])
    suffixes = suffix_array(text, length)
    owner = np.searchsorted(starts, suffixes, "right") - 1
    whole = suffixes - starts[owner] + length <= sizes[owner]
    suffixes, owner = suffixes[whole], owner[whole]
    if not len(suffixes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    strings = _strings(np.concatenate([text, np.zeros(length, np.uint8)]), length)[suffixes]
    common = strings[1:] == strings[:-1]  # whether neighbours have a common prefix of the whole length
    group = np.concatenate([[0], np.cumsum(~common)])
    place = suffixes - starts[owner]
    rank = order[owner] + place
    lowest = np.minimum.reduceat(rank, np.flatnonzero(np.diff(group, prepend=-1)))
    later = rank > lowest[group]
    return owner[later], place[later]
