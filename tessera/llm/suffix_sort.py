"""Two-stage suffix sorting of byte strings, to a limited depth."""

from __future__ import annotations

import numpy as np


def _words_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as a number that orders like them."""
    return np.ndarray(len(data) - 7, ">u8", data, 0, (1,))[places].astype(np.uint64)


def _sort_directly(padded: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Order suffixes by their first ``depth`` bytes, eight at a time, looking only at ties."""
    order = places[np.argsort(_words_at(padded, places), kind="stable")]
    words = _words_at(padded, order)
    group = np.cumsum(np.r_[False, words[1:] != words[:-1]]) if len(order) else np.zeros(0, int)
    open_ = np.arange(len(order))
    for offset in range(8, depth, 8):
        same = np.zeros(len(open_) + 1, bool)
        same[1:-1] = group[1:] == group[:-1]
        tied = same[1:] | same[:-1]
        open_, group = open_[tied], group[tied]
        if not len(open_):
            break
        words = _words_at(padded, order[open_] + offset)
        rank = np.lexsort((words, group))
        order[open_] = order[open_[rank]]
        group, words = group[rank], words[rank]
        group = np.cumsum(np.r_[False, (group[1:] != group[:-1]) | (words[1:] != words[:-1])])
    return order


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of ``data``, ordered by at least the first ``depth`` bytes.

    Only suffixes smaller than their successors are compared with each other.  Every
    other suffix follows from its successor's place: scanning the buckets of equal first
    bytes in order, each suffix puts its predecessor at the end of what its own bucket
    holds so far.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)])
    # A suffix compares with its successor as its first byte does with the next different one.
    change = np.flatnonzero(data[1:] != data[:-1])
    following = np.searchsorted(change, np.arange(size))
    smaller = np.zeros(size, bool)
    inside = following < len(change)
    smaller[inside] = data[np.arange(size)[inside]] < data[change[following[inside]] + 1]
    direct = _sort_directly(padded, np.flatnonzero(smaller), depth + 8)
    direct = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([size - 1]))

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        values, starts = np.unique(data[before], return_index=True)
        for value, part in zip(values, np.split(before, starts[1:])):
            induced[value].append(part)

    out = []
    for byte in range(256):
        done = 0
        while done < len(induced[byte]):  # grows while suffixes that repeat the byte turn up
            out.append(induced[byte][done])
            done += 1
            induce(out[-1])
        out.append(direct[byte])
        induce(direct[byte])
    return np.concatenate(out)


def same_as_next(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether neighbours in ``order`` have a common prefix of ``length`` bytes or more."""
    same = np.ones(max(len(order) - 1, 0), bool)
    here, there = order[:-1], order[1:]
    for offset in [*range(0, length - 7, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = _words_at(data, here[left] + offset) == _words_at(data, there[left] + offset)
    return same
