"""Suffix arrays by two-stage sorting, and the repeated strings that they show."""

from __future__ import annotations

import numpy as np


# Suffixes with equal beginnings that are sorted by copies of their bytes at a time.
COPIED_SUFFIXES = 10_000


def eight_bytes(data: bytes, kind: str) -> np.ndarray:
    """The 8 bytes at every place as one number; zeros follow the end."""
    return np.ndarray(len(data) + 1, kind, data + bytes(8), strides=(1,))


def sort_suffixes(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes at ``starts`` by their first ``depth`` bytes, 8 at a time.

    Only small groups that still tie are sorted by copies of their bytes, so the memory does
    not grow with the depth.
    """
    words = eight_bytes(data, ">u8")
    out = np.array(starts, np.int64)
    ties = [(0, len(out), 0)]
    while ties:
        low, high, done = ties.pop()
        part = out[low:high]
        if high - low <= COPIED_SUFFIXES and done:
            out[low:high] = sorted(part.tolist(), key=lambda i: data[i + done : i + depth])
            continue
        values = words[np.minimum(part + done, len(data))]
        order = np.argsort(values, kind="stable")
        out[low:high], values = part[order], values[order]
        if done + 8 < depth:
            edges = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])) + low
            several = np.flatnonzero(np.diff(edges) > 1)
            ties += [(a, b, done + 8) for a, b in zip(edges[several].tolist(), edges[several + 1].tolist())]
    return out


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``data`` in the order of their first ``depth`` bytes.

    Only suffixes that are smaller than their successor are sorted directly.  The others
    follow from them: a scan of the buckets of equal first bytes, from the smallest, meets
    each suffix's successor before the suffix itself.
    """
    text = np.frombuffer(data, np.uint8)
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    # Where bytes repeat, the next different one decides which suffix is smaller.
    change = np.flatnonzero(np.diff(text))
    following = np.searchsorted(change, np.arange(size))
    rises = np.append(text[change + 1] > text[change], False)
    smaller = rises[following]

    direct = sort_suffixes(data, np.flatnonzero(smaller), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))
    out = []

    def before(starts: np.ndarray) -> np.ndarray:
        """The predecessors that are larger than these suffixes, in the same order."""
        starts = starts[starts > 0] - 1
        return starts[~smaller[starts]]

    for byte in range(256):
        found = induced[byte]
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        bucket = [last]
        while len(last):  # a run of one byte induces itself
            last = before(last)
            last = last[text[last] == byte]
            bucket.append(last)
        bucket = np.concatenate((*bucket, direct[edges[byte] : edges[byte + 1]]))
        out.append(bucket)
        rest = before(bucket)
        rest = rest[text[rest] > byte]
        rest = rest[np.argsort(text[rest], kind="stable")]
        cuts = np.searchsorted(text[rest], np.arange(byte + 1, 257))
        for other, a, b in zip(range(byte + 1, 256), cuts[:-1].tolist(), cuts[1:].tolist()):
            if b > a:
                induced[other].append(rest[a:b])
    return np.concatenate(out)


def common_prefixes(data: bytes, one: np.ndarray, two: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at ``one`` and ``two`` share, in steps of 8 and up to ``length``."""
    words = eight_bytes(data, "<u8")
    shared = np.zeros(len(one), np.int64)
    alive = np.arange(len(one))
    for done in range(0, length, 8):
        step = min(8, length - done)
        differ = words[one[alive] + done] ^ words[two[alive] + done]
        if step < 8:
            differ &= np.uint64((1 << 8 * step) - 1)
        alive = alive[differ == 0]
        if not len(alive):
            break
        shared[alive] = done + step
    return shared


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string a mask of the places where ``length`` bytes start that also start elsewhere."""
    data = b"".join(strings)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    whole = np.repeat(ends, sizes) - np.arange(len(data)) >= length
    order = suffix_array(data, length)
    order = order[whole[order]]
    equal = common_prefixes(data, order[:-1], order[1:], length) == length
    repeated = np.zeros(len(data), bool)
    repeated[order[:-1][equal]] = repeated[order[1:][equal]] = True
    return np.split(repeated, ends[:-1])
