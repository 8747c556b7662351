"""Words and their hashes, for functions that run inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(29)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and products of them are again good hashes."""
    values = (values ^ (values >> _FOLD)) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word; words are what lies between ASCII white space."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, object), categorize=False)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; one for all words if there are fewer."""
    if not len(words):
        return words
    length = min(length, len(words))
    out = mix(words[: len(words) - length + 1])
    for k in range(1, length):
        out = mix(out + words[k : len(words) - length + 1 + k])
    return out
