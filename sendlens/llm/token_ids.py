"""Put the token ids of many texts together from those of their distinct parts."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# Memory for the parts and ids that a worker process remembers.
REMEMBERED_BYTES = 48_000_000


class RememberedIds:
    """The ids of parts of texts, each learned once until the memory for them is used up."""

    def __init__(self, learn: Callable[[list[str]], list[Sequence[int]]]):
        self.learn = learn
        self.known: dict[str, Sequence[int]] = {}
        self.held = 0

    def of(self, parts: list[str]) -> list[Sequence[int]]:
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        new = [p for p in parts if p not in self.known]
        ids = self.learn(new)
        self.known.update(zip(new, ids))
        # The dictionary itself takes about 100 bytes for each entry.
        self.held += sum(map(sys.getsizeof, new)) + sum(map(sys.getsizeof, ids)) + 100 * len(new)
        return [self.known[p] for p in parts]


def ids_of_texts(parts: pa.ListArray, remembered: RememberedIds) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where those of each text begin and end, by the parts of each text."""
    found = parts.flatten().dictionary_encode()
    learned = remembered.of(found.dictionary.to_pylist())
    sizes = np.fromiter(map(len, learned), np.int64, len(learned))
    ids = np.fromiter(chain.from_iterable(learned), np.int32, sizes.sum())
    which = found.indices.to_numpy()
    counts = sizes[which]
    stops = np.concatenate(([0], np.cumsum(counts)))
    shift = (np.cumsum(sizes) - sizes)[which] - stops[:-1]
    places = np.repeat(shift.astype(np.int32), counts)
    places += np.arange(len(places), dtype=np.int32)
    return ids[places], stops[parts.offsets.to_numpy()]
