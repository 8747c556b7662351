"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

The distinct words of a batch of documents are encoded together.  An inverted index maps
each token pair, named by the rank of the token it merges into, to the positions where it
occurs in any of the words.  The merges are replayed in rank order over that index, each
for all its positions at once, and touch only the neighbours of the symbols they join.  A
worker process remembers the ids of the words it has met, within a bounded memory, so that a
word is merged once however often it occurs.

Nothing is shuffled: documents stay in their partition, so a hot source or many copies
of one document cost no more than other rows, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import heapq
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches
from .token_ids import RememberedIds, ids_of_texts

# How the published byte-level vocabularies cut a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space other than single spaces and single line breaks.
_ODD_SPACE = re.compile(r"\s\s|[^\S \n]")


class ByteBpe:
    """A trained vocabulary of byte strings whose ids are also their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single_bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(pattern).findall
        pairs = sorted(
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        )
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs, (1 << 62, -1)))
        self.remembered = RememberedIds(self._learn)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        odd = np.array([_ODD_SPACE.search(text) is not None for text in texts], bool)
        plain = pa.array([t for t, o in zip(texts, odd) if not o], pa.large_string())
        cut = [self._stretches(plain), pa.array([self.split(t) for t, o in zip(texts, odd) if o], pa.list_(pa.large_string()))]
        ids, stops = ids_of_texts(pa.concat_arrays(cut), self.remembered)
        out = [ids] * len(texts)
        for i, start, stop in zip(np.argsort(odd, kind="stable"), stops, stops[1:]):
            out[i] = ids[start:stop]
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    @staticmethod
    def _stretches(texts: pa.Array) -> pa.Array:
        """Cut texts without odd white space where the split pattern surely cuts too.

        With only single spaces and line breaks, a word never reaches back over a space that
        starts it, and a line break is a word of its own.  Some stretches are empty.
        """
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\r "), "\n", "\r\n\r")
        return pc.split_pattern(marked, "\r")

    def _learn(self, stretches: list[str]) -> list[tuple[int, ...]]:
        cut = [self.split(s) for s in stretches]
        words = list(set(chain.from_iterable(cut)))
        ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
        return [ids[parts[0]] if len(parts) == 1 else tuple(chain.from_iterable(map(ids.get, parts))) for parts in cut]

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks that pairs of adjacent symbols merge into; -1 where there is none."""
        keys = left.astype(np.int64) << 32 | right  # negative, and so never found, where a symbol is
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Replay the merges over all ``words`` at once."""
        if not words:
            return []
        # The symbols of all words in one row; -1 stands before, between and after them.
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1)
        symbols = np.full(ends[-1] + 1, -1, np.int32)
        inside = np.ones(len(symbols), bool)
        inside[0] = inside[ends] = False
        symbols[inside] = self.single_bytes[np.frombuffer(b"".join(words), np.uint8)]
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(ranks: np.ndarray, positions: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(positions[a:b])

        first = self._merge_ranks(symbols[:-1], symbols[1:])
        add(first[first >= 0], np.flatnonzero(first >= 0))
        while queue:
            rank = heapq.heappop(queue)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            # Keep pairs whose symbols have not been merged away since they were indexed.
            at = at[self._merge_ranks(symbols[at], symbols[after[at]]) == rank]
            if len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
                # In a run of one repeated symbol, every second pair is taken from the left.
                n = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.r_[True, ~touching], n, 0))
                at = at[(n - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = rank, -2
            after[at] = right = after[gone]
            before[right] = at
            left = before[at]
            starts = np.concatenate((left, at))
            ranks = self._merge_ranks(symbols[starts], symbols[after[starts]])
            if (some := ranks >= 0).any():
                add(ranks[some], starts[some])
        left = symbols >= 0
        ids = symbols[left].tolist()
        stops = np.cumsum(left)[ends].tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *stops], stops)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> ByteBpe:
    return ByteBpe(parse_ranks(content))


def encode_texts(df: DataFrame, rank_file: bytes, text: str = "text", key: str = "doc_id", decode: bool = False) -> DataFrame:
    """``key`` and ``token_ids`` (array<int>) of every row of ``df``.

    ``rank_file`` is the content of a rank file (some hundred kilobytes, whatever the
    corpus).  A null text counts as empty and has no ids; repeated rows each give a row.
    ``decode`` adds ``decoded``, the bytes that the ids stand for, in the same pass: a check of
    the round trip that needs no second set of workers.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    def run(part: pa.RecordBatch) -> dict:
        vocabulary = _vocabulary(shared.value)
        ids = vocabulary.encode([t or "" for t in part.column("text").to_pylist()])
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.frombuffer(b"".join(ids), np.int32)
        out = {"key": part.column("key"), "token_ids": pa.ListArray.from_arrays(offsets, flat)}
        return out | {"decoded": pa.array([vocabulary.decode(x.tolist()) for x in ids], pa.binary())} if decode else out

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, token_ids array<int>" + ", decoded binary" * decode
    return map_batches(rows, schema, run, "text").withColumnRenamed("key", key)


def decode_ids(df: DataFrame, rank_file: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each row's token ids stand for (null ids: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        decode = _vocabulary(shared.value).decode
        return pa.array([decode(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in column], pa.binary())

    return df.withColumn(into, decoded(F.col(ids)))
