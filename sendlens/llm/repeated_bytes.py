"""Remove long strings that are found elsewhere in the corpus, by suffix arrays.

Texts are first compared by anchors.  A stretch of windows with the same shared anchor is a
segment, and equal segments are counted as one.  Segments with the same anchor meet in one
task, where a suffix array over them shows which strings of the threshold length repeat.

An anchor with very many different segments is not gathered in one task: its strings are
compared by hashes that Spark counts before it shuffles them.  The result is the same.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrow import map_batches
from .passages import (
    batch_rows, covered_units, is_among, runs_of_true, split_by_anchors, store_with_shared_anchors, window_anchors,
)
from .suffix_array import repeated_starts
from .words import mix

REPEAT_BYTES = 400
SEED_BYTES = 48

# Segments of one anchor that a task takes at most, about 6 MB, and bytes in one suffix array
# as long as the anchors' groups are smaller.
GROUP_SEGMENTS = 10_000
ARRAY_BYTES = 400_000

_FACTOR = 0xD6E8FEB86659FD93


def byte_runs(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive bytes, by doubling; none if there are fewer."""
    values = mix(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
    have, out, offset = 1, None, 0
    while True:
        if length & have:
            # Join the parts that make up the length, from the shortest.
            out = values if out is None else mix(out[: max(0, len(values) - offset)] * np.uint64(_FACTOR) + values[offset:])
            offset += have
        if have * 2 > length:
            return out[: max(0, len(data) - length + 1)]
        values = mix(values[: max(0, len(values) - have)] * np.uint64(_FACTOR) + values[have:])
        have *= 2


def _spans(mask: np.ndarray, length: int) -> list[int]:
    """The bytes covered by strings that start where ``mask`` is true."""
    spans = runs_of_true(mask)
    spans[1::2] += length - 1
    return spans.tolist()


def remove_repeats(
    df: DataFrame, length: int = REPEAT_BYTES, text: str = "text", key: str = "doc_id", group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` of every row of ``df``.

    A byte of the text in UTF-8 goes if it lies in a string of ``length`` bytes that also
    starts anywhere else, in the same text or another.  ``spans`` lists start and end of the
    removed stretches, ``kept`` joins the other bytes.  A null text is empty.  A repeated row is
    another text, so both lose all long strings that they share.
    """
    seed = min(SEED_BYTES, length)
    width = length - seed + 1
    stored = store_with_shared_anchors(df, lambda data: byte_runs(data, seed), width, text, key, "repeated_bytes")

    def cut_segments(batch: pa.RecordBatch) -> dict:
        out = {"row": [], "start": [], "anchor": [], "digest": [], "segment": []}
        for row, data, anchors in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), batch["anchors"]):
            at = window_anchors(byte_runs(data, seed), width).view(np.int64)
            edges = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1, [len(at)]))
            shared = is_among(at[edges[:-1]], anchors.values.to_numpy())
            for a, b in zip(edges[:-1][shared].tolist(), edges[1:][shared].tolist()):
                segment = data[a : b + length - 1]
                out["row"].append(row)
                out["start"].append(a)
                out["anchor"].append(int(at[a]))
                out["digest"].append(hashlib.blake2b(segment, digest_size=16).digest())
                out["segment"].append(segment)
        return out

    shared_texts = stored.filter("anchors is not null").select("row", "text", "anchors")
    schema = "row long, start int, anchor long, digest binary, segment binary"
    segments = map_batches(shared_texts, schema, cut_segments, "text")
    places = segments.select("row", "start", "digest")
    # One row for each different segment; "first" aggregates before the shuffle.
    different = materialize(
        segments.groupBy("digest").agg(F.first("anchor").alias("anchor"), F.first("segment").alias("segment"), F.count("*").alias("n"))
    )
    groups = different.groupBy("anchor").agg(F.count("*").alias("segments"))
    small = different.join(groups.filter(F.col("segments") <= group_segments), "anchor")
    large = different.join(groups.filter(F.col("segments") > group_segments), "anchor")

    def by_suffix_array(batches):
        held: list[tuple] = []
        size, last = 0, None

        def search():
            found = repeated_starts([s for _, s, _ in held], length)
            spans = [_spans(np.ones(len(s) - length + 1, bool) if n > 1 else mask, length) for (_, s, n), mask in zip(held, found)]
            return pa.RecordBatch.from_arrays(
                [pa.array([d for d, _, _ in held], pa.binary()), pa.array(spans, pa.list_(pa.int32()))], names=["digest", "found"]
            )

        for batch in batches:
            for anchor, digest, segment, n in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "segment", "n"))):
                if size > ARRAY_BYTES and anchor != last:
                    yield search()
                    held, size = [], 0
                held.append((digest, segment, n))
                size, last = size + len(segment), anchor
        if held:
            yield search()

    # An only segment found several times repeats as a whole and needs no search.
    alone = (F.col("segments") == 1) & (F.col("n") > 1)
    whole = small.filter(alone).select("digest", F.array(F.lit(0), F.length("segment")).alias("found"))
    searched = (
        small.filter(~alone)
        .select("anchor", "digest", "segment", "n")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(by_suffix_array, "digest binary, found array<int>")
    )

    def strings(batch: pa.RecordBatch) -> dict:
        rows = {"at": [], "string": []}
        digests: list[bytes] = []
        for digest, segment in zip(batch["digest"].to_pylist(), batch["segment"].to_pylist()):
            hashes = byte_runs(segment, length).view(np.int64)
            digests += [digest] * len(hashes)
            rows["at"].append(np.arange(len(hashes)))
            rows["string"].append(hashes)
        return {"digest": digests} | batch_rows({"at": pa.int32(), "string": pa.int64()}, rows)

    hashed = map_batches(large.select("digest", "segment"), "digest binary, at int, string long", strings, "segment")
    hashed = hashed.join(large.select("digest", "n"), "digest")
    often = hashed.groupBy("string").agg(F.sum("n").alias("times")).filter("times > 1").select("string")
    counted = hashed.join(often, "string").groupBy("digest").agg(F.collect_list("at").alias("at"))
    counted = counted.select("digest", F.flatten(F.transform("at", lambda a: F.array(a, a + length))).alias("found"))

    found = searched.unionByName(whole).unionByName(counted).filter(F.size("found") > 0)
    spans = (
        places.join(found, "digest")
        .select("row", F.transform("found", lambda x: x + F.col("start")).alias("found"))
        .groupBy("row")
        .agg(F.flatten(F.collect_list("found")).alias("spans"))
    )

    def cut(batch: pa.RecordBatch) -> dict:
        out = {"key": batch["key"], "n_bytes": [], "n_removed": [], "spans": [], "kept": []}
        for data, found in zip(batch["text"].to_pylist(), batch["spans"]):
            edges, kept, removed, last = [], data, 0, 0
            if found.is_valid:
                edges = runs_of_true(covered_units(len(data), found.values.to_numpy())).tolist()
                parts = []
                for a, b in zip(edges[::2], edges[1::2]):
                    parts.append(data[last:a])
                    removed, last = removed + b - a, b
                kept = b"".join([*parts, data[last:]])
            out["n_bytes"].append(len(data))
            out["n_removed"].append(removed)
            out["spans"].append(edges)
            out["kept"].append(kept)
        return out

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_bytes long, n_removed long, spans array<int>, kept binary"
    return map_batches(split_by_anchors(stored, spans), schema, cut, "text").withColumnRenamed("key", key)
