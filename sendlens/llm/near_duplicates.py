"""Near-duplicate documents by min-max hashing, confirmed on their whole shingle sets.

Every document's set of word shingles is hashed under a number of permutations, of which both
the smallest and the largest value are kept: two values of the signature for each evaluation.
Documents that agree in all values of one of the bands share a bucket.  Documents with equal
sets are first replaced by one of them.

A bucket may hold a large group of near copies, so its pairs are never listed.  The members
of every bucket are first compared with one of them, which joins most groups.  Members that
are then still in different components are compared one by one, unless short sketches of their
sets already differ too much.  Every similar pair ends in one component.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrow import map_batches
from .components import components
from .words import mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# 64 permutations give 128 values: 32 bands of 4.  A pair with similarity 0.8 shares no band
# once in 20 million times.
PERMUTATIONS = 64
BAND_VALUES = 4
ROUNDS = 1

# Enough to tell edited copies of up to some 2,000 words apart; longer ones are compared whole.
SKETCH_BITS = 1024

# Members of a bucket that one task compares with as many others.
BLOCK_MEMBERS = 2_000

# Sets with no more shingles than this in all, 4 MB, are sent to the pairs and not shuffled.
BROADCAST_SHINGLES = 500_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = _random.integers(0, 2**63, 2 * PERMUTATIONS // BAND_VALUES, np.uint64)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """The sorted distinct shingles of a text, with A-Z lower-cased."""
    return np.unique(shingle_hashes(word_hashes(text.lower()), length))


def bands(shingles: np.ndarray) -> np.ndarray:
    """One bucket id for each band of the min-max signature; none for an empty set."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    low = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for a in range(0, len(shingles), 4096):
        values = shingles[None, a : a + 4096] * _FACTORS
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    # A band mixes values of different permutations, as the two of one are not independent.
    signature = np.concatenate((low, high)).reshape(BAND_VALUES, -1)
    out = _BAND_SEEDS
    for values in signature:
        out = mix(out + values)
    return out.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` classes of shingles, whether the set holds an odd number.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    counts = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _similar(percent: int) -> F.Column:
    """Whether two sets may be similar enough, by (size, sketch) and (other_size, other_sketch)."""
    words = [F.get("sketch", F.lit(i)).bitwiseXOR(F.get("other_sketch", F.lit(i))) for i in range(SKETCH_BITS // 64)]
    return (100 + percent) * sum(map(F.bit_count, words)) <= (100 - percent) * (F.col("size") + F.col("other_size"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (low, high) whose sets are similar enough."""
    one = sets.select(F.col("id").alias("low"), F.col("shingles").alias("a"))
    two = sets.select(F.col("id").alias("high"), F.col("shingles").alias("b"))
    held = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    if held <= BROADCAST_SHINGLES:
        one, two = F.broadcast(one), F.broadcast(two)
    both = pairs.join(one, "low").join(two, "high").select(
        "low", "high", F.size(F.array_intersect("a", "b")).alias("common"), (F.size("a") + F.size("b")).alias("all")
    )
    return both.filter(100 * F.col("common") >= percent * (F.col("all") - F.col("common"))).select("low", "high")


def _pairs_between_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs in one bucket that are not yet in one component and could be similar enough.

    The join itself compares the sketches of two members, so that the many pairs of heavily
    edited copies, which share a bucket but too few shingles, are never written out.  A large
    bucket is cut into blocks, and each pair of blocks is compared on its own.
    """
    blocks = F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), blocks).filter("a < b")
    sketches = sets.select("id", F.size("shingles").alias("size"), "sketch")
    mixed = materialize(members.join(mixed.select("bucket", "blocks"), "bucket"))
    buckets = mixed.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    mixed = mixed.join(buckets, "id").join(sketches, "id")
    own, each = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    member = ("id", "component", "size", "sketch", "buckets")
    one = mixed.select("bucket", *member, own.alias("row"), each.alias("column"))
    two = mixed.select("bucket", *[F.col(c).alias(f"other_{c}") for c in member], each.alias("row"), own.alias("column"))
    # Of the buckets that two members share, only the first gives their pair.
    first = F.col("bucket") == F.array_min(F.array_intersect("buckets", "other_buckets"))
    apart = F.col("component") < F.col("other_component")
    pairs = one.join(two, ["bucket", "row", "column"]).filter(apart & _similar(percent) & first)
    return pairs.select("id", F.col("other_id").alias("other"))


def _label(ids: DataFrame, found: DataFrame) -> DataFrame:
    """Move the components in ``ids`` (id, component, ...) to those found among them."""
    found = found.select(F.col("id").alias("component"), F.col("component").alias("to"))
    return ids.join(found, "component", "left").withColumn("component", F.coalesce("to", "component")).drop("to")


def find_components(
    df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``df``.

    Two documents are linked if their sets of shingles share at least ``percent`` of their
    union.  ``component_id`` is the smallest key that links lead to, and ``kept`` marks the
    document that has it.  A text with fewer words than a shingle has one shingle of all its
    words; one without words is linked with nothing.  A row with a null key is kept and linked
    with nothing.  Rows that repeat a key are one document with several texts.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    def sign(part: pa.RecordBatch) -> dict:
        sets = [shingle_set(t or b"", shingle_words) for t in part["text"].to_pylist()]
        return {
            "id": part["id"],
            "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "buckets": [bands(s) for s in sets],
        }

    signed = materialize(map_batches(rows, "id long, n_shingles long, digest binary, buckets array<long>", sign, "text"))
    linkable = signed.filter("id is not null and digest is not null")

    # One document stands for all with the same set.
    same = linkable.groupBy("digest").agg(F.min("id").alias("first"), F.min_by("buckets", "id").alias("buckets"))
    buckets = same.select("first", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1").select("bucket")
    members = materialize(buckets.join(shared, "bucket").select("bucket", F.col("first").alias("id"), F.col("first").alias("component")))

    def read_sets(part: pa.RecordBatch) -> dict:
        found = [shingle_set(t or b"", shingle_words) for t in part["text"].to_pylist()]
        return {"id": part["id"], "shingles": [s.view(np.int64) for s in found], "sketch": [parity_sketch(s) for s in found]}

    wanted = rows.join(members.select("id").distinct(), "id", "left_semi")
    sets = materialize(map_batches(wanted, "id long, shingles array<long>, sketch array<long>", read_sets, "text"))

    links = linkable.join(same.select("digest", "first"), "digest").filter("first < id").select(
        F.col("first").alias("low"), F.col("id").alias("high")
    )
    for turn in range(ROUNDS + 1):
        if turn < ROUNDS:
            # Another member stands in the middle of each bucket every time.
            middle = members.groupBy("bucket").agg(
                F.min(F.struct(F.xxhash64("id", F.lit(turn)), F.col("id").alias("id"), F.col("component").alias("component"))).alias("m")
            )
            pairs = members.join(middle, "bucket").filter(F.col("component") != F.col("m.component")).select("id", F.col("m.id").alias("other"))
            sketches = sets.select("id", F.size("shingles").alias("size"), "sketch")
            others = sketches.toDF("other", "other_size", "other_sketch")
            pairs = pairs.distinct().join(sketches, "id").join(others, "other").filter(_similar(percent))
        else:
            pairs = _pairs_between_components(members, sets, percent)
        pairs = pairs.select(F.least("id", "other").alias("low"), F.greatest("id", "other").alias("high")).distinct()
        confirmed = materialize(_confirm(pairs, sets, percent))
        if confirmed.isEmpty():
            continue
        links = links.unionByName(confirmed)
        if turn < ROUNDS:
            labels = members.select("id", "component").distinct()
            of = lambda side: labels.select(F.col("id").alias(side), F.col("component").alias(f"{side}_component"))
            between = confirmed.join(of("low"), "low").join(of("high"), "high").select(
                F.least("low_component", "high_component").alias("low"), F.greatest("low_component", "high_component").alias("high")
            )
            members = materialize(_label(members, components(between.filter("low < high"))))

    found = components(links).withColumnRenamed("component", "component_id")
    return (
        signed.select("id", "n_shingles")
        .join(found, "id", "left")
        .select(
            F.col("id").alias(key),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.col("component_id").isNull() | (F.col("component_id") == F.col("id"))).alias("kept"),
        )
    )
