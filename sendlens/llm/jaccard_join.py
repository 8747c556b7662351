"""Exact join of documents by the share of word shingles that they have in common.

Two similar sets miss few of each other's shingles, which rules out most documents early:

1. Of each set, the shingles in the lowest part of the hash range are counted over the corpus.
   A set that holds more shingles found nowhere else than a partner may miss has no partner.
2. Two similar sets share a shingle among the first of each in any common order.  Rare
   shingles come first, so that common passages bring no strangers together.  Sets that are
   connected by such shingles form a family; only members of one family can be similar.
3. The sets of a family stand in a prefix tree, ordered from frequent to rare shingles.  One walk
   through the tree counts the overlap with all others once for each shared prefix, and
   leaves a branch as soon as the shingles still to come cannot make anyone similar.

A family that is too large for one task is dealt into blocks, and each two blocks meet once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrow import map_batches
from .components import components
from .words import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# The part of the hash range whose shingles are counted.  It must be above the share of a set
# that a partner may miss; more of it rules out more documents and shuffles more shingles.
COUNTED_SHARE = 0.3
# Shingles of one block of a family: 16 MB.
BLOCK_SHINGLES = 2_000_000
# Overlaps that one step of the walk adds up.
STEP_HITS = 1_000_000


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """The sorted distinct shingles of a text, with A-Z lower-cased."""
    return np.unique(shingle_hashes(word_hashes(text.lower()), length)).view(np.int64)


def may_miss(size: int, percent: int) -> int:
    """How many shingles of a set of this size may be absent from a similar set."""
    return size * (100 - percent) // 100


def counted_part(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that are counted: a part of the hash range, and never too few."""
    in_order = np.sort(shingles.view(np.uint64))
    in_range = np.searchsorted(in_order, np.uint64(int(COUNTED_SHARE * 2**64)))
    return in_order[: max(int(in_range), may_miss(len(shingles), percent) + 1)].view(np.int64)


class Postings:
    """Which candidates hold each shingle."""

    def __init__(self, sets: list[np.ndarray], shingles: int):
        self.owners = len(sets)
        flat = np.concatenate(sets)
        self.places = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[np.argsort(flat, kind="stable")]
        self.counts = np.bincount(flat, minlength=shingles)
        self.starts = np.cumsum(self.counts) - self.counts

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """How many of the given shingles each candidate holds."""
        out = np.zeros(self.owners, np.int64)
        ends = np.cumsum(self.counts[shingles])
        a = 0
        while a < len(shingles):
            done = ends[a - 1] if a else 0
            b = max(a + 1, int(np.searchsorted(ends, done + STEP_HITS)))
            counts = self.counts[shingles[a:b]]
            first = np.repeat(self.starts[shingles[a:b]] - (np.cumsum(counts) - counts), counts)
            out += np.bincount(self.places[first + np.arange(len(first))], minlength=self.owners)
            a = b
        return out


def similar_sets(
    sets: list[np.ndarray], sizes: np.ndarray, others: Postings, other_sizes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``sets``, its place and those of all similar candidates.

    A set lists its shingles in the common order.  It may leave out those that no other set
    holds; ``sizes`` count them.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    sets, sizes = [sets[i] for i in order], sizes[order]
    lengths = np.array([len(s) for s in sets])
    # A node of the tree: its sets, their common prefix so far, and the overlap of that prefix.
    nodes = [(0, len(sets), 0, np.arange(len(other_sizes)), np.zeros(len(other_sizes), np.int64))]
    while nodes:
        low, high, depth, candidates, overlap = nodes.pop()
        one, two = sets[low], sets[high - 1]
        common = min(len(one), len(two))
        differ = np.flatnonzero(one[depth:common] != two[depth:common])
        prefix = depth + int(differ[0]) if len(differ) else common
        overlap = overlap + others.hits(one[depth:prefix])[candidates]
        to_come = lengths[low:high].max() - prefix
        # Similar means: 100 * overlap >= percent * (size + other size - overlap).
        all_shingles = sizes[low:high].min() + other_sizes[candidates]
        possible = (100 + percent) * (overlap + to_come) >= percent * all_shingles
        candidates, overlap = candidates[possible], overlap[possible]
        if not len(candidates):
            continue
        if high - low == 1:
            yield order[low], candidates
            continue
        while low < high:
            if lengths[low] == prefix:
                end = low + 1
            else:
                end = bisect_right(range(high), sets[low][prefix], low, high, key=lambda i: sets[i][prefix])
            nodes.append((low, end, prefix, candidates, overlap))
            low = end


def join_groups(members: np.ndarray, roots: np.ndarray) -> None:
    """Give all ``members`` and their groups the smallest root; ``roots`` is changed in place."""
    found = roots[members]
    while (higher := roots[found]).tolist() != found.tolist():
        found = higher
    roots[found] = roots[members] = found.min()


def _join_blocks(percent: int):
    """A function for one pair of blocks: links and one connected member of every set."""

    def run(key, table):
        _, first_block, second_block = (k.as_py() for k in key)
        table = table.sort_by("set")
        ids, blocks, copies = (table[c].to_numpy() for c in ("set", "block", "copies"))
        shingles = table["shingles"].combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        found, place, holders = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        rank = np.empty(len(found), np.int64)
        rank[np.argsort(-holders, kind="stable")] = np.arange(len(found))
        ends = np.cumsum(sizes)
        sets = [np.sort(rank[p[holders[p] > 1]]) for p in (place[e - s : e] for s, e in zip(sizes, ends))]

        one, two = np.flatnonzero(blocks == first_block), np.flatnonzero(blocks == second_block)
        roots, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        if len(one) and len(two):
            others = Postings([sets[i] for i in two], len(found))
            for at, similar in similar_sets([sets[i] for i in one], sizes[one], others, sizes[two], percent):
                at, similar = one[at], two[similar]
                similar = similar[similar != at]
                links[at] += copies[similar].sum()
                if first_block != second_block:
                    links[similar] += copies[at]
                join_groups(np.append(similar, at), roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        return pa.table({"set": ids, "links": links, "root": ids[roots]})

    return run


def _families(signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set, family) of every set that may have a similar one."""
    counted = signed.select("set", F.explode("counted").alias("shingle"))
    shared = counted.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    held = counted.join(shared, "shingle").groupBy("set").agg(F.collect_set(F.struct("holders", "shingle")).alias("shared"))
    # The shingles that nobody else holds come first in the order; these are the next ones.
    first = F.col("spare") + F.size("shared") + 1
    rare = materialize(
        held.join(sets.select("set", "spare"), "set")
        .withColumn("first", first)
        .filter("first > 0")
        .select("set", F.explode(F.slice(F.array_sort("shared"), F.lit(1), F.col("first"))["shingle"]).alias("shingle"))
    )
    least = rare.groupBy("shingle").agg(F.min("set").alias("low"))
    links = rare.join(least, "shingle").filter("low < set").select("low", F.col("set").alias("high"))
    found = components(links).toDF("set", "family")
    return found.unionByName(found.select(F.col("family").alias("set"), "family").distinct())


def join_similar(
    df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``df``.

    Two rows are linked if their sets of shingles share at least ``percent`` (over 70) of their
    union.  ``n_links`` counts the rows linked with this one, and ``component_id`` is the smallest
    key that links lead to.  A text with fewer words than a shingle has one shingle of all its
    words; a null text or one without words is linked with nothing and is its own component.
    So is a row with a null key, whose component is null.  Repeated rows are linked.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    def digest(shingles: np.ndarray) -> int | None:
        return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True) if len(shingles) else None

    def sign(part: pa.RecordBatch) -> dict:
        sets = [shingle_set(t or b"", shingle_words) for t in part["text"].to_pylist()]
        return {
            "id": part["id"],
            "size": [len(s) for s in sets],
            "may_miss": [may_miss(len(s), percent) for s in sets],
            "set": [digest(s) for s in sets],
            "counted": [counted_part(s, percent) if len(s) else s for s in sets],
        }

    signed = materialize(map_batches(rows, "id long, size long, may_miss int, set long, counted array<long>", sign, "text"))
    able = signed.filter("id is not null and set is not null")
    sets = materialize(
        able.groupBy("set").agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            # How many shingles a similar set may lack, beyond those that are not counted.
            F.first(F.col("may_miss") - F.size("counted")).alias("spare"),
        )
    )
    families = _families(able, sets, percent)
    blocks = F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int")
    members = families.join(sets, "set")
    members = materialize(members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family"))

    def read_sets(part: pa.RecordBatch) -> dict:
        found = [shingle_set(t or b"", shingle_words) for t in part["text"].to_pylist()]
        return {"set": [digest(s) for s in found], "shingles": found}

    wanted = rows.join(members.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    whole = map_batches(wanted, "set long, shingles array<long>", read_sets, "text").dropDuplicates(["set"])
    block, other = F.pmod(F.xxhash64("set"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = whole.join(members.select("set", "family", "copies", "blocks"), "set").withColumn("block", block).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = materialize(
        dealt.select("family", "low", "high", "set", "block", "copies", "shingles")
        .groupBy("family", "low", "high")
        .applyInArrow(_join_blocks(percent), "set long, links long, root long")
    )

    roots = components(found.filter("root < set").select(F.col("root").alias("low"), F.col("set").alias("high"))).toDF("set", "root")
    joined = sets.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    known = joined.join(smallest, "root").join(links, "set", "left").select(
        "set", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    keyed = signed.select("id", "size", F.when(F.col("id").isNotNull(), F.col("set")).alias("set"))
    return keyed.join(known, "set", "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
