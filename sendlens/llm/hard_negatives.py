"""Hard negatives for contrastive training: rows of another label that score close to a positive.

An anchor's positives are the best-scoring rows of its own label.  A negative fits a positive
if its score lies within a window of shares of the positive's score.

All scores of an anchor never stand in one place.  Each block of vectors first gives its
best positives, then, once the positives are known, its best negatives of each window.  What
is left is shuffled by anchor and sorted by descending score and id within each partition.
One pass over the sorted rows opens a window at each positive and hands out the negatives
that follow until the window is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .grid import STEP_QUERIES, STEP_VECTORS, inner_products, meet, usable, whole_vectors

POSITIVES = 5
NEGATIVES = 10
LOW_PERCENT = 30
HIGH_PERCENT = 90


def window_of(positive: int, low_percent: int, high_percent: int) -> tuple[int, int]:
    """The lowest and highest whole score between the given shares of a positive's score."""
    return -(-low_percent * positive // 100), high_percent * positive // 100


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row; ties go to the first columns."""
    at_row, at_column = np.nonzero(allowed)
    values = scores[at_row, at_column]
    if scores.shape[1] > k and len(values):
        # A score below the k-th best of its row cannot be among the best.
        least = np.iinfo(np.int64).min
        floor = np.partition(np.where(allowed, scores, least), -k, axis=1)[:, -k]
        high = values >= floor[at_row]
        at_row, at_column, values = at_row[high], at_column[high], values[high]
    # The complement turns the order around without leaving 64 bits.
    order = np.lexsort((at_column, ~values, at_row))
    at_row, at_column = at_row[order], at_column[order]
    rank = np.arange(len(at_row)) - np.searchsorted(at_row, at_row)
    return at_row[rank < k], at_column[rank < k]


def _steps(anchors: pa.Table, vectors: pa.Table):
    """Slices of a cell, as (first anchor, anchors' end, ids of the vectors, their labels, scores)."""
    if not len(anchors) or not len(vectors):
        return
    width = anchors["width"][0].as_py()
    vectors = vectors.sort_by("id")
    asked = whole_vectors(anchors["vector"], width)
    for b in range(0, len(vectors), STEP_VECTORS):
        part = vectors.slice(b, STEP_VECTORS)
        ids, labels, tile = part["id"].to_numpy(), part["label"].to_numpy(), whole_vectors(part["vector"], width)
        for a in range(0, len(anchors), STEP_QUERIES):
            yield a, a + STEP_QUERIES, ids, labels, inner_products(asked[a : a + STEP_QUERIES], tile)


def _hits(found: list, anchors: pa.Table) -> pa.Table:
    """Rows of (anchor, anchor_id, id, score) from lists of (anchor's place, id, score)."""
    place, ids, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    held = lambda name: anchors[name].combine_chunks().take(pa.array(place, pa.int64())) if len(place) else pa.array([], pa.int64())
    return pa.table({"anchor": held("row"), "anchor_id": held("id"), "id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})


_HIT = "anchor long, anchor_id long, id long, score long"


def mine(
    df: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows where ``is_anchor`` holds.  A score is the inner product of vectors whose
    components are first turned into ``floor(256 * x)``; scores beyond 64 bits are held at
    its limits, and equal scores go to the smaller id.  For each of an anchor's ``positives`` best
    rows of its label, the ``negatives`` best rows of other labels are returned whose score is
    between ``low_percent`` and ``high_percent`` of the positive's.

    Rows without an id or label, and vectors that are null or hold a null, NaN or infinity, take
    no part.  Vectors meet only those of their own length.  Repeated rows count once; rows
    that share only the id are different rows, but none is a positive of an anchor with its id.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(vector)).select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).alias("vector"),
        F.size(vector).alias("width"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    rows = materialize(rows.distinct().withColumn("row", F.xxhash64("id", "label", "vector")))
    anchors = rows.filter("asks").drop("asks")
    others = rows.drop("asks")

    def same_label(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        found, own_ids, own_labels = [], asked["id"].to_numpy(), asked["label"].to_numpy()
        for a, end, ids, labels, scores in _steps(asked, vectors):
            allowed = (own_labels[a:end, None] == labels) & (own_ids[a:end, None] != ids)
            at, column = best_columns(scores, allowed, positives)
            found.append((a + at, ids[column], scores[at, column]))
        return _hits(found, asked)

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = meet(anchors, others, same_label, _HIT).withColumn("rank", F.row_number().over(best))
    chosen = materialize(chosen.filter(F.col("rank") <= positives).drop("rank"))

    def in_windows(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        found, own_labels = [], asked["label"].to_numpy()
        windows = [[window_of(p, low_percent, high_percent) for p in found] for found in asked["positives"].to_pylist()]
        # Missing positives get a window that nothing fits.
        windows = np.array([w + [(1, 0)] * (positives - len(w)) for w in windows], np.int64).reshape(len(asked), positives, 2)
        for a, end, ids, labels, scores in _steps(asked, vectors):
            other = own_labels[a:end, None] != labels
            picked = np.zeros(scores.shape, bool)
            for low, high in windows[a:end].transpose(1, 2, 0):
                picked[best_columns(scores, other & (scores >= low[:, None]) & (scores <= high[:, None]), negatives)] = True
            at, column = np.nonzero(picked)
            found.append((a + at, ids[column], scores[at, column]))
        return _hits(found, asked)

    known = chosen.groupBy("anchor").agg(F.collect_list("score").alias("positives"))
    close = meet(anchors.join(known, anchors["row"] == known["anchor"]).drop("anchor"), others, in_windows, _HIT)

    def hand_out(batches):
        anchor, windows = None, []
        for batch in batches:
            out = []
            for row, anchor_id, id_, score, negative in zip(*(c.to_pylist() for c in batch.columns)):
                if row != anchor:
                    anchor, windows = row, []
                if not negative:
                    windows.append([*window_of(score, low_percent, high_percent), id_, score, 0])
                    continue
                for window in windows:
                    low, high, positive_id, positive_score, given = window
                    if low <= score <= high and given < negatives:
                        window[4] += 1
                        out.append((anchor_id, positive_id, window[4], id_, positive_score, score))
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RESULT)], names=list("abcdef"))

    # A positive comes before negatives with its score.
    both = chosen.withColumn("negative", F.lit(False)).unionByName(close.withColumn("negative", F.lit(True)))
    by_score = both.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return by_score.select("anchor", "anchor_id", "id", "score", "negative").mapInArrow(
        hand_out, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )


_RESULT = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
