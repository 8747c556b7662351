"""Exact search for the vectors with the highest inner product.

The queries are taken in blocks of bounded size.  A block goes to every executor, where each
task multiplies it with one tile of its vectors after another, selects the best of each
tile and merges them into its own list per query.  Spark then merges the tasks' lists, first
within each task's output and then by query.  All vectors are read, once a block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Components of one block of queries: 64 MB as doubles, whatever the number of queries.
BLOCK_COMPONENTS = 8_000_000
TILE_ROWS = 4096
SCALE = 256


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(column), width)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles where these hold every sum, else in Python integers."""
    high = max(1.0, np.abs(queries).max(initial=0)) * max(1.0, np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if high * TILE_ROWS < 2**53:
        return queries @ vectors.T
    whole = np.frompyfunc(int, 1, 1)
    return np.dot(whole(queries).astype(object), whole(vectors.T).astype(object))


def best_of_tile(queries, query_ids, vectors, ids, k):
    """The best ``k`` of a tile for each query, as (query row, vec_id, score) arrays."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    # One number ranks by score, then by smaller id.
    ranked = inner_products(queries, vectors[order]) * len(ids) - np.arange(len(ids))
    own = query_ids[:, None] == ids[None, :]
    take = min(len(ids), k + int(own.sum(axis=1).max(initial=0)))
    if ranked.dtype == object:
        at = np.argsort(-ranked, axis=1)[:, :take]
    else:
        ranked[own] = -np.inf
        at = np.argpartition(-ranked, take - 1, axis=1)[:, :take]
    rows = np.repeat(np.arange(len(queries)), at.shape[1])
    at = at.ravel()
    keep = ~own[rows, at]
    rows, at = rows[keep], at[keep]
    scores = (ranked[rows, at] + at) // len(ids)
    return rows, ids[at], scores


def best_of_lists(rows, ids, scores, k):
    """Merge lists: the best ``k`` for each query row."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows)))
    return rows[rank < k], ids[rank < k], scores[rank < k]


def top_k(df: DataFrame, is_query: F.Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest score for each row of ``df`` where ``is_query`` holds.

    A score is the inner product of vectors whose components are first turned into
    ``floor(256 * x)``.  Returns query_id, rank (from 1), vec_id and score; equal scores go to
    the smaller id.  Rows with the query's own id are never among its results.  Rows without an
    id, and vectors that are null or hold a null, NaN or infinity, take no part.  Vectors meet
    only those of their own length.  A repeated query row is one query; repeated candidates
    all count.  Scores beyond 64 bits are held at its limits.
    """
    spark = df.sparkSession
    infinity = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))
    rows = df.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("width"), is_query.alias("asks")
    )
    asked = rows.filter("asks").dropDuplicates(["id", "vector"])
    sizes = asked.groupBy("width").count().collect()  # one row for each length of vector

    def search(width: int, block: int, blocks: int) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.lit(blocks)) == block
        table = asked.filter((F.col("width") == width) & own).select("id", "vector").toArrow().combine_chunks()
        held = spark.sparkContext.broadcast(
            (table["id"].to_numpy(), _matrix(pa.concat_arrays(table["vector"].chunks), width)) if len(table) else None
        )

        def run(batches):
            if held.value is None:
                return
            query_ids, queries = held.value
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for batch in batches:
                ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"], width)
                for a in range(0, len(ids), TILE_ROWS):
                    found = best_of_tile(queries, query_ids, vectors[a : a + TILE_ROWS], ids[a : a + TILE_ROWS], k)
                    best = best_of_lists(*(np.concatenate(x) for x in zip(best, found)), k)
            at, ids, scores = best
            held_scores = [max(-(2**63), min(2**63 - 1, int(s))) for s in scores]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[at]), pa.array(at, pa.int64()), pa.array(ids), pa.array(held_scores, pa.int64())],
                names=["query_id", "query_row", "vec_id", "score"],
            )

        found = rows.filter(F.col("width") == width).select("id", "vector")
        return found.mapInArrow(run, "query_id long, query_row long, vec_id long, score long").withColumn(
            "block", F.concat_ws("/", F.lit(width), F.lit(block))
        )

    found = []
    for width, count in sizes:
        blocks = -(-count * max(width, 1) // BLOCK_COMPONENTS)
        found += [search(width, block, blocks) for block in range(blocks)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("block", "query_row").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
