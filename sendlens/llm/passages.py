"""Find which texts may share a passage, by anchors that equal passages have in common.

A text is a row of units (words or bytes).  Each window of units is represented by the
smallest hash among its short runs, its anchor.  Equal windows have equal anchors wherever
they stand, and neighbouring windows mostly share theirs, so a text has few anchors.  Only
texts with an anchor that is found elsewhere need a closer look, and of these only the windows
with such an anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .arrow import map_batches


def slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width) * width
    padded = np.concatenate((values, np.full(blocks - len(values), values[-1], values.dtype))).reshape(-1, width)
    forward = choose.accumulate(padded, axis=1).ravel()
    backward = choose.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(backward[:count], forward[width - 1 : width - 1 + count])


def window_anchors(runs: np.ndarray, width: int) -> np.ndarray:
    """The anchor of every window that holds ``width`` runs; none if the text is shorter."""
    return slide(runs, width, np.minimum) if len(runs) >= width else runs[:0]


def anchors_of_text(runs: np.ndarray, width: int) -> np.ndarray:
    """The distinct anchors of a text; one that it has in two places is given twice."""
    anchors = window_anchors(runs, width)
    if not len(anchors):
        return anchors.view(np.int64)
    # A run is an anchor if one of the windows around it has it as the smallest.
    padding = np.zeros(width - 1, anchors.dtype)
    places = slide(np.concatenate((padding, anchors, padding)), width, np.maximum) == runs
    values, counts = np.unique(runs[places], return_counts=True)
    return np.repeat(values, np.minimum(counts, 2)).view(np.int64)


def store_with_shared_anchors(
    df: DataFrame, runs: Callable[[bytes], np.ndarray], width: int, text: str, key: str, name: str
) -> DataFrame:
    """Every row of ``df`` as (row, key, text, anchors), read from a table written for it.

    ``row`` numbers the rows, ``text`` is in bytes (null: empty), and ``anchors`` holds those
    anchors that are also found elsewhere; it is null if there are none.
    """
    spark = df.sparkSession
    texts = df.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    find = lambda part: {
        "digest": part["digest"],
        "anchors": [anchors_of_text(runs(t), width) for t in part["text"].to_pylist()],
    }
    found = map_batches(texts.select("digest", "text"), "digest long, anchors array<long>", find, "text")
    found = found.select("digest", F.explode("anchors").alias("anchor"))
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    # Texts that happen to have the same digest get each other's anchors too, which is harmless.
    anchors = found.join(shared, "anchor").groupBy("digest").agg(F.collect_set("anchor").alias("anchors"))
    folder = run_folder(spark, name)
    texts.join(anchors, "digest", "left").select(
        F.monotonically_increasing_id().alias("row"), "key", "text", "anchors"
    ).write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def runs_of_true(mask: np.ndarray) -> np.ndarray:
    """Start and end of every stretch of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))


def is_among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    wanted = np.sort(wanted)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def covered_units(size: int, spans: list[int] | None) -> np.ndarray:
    """A mask of the units that lie in one of the spans (start and end, one after the other)."""
    steps = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        np.add.at(steps, np.asarray(spans[0::2]), 1)
        np.add.at(steps, np.asarray(spans[1::2]), -1)
    return np.cumsum(steps)[:size] > 0


def split_by_anchors(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """(key, text, spans) of every stored row; only texts with shared anchors are shuffled."""
    clean = stored.filter("anchors is null").select("key", "text", F.lit(None).cast("array<int>").alias("spans"))
    return clean.unionByName(stored.filter("anchors is not null").join(spans, "row", "left").select("key", "text", "spans"))


def batch_rows(names: dict[str, pa.DataType], rows: dict[str, list[np.ndarray]]) -> dict:
    """Join lists of arrays into one Arrow column each."""
    return {n: pa.array(np.concatenate(rows[n]) if rows[n] else [], t) for n, t in names.items()}
