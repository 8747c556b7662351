"""Remove passages of words that are found elsewhere in the corpus.

Only windows of the threshold length whose anchor is found elsewhere are looked at.  They are
compared by their hashes, which Spark counts before it shuffles them; windows that are found
twice or more are repeats, and overlapping ones join to maximal repeats.  No two documents are
paired, so a passage that thousands share costs no more than its own length in each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches
from .passages import batch_rows, covered_units, is_among, split_by_anchors, store_with_shared_anchors, window_anchors
from .words import shingle_hashes, word_hashes

REPEAT_WORDS = 35
SEED_WORDS = 8


def remove_repeats(df: DataFrame, length: int = REPEAT_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``df``.

    A word goes if it lies in a run of ``length`` words that also starts anywhere else, in the
    same text or another.  ``kept_text`` holds the other words, joined by one space.  A null
    text has no words.  A repeated row is another text, so both lose all words that they share.
    """
    seed = min(SEED_WORDS, length)
    width = length - seed + 1

    def seeds(data: bytes) -> np.ndarray:
        words = word_hashes(data)
        return shingle_hashes(words, seed) if len(words) >= length else words[:0]

    stored = store_with_shared_anchors(df, seeds, width, text, key, "repeated_words")

    def extend(part: pa.RecordBatch) -> dict:
        rows = {"row": [], "start": [], "words": []}
        for row, data, anchors in zip(part["row"].to_pylist(), part["text"].to_pylist(), part["anchors"]):
            words = word_hashes(data)
            at = window_anchors(shingle_hashes(words, seed), width)
            starts = np.flatnonzero(is_among(at.view(np.int64), anchors.values.to_numpy()))
            rows["row"].append(np.full(len(starts), row))
            rows["start"].append(starts)
            rows["words"].append(shingle_hashes(words, length)[starts].view(np.int64))
        return batch_rows({"row": pa.int64(), "start": pa.int32(), "words": pa.int64()}, rows)

    seeded = stored.filter("anchors is not null").select("row", "text", "anchors")
    extended = map_batches(seeded, "row long, start int, words long", extend, "text")
    repeated = extended.groupBy("words").agg(F.count("*").alias("n")).filter("n > 1").select("words")
    starts = extended.join(repeated, "words").groupBy("row").agg(F.collect_list("start").alias("starts"))
    spans = starts.select("row", F.flatten(F.transform("starts", lambda s: F.array(s, s + length))).alias("spans"))

    def cut(part: pa.RecordBatch) -> dict:
        out = {"key": part["key"], "n_words": [], "n_removed": [], "kept_text": []}
        for data, found in zip(part["text"].to_pylist(), part["spans"]):
            words = data.split()
            gone = covered_units(len(words), found.values.to_numpy() if found.is_valid else None)
            out["n_words"].append(len(words))
            out["n_removed"].append(int(gone.sum()))
            out["kept_text"].append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
        return out

    kind = df.schema[key].dataType.simpleString()
    result = map_batches(
        split_by_anchors(stored, spans), f"key {kind}, n_words long, n_removed long, kept_text string", cut, "text"
    )
    return result.withColumnRenamed("key", key)
