"""Draw the documents that look most like a target collection, by hashed runs of words.

Every text is reduced to lower-case words with one space between them.  An overlapped scan
with a regular expression then yields each run of words, whose checksum gives its bucket.  The
counts of all buckets over the whole corpus and over the target say how much more likely the
target is to use a bucket (its gain).  A document's weight is the mean gain of its runs, and
random noise that depends only on its id turns the highest scores into a weighted draw
without replacement.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .arrow import map_batches

RUN_WORDS = 2
BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

# Words hold ASCII letters and digits and all characters beyond ASCII.
_SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bounded by the largest number that a two-byte bucket can hold.
_BUCKET_TYPE = np.dtype("<u2")


def run_patterns(longest: int) -> list[regex.Pattern]:
    """One pattern for each length; every match starts at a space and ends before the next."""
    return [regex.compile(rb" ([^ ]++" + rb" [^ ]++" * more + rb")(?= )") for more in range(longest)]


def run_buckets(text: bytes, patterns: list[regex.Pattern]) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each of its runs of words."""
    spaced = b" " + _SEPARATORS.sub(b" ", text.lower()).strip() + b" "
    found = [
        np.fromiter((zlib.crc32(m[1]) for m in p.finditer(spaced, overlapped=True)), np.uint32) for p in patterns
    ]
    return len(found[0]), (np.concatenate(found) % BUCKETS).astype(_BUCKET_TYPE)


def _scan(texts: DataFrame, longest: int) -> DataFrame:
    """(id, n_words, buckets) of each row of (id, text); the buckets are two bytes each."""

    def scan(part: pa.RecordBatch) -> dict:
        patterns = run_patterns(longest)
        found = [run_buckets(t or b"", patterns) for t in part["text"].to_pylist()]
        return {"id": part["id"], "n_words": [n for n, _ in found], "buckets": [b.tobytes() for _, b in found]}

    return map_batches(texts, "id long, n_words long, buckets binary", scan, "text")


def _bucket_counts(scanned: DataFrame) -> np.ndarray:
    """How many runs fall in each bucket: summed in each task, then over all tasks."""

    def count(batches):
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                held += np.bincount(np.frombuffer(buckets.as_buffer(), _BUCKET_TYPE), minlength=BUCKETS)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["bucket", "runs"])

    total = np.zeros(BUCKETS)
    sums = scanned.select("buckets").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs"))
    for bucket, runs in sums.collect():  # never more rows than buckets
        total[bucket] = runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def draw_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _with_ranks(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Number the drawn rows by score and id.

    The rows with each score are counted first.  The sums of these counts, a small table,
    say where each score starts, so that no task has to sort all documents.
    """
    able = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    per_score = scored.filter(able).groupBy("score").agg(F.count("*").alias("rows"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_score.select(
        F.col("score").alias("drawn_score"),
        F.coalesce(F.sum("rows").over(above), F.lit(0)).alias("before"),
        F.floor(F.lit(percent) * F.sum("rows").over(Window.partitionBy()) / 100).alias("drawn"),
    ).filter("before < drawn")
    within = Window.partitionBy("score", "able").orderBy("id", "n_words", "weight")
    ranked = scored.withColumn("able", able).join(starts, able & (F.col("score") == F.col("drawn_score")), "left")
    rank = F.col("before") + F.row_number().over(within)
    return ranked.withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))


def resample(
    df: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    run_words: int = RUN_WORDS,
    seed: int = SEED,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``key``, n_features, weight, score and rank of every row of ``df``.

    ``target`` holds the texts to resemble, in a column of the same name.  Of the rows with at
    least ``min_words`` words, ``percent`` in a hundred are drawn and get a rank from 1, best
    first; equal scores go to the smaller key.  All others have a null rank.

    A null or empty text has no features and weight 0.  A row with a null key has no score and
    is never drawn, but its text counts for the corpus.  Repeated rows are rows of their own.
    """
    scanned = materialize(_scan(df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")), run_words))
    wanted = _scan(target.select(F.lit(0).cast("long").alias("id"), F.col(text).cast("binary").alias("text")), run_words)
    gains = bucket_gains(_bucket_counts(scanned), _bucket_counts(wanted))

    def weigh(part: pa.RecordBatch) -> dict:
        rows = [np.frombuffer(b.as_buffer(), _BUCKET_TYPE) for b in part["buckets"]]
        return {
            "id": part["id"],
            "n_words": part["n_words"],
            "n_features": [len(r) for r in rows],
            "weight": [int(gains[r].sum()) // max(1, len(r)) for r in rows],
        }

    weighed = map_batches(scanned, "id long, n_words long, n_features long, weight long", weigh, "buckets")
    scored = materialize(weighed.withColumn("score", F.col("weight") + draw_noise(F.col("id"), seed)))
    return _with_ranks(scored, percent, min_words).select(F.col("id").alias(key), "n_features", "weight", "score", F.col("rank").cast("long"))
