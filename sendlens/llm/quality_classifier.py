"""Score documents for quality with a kernel method that needs one pass over the texts.

A text becomes a short vector of character and word statistics.  Random Fourier features
turn a linear model over them into an approximation of one with a Gaussian kernel.  Its
ridge weights follow from sums that every partition adds up for itself, one set for each of
a few folds of the labelled rows.  The weights without a fold give that fold's scores, on
which an isotonic curve is fitted that turns scores into probabilities.

All labelled rows take part.  What reaches the driver program has a fixed size: a matrix of
the features for each fold, and counts for the steps of the curve.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrow import map_batches

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
FOLDS = 4
CURVE_STEPS = 400
SEED = 20

# Columns of the statistics: byte classes by their members.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n",
    bytes(range(128, 256)),
)
STATISTICS = len(BYTE_CLASSES) + 6
_CLASS_TABLE = np.zeros((256, len(BYTE_CLASSES)))
for _i, _members in enumerate(BYTE_CLASSES):
    _CLASS_TABLE[list(_members), _i] = 1


def statistics(text: bytes) -> list[float]:
    """Character shares, word length, repetition and size of one text; zeros if it is empty."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_TABLE / len(text)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    return [
        *np.sqrt(shares).tolist(),
        np.log(len(text) / len(words)),
        np.log1p(len(words)),
        np.log(len(words) / len(counts)),
        max(counts.values()) / len(words),
        np.log((len(words) + 1) / (pairs + 1)),
        sum(map(eq, words, words[1:])) / len(words),
    ]


@dataclass(frozen=True)
class Model:
    """What a score needs; a few kilobytes, whatever the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve_at: np.ndarray
    curve: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.interp(fourier_features(vectors, self.mean, self.scale) @ self.weights, self.curve_at, self.curve)


def fourier_features(vectors: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cosines in random directions, whose products approximate a Gaussian kernel; and a constant."""
    random = np.random.default_rng(SEED)
    directions = random.normal(size=(vectors.shape[1], FEATURES)) / KERNEL_WIDTH
    shift = random.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos((vectors - mean) / scale @ directions + shift)
    return np.hstack([waves, np.ones((len(vectors), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest values that never fall: merge neighbours that do into their mean."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            weight = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / weight, weight, a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def fit(rows: DataFrame) -> Model | None:
    """Fit to rows of ``vector``, ``label`` (0 or 1) and ``fold``; None without any row."""
    size = STATISTICS
    parts = [F.avg(F.col("vector")[i]) for i in range(size)] + [F.stddev_pop(F.col("vector")[i]) for i in range(size)]
    moments = rows.agg(*parts).first()
    if moments[0] is None:
        return None
    mean, scale = np.array(moments[:size]), np.maximum(np.array(moments[size:]), 1e-3)
    width = FEATURES + 1

    def partial_sums(batches):
        sums = np.zeros((FOLDS, width, width + 1))
        for batch in batches:
            waves = fourier_features(_vectors(batch), mean, scale)
            both = np.hstack([waves, batch["label"].to_numpy()[:, None]])
            fold = batch["fold"].to_numpy()
            for f in range(FOLDS):
                sums[f] += waves[fold == f].T @ both[fold == f]
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    def add(batches):
        sums = sum(np.frombuffer(x.as_py()) for batch in batches for x in batch["sums"])
        if not np.isscalar(sums):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    # One set of matrices for each task of a few waves, however many partitions there are.  They are
    # added in two levels of about equal width, and one set reaches the driver program.
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    partial = rows.coalesce(tasks).mapInArrow(partial_sums, "sums binary")
    partial = partial.repartition(math.isqrt(tasks)).mapInArrow(add, "sums binary")
    added = partial.repartition(1).mapInArrow(add, "sums binary").collect()
    sums = sum(np.frombuffer(r.sums) for r in added).reshape(FOLDS, width, width + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        ridge = np.eye(width) * RIDGE * max(1.0, total[-1, width - 1])
        ridge[-1, -1] = 1e-9
        return np.linalg.solve(total[:, :width] + ridge, total[:, width])

    whole = sums.sum(axis=0)
    weights = solve(whole)
    without = np.array([solve(whole - s) for s in sums])

    def left_out(batches):
        for batch in batches:
            found = (fourier_features(_vectors(batch), mean, scale) * without[batch["fold"].to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_pydict({"raw": found, "label": batch["label"].to_numpy().astype(float)})

    step = F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), F.col("raw"))) * (CURVE_STEPS / 2))
    curve = rows.mapInArrow(left_out, "raw double, label double").groupBy(step.alias("step"))
    points = sorted(curve.agg(F.avg("raw"), F.avg("label"), F.count("*")).collect())
    at, share, count = (np.array([float(p[i]) for p in points]) for i in (1, 2, 3))
    return Model(mean, scale, weights, at, np.clip(isotonic(share, count), 0.0, 1.0))


def score_documents(
    df: DataFrame, labels: DataFrame, learn_from: Column, text: str = "text", key: str = "doc_id", label: str = "quality"
) -> DataFrame:
    """``key`` and ``score`` (0 to 1, the chance of label 1) of every row of ``df``.

    ``labels`` holds ``key`` and ``label``; only rows where ``learn_from`` (a condition on
    ``key``) holds are learned from, and null labels are left out.  A null text counts as
    empty, and an empty text gets the score that its (zero) statistics earn.  Repeated rows
    each give a row.  Without any label every score is 0.5.
    """
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    measure = lambda part: {"key": part["key"], "vector": [statistics(t) for t in part["text"].to_pylist()]}
    measured = materialize(map_batches(rows, f"key {kind}, vector array<double>", measure, "text"))

    known = labels.filter(learn_from & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    fold = F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int").alias("fold")
    model = fit(materialize(measured.join(known.distinct(), "key").select("vector", "label", fold)))
    if model is None:
        return measured.select(F.col("key").alias(key), F.lit(0.5).alias("score"))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(model.scores(_vectors(batch)))], names=["key", "score"])

    return measured.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
