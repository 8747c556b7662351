"""The search returns what a plain loop over all pairs returns."""

import math

import numpy as np
from pyspark.sql import functions as F

from sendlens.llm import top_k


def brute_force(rows, every, k):
    good = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for q, a in good:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_against_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=6).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(120)]  # many equal vectors tie
    rows += [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [math.nan] * 6), (503, [math.inf] * 6), (None, [1.0] * 6), (510, [2.0, 1.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, score int").repartition(3)
    want = brute_force(rows, 10, 5)
    assert sorted(map(tuple, top_k.top_k(df, F.col("vec_id") % 10 == 0).collect())) == want
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 60)  # several blocks of queries
    assert sorted(map(tuple, top_k.top_k(df, F.col("vec_id") % 10 == 0).collect())) == want


def test_few_rows_and_large_values(spark):
    rows = [(0, [3e9, 1.0]), (1, [3e9, 2.0]), (2, [3e9, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_k.top_k(df, F.col("vec_id") == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 2**63 - 1)]
    assert top_k.top_k(df.limit(0), F.lit(True)).collect() == []
    assert top_k.top_k(df.limit(1), F.lit(True)).collect() == []
