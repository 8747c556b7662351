"""The mined negatives are those that a plain loop over all pairs finds."""

import math

import numpy as np
from pyspark.sql import functions as F

from sendlens.llm import grid, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def brute_force(rows, every):
    good = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for q, a, own in good:
        if q % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, b, label in good if i != q and len(a) == len(b))
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            fit = [(n, i) for n, i, label in scores if label != own and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(q, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fit)]
    return sorted(out)


def test_against_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=4).astype(np.float32).tolist(), int(random.integers(0, 3))) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 2) for i in range(100)]  # many equal vectors tie
    rows += [(600, None, 1), (610, [1.0, None, 0.0, 0.0], 1), (620, [math.nan] * 4, 1), (630, [math.inf] * 4, 1)]
    rows += [(None, [1.0] * 4, 1), (640, [1.0] * 4, None), (650, [2.0, 1.0], 1), (660, [1.0, 1.0], 1), (661, [1.0, 0.5], 0)]
    rows += [(670, [0.0] * 4, 1), (680, [-1.0, -1.0, 0.0, 0.0], 8), (681, [1.0, 1.0, 0.0, 0.0], 8), (690, [1.0] * 4, 77)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    want = brute_force(rows, 10)
    assert len(want) > 1000
    mined = lambda table: sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()))
    assert mined(df) == want
    assert mined(df.union(df)) == want  # repeated rows count once
    monkeypatch.setattr(grid, "CELL_COMPONENTS", 60)  # several groups of anchors
    assert mined(df) == want


def test_steps_within_a_cell(spark, monkeypatch):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=3).astype(np.float32).tolist(), i % 3) for i in range(200)]
    monkeypatch.setattr(hard_negatives, "STEP_QUERIES", 7)
    monkeypatch.setattr(hard_negatives, "STEP_VECTORS", 11)
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    assert sorted(map(tuple, hard_negatives.mine(df, F.col("vec_id") % 5 == 0).collect())) == brute_force(rows, 5)


def test_few_rows_and_large_values(spark):
    rows = [(0, [3e9, 1.0], 1), (1, [3e9, 2.0], 1), (2, [1.0, 3.0], 2), (3, [1e9, 3.0], 2)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, score long")
    got = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") == 0).collect()]
    assert got == []  # both scores of the large vectors are held at the limit
    assert hard_negatives.mine(df.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine(df.limit(1), F.lit(True)).collect() == []
