"""Weights, scores and the draw equal those of a plain loop over all texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from sendlens.llm import importance_resampling


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_force(rows, target, percent, min_words):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    corpus = Counter(bucket(f) for _, text in rows for f in features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text)[1])
    all_corpus, all_wanted = corpus.total(), wanted.total()
    out, able = {}, []
    for i, text in rows:
        words, found = features(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))
            for b in map(bucket, found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [i, len(found), weight, score, None]
        if len(words) >= min_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100]):
        out[i][4] = rank + 1
    return sorted(map(tuple, out.values()))


def test_against_plain_loop(spark):
    random = np.random.default_rng(4)
    words = ["solve", "Sum", "x1", "été", "日本", "mail", "the", "of", "A", "reply"]
    separators = [" ", "\n", ", ", "--", "\t[", "\x7f", "\x00"]
    text = lambda n: "".join(random.choice(words) + random.choice(separators) for _ in range(n))
    rows = [(i, text(int(random.integers(0, 80)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " ,\n"), (203, "one"), (204, "İK ǅ " * 30), (205, "long text " * 30_000), (206, rows[5][1])]
    target = ["Solve the sum of x1", "sum of été", None, ""]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, weight int, bucket int").repartition(3)
    want = brute_force(rows, target, 25, 20)
    got = importance_resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == want
    assert sum(r[4] is not None for r in want) > 20


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert importance_resampling.resample(none, none).collect() == []
    same = spark.createDataFrame([(3, "a b c")] * 4 + [(None, "a b c")] * 2, schema)
    got = importance_resampling.resample(same, none, percent=50, min_words=2).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert [(r["score"], r["rank"]) for r in got if r["doc_id"] is None] == [(None, None)] * 2
