"""Groups of near copies are exactly the components of all similar pairs."""

import numpy as np
import pytest

from sendlens.llm import near_duplicates
from sendlens.llm.components import components


def brute_force(texts, length, percent=80):
    """(doc_id, n_shingles, component, kept) by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        runs = [tuple(words[a : a + length]) for a in range(len(words) - length + 1)] or ([tuple(words)] if words else [])
        sets[i] = frozenset(runs)
    group = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets.items())


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_MEMBERS, 5])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    random = np.random.default_rng(8)
    word = lambda: "".join(random.choice(list("etaoinshr"), random.integers(2, 7)))
    base = [word() for _ in range(120)]
    texts = [" ".join(word() for _ in range(random.integers(1, 60))) for _ in range(60)]
    # Made-up copies: exact ones, near ones of one text, and a chain whose ends differ.
    texts += [" ".join(base)] * 20
    for _ in range(80):
        copy = list(base)
        for at in random.integers(0, 120, 5):
            copy[at] = word()
        texts.append(" ".join(copy))
    chain = [word() for _ in range(100)]
    for step in range(12):
        chain[step * 8 : step * 8 + 6] = [word() for _ in range(6)]
        texts.append(" ".join(chain).upper() if step % 2 else " ".join(chain))
    texts += [None, "", " \t", "one", "ONE", "two words", "Two\nWords", "long " * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4)
    for length in (2, 5):
        got = sorted(map(tuple, near_duplicates.find_components(df, length).collect()))
        assert got == brute_force([r[:2] for r in rows], length)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.find_components(spark.createDataFrame([], schema)).collect() == []
    df = spark.createDataFrame([(None, "same text"), (None, "same text"), (3, "same text"), (3, "same text")], schema)
    got = sorted(map(tuple, near_duplicates.find_components(df).collect()), key=str)
    assert got == [(3, 1, 3, True), (3, 1, 3, True), (None, 1, None, True), (None, 1, None, True)]


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (100, 102), (101, 102), (7, 200)]
    df = spark.createDataFrame(links, "low long, high long")
    got = dict(map(tuple, components(df).collect()))
    assert got == {i: 0 for i in [*range(1, 61), 200]} | {101: 100, 102: 100}
    assert components(df.limit(0)).collect() == []


def test_sketches_never_differ_more_than_their_sets():
    random = np.random.default_rng(3)
    for size in (1, 40, 3000):
        one = np.unique(random.integers(0, 2**63, size, np.uint64))
        two = np.concatenate((one[size // 5 :], np.unique(random.integers(0, 2**63, size // 4, np.uint64))))
        bits = near_duplicates.parity_sketch(one) ^ near_duplicates.parity_sketch(two)
        assert int(np.bitwise_count(bits.view(np.uint64)).sum()) <= len(np.setxor1d(one, two))


def test_small_graph_in_many_partitions_takes_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = components(spark.createDataFrame([(i, i + 1) for i in range(20)], "low long, high long"))
        assert {r.component for r in found.collect()} == {0}
        assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
