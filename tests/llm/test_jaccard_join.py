"""Links and components are exactly those that a comparison of all pairs finds."""

import numpy as np
import pytest

from sendlens.llm import jaccard_join


def brute_force(texts, length, percent=80):
    """(doc_id, n_shingles, component, links) by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[a : a + length]) for a in range(max(1, len(words) - length + 1))} if words else set()
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(s), group[i], links[i]) for i, s in sets.items())


def made_up_texts():
    """Exact copies, near copies of one text, a common passage, a chain whose ends differ, and short texts."""
    random = np.random.default_rng(8)
    word = lambda: "".join(random.choice(list("etaoinshr"), random.integers(2, 7)))
    base, passage = [word() for _ in range(200)], " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(random.integers(1, 60))) for _ in range(60)]
    texts += [" ".join([passage, *(word() for _ in range(random.integers(1, 200)))]) for _ in range(80)]
    texts += [" ".join(base)] * 20
    for _ in range(120):
        copy = list(base)
        for at in random.integers(0, 200, random.integers(1, 7)):
            copy[at] = word()
        texts.append(" ".join(copy[: random.integers(150, 201)]))
    chain = [word() for _ in range(100)]
    for step in range(12):
        chain[step * 8 : step * 8 + 6] = [word() for _ in range(6)]
        texts.append(" ".join(chain).upper() if step % 2 else " ".join(chain))
    texts += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g h i j", "b c d e f g h i j"]
    texts += [None, "", " \t", "one", "ONE", "two words", "Two\nWords", "long " * 20_000]
    return list(enumerate(texts))


@pytest.mark.parametrize("length", [1, 5])
def test_against_all_pairs(spark, length):
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(4)
    got = sorted(map(tuple, jaccard_join.join_similar(df, length).collect()))
    assert got == brute_force(rows, length)


def test_families_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(jaccard_join, "STEP_HITS", 50)
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.join_similar(df).collect())) == brute_force(rows, 5)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.join_similar(spark.createDataFrame([], schema)).collect() == []
    df = spark.createDataFrame([(None, "same text"), (None, "same text"), (3, "same text"), (3, "same text"), (3, None)], schema)
    got = sorted(map(tuple, jaccard_join.join_similar(df).collect()), key=str)
    assert got == [(3, 0, 3, 0), (3, 1, 3, 1), (3, 1, 3, 1), (None, 1, None, 0), (None, 1, None, 0)]
