"""The rules' counts match a plain count; outliers and junk go, ordinary texts stay."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendlens.llm import quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
    )


def prose(random, n):
    """Made-up prose: n words of a small vocabulary."""
    return " ".join("".join(random.choice(list("etaoinshr"), random.integers(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def documents():
    random = np.random.default_rng(1)
    good = [prose(random, int(random.integers(20, 300))) for _ in range(300)]
    junk = [re.sub(" ", "### ", prose(random, 80)) for _ in range(20)]
    odd = [
        None, "", " \n\t ", "few words", "a b c d e " * 40, "a b c d e f a b c d e g h i j k l m n o p q r s t u v w x y z " * 1,
        "same line here\nsame line here\n\n \nother\x0bline\x1cx é", "w " * 3000, prose(random, 20_000),
    ]
    return good, junk, odd


def test_rules(spark, documents):
    good, junk, odd = documents
    texts = [*good, *junk, *odd, good[0]]
    # Repeated ids, nulls in every column and an extra column named like an inner one.
    rows = [(i % (len(texts) - 1), t, "en" if i % 3 else None, None, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kind string")
    got = quality_rules.apply_rules(df).collect()
    assert len(got) == len(texts)
    for row in got:
        want = counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        if row.doc_id < len(good):
            assert row.kept
        elif row.doc_id < len(good) + len(junk) or row.base_failed:
            assert not row.kept


def test_rules_on_few_rows(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert quality_rules.apply_rules(spark.createDataFrame([], schema)).collect() == []
    one = spark.createDataFrame([(None, "ten words are just enough to be kept by this rule", None, None)], schema)
    assert quality_rules.apply_rules(one).first().kept


def test_classifier_on_held_out_rows(spark, documents):
    good, junk, odd = documents
    random = np.random.default_rng(2)
    junk = junk + [prose(random, 60).upper() for _ in range(80)]
    texts = [*good, *junk, *odd]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    labels = [(i, int(i < len(good)), 0) for i in range(len(good) + len(junk))] + [(0, None, None), (None, 1, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held_out = F.col("doc_id") % 4 == 0
    rows = quality_classifier.score_documents(df, labels, ~held_out).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.score <= 1 for r in rows)
    judged = [(r.score >= 0.5) == (r.doc_id < len(good)) for r in rows if r.doc_id % 4 == 0 and r.doc_id < len(good) + len(junk)]
    assert np.mean(judged) > 0.97


def test_classifier_without_labels(spark):
    df = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.score_documents(df, labels, F.lit(True)).collect()} == {0.5}
    assert quality_classifier.score_documents(df.limit(0), labels, F.lit(True)).collect() == []


def test_isotonic():
    fitted = quality_classifier.isotonic(np.array([0.0, 0.5, 0.1, 0.3, 1.0]), np.array([1, 1, 1, 2, 1]))
    assert np.allclose(fitted, [0, 0.3, 0.3, 0.3, 1])


def plain_estimate(rows):
    """The same minimum covariance determinant estimate in NumPy: centre, and factor of the spread."""
    floors = np.array(list(quality_rules.VECTOR.values()))
    middle = lambda x, share: np.quantile(x, share, axis=0, method="inverted_cdf")
    core = rows[((rows >= middle(rows, 0.1) - floors) & (rows <= middle(rows, 0.9) + floors)).all(axis=1)]
    for step in range(quality_rules.STEPS + 1):
        centre, cov = core.mean(axis=0), np.cov(core.T, bias=True)
        factor = np.zeros_like(cov)
        for i in range(len(cov)):
            for j in range(i + 1):
                rest = cov[i, j] - factor[i, :j] @ factor[j, :j]
                factor[i, j] = np.sqrt(max(rest, 0) + floors[i] ** 2) if i == j else rest / factor[j, j]
        distance = (np.linalg.solve(factor, (rows - centre).T) ** 2).sum(axis=0)
        core = rows[distance <= middle(distance, quality_rules.CORE_SHARE)]
    return distance


def test_distances_equal_a_plain_estimate(spark):
    random = np.random.default_rng(2)
    names = list(quality_rules.VECTOR)
    spread = random.normal(size=(4, 4)) * 0.3
    rows = {g: random.normal(size=(n, 4)) @ spread + shift for g, n, shift in (("big", 400, 0.0), ("all", 30, 1.0))}
    rows["big"][:40] += 9  # outliers that would drag a plain mean along
    df = spark.createDataFrame([(g, i, *map(float, x)) for g, found in rows.items() for i, x in enumerate(found)], ["g", "i", *names])
    got = {(r.g, r.i): r.distance for r in quality_rules.outliers(df, "g", quality_rules.VECTOR, shared="all").collect()}
    big, pooled = plain_estimate(rows["big"]), plain_estimate(np.concatenate((rows["big"], rows["all"])))
    assert np.allclose([got["big", i] for i in range(400)], big)
    assert np.allclose([got["all", i] for i in range(30)], pooled[400:])
    assert big[:40].min() > big[40:].max()
