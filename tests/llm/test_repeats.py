"""Removed words and bytes are exactly those that a plain search over all windows finds."""

import re
from collections import Counter

import numpy as np
import pytest

from sendlens.llm import repeated_bytes, repeated_words, suffix_array

from ..conftest import tables_dir


def covered(texts, length):
    """For each text a mask of units in a window that starts twice or more anywhere."""
    often = Counter(tuple(t[i : i + length]) if isinstance(t, list) else t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        mask, last = [False] * len(t), 0
        for i in range(len(t) - length + 1):
            if often[tuple(t[i : i + length]) if isinstance(t, list) else t[i : i + length]] > 1:
                for k in range(max(i, last), i + length):
                    mask[k] = True
                last = i + length
        out.append(mask)
    return out


def check_words(df, rows, length):
    texts = [re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode()) for r in df.collect()]
    want = Counter()
    for r, words, mask in zip(df.collect(), texts, covered(texts, length)):
        want[r.doc_id, len(words), sum(mask), b" ".join(w for w, m in zip(words, mask) if not m).decode()] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in rows) == want
    return sum(k[2] for k in want)


def check_bytes(df, rows, length):
    texts = [(r.text or "").encode() for r in df.collect()]
    want = Counter()
    for r, text, mask in zip(df.collect(), texts, covered(texts, length)):
        spans = sum(m and (i == 0 or not mask[i - 1]) for i, m in enumerate(mask))
        want[r.doc_id, len(text), sum(mask), spans, bytes(b for b, m in zip(text, mask) if not m)] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.spans) // 2, bytes(r.kept)) for r in rows) == want
    return sum(k[2] for k in want)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up texts: copies, a passage that many share, periodic and odd ones."""
    random = np.random.default_rng(4)
    prose = lambda n: " ".join("".join(random.choice(list("etaoins"), random.integers(1, 7))) for _ in range(n))
    common, copy = prose(60), prose(150)
    texts = [prose(100) for _ in range(15)] + [f"{prose(9)} {common}\n{prose(9)}" for _ in range(30)]
    texts += [copy, copy, copy + " end", copy[:-200], "ab " * 300, "x" * 1500, "é🤗 " * 200, None, "", " \n", "one", prose(3000) + copy[30:]]
    data = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], None), (None, copy, None)]
    return spark.createDataFrame(data, "doc_id long, text string, row string")


@pytest.mark.parametrize("length", [5, 20, 35])
def test_words(rows, length):
    assert check_words(rows, repeated_words.remove_repeats(rows, length).collect(), length) > 1000


@pytest.mark.parametrize("length, group", [(30, 10_000), (100, 10_000), (100, 3)])
def test_bytes(rows, length, group):
    assert check_bytes(rows, repeated_bytes.remove_repeats(rows, length, group_segments=group).collect(), length) > 5000


def test_whole_documents(spark):
    df = spark.read.parquet(tables_dir("odd") + "/documents.parquet").select("doc_id", "text").filter("length(text) < 4000 or text is null")
    df = spark.createDataFrame(df.collect(), df.schema)
    assert check_words(df, repeated_words.remove_repeats(df).collect(), 35) > 0
    assert check_bytes(df, repeated_bytes.remove_repeats(df).collect(), 400) > 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_words.remove_repeats(df).collect() == []
    assert repeated_bytes.remove_repeats(df).collect() == []


def test_suffix_array():
    random = np.random.default_rng(6)
    for letters, n in ((b"ab", 300), (b"a", 50), (b"abcdz\xff\x00", 500), (b"q", 1)):
        data = bytes(random.choice(list(letters), n).astype(np.uint8))
        assert suffix_array.suffix_array(data, len(data)).tolist() == sorted(range(n), key=lambda i: data[i:])
    assert suffix_array.suffix_array(b"", 5).tolist() == []
