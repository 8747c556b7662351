"""The filters drop exactly the rejected rows, whatever their ids."""

import numpy as np

import corpus_pipeline


def prose(random, n):
    """Made-up prose: n words of random letters."""
    return " ".join("".join(random.choice(list("etaoinshr"), random.integers(2, 9))) for _ in range(n)) + "."


def test_filters_judge_rows_not_ids(spark, scratch):
    random = np.random.default_rng(4)
    good = [prose(random, int(random.integers(30, 150))) for _ in range(60)]
    junk = [prose(random, int(random.integers(30, 150))).upper().replace(" ", "### ") for _ in range(60)]
    schema = "doc_id long, text string, lang string, source string"
    docs = lambda rows: spark.createDataFrame([(i, t, "en", "web") for i, t in rows], schema)
    left = lambda df: sorted(r.text for r in df.collect())

    # A rejected text without an id, and one that shares its id with an accepted text.
    some = docs([(None, "too short"), (1, "short too"), (1, good[0]), (None, good[1])])
    assert left(corpus_pipeline.apply_quality_rules(spark, some, scratch)) == sorted(good[:2])

    labels = [(i, int(i < 60)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    # None of these ids is labelled, so only the texts decide; a model of few labels may err on one.
    better, worse = [g + " z" for g in good[:10]], [j + " Z" for j in junk[:10]]
    odd = [(500 if i % 2 else None, t) for i, t in enumerate(better + worse)]
    kept = set(left(corpus_pipeline.apply_quality_classifier(spark, docs([*enumerate(good + junk), *odd]), scratch)))
    assert len(kept & set(better)) >= 8 and len(kept & set(worse)) <= 2

    copies = docs([(None, good[0]), (None, good[0]), (5, good[1]), (5, good[0]), (None, good[2])])
    kept = corpus_pipeline.drop_near_duplicates(spark, copies, scratch)
    assert kept.columns == copies.columns and left(kept) == sorted(good[:3])


def test_shared_passages_go(spark, scratch):
    """Made-up passages of 51 to 80 words in several documents are cut out; the rest stays."""
    random = np.random.default_rng(9)
    texts, passages = [], []
    for n in range(51, 81):
        passages.append(prose(random, n))
        texts += [f"{prose(random, 40)} {passages[-1]} {prose(random, 40)}" for _ in range(2 + n % 3)]
    alone = [prose(random, 150) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts + alone)], "doc_id long, text string, n_chars int")
    left = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, docs, scratch).collect()}
    assert [left[len(texts) + i].text for i in range(len(alone))] == alone
    assert not any(p[:200] in left[i].text for p in passages for i in range(len(texts)))
    assert all(380 < left[i].n_chars == len(left[i].text) < len(t) - 250 for i, t in enumerate(texts))


def test_all_stages_in_a_row(spark, scratch):
    """The whole run over made-up documents: junk and copies go, and what is left is packed whole."""
    random = np.random.default_rng(3)
    good = [prose(random, int(random.integers(60, 200))) for _ in range(80)]
    junk = [prose(random, 80).upper().replace(" ", "### ") for _ in range(60)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(good + junk + good[:10] + ["few words", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80)) for i in range(140)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    packed = {p.doc_id for p in pieces}
    assert len(packed & set(range(80)) | {i - 140 for i in packed if i >= 140}) >= 75
    assert not packed & {150, 151} and len(packed & set(range(80, 140))) <= 3
    assert not any(i in packed and i + 140 in packed for i in range(10))
    held = {i: sum(p.length for p in pieces if p.doc_id == i) for i in packed}
    assert all(held[p.doc_id] == p.doc_tokens for p in pieces)
