"""Packing keeps every token once, fills every sequence and holds the mixture of sources."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sendlens.llm import arrow, packing
from sendlens.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("word_bpe_49k.json").decode()


def check(df, pieces, model, length):
    """Every document's pieces join to its ids, and every sequence is gapless."""
    tokenizer = Tokenizer.from_str(model)
    want = Counter()
    for row in df.select("doc_id", "text").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        want[row.doc_id] += len(ids)
        for piece in (p for p in pieces if p.doc_id == row.doc_id and p.doc_tokens == len(ids)):
            held = np.frombuffer(piece.ids, "<u4").tolist()
            assert held == ids[piece.start : piece.start + piece.length]
    got = Counter()
    sequences = defaultdict(list)
    for piece in pieces:
        got[piece.doc_id] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert got == want
    sizes = []
    for spans in sequences.values():
        end = 0
        for offset, size in sorted(spans):
            assert offset == end and size > 0
            end += size
        sizes.append(end)
    assert all(size == length or size & (size - 1) == 0 and size < length for size in sizes)
    assert sizes.count(length) >= sum(want.values()) // length
    return sequences


def test_every_token_once_and_no_padding(spark, model):
    # Made-up documents: one source holds most rows; nulls, an empty and a long text, repeated rows.
    rows = [(i, f"word{i} runs over <|endoftext|> the hill's top\n" * (i % 7), "hot" if i % 3 else f"s{i % 5}") for i in range(60)]
    rows += [(60, None, None), (61, "", "hot"), (62, "long text, " * 3000, None), (63, "twice seen", "hot"), (63, "twice seen", "hot")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, part int").repartition(5)
    df = df.sparkSession.createDataFrame(df.collect(), df.schema)
    pieces = packing.pack(df, model, length=256).collect()
    check(df, pieces, model, 256)


def test_new_words_are_encoded_together(model):
    words = packing.WordTokenizer(model)
    given = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, words.tokenizer = words.tokenizer, Counting()
    # Made-up texts; the second holds the character that stands between words, alone and in a word.
    plain = " ".join(f"Word{i}, it's  <|endoftext|>\nx{i}" for i in range(300))
    for text, most in ((plain, 1), ("a \x01 b\x01c \x01\x01 d\te", 10)):
        given.clear()
        (ids,) = words.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(given) <= most


def test_plain_words_skip_the_slow_preparation(model):
    words = packing.WordTokenizer(model)
    tokenizer = words.tokenizer
    # Made-up texts: every plain character in several places, then special tokens and combining marks.
    characters = [c for c in map(chr, range(0x2030)) if packing.PLAIN.fullmatch(c)]
    plain = [text for c in characters for text in (c, f"A{c}b{c}{c}", f"1{c}'S") if c != packing.WORD_MARK]
    words.tokenizer = None
    got = words.encode(plain)
    words.tokenizer = tokenizer
    other = ["a <|endoftext|> b", "x<|ENDOFTEXT|>y", "e\u0301 E \u0301", "ΟΔΟΣ Σ", "\u212a \ufb01"]
    got += words.encode(other)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in plain + other]


def test_texts_are_taken_in_small_steps():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 500_000] * 12})
    assert [len(some) for some in arrow.steps(batch, "text")] == [4, 4, 4]


def test_windows_hold_the_mixture(spark, model):
    rows = [(i, "the quick brown fox " * 20, "a" if i % 4 else "b") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    held = defaultdict(Counter)
    for piece in packing.pack(df, model, length=128).collect():
        held[piece.sequence_id][piece.queue] += piece.length
    full = [c for c in held.values() if sum(c.values()) == 128]
    assert len(full) > 40
    assert all(abs(c["b"] - 32) <= 1 for c in full)


def test_target_shares_hold_while_all_sources_last(spark, model):
    rows = [(i, "the quick brown fox " * (20 + i % 3), "a" if i % 4 else "b") for i in range(80)] + [(80, "one more", "c"), (81, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(df, model, length=128, shares={"a": 1, "b": 1, "absent": 3}).collect()
    check(df, pieces, model, 128)
    held = defaultdict(Counter)
    tokens = Counter()
    for piece in pieces:
        held[piece.sequence_id][piece.queue] += piece.length
        tokens[piece.queue] += piece.length
    even = tokens["b"] * 2 // 128
    assert even > 20 and all(held[k] == {"a": 64, "b": 64} for k in range(even))
    # Without a source that has tokens, the target is the corpus mixture.
    plain = {tuple(p) for p in packing.pack(df, model, length=128).collect()}
    assert {tuple(p) for p in packing.pack(df, model, length=128, shares={"absent": 1}).collect()} == plain


def test_empty_table(spark, model):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(df, model).collect() == []


def test_query_on_odd_rows(spark, model):
    from sendlens.llm.queries import pack_documents

    from ..conftest import tables_dir

    rows = pack_documents(spark, tables_dir("odd")).collect()
    assert sum(r.length for r in rows) == sum({(r.doc_id, r.start, r.sequence_id, r.offset): r.length for r in rows}.values())
    assert max(r.offset + r.length for r in rows) == 4096
    ids = np.array([packing.END_OF_DOCUMENT], "<u4").tobytes()
    assert all(r.ids_crc32 == zlib.crc32(ids) for r in rows if r.doc_tokens == 1)


def test_other_work_frees_the_tokenizer(model):
    packing._tokenizer(model).encode(["some words"])
    arrow.free_caches()
    assert packing._tokenizer.cache_info().currsize == 0
