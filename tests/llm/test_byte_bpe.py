"""Encoding agrees with the tiktoken library; decoding gives the text's bytes back."""

import hashlib

import pytest
import tiktoken

from sendlens.llm import byte_bpe
from sendlens.llm.queries import tokenizer_file

# Made-up texts with odd white space, scripts, runs and markers.
TEXTS = [
    "The sender's mailbox wasn't warm, it'll bounce.\nTry again  later.",
    "", None, " ", "\n\n", "  leading and trailing  ", "tab\tand\r\nreturn \n next", "a" * 3000, "ab" * 700, " " * 999,
    "naïve café 🤗🤗 ½ Ⅷ 123456 été", "<|endoftext|>", "\x00\x1c!\x1c! x", "aaaa aaa aa a", "$$$ %%% ### &&&",
    "The sender's mailbox wasn't warm, it'll bounce.\nTry again  later.",
]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def test_same_ids_and_round_trip(spark, ranks):
    known = tiktoken.Encoding(
        "known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={}
    )
    # An extra column named like one that the operator uses inside.
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table_and_null_ids(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_texts(empty, ranks).collect() == []
    nothing = spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert bytes(byte_bpe.decode_ids(nothing, ranks).first().decoded) == b""


def test_real_documents(spark, ranks):
    from sendlens.llm.queries import encode_documents

    from ..conftest import tables_dir

    known = tiktoken.Encoding(
        "known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={}
    )
    digest = lambda data: hashlib.sha256(data).hexdigest()
    got = sorted(map(tuple, encode_documents(spark, tables_dir("odd")).collect()), key=str)
    want = []
    for row in spark.read.parquet(tables_dir("odd") + "/documents.parquet").select("doc_id", "text").collect():
        ids = known.encode_ordinary(row.text or "")
        want.append((row.doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest((row.text or "").encode())))
    assert got == sorted(want, key=str)
