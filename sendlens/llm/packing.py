"""Pack tokenised documents into training sequences with a controlled mixture of sources.

Every source is a queue of documents.  A deficit round-robin fills one window of tokens
after another: each source is credited its share of the window, is served the whole tokens
of its credit, and carries the rest into the next window.  The shares are those of the
whole corpus, so all queues run dry together and every window holds the corpus mixture.
A caller may set other shares.  They hold for as many windows as the scarcest source lasts;
the windows after these hold the mixture of what is left.

With fixed shares, what a source has been served after ``k`` windows follows from its
credit alone.  A document's place in its queue therefore tells its windows, and every task
cuts its own documents without waiting for others: deficits are carried over windows and
partitions by arithmetic.  What is left after the last full window is cut into sequences
whose lengths are powers of two, so nothing is padded.

The tokens are written once to the shared folder, then read to be cut.  Only counts by
source and partition are gathered in between.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.joins import bounded_broadcast
from ..session import run_folder
from .arrow import free_after_use, steps

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

# Strings whose ids a worker process remembers.
REMEMBERED = 1_000_000

# New words that are encoded as one text, and what stands between them: a control character,
# which texts hardly ever hold.
WORDS_AT_ONCE = 1_000
WORD_MARK = "\x01"

# The preparation of texts that Python can do in less time, and the characters for which it gives
# the same: letters of European languages, common punctuation, and no marks that combine.
FOLDING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
PLAIN = re.compile("[\x00-\u02ff\u2010-\u2027]*")


class WordTokenizer:
    """Token ids by a tokenizer that drops white space, so that each word has its own ids."""

    def __init__(self, model: str):
        # Spark's tasks keep the cores busy already, so more threads would only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model)
        self.folded = None
        if (json.loads(model).get("normalizer") or {}).get("normalizers") == FOLDING:
            # The same model for texts that are prepared already and hold no special token.
            self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
            self.folded = Tokenizer(self.tokenizer.model)
            self.folded.pre_tokenizer = self.tokenizer.pre_tokenizer
        self.known: dict[str, bytes] = {"": b""}
        self.mark = self._ids([WORD_MARK])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        tokenizer = self.tokenizer
        if self.folded and all(map(PLAIN.fullmatch, texts)):
            folded = [text.lower() for text in texts]
            if not any(token in text for token in self.special for text in folded):
                tokenizer, texts = self.folded, folded
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  All words are encoded as one text, with a mark between them."""
        if len(self.mark) == 1:
            ids = self._ids([f" {WORD_MARK} ".join(words)])[0]
            marks = np.flatnonzero(ids == self.mark[0])
            # More marks than were set mean that a word holds one itself.
            if len(marks) == len(words) - 1:
                data, stops = ids.tobytes(), (4 * marks).tolist()
                return [data[a:b] for a, b in zip([0, *(x + 4 for x in stops)], [*stops, len(data)])]
        return [x.tobytes() for x in self._ids(words)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        new = set(chain.from_iterable(parts)).difference(self.known)
        plain = list(filter(PLAIN.fullmatch, new))
        for words in (plain, list(new.difference(plain))):
            for a in range(0, len(words), WORDS_AT_ONCE):
                some = words[a : a + WORDS_AT_ONCE]
                self.known.update(zip(some, self._learn(some)))
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> WordTokenizer:
    return WordTokenizer(model)


free_after_use(_tokenizer.cache_clear)


def tokenize(df: DataFrame, model: str, end_token: int, text: str, key: str, source: str) -> DataFrame:
    """Ids of every document and its place among the same source's tokens in its partition."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    end = np.array([end_token], "<u4").tobytes()

    def run(batches):
        part = TaskContext.get().partitionId()
        queued: dict[str, int] = defaultdict(int)
        for batch in batches:
            for some in steps(batch, "text"):
                ids = [x + end for x in _tokenizer(shared.value).encode([t or "" for t in some["text"].to_pylist()])]
                starts = []
                for queue, x in zip(some["queue"].to_pylist(), ids):
                    starts.append(queued[queue])
                    queued[queue] += len(x) // 4
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": some["key"],
                        "queue": some["queue"],
                        "part": pa.array([part] * len(ids), pa.int32()),
                        "start": pa.array(starts, pa.int64()),
                        "tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    rows = df.select(
        F.col(key).alias("key"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("queue"), F.col(text).alias("text")
    )
    kind = df.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, queue string, part int, start long, tokens long, ids binary")


def places(start: int, tokens: int, below: int, own: int, total: int, length: int):
    """Cut one document that begins at ``start`` in its source's queue.

    ``below`` and ``own`` are the tokens of the sources before this one and of this one,
    ``total`` those of all.  Yields (first token, number of tokens, sequence, offset).
    """
    full = total // length

    def served(k: int) -> tuple[int, int]:
        """Tokens of the earlier sources and of this one in the first ``k`` windows."""
        if k > full:
            return below, own
        low = k * length * below // total
        return low, k * length * (below + own) // total - low

    k = start * total // (own * length)
    while served(k)[1] > start:
        k -= 1
    done = 0
    while done < tokens:
        while served(k + 1)[1] <= start + done:
            k += 1
        (low, before), (high, upto) = served(k), served(k + 1)
        size = min(tokens - done, upto - start - done)
        offset = high - low + start + done - before
        if k < full:
            yield done, size, k, offset
            done += size
            continue
        # The rest of the corpus: one sequence for each binary digit of its length.
        sequence, left = full, total - full * length
        while size:
            span = 1 << (left.bit_length() - 1)
            if offset < span:
                piece = min(size, span - offset)
                yield done, piece, sequence, offset
                done, size, offset = done + piece, size - piece, offset + piece
            sequence, left, offset = sequence + 1, left - span, offset - span


def target_windows(held: dict[str, int], shares: dict[str, float], length: int) -> tuple[int, dict[str, tuple[int, int]]]:
    """How many windows can have the target ``shares``, and which tokens they take.

    ``held`` gives each source's tokens.  The result has, for each source with a share, the
    tokens of the sources before it and its own.  Sources without tokens are left out.
    """
    parts = {source: round(1_000_000 * share) for source, share in sorted(shares.items()) if held.get(source)}
    parts = {source: part for source, part in parts.items() if part > 0}
    whole = sum(parts.values())
    windows = min((held[source] * whole // (part * length) for source, part in parts.items()), default=0)
    taken, below, passed = {}, 0, 0
    for source, part in parts.items():
        passed += part
        upto = windows * length * passed // whole
        taken[source] = below, upto - below
        below = upto
    return windows, taken


def pack(
    df: DataFrame,
    model: str,
    length: int = SEQUENCE_TOKENS,
    end_token: int = END_OF_DOCUMENT,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """Cut all documents into pieces and place each piece in a training sequence.

    ``model`` is the content of a tokenizer file that drops white space.  Returns one row a
    piece: ``key``, ``queue`` (its source), ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and
    ``ids`` (little-endian unsigned 32-bit integers).  A null text is an empty document: the
    end token alone.  A null source is the source "".  Repeated rows are packed once each.

    ``shares`` sets the sources' shares of each sequence's tokens, which need not add up to 1.
    Sources without a share, and what the others have left once one runs out, come afterwards.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "packing")
    tokenize(df, model, end_token, text, key, source).write.option("compression", "zstd").parquet(folder)
    documents = spark.read.parquet(folder)

    parts = documents.groupBy("queue", "part").agg(F.sum("tokens").alias("held"))
    queues = parts.groupBy("queue").agg(F.sum("held").alias("own"))
    windows, taken = 0, {}
    if shares:
        held = queues.filter(F.col("queue").isin(list(shares))).collect()  # one row a share
        windows, taken = target_windows({row["queue"]: row["own"] for row in held}, shares, length)
        early = F.create_map(*[F.lit(x) for queue, (_, own) in taken.items() for x in (queue, own)]) if taken else None
        if early is not None:
            queues = queues.withColumn("own", F.col("own") - F.coalesce(F.try_element_at(early, "queue"), F.lit(0)))
    # One row a source: the only step that sees all sources at once.
    order = Window.orderBy("queue").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queues = queues.select(
        "queue", "own", (F.sum("own").over(order) - F.col("own")).alias("below"), F.sum("own").over(Window.partitionBy()).alias("total")
    )
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("ahead", F.sum("held").over(earlier) - F.col("held")).drop("held").join(queues, "queue")

    def cut_document(queue: str, start: int, tokens: int, below: int, own: int, total: int):
        """``places`` in the windows with target shares, then in those after them."""
        first_below, first_own = taken.get(queue, (0, 0))
        early = max(0, min(tokens, first_own - start))
        if early:
            yield from places(start, early, first_below, first_own, windows * length, length)
        if early < tokens:
            for done, size, sequence, offset in places(start + early - first_own, tokens - early, below, own, total, length):
                yield early + done, size, windows + sequence, offset

    def cut(batches):
        for batch in batches:
            rows = {name: batch[name].to_pylist() for name in batch.schema.names}
            out = [
                (key, queue, start, size, tokens, sequence, offset, ids[4 * start : 4 * (start + size)])
                for key, queue, begin, ahead, tokens, below, own, total, ids in zip(
                    *(rows[n] for n in ("key", "queue", "start", "ahead", "tokens", "below", "own", "total", "ids"))
                )
                for start, size, sequence, offset in cut_document(queue, begin + ahead, tokens, below, own, total)
            ]
            columns = list(zip(*out)) or [()] * 8
            kinds = (batch.schema.field("key").type, pa.string(), *[pa.int64()] * 5, pa.binary())
            names = ("key", "queue", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    kind = df.schema[key].dataType.simpleString()
    return (
        documents.join(bounded_broadcast(parts), ["queue", "part"])
        .mapInArrow(
            cut,
            f"key {kind}, queue string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
        .withColumnRenamed("key", key)
    )
