"""Reject documents whose word statistics are out of line, with DataFrame functions only.

Fixed limits come first: too few words, or too many words in repeated passages.  The rest
are compared with their own kind.  For each language and source a minimum covariance
determinant estimate gives the centre and spread of the densest part of the documents, which
outliers cannot shift; a document far from it by Mahalanobis distance is rejected.

The texts are read once.  The estimate then works on the small table of statistics: each step
keeps the closest part of every group, measured by the last estimate, and averages it anew.
All steps are aggregates that Spark combines before the shuffle, so a source with a third
of all rows is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# The part of a group that its estimate rests on, and the number of refining steps.
CORE_SHARE = 0.75
STEPS = 4

# Kinds with fewer rows are measured by the estimate over the documents of all kinds.
MIN_GROUP = 100
ALL_KINDS = "all"

# A document is rejected beyond this squared distance.  A chi-square variable of four
# dimensions exceeds it about once in 10^8; texts have longer tails than that.
MAX_SQUARED_DISTANCE = 45.0

# Words of its own group's average length that a text is taken to have besides its own, so
# that a short text's chance deviation counts little.
PRIOR_WORDS = 100

# The vector's parts and the smallest spread (one standard deviation) that is told apart.
VECTOR = {"word_length": 0.1, "symbols": 0.03, "repeated_lines": 0.05, "repeated_words": 0.03}


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text."""
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), window)

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def repeated(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
            found = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.sort_array(F.transform(found, lambda x: x["at"]))

        def total(starts: Column) -> Column:
            fresh = lambda at, i: F.least(F.lit(WINDOW), F.coalesce(at - F.get(starts, i - 1), F.lit(WINDOW)))
            return F.aggregate(F.transform(starts, fresh), F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_once(_once(pairs, repeated), total))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_once(windows, covered))


def word_statistics(text: Column) -> Column:
    """A struct of counts for one text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    long = lambda column, name: column.cast("long").alias(name)
    counts = _once(
        words,
        lambda w: F.struct(
            long(F.size(w), "n_words"),
            long(F.char_length(F.array_join(w, "")), "word_chars"),
            long(_repeated_words(w), "n_repeat_words"),
        ),
    )
    of_lines = _once(
        lines, lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))
    )
    symbols = F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))
    return F.struct(counts.alias("words"), of_lines.alias("lines"), long(symbols, "n_symbols"))


def _distance(row: list[Column]) -> Column:
    """Squared Mahalanobis distance: solve with the group's triangular factor, line by line."""
    solved: list[Column] = []
    for i, x in enumerate(row):
        rest = x - F.col(f"mean{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"factor{i}{j}") * y
        solved.append(rest / F.col(f"factor{i}{i}"))
    return reduce(lambda a, b: a + b, (y * y for y in solved))


def _factor(moments: DataFrame, floors: list[float]) -> DataFrame:
    """Add the triangular (Cholesky) factor of each group's covariance matrix."""
    for i in range(len(floors)):
        for j in range(i + 1):
            rest = F.col(f"cov{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"factor{i}{k}") * F.col(f"factor{j}{k}")
            # The floor keeps the matrix regular where most texts agree exactly.
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"factor{j}{j}")
            moments = moments.withColumn(f"factor{i}{j}", value)
    return moments


def outliers(df: DataFrame, group: str, vector: dict[str, float], shared: str | None = None) -> DataFrame:
    """``df`` with ``distance``: squared, from the core of the row's ``group``.

    ``vector`` names the columns to compare and the smallest spread of each.  The estimate of the
    group called ``shared`` rests on the rows of all groups.  ``df`` should be stored, as
    every step reads it.
    """
    judged = df
    if shared is not None and not df.filter(F.col(group) == shared).isEmpty():
        df = df.filter(F.col(group) != shared).unionByName(df.withColumn(group, F.lit(shared)))
    names, floors = list(vector), list(vector.values())
    row = [F.col(n) for n in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]

    def estimate(rows: DataFrame) -> DataFrame:
        means = [F.avg(x).alias(f"mean{i}") for i, x in enumerate(row)]
        spreads = [F.covar_pop(row[i], row[j]).alias(f"cov{i}{j}") for i, j in pairs]
        return materialize(_factor(rows.groupBy(group).agg(*means, *spreads), floors))

    # Begin with the middle of every single statistic.
    middle = df.groupBy(group).agg(
        *[F.percentile_approx(x, [0.1, 0.5, 0.9], 1000).alias(f"range{i}") for i, x in enumerate(row)]
    )
    within = lambda i, x: x.between(F.col(f"range{i}")[0] - floors[i], F.col(f"range{i}")[2] + floors[i])
    near = [within(i, x) for i, x in enumerate(row)]
    small = lambda groups: bounded_broadcast(materialize(groups))
    core = estimate(df.join(small(middle), group).filter(reduce(lambda a, b: a & b, near)))
    for _ in range(STEPS):
        measured = df.join(bounded_broadcast(core), group).withColumn("distance", _distance(row))
        limit = measured.groupBy(group).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = estimate(measured.select(group, *names, "distance").join(small(limit), group).filter("distance <= limit"))
    return judged.join(bounded_broadcast(core), group, "left").withColumn("distance", _distance(row)).select(*judged.columns, "distance")


def apply_rules(
    df: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """``key``, the counts, ``base_failed``, ``distance`` and ``kept`` of every row of ``df``.

    A null or empty text has no words and fails.  A null language or source is a kind of its
    own.  Repeated rows each give a row.  Kinds with fewer than 100 rows borrow the spread of
    all documents, so every row is tested, however few there are.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    counted = df.select(
        F.col(key).alias("key"), F.to_json(F.array(name(lang), name(source))).alias("kind"), word_statistics(F.col(text)).alias("s")
    ).select("key", "kind", "s.words.*", "s.lines.*", "s.n_symbols")
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    counted = materialize(counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated))

    sound = counted.filter("not base_failed")
    kinds = sound.groupBy("kind").agg(
        F.count("*").alias("rows"), (F.sum("word_chars") / F.sum("n_words")).alias("usual")
    )
    kinds = kinds.withColumn("group", F.when(F.col("rows") >= MIN_GROUP, F.col("kind")).otherwise(ALL_KINDS))
    vectors = sound.join(kinds, "kind").select(
        "key",
        "group",
        *[c for c in counted.columns if c not in ("key", "kind")],
        # Relative to the kind's usual word length, so that pooled kinds compare.
        (F.log((F.col("word_chars") / F.col("usual") + PRIOR_WORDS) / (F.col("n_words") + PRIOR_WORDS))).alias("word_length"),
        (F.col("n_symbols") / (F.col("n_words") + PRIOR_WORDS)).alias("symbols"),
        (F.col("n_dup_lines") / (F.col("n_lines") + 10)).alias("repeated_lines"),
        (F.col("n_repeat_words") / (F.col("n_words") + PRIOR_WORDS)).alias("repeated_words"),
    )
    judged = outliers(materialize(vectors), "group", VECTOR, shared=ALL_KINDS)
    shown = ["key", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]
    kept = F.col("distance") <= MAX_SQUARED_DISTANCE
    failed = counted.filter("base_failed").select(*shown, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.select(*shown, "distance", kept.alias("kept")).unionByName(failed).withColumnRenamed("key", key)
