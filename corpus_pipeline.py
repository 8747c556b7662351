"""Prepare a corpus for training: filter, deduplicate and pack the documents.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.  ``folder`` holds the table of quality labels.
All stages but the last return the columns of their input.

A verdict belongs to a row, whatever its id: the filters number the rows of their input by
file and place in the file, and exactly the rejected ones go.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendlens.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_bytes
from sendlens.llm.queries import GOOD_SCORE, label_fold, tokenizer_file
from sendlens.operators.joins import bounded_broadcast
from sendlens.session import materialize, run_folder

ROW = "_row"
# Bits of a row's number that count the rows of one file; the others number the files.
FILE_ROW_BITS = 40

# Repeated passages of over 50 words go: in nearly all prose so many words take more bytes.
PASSAGE_BYTES = 200


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row that is the same whenever the files are read.

    Documents that don't come straight from Parquet files are stored first.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")]
    try:
        placed = docs.select("*", *place)
    except AnalysisException:
        stored = run_folder(spark, "corpus/stored")
        docs.write.option("compression", "zstd").parquet(stored)
        placed = spark.read.parquet(stored).select("*", *place)
    # One row for each file, from a scan that reads no column.
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    number = F.shiftleft(F.col("_number").cast("long"), FILE_ROW_BITS) + F.col("_place")
    return placed.join(bounded_broadcast(materialize(files)), "_file").select(*docs.columns, number.alias(ROW))


def _without_rejected(numbered: DataFrame, verdicts: DataFrame, good: F.Column) -> DataFrame:
    rejected = materialize(verdicts.filter(~good).select(ROW))
    return numbered.join(bounded_broadcast(rejected), ROW, "left_anti").drop(ROW)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are out of line with their kind."""
    rows = _numbered(spark, docs)
    return _without_rejected(rows, quality_rules.apply_rules(rows, key=ROW), F.col("kept"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the labelled ones tell to be of low quality."""
    rows = _numbered(spark, docs)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(label_fold() != 0)
    of_rows = rows.select(ROW, "doc_id").join(labels.select("doc_id", "quality"), "doc_id").select(ROW, "quality")
    scores = quality_classifier.score_documents(rows, of_rows, F.lit(True), key=ROW)
    return _without_rejected(rows, scores, F.col("score") >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = _numbered(spark, docs)
    return _without_rejected(rows, near_duplicates.find_components(rows, key=ROW), F.col("kept"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long strings out of the texts that are found elsewhere too; ``n_chars`` follows."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = repeated_bytes.remove_repeats(docs.select(others.alias("others"), "text"), PASSAGE_BYTES, key="others")
    # A cut may part the bytes of one character; what is left of it goes too.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(text, "�", "")).otherwise(text)
    whole = found.select("others.*", text.alias("text"))
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return whole.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into training sequences that hold the corpus mixture of sources."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stored = run_folder(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
