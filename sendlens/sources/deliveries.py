"""Which files of a growing log have been taken over already.

A log grows by new files, and a file may be written anew with more rows.  Each file is therefore
known by its path, size and time of change; a file that differs in any of them is unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .paths import is_folder, path_exists
from .schemas import SEND_LOG_SCHEMA


class Deliveries:
    """The record, kept at ``path``, of log files that a stored table has merged."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def unread(self, location: str) -> DataFrame:
        """(file, size, changed) of the files at ``location`` that are new or have changed.

        Only the file listing is read, not the contents.
        """
        files = self.spark.read.format("binaryFile").load(location).select(
            F.col("path").alias("file"), F.col("length").alias("size"), F.col("modificationTime").alias("changed")
        )
        if not path_exists(self.spark, self.path):
            return files
        return files.join(self.spark.read.parquet(self.path), ["file", "size", "changed"], "left_anti")

    def read(self, location: str, files: DataFrame) -> DataFrame:
        """The log rows in ``files``, which lie at ``location``."""
        reader = self.spark.read.schema(SEND_LOG_SCHEMA)
        if is_folder(self.spark, location):
            reader = reader.option("basePath", location)
        return reader.parquet(*sorted(r.file for r in files.select("file").collect()))

    def record(self, files: DataFrame) -> None:
        """Mark ``files``, as they were when listed, as merged."""
        files.coalesce(1).write.mode("append").parquet(self.path)
