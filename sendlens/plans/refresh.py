"""Keep a stored cube current as sync batches arrive.

``CubeStore`` holds two tables under one root: the current send table (a
``CurrentSendStore``) and the cube, partitioned by week.  ``refresh`` merges newly delivered
rows, whatever their sync time, and recomputes only the cube weeks those rows touch - the
weeks of the new rows and the weeks the touched sends were in before (late rows, updated
outcome flags, sends leaving or entering eligibility, reused ids).  Other weeks keep their
stored rows.  The greatest merged ``synced_at`` is recorded last; an interrupted refresh is
taken up by the next one under the same number, so its weeks are recomputed too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_TAXONOMY, Taxonomy
from ..operators.cube import build_cube
from ..session import materialize
from ..sources.deliveries import Deliveries
from ..sources.paths import path_exists
from ..sources.schemas import CUBE_SCHEMA
from ..sources.stores import DEFAULT_BUCKETS, CurrentSendStore, WeekTable


class CubeStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = CurrentSendStore(spark, f"{self.root}/current", buckets)
        self.cube = WeekTable(spark, f"{self.root}/cube", CUBE_SCHEMA)
        self.watermark_path = f"{self.root}/meta/watermark"
        self.deliveries = Deliveries(spark, f"{self.root}/meta/files")

    def watermark(self) -> dt.datetime | None:
        """The greatest sync time merged so far; a record for operators, not a filter."""
        if not path_exists(self.spark, self.watermark_path):
            return None
        return self.spark.read.parquet(self.watermark_path).agg(F.max("synced_at")).first()[0]

    def read(self) -> DataFrame:
        return self.cube.read()

    def apply(self, weeks, leads: DataFrame, accounts: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> None:
        """Recompute ``weeks`` of the cube from the current send table."""
        if not weeks:
            return
        current = self.current.read_weeks(weeks)
        self.cube.replace_weeks(build_cube(current, leads, accounts, taxonomy=taxonomy, current=True), weeks)

    def refresh(self, rows: DataFrame, leads: DataFrame, accounts: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
        """Bring the stored cube up to date with newly delivered log rows; returns it.

        The rows may carry any sync time, also earlier than rows merged before.  Delivering
        rows again changes nothing.  A refresh that was stopped is taken up by the next one,
        which then recomputes the weeks of both.
        """
        latest = rows.agg(F.max("synced_at")).first()[0]
        if latest is None:
            return self.read()
        before = self.watermark()
        done = self.spark.read.parquet(self.watermark_path).count() if before else 0
        weeks = self.current.merge(rows, batch=f"refresh {done}")
        self.apply(weeks, leads, accounts, taxonomy)
        mark = max(latest, before) if before else latest
        self.spark.createDataFrame([(mark,)], "synced_at timestamp_ntz").coalesce(1).write.mode("append").parquet(self.watermark_path)
        return self.read()

    def refresh_from_files(
        self, location: str, leads: DataFrame, accounts: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
    ) -> DataFrame:
        """Refresh with those files of a growing log that are new or have changed since the last refresh."""
        unread = materialize(self.deliveries.unread(location))
        if not unread.isEmpty():
            self.refresh(self.deliveries.read(location, unread), leads, accounts, taxonomy)
            self.deliveries.record(unread)
        return self.read()
