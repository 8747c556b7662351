"""Stored tables that absorb sync batches: the current send table and week-partitioned outputs.

``CurrentSendStore`` keeps one row per send_id, each send's latest synced state.  Its files
are partitioned by ``send_week`` and by a hash bucket of ``send_id``.  A merge rewrites only
the (week, bucket) partitions that the batch touches - the weeks of the batch's rows and the
weeks where the touched sends were stored before, within the touched buckets:

1. reduce the batch to one latest row per send_id (partial aggregation, one shuffle);
2. list the affected partitions - small, bounded by weeks x buckets - and record them in an
   intent file keyed by the batch, so a replay after a crash sees them again;
3. union the stored rows of the affected partitions with the batch, keep each send's latest
   row, write the result to a staging folder, then swap it in with dynamic partition overwrite;
   partitions left empty are overwritten with an empty file.  The staged copy is kept until all
   partitions are replaced, and the next merge finishes a stopped one from it;
4. record the batch in the ledger.

The first batch is the whole table already.  Its reduced rows are written once, as partitions in
a staging folder that then becomes the table by a rename.  They stay in the tasks that reduced
them: a bucket holds the rows of neighbouring tasks, by the hash with which Spark deals rows out,
so a task of a large batch holds few buckets and writes few files.  The number of tasks is recorded
with the table, and later batches are put into the same buckets whatever their own number is.

Merging is idempotent: merging the same rows again, or a row older than the stored state,
changes nothing.  So a batch replayed after a failure cannot double count, and a resumed run
only needs the ledger to skip batches already merged.

``WeekTable`` is a week-partitioned output (the cube, daily volumes) whose weeks are
replaced as a whole, the same way.

Both keep their files under one root folder on shared storage; staging folders are
created by the merge itself and removed by it once the swap has committed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.classify import send_week
from ..operators.states import latest_state
from ..session import materialize
from .deliveries import Deliveries
from .paths import path_exists, remove_own_folder, rename
from .schemas import SEND_LOG_COLUMNS, SEND_LOG_SCHEMA

# Hash buckets of send_id within a week.  Size it so that one (week, bucket) partition holds
# a few hundred MB: a merge rewrites whole partitions.
DEFAULT_BUCKETS = 8


def _with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


def _date_text(value) -> str:
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a value
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


def _in_order(weeks: Iterable) -> list:
    """Distinct weeks; the week of sends without a date, None, comes last."""
    return sorted(set(weeks), key=lambda week: (week is None, week or dt.date.min))


def _in_weeks(weeks: Iterable) -> Column:
    known = F.col("send_week").isin([w for w in weeks if w is not None])
    return known | F.col("send_week").isNull() if None in weeks else known


class WeekTable:
    """A Parquet table partitioned by ``send_week`` whose weeks are replaced whole."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        cols = [f.name for f in self.schema.fields]
        return self.spark.read.schema(self.schema).parquet(self.path).select(*cols)

    def write_all(self, df: DataFrame) -> None:
        df.repartition("send_week").write.mode("overwrite").partitionBy("send_week").parquet(self.path)

    def replace_weeks(self, df: DataFrame, weeks: Iterable) -> None:
        """Make the table's rows for ``weeks`` equal ``df`` (rows of other weeks are ignored)."""
        weeks = _in_order(weeks)
        if not weeks:
            return
        if not self.exists():
            self.write_all(df.where(_in_weeks(weeks)))
            return
        # Computed once: the weeks present and the write below both read this copy.
        rows = materialize(df.where(_in_weeks(weeks)))
        present = {r.send_week for r in rows.select("send_week").distinct().collect()}
        (
            rows.repartition("send_week")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("send_week")
            .parquet(self.path)
        )
        content = [f for f in self.schema.fields if f.name != "send_week"]
        for week in weeks:
            if week not in present:
                self.spark.createDataFrame([], T.StructType(content)).write.mode("overwrite").parquet(
                    f"{self.path}/send_week={_date_text(week)}"
                )


STORE_SCHEMA = _with_fields(
    SEND_LOG_SCHEMA,
    T.StructField("send_week", T.DateType()),
    T.StructField("bucket", T.IntegerType()),
)


class CurrentSendStore:
    """The current send table: each send_id's latest synced row, merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = path.rstrip("/")
        self.buckets = buckets
        self.data = f"{self.root}/data"
        self.ledger_path = f"{self.root}/meta/ledger"
        self.intent_path = f"{self.root}/meta/intent"
        self.swap_path = f"{self.root}/meta/swap"
        self.layout_path = f"{self.root}/meta/layout"
        self.deliveries = Deliveries(spark, f"{self.root}/meta/files")

    # -- reading

    def exists(self) -> bool:
        return path_exists(self.spark, self.data)

    def read_all(self) -> DataFrame:
        """Stored rows with their partition columns."""
        if not self.exists():
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.data)

    def read(self) -> DataFrame:
        """The current send table: the 15 log columns."""
        return self.read_all().select(*SEND_LOG_COLUMNS)

    def read_weeks(self, weeks: Iterable) -> DataFrame:
        """Current sends of the given weeks only (partition pruning on send_week)."""
        return self.read_all().where(_in_weeks(set(weeks))).select(*SEND_LOG_COLUMNS)

    def merged_batches(self) -> set[str]:
        if not path_exists(self.spark, self.ledger_path):
            return set()
        return {r.batch for r in self.spark.read.parquet(self.ledger_path).select("batch").collect()}

    # -- merging

    def _tasks(self) -> int:
        """Over how many tasks the first batch was dealt out, or will be if there is no table yet."""
        if self.exists():
            # Tables made before this number was recorded have one task for each bucket.
            return self.spark.read.schema("tasks int").parquet(self.layout_path).first().tasks or self.buckets
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return tasks * math.ceil(self.buckets / tasks)  # no bucket stays empty for want of tasks

    def _bucket(self) -> Column:
        """The bucket of a send.  Tables made before their layout was recorded use another hash."""
        if self.exists() and not path_exists(self.spark, self.layout_path):
            return F.pmod(F.xxhash64("send_id"), F.lit(self.buckets)).cast("int")
        tasks = self._tasks()
        return F.floor(F.pmod(F.hash("send_id"), F.lit(tasks)) * self.buckets / tasks).cast("int")

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({"send_week": send_week("send_date"), "bucket": self._bucket()})

    def _intent_folder(self, batch: str) -> str:
        return f"{self.intent_path}/batch={hashlib.sha1(batch.encode()).hexdigest()}"

    def _intent(self, batch: str) -> list[tuple]:
        path = self._intent_folder(batch)
        if not path_exists(self.spark, path):
            return []
        return [(r.send_week, r.bucket) for r in self.spark.read.parquet(path).collect()]

    def merge(self, batch_rows: DataFrame, batch: str | None = None) -> list:
        """Merge one sync batch; returns the weeks whose rows may have changed.

        ``batch`` names the batch for the intent file and the ledger (a stream's batch id,
        a file name); without it a random name is used.
        """
        batch = batch or uuid.uuid4().hex
        self._finish_interrupted_swap()
        new = self._partitioned(latest_state(batch_rows.select(*SEND_LOG_COLUMNS)))
        staging_new = f"{self.root}/staging/{uuid.uuid4().hex}"
        first = not self.exists()
        if first:
            self._write_partitions(new, staging_new, in_place=True)
        else:
            new.write.option("compression", "zstd").parquet(staging_new)
        new = self.spark.read.schema(STORE_SCHEMA).parquet(staging_new)
        new_parts = {(r.send_week, r.bucket) for r in new.select("send_week", "bucket").distinct().collect()}
        if not new_parts:
            remove_own_folder(self.spark, staging_new)
            return []
        buckets = sorted({b for _, b in new_parts})
        old_parts = set()
        if not first:
            stored = self.read_all().where(F.col("bucket").isin(buckets))
            touched = stored.join(new.select("send_id").distinct(), "send_id", "left_semi")
            old_parts = {(r.send_week, r.bucket) for r in touched.select("send_week", "bucket").distinct().collect()}
        affected = new_parts | old_parts | set(self._intent(batch))
        intent = self.spark.createDataFrame(
            list(affected), T.StructType([T.StructField("send_week", T.DateType()), T.StructField("bucket", T.IntegerType())])
        )
        intent.write.mode("overwrite").parquet(self._intent_folder(batch))
        weeks = _in_order(w for w, _ in affected)
        if first:
            layout = self.spark.createDataFrame([("hash", self.buckets, self._tasks())], "bucket_by string, buckets int, tasks int")
            layout.coalesce(1).write.mode("overwrite").parquet(self.layout_path)
            rename(self.spark, staging_new, self.data)
            self._record(batch)
            return weeks
        stored = self.read_all().where(_in_weeks(weeks) & F.col("bucket").isin(sorted({b for _, b in affected})))
        touched = F.broadcast(intent.toDF("week", "part"))
        stored = stored.join(touched, F.col("send_week").eqNullSafe(F.col("week")) & (F.col("bucket") == F.col("part")), "left_semi")
        combined = stored.select(*SEND_LOG_COLUMNS).unionByName(new.select(*SEND_LOG_COLUMNS))
        merged = self._partitioned(latest_state(combined))
        staging = f"{self.root}/staging/{uuid.uuid4().hex}"
        merged.write.option("compression", "zstd").parquet(staging)
        # From here on a stopped merge is finished by the next one, from the staged copy.
        intent.withColumn("staging", F.lit(staging)).write.mode("overwrite").parquet(self.swap_path)
        self._swap_in(staging, affected)
        self._record(batch)
        remove_own_folder(self.spark, self.swap_path)
        for folder in (staging, staging_new):
            remove_own_folder(self.spark, folder)
        return weeks

    def _record(self, batch: str) -> None:
        """Enter a merged batch in the ledger."""
        self.spark.createDataFrame([(batch, dt.datetime.now())], "batch string, merged_at timestamp").write.mode(
            "append"
        ).parquet(self.ledger_path)

    def _write_partitions(self, rows: DataFrame, path: str, in_place: bool = False) -> None:
        """Write ``rows`` by week and bucket; partitions at ``path`` without a new row stay.

        ``in_place`` writes each row from the task that holds it, without another shuffle.
        """
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        (
            (rows if in_place else rows.hint("rebalance", "send_week", "bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("send_week", "bucket")
            .parquet(path)
        )

    def _finish_interrupted_swap(self) -> None:
        """Replace partitions that an earlier merge had staged but may not have replaced."""
        if not path_exists(self.spark, f"{self.swap_path}/_SUCCESS"):
            return
        rows = self.spark.read.parquet(self.swap_path).collect()
        if rows and path_exists(self.spark, rows[0].staging):
            self._swap_in(rows[0].staging, {(r.send_week, r.bucket) for r in rows})
        remove_own_folder(self.spark, self.swap_path)

    def _swap_in(self, staging: str, affected: set[tuple]) -> None:
        """Make the ``affected`` partitions equal the rows staged for them."""
        result = self.spark.read.schema(STORE_SCHEMA).parquet(staging)
        present = {(r.send_week, r.bucket) for r in result.select("send_week", "bucket").distinct().collect()}
        self._write_partitions(result, self.data)
        content = T.StructType([f for f in STORE_SCHEMA.fields if f.name not in ("send_week", "bucket")])
        for week, bucket in affected - present:
            self.spark.createDataFrame([], content).write.mode("overwrite").parquet(
                f"{self.data}/send_week={_date_text(week)}/bucket={bucket}"
            )

    def merge_locations(self, locations: Iterable[str]) -> list:
        """Merge the log at each location, a file or a folder, in order; returns the touched weeks.

        Files that were merged before are skipped unless they have changed since.  A run that
        is stopped before it has recorded its files merges them again, which changes nothing.
        """
        done = self.merged_batches()
        weeks: set = set()
        for location in locations:
            unread = materialize(self.deliveries.unread(location))
            if not unread.isEmpty():
                # Later files of a known location are a batch of their own.
                batch = None if location in done else location
                weeks.update(self.merge(self.deliveries.read(location, unread), batch))
                self.deliveries.record(unread)
        return _in_order(weeks)
