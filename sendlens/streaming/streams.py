"""Structured Streaming jobs over the send log.

The send log arrives as Parquet files in sync order; each job reads it with
``readStream`` and an explicit schema, and handles each micro-batch in ``foreachBatch``.
The state that must survive restarts lives in stored tables on shared storage (the current
send table, the cube, the alert table) and in the stream's checkpoint.  Every batch handler
is idempotent, so the micro-batch that Spark replays after a failure leaves the same
result: merging rows again changes nothing, and alerts are written to their own batch's
partition, which a replay overwrites.

* ``current_sends_stream`` - upsert each micro-batch into the current send table.
* ``cube_stream``          - and recompute the cube weeks the batch touched.
* ``daily_volume_stream``  - and recompute the eligible-send counts of those weeks' days.
* ``reply_alert_stream``   - one alert per send for its earliest synced human reply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_TAXONOMY, Taxonomy
from ..functions import classify
from ..operators.cube import build_cube
from ..sources.paths import is_folder, path_exists
from ..sources.schemas import CUBE_SCHEMA, SEND_LOG_SCHEMA
from ..sources.stores import DEFAULT_BUCKETS, CurrentSendStore, WeekTable

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("send_date", T.DateType()),
        T.StructField("eligible_sends", T.LongType()),
        T.StructField("send_week", T.DateType()),
    ]
)

ALERT_COLUMNS = ("send_id", "first_reply_synced_at", "lead_id", "campaign_id", "send_date")


def read_log_stream(spark: SparkSession, location: str, max_files_per_trigger: int = 200) -> DataFrame:
    """The send log as a stream of micro-batches, files taken in order of arrival.

    ``location`` is a folder of part files or a single file.  A location that does not exist
    raises an error rather than giving an empty stream.  Each micro-batch costs one merge, so
    a log of many files should be read with many files at a time.
    """
    reader = spark.readStream.schema(SEND_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if not path_exists(spark, location):
        raise FileNotFoundError(f"no send log at {location}")
    if is_folder(spark, location):
        return reader.parquet(location)
    folder, _, name = location.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


@dataclass
class StreamLayout:
    """Where a streaming job keeps its tables and its checkpoint (all on shared storage)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def current_sends_stream(
    stream: DataFrame, layout: StreamLayout, buckets: int = DEFAULT_BUCKETS, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch into the current send table."""
    store = CurrentSendStore(stream.sparkSession, layout.table("current_sends"), buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch=f"stream batch {batch_id}")

    return _start(stream, handle, layout.checkpoint, available_now)


def cube_stream(
    stream: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    layout: StreamLayout,
    buckets: int = DEFAULT_BUCKETS,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the weekly cube current: a later row moves its send between cube rows."""
    spark = stream.sparkSession
    store = CurrentSendStore(spark, layout.table("current_sends"), buckets)
    cube = WeekTable(spark, layout.table("cube"), CUBE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        weeks = store.merge(batch, batch=f"stream batch {batch_id}")
        if weeks:
            cube.replace_weeks(build_cube(store.read_weeks(weeks), leads, accounts, taxonomy=taxonomy, current=True), weeks)

    return _start(stream, handle, layout.checkpoint, available_now)


def daily_eligible_counts(current: DataFrame) -> DataFrame:
    """Eligible current sends per send date (with the week for partitioning)."""
    return (
        current.where(classify.is_eligible())
        .groupBy("send_date")
        .agg(F.count(F.lit(1)).alias("eligible_sends"))
        .withColumn("send_week", classify.send_week())
    )


def daily_volume_stream(
    stream: DataFrame, layout: StreamLayout, buckets: int = DEFAULT_BUCKETS, available_now: bool = True
) -> StreamingQuery:
    """Eligible sends per send date, corrected as late and updated rows arrive."""
    spark = stream.sparkSession
    store = CurrentSendStore(spark, layout.table("current_sends"), buckets)
    daily = WeekTable(spark, layout.table("daily_volume"), DAILY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        weeks = store.merge(batch, batch=f"stream batch {batch_id}")
        if weeks:
            daily.replace_weeks(daily_eligible_counts(store.read_weeks(weeks)), weeks)

    return _start(stream, handle, layout.checkpoint, available_now)


def first_replies(batch: DataFrame) -> DataFrame:
    """Per send in a batch: its earliest row with a human reply."""
    replies = batch.where(F.col("has_human_reply"))
    return replies.groupBy("send_id").agg(
        F.min_by(F.struct("synced_at", "lead_id", "campaign_id", "send_date"), F.col("synced_at")).alias("_r")
    ).select(
        "send_id",
        F.col("_r.synced_at").alias("first_reply_synced_at"),
        F.col("_r.lead_id").alias("lead_id"),
        F.col("_r.campaign_id").alias("campaign_id"),
        F.col("_r.send_date").alias("send_date"),
    )


def reply_alert_stream(stream: DataFrame, layout: StreamLayout, available_now: bool = True) -> StreamingQuery:
    """Record each send whose log rows show a human reply.

    Batch n's alerts go to partition ``batch_id=n``, which a replay of the batch overwrites:
    nothing is lost or counted twice.  A batch never rereads earlier alerts.  A reply row that
    arrives later but was synced earlier is appended like any other and corrects the alert,
    because ``read_alerts`` returns each send's earliest row.
    """
    alerts_path = layout.table("reply_alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first_replies(batch).select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    return _start(stream, handle, layout.checkpoint, available_now)


def read_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The alert table: one row per send, its earliest synced row with a human reply."""
    path = layout.table("reply_alerts")
    columns = [SEND_LOG_SCHEMA["synced_at" if c == "first_reply_synced_at" else c] for c in ALERT_COLUMNS]
    schema = T.StructType([T.StructField(name, c.dataType) for name, c in zip(ALERT_COLUMNS, columns)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    recorded = spark.read.schema(schema).parquet(path)
    rest = ALERT_COLUMNS[1:]
    earliest = recorded.groupBy("send_id").agg(F.min_by(F.struct(*rest), "first_reply_synced_at").alias("_first"))
    return earliest.select("send_id", *[F.col(f"_first.{c}").alias(c) for c in rest])


def read_current(spark: SparkSession, layout: StreamLayout, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return CurrentSendStore(spark, layout.table("current_sends"), buckets).read()


def read_cube(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return WeekTable(spark, layout.table("cube"), CUBE_SCHEMA).read()


def read_daily_volume(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return WeekTable(spark, layout.table("daily_volume"), DAILY_SCHEMA).read().select("send_date", "eligible_sends")


# Reference statements for the final tables once the whole log has been read.
DAILY_VOLUME_SQL = """
SELECT send_date, count(*) AS eligible_sends
FROM (SELECT * FROM email_send_events
      QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY synced_at DESC) = 1) cur
WHERE is_warmup = false AND is_internal_test = false AND send_status = 'sent'
GROUP BY send_date
"""

REPLY_ALERTS_SQL = """
SELECT send_id, synced_at AS first_reply_synced_at, lead_id, campaign_id, send_date
FROM email_send_events WHERE has_human_reply = true
QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY synced_at) = 1
"""
