"""Session settings and lineage helpers.

``build_session`` applies the settings the jobs are written for: adaptive query execution
(runtime partition coalescing, skew-join splitting and broadcast conversion checked against
real sizes), a UTC session clock and no web UI.

``materialize`` cuts the lineage of a DataFrame that several queries share.  It writes a
reliable checkpoint to the shared folder the cluster names in ``spark.checkpoint.dir``, so
a lost executor costs a re-read, not a recomputation of the whole plan.  Without such a
folder it falls back to ``persist``; lost blocks are then recomputed from lineage.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    # Adaptive execution: shuffle partitions are coalesced to the advisory size at run
    # time, skewed join partitions are split, and joins whose real input turns out small
    # become broadcast joins.  Set spark.sql.shuffle.partitions high enough for the largest
    # shuffle (the send_id deduplication); AQE merges what is not needed.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates and sync times are zone-less; pin the clock so nothing shifts with the host.
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints of shared intermediate tables are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "sendlens",
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when it is unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession) -> bool:
    """Point reliable checkpoints at the shared folder; False when none is configured."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    folder = shared_folder(spark)
    if folder is None:
        return False
    sc.setCheckpointDir(folder)
    return True


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for reuse by several queries."""
    if ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``: under ``base`` or the shared folder.

    Stores and stream checkpoints must live on storage every executor and a restarted
    driver can reach, so there is deliberately no fallback to a machine-local folder.
    """
    root = base or shared_folder(spark)
    if root is None:
        raise RuntimeError(
            f"{job}: no output folder given and {CHECKPOINT_DIR_KEY} is not set; "
            "point it at shared storage"
        )
    return f"{root.rstrip('/')}/sendlens/{job}/{uuid.uuid4().hex}"
