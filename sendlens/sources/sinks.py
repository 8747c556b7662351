"""Writing results: the cube as a week-partitioned table or export, and a stable SQL name.

``export_cube`` writes a complete new version beside the target and then puts it in the
target's place with two renames.  A run that stops at any point leaves a complete export:
``read_export`` finds it even if the stop fell between the renames.  The replaced version stays
beside the target under a name with ``.replaced-``, as a way back, until someone removes it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from .paths import path_exists, paths_like, rename
from .schemas import CUBE_SCHEMA
from .stores import WeekTable

CUBE_VIEW = "email_analytics_cube"


def publish_cube(cube: DataFrame, name: str = CUBE_VIEW) -> str:
    """Register the cube under a stable name for ad-hoc SQL; returns the name.

    The view is lazy: every query over it reads the current sources.  Register a
    materialized copy instead to pin one run's numbers.
    """
    cube.createOrReplaceTempView(name)
    return name


def store_cube(cube: DataFrame, path: str, name: str = CUBE_VIEW) -> DataFrame:
    """Write the cube as a table partitioned by send_week and publish it under ``name``.

    Returns the stored table, which is what the published name then reads: every ad-hoc
    query sees the same numbers as the run that wrote them.
    """
    table = WeekTable(cube.sparkSession, path, CUBE_SCHEMA)
    table.write_all(cube)
    stored = table.read()
    publish_cube(stored, name)
    return stored


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return it read back with the same schema."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_cube(cube: DataFrame, target: str) -> DataFrame:
    """Write the cube as Parquet under ``target``, one folder per send_week; returns it read back."""
    spark, target = cube.sparkSession, target.rstrip("/")
    version = f"{target}.new-{uuid.uuid4().hex}"
    WeekTable(spark, version, CUBE_SCHEMA).write_all(cube)
    if path_exists(spark, target):
        rename(spark, target, f"{target}.replaced-{time.time_ns()}")
    rename(spark, version, target)
    return read_export(spark, target)


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """The export at ``target``, or the last one replaced if a run stopped while switching."""
    target = target.rstrip("/")
    if not path_exists(spark, target):
        target = (paths_like(spark, f"{target}.replaced-*") or [target])[-1]
    return WeekTable(spark, target, CUBE_SCHEMA).read()


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a Parquet table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
