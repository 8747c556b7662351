"""Questions about and moves of paths in any store that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.getFileStatus(place).isDirectory()


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that fit a pattern with wildcards in its last part, in order."""
    files, place = _file_system(spark, pattern)
    return sorted(str(found.getPath()) for found in files.globStatus(place) or [])


def rename(spark: SparkSession, path: str, to: str) -> None:
    files, place = _file_system(spark, path)
    if not files.rename(place, _file_system(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this process created in the same run."""
    files, place = _file_system(spark, path)
    files.delete(place, True)
