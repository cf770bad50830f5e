"""Paths in any storage that Spark can open."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    system, target = _file_system(spark, path)
    return system.exists(target)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    system, target = _file_system(spark, path)
    system.delete(target, True)
