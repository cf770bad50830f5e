"""Stored intermediate tables and global positions, shared by the operators."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.session import configure, run_folder, ship_package


def ready(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and ship its code to the executors."""
    configure(spark)
    ship_package(spark)
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared folder and read it back.

    Later steps then neither recompute it nor depend on any one executor.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def offsets_before(df: DataFrame, part: str, size: str) -> DataFrame:
    """For each value of ``part``, in order, the sum of ``size`` over all lower values.

    Only one total per part reaches the final window, so its input follows the
    number of parts, not of rows.  Returns ``part`` and ``before``.
    """
    totals = df.groupBy(part).agg(F.sum(size).alias("total"))
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("total").over(running), F.lit(0)).alias("before"))


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
