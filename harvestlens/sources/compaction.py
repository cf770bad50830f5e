"""Merging the small files of the landing folders into one per trade date.

Spark replaces a folder by deleting it and moving the new one into its place, so
a stop in between would lose quotes.  Each run therefore first stores the merged
quotes beside the landing folders, with a list of the files they came from, and
only then replaces the folders.  A replaced folder holds a file named after the
run.  By that name and the list, the next run can tell which quotes a stopped
run left only in its stored copy, and which have landed since.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.sources.files import path_exists, remove_own

# Copies and notes about runs lie here, below the landing folders; Spark's
# readers skip such names.
STAGING = "_compaction"


def _files_by_folder(spark: SparkSession, path: str) -> dict[str, set[str]]:
    """Names of the data files in each folder, such as ``dt=2025-03-07``."""
    found = defaultdict(set)
    if path_exists(spark, path):
        for file in spark.read.text(path).inputFiles():
            folder, name = unquote(file).split("/")[-2:]
            found[folder].add(name)
    return found


class LandingCompaction:
    """One run over the landing folders below ``path``, in three steps.

    A run may stop at any moment; the next one makes up for it.  Runs must not
    overlap, and nothing may land during a run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.staging = f"{self.path}/{STAGING}"
        copied, finished = self._noted("copied"), self._noted("finished")
        # A finished run has also replaced what the runs before it had left.
        self.stopped = {number: name for number, name in copied.items() if number > max(finished, default=0)}
        self.number = max(copied, default=0) + 1
        self.name = f"merged-{uuid.uuid4().hex[:12]}"

    def _noted(self, step: str) -> dict[int, str]:
        """Number and name of the runs that got past ``step``."""
        if not path_exists(self.spark, f"{self.staging}/{step}"):
            return {}
        return {row.number: row.name for row in self.spark.read.schema("number int, name string").json(f"{self.staging}/{step}").collect()}

    def _note(self, step: str) -> None:
        row = self.spark.createDataFrame([(self.number, self.name)], "number int, name string")
        row.coalesce(1).write.mode("append").json(f"{self.staging}/{step}")

    def _lines(self, base: str, paths: list[str]) -> DataFrame:
        """Landed lines as they stand, with their folder's ``dt``."""
        reader = self.spark.read.schema("value string, dt string").option("basePath", base)
        return reader.text([f"{base}/{path}" for path in paths])

    def _left_over(self, now: dict[str, set[str]]) -> dict[str, tuple[str, set[str]]]:
        """By folder that a stopped run copied but did not replace: the run, and the files it had copied."""
        last = {}
        for _, name in sorted(self.stopped.items()):
            sources = self.spark.read.schema("folder string, files array<string>").json(f"{self.staging}/{name}/sources")
            last |= {row.folder: (name, set(row.files)) for row in sources.collect()}
        return {folder: (name, files) for folder, (name, files) in last.items() if not any(file.startswith(name) for file in now.get(folder, ()))}

    def store_copy(self) -> list[str]:
        """Store the quotes of all folders with several files, or left over by a stopped run; returns these folders."""
        now = _files_by_folder(self.spark, self.path)
        left = self._left_over(now)
        folders = sorted(left.keys() | {folder for folder, files in now.items() if len(files) > 1})
        if not folders:
            return []
        landed = [folder for folder in folders if folder not in left]
        landed += [f"{folder}/{file}" for folder, (_, copied) in left.items() for file in now.get(folder, set()) - copied]
        parts = [self._lines(self.path, landed)] if landed else []
        for name in {name for name, _ in left.values()}:
            parts.append(self._lines(f"{self.staging}/{name}/copy", [folder for folder, (own, _) in left.items() if own == name]))
        merged = reduce(DataFrame.unionByName, parts)
        merged.repartition("dt").write.partitionBy("dt").text(f"{self.staging}/{self.name}/copy")
        sources = self.spark.createDataFrame([(f, sorted(now.get(f, ()))) for f in folders], "folder string, files array<string>")
        sources.write.json(f"{self.staging}/{self.name}/sources")
        self._note("copied")
        return folders

    def replace_folders(self) -> None:
        """Put the stored copy in the place of the folders it was made from."""
        copy = self.spark.read.schema("value string, dt string").text(f"{self.staging}/{self.name}/copy")
        writer = copy.repartition("dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        # Spark begins the names of the files that it writes with this.
        writer.option("mapreduce.output.basename", self.name).partitionBy("dt").text(self.path)

    def finish(self) -> None:
        """Note that all folders are replaced, and remove this run's copy."""
        self._note("finished")
        remove_own(self.spark, f"{self.staging}/{self.name}")


def compact_landing(spark: SparkSession, path: str) -> DataFrame:
    """Leave one file of UTF-8 JSON lines in each landing folder, with the same quotes.

    Lines are copied as they stand.  Folders with one file are not touched, so a
    second run changes nothing.  Returns ``dt``, ``quotes`` and ``files`` of
    every folder.
    """
    run = LandingCompaction(spark, path)
    if run.store_copy():
        run.replace_folders()
        run.finish()
    return landing_report(spark, path)


def landing_report(spark: SparkSession, path: str) -> DataFrame:
    """Landed quotes and data files by trade date."""
    lines = spark.read.schema("value string, dt date").text(path).select("dt", F.col("_metadata.file_name").alias("file"))
    found = lines.groupBy("dt").agg(F.count("*").alias("quotes"), F.count_distinct("file").alias("files"))
    return found.select("dt", "quotes", F.col("files").cast("int").alias("files"))
