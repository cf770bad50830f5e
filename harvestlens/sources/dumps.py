"""Reading raw dump files: one JSON array of records per source.

A dump is a file ``<source>_data.json`` holding one JSON array, which may be far
larger than a worker's memory.  Spark reads it in byte ranges, cut at commas.  Where
a record begins and ends depends on the quotes and brackets before it, so each
piece first reports what it does to them, whatever came before.  From these
reports follow the state and the record number at each piece's beginning, and
then the pieces are split into records independently.  Sources that dump JSON
lines are read by :func:`read_json_line_dumps`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlens.session import run_folder
from harvestlens.sources.files import path_exists

DUMP_SCHEMA = "dump_file string, record_no bigint, payload string"
# A piece holds about so many bytes.
PIECE_BYTES = 4 << 20
BLANK = " \t\r\n"
ESCAPED = re.compile(rb"\\.", re.S)
PIECE_SCHEMA = (
    "dump_file string, start bigint, piece int, text binary, quotes int, "
    "outside struct<change: int, least: int, marks: array<int>>, inside struct<change: int, least: int, marks: array<int>>"
)


def _levels(text: bytes, inside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Places in ``text`` that could part records, their levels and which of them
    close a bracket; and the change of depth.

    ``inside`` tells whether the text begins within a string.  The level of a
    comma is the depth it stands at, that of a bracket the depth within it,
    both counted from the beginning of ``text``.
    """
    data = np.frombuffer(ESCAPED.sub(b"__", text), np.uint8)
    plain = (np.cumsum(data == ord('"')) + inside) % 2 == 0
    opens = plain & ((data == ord("[")) | (data == ord("{")))
    closes = plain & ((data == ord("]")) | (data == ord("}")))
    depth = np.cumsum(opens.astype(np.int32) - closes)
    places = np.flatnonzero(opens | closes | (plain & (data == ord(","))))
    return places, depth[places] + closes[places], closes[places], int(depth[-1])


def _report(text: bytes, inside: int) -> dict:
    """How ``text`` changes the depth, and how many marks it has at each level from ``least`` on."""
    _, levels, _, change = _levels(text, inside)
    least = int(levels.min(initial=0))
    return {"change": change, "least": least, "marks": np.bincount(levels - least).tolist()}


def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Join the parts between commas to pieces of about ``most`` bytes, with their reports."""
    schema = pa.schema(
        [("dump_file", pa.string()), ("start", pa.int64()), ("piece", pa.int32()), ("text", pa.binary()), ("quotes", pa.int32())]
        + [(n, pa.struct([("change", pa.int32()), ("least", pa.int32()), ("marks", pa.list_(pa.int32()))])) for n in ("outside", "inside")]
    )
    block, number, parts, size = None, 0, [], 0

    def piece() -> pa.RecordBatch:
        text = b",".join([*parts, b""])
        quotes = ESCAPED.sub(b"__", text).count(b'"') % 2
        row = {"dump_file": block[0], "start": block[1], "piece": number, "text": text, "quotes": quotes}
        return pa.RecordBatch.from_pylist([row | {"outside": _report(text, 0), "inside": _report(text, 1)}], schema)

    for batch in batches:
        for file, start, part in zip(*(batch[name].to_pylist() for name in ("dump_file", "start", "value"))):
            if parts and ((file, start) != block or size >= most):
                yield piece()
                number, parts, size = number + 1, [], 0
            if (file, start) != block:
                block, number = (file, start), 0
            parts.append(part)
            size += len(part) + 1
    if parts:
        yield piece()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split pieces into records; ``whole`` is false for those that may go on in a neighbouring piece."""
    for batch in batches:
        for row in batch.to_pylist():
            places, levels, closes, _ = _levels(row["text"], row["in_string"])
            marks = levels == 1 - row["depth"]
            cuts = places[marks].tolist()
            own = [row["text"][a:b] for a, b in zip([0, *(cut + 1 for cut in cuts)], [*cuts, len(row["text"])])]
            many = len(own)
            # What stands before and after the array's own brackets is no record.
            within = np.concatenate([[row["depth"] > 0], ~closes[marks]])
            columns = [
                pa.array(np.arange(many) + row["marks_before"] - 1),
                pa.array(own, pa.binary()),
                pa.array(np.arange(many) % max(many - 1, 1) != 0),
                *(pa.array([row[name]] * many, kind) for name, kind in (("dump_file", pa.string()), ("start", pa.int64()), ("piece", pa.int32()))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["record_no", "text", "whole", "dump_file", "start", "piece"]).filter(pa.array(within))


def read_json_dumps(spark: SparkSession, folder: str, names: list[str], piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Records of the dumps ``names`` below ``folder``: ``dump_file``, ``record_no`` from 0 and ``payload``.

    ``dump_file`` is the name as given, with its folder if it has one.  A
    payload is the record's text as it stands in the file.  Missing files and
    empty arrays add nothing.  The files' pieces are stored once in the shared
    folder.
    """
    root = folder.rstrip("/")
    files = [
        spark.read.option("lineSep", ",").text(f"{root}/{name}").select(
            F.lit(name).alias("dump_file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value")
        )
        for name in names
        if path_exists(spark, f"{root}/{name}")
    ]
    if not files:
        return spark.createDataFrame([], DUMP_SCHEMA)
    folder = run_folder(spark, "dump-pieces")
    reduce(DataFrame.union, files).mapInArrow(lambda batches: _pieces(batches, piece_bytes), PIECE_SCHEMA).write.parquet(folder)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(folder)

    # One narrow row per piece; the text is not moved to find the states.
    before = Window.partitionBy("dump_file").orderBy("start", "piece").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    effect = F.when(F.col("in_string") == 0, F.col("outside")).otherwise(F.col("inside"))
    states = (
        pieces.drop("text")
        .withColumn("in_string", (so_far("quotes") % 2).cast("int"))
        .withColumn("effect", effect)
        .withColumn("depth", so_far("effect.change"))
        .withColumn("marks", F.coalesce(F.get("effect.marks", (1 - F.col("depth") - F.col("effect.least")).cast("int")), F.lit(0)))
        .withColumn("marks_before", so_far("marks"))
        .select("dump_file", "start", "piece", "in_string", "depth", "marks_before")
    )
    known = pieces.select("dump_file", "start", "piece", "text").join(states, ["dump_file", "start", "piece"])
    found = known.mapInArrow(_records, "record_no bigint, text binary, whole boolean, dump_file string, start bigint, piece int")
    # At most two records of each piece are put together from parts.
    split = found.where("not whole").groupBy("dump_file", "record_no").agg(F.array_sort(F.collect_list(F.struct("start", "piece", "text"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda part: part["text"].cast("string")), "")
    whole = found.where("whole").select("dump_file", "record_no", F.col("text").cast("string").alias("text"))
    records = whole.union(split.select("dump_file", "record_no", joined))
    return records.select("dump_file", "record_no", F.btrim("text", F.lit(BLANK)).alias("payload")).where("payload != ''")


def read_json_line_dumps(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of JSON-lines dumps (one record per line), read splittably;
    ``record_no`` is the line's position within its file."""
    lines = spark.read.text(paths).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("dump_file"),
        F.col("value").alias("payload"),
        F.monotonically_increasing_id().alias("_order"),
    )
    w = Window.partitionBy("dump_file").orderBy("_order")
    return lines.select("dump_file", (F.row_number().over(w) - 1).cast("int").alias("record_no"), "payload")
