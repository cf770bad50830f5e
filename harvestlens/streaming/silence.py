"""Alarms for sources that stop sending quotes.

For each source the job keeps the periods in which it was active: no two
successive crawl times within one lie further apart than the longest silence
allowed.  Arriving quotes are first reduced to short periods, so a source that
sends a third of all quotes is no burden, and then joined with the known ones.
Joining periods gives the same result in any order and any number of times, so
late, repeated and replayed quotes need no special care.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestlens.operators.cleaning import type_quotes
from harvestlens.sources.warehouse import Warehouse, ensure_checkpoint_dir

ACTIVITY = "stream_source_activity"
ALARM = "ads_source_silence_alarm"
DAY = dt.timedelta(days=1)


def _micros(time: str | Column) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp") if isinstance(time, str) else time.cast("timestamp"))


def joined_periods(periods: DataFrame, longest: dt.timedelta) -> DataFrame:
    """Join periods ``(source, first, last)`` that lie at most ``longest`` apart."""
    order = Window.partitionBy("source").orderBy("first", "last")
    so_far = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = so_far.isNull() | (_micros("first") - _micros(so_far) > longest // dt.timedelta(microseconds=1))
    numbered = periods.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy("source", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def silences(activity: DataFrame, longest: dt.timedelta = DAY) -> DataFrame:
    """``source``, ``silent_since`` and ``resumed_at`` of every silence between joined periods.

    The last one of a source still lasts, and has no ``resumed_at``, where any
    source was active more than ``longest`` later.
    """
    latest = activity.agg(F.max("last").alias("latest"))
    after = F.lead("first").over(Window.partitionBy("source").orderBy("first"))
    found = activity.withColumn("resumed_at", after).join(F.broadcast(latest))
    over = _micros("latest") - _micros("last") > longest // dt.timedelta(microseconds=1)
    return found.where(F.col("resumed_at").isNotNull() | over).select("source", F.col("last").alias("silent_since"), "resumed_at")


def source_activity(wh: Warehouse, before: int | None = None) -> DataFrame:
    """Periods of activity after the last micro-batch, or the last one before number ``before``."""
    stored = wh.read(ACTIVITY)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def note_quotes(wh: Warehouse, quotes: DataFrame, batch_id: int, longest: dt.timedelta = DAY) -> None:
    """Add one micro-batch of typed quotes, and raise an alarm for each source newly found silent.

    The periods are stored anew for each micro-batch, so a stop while they are
    written leaves the earlier ones intact.
    """
    ensure_checkpoint_dir(wh.spark)
    width = max(longest // dt.timedelta(seconds=1), 1)
    bucket = F.floor(_micros("crawl_time") / (width * 1_000_000))
    short = quotes.where("crawl_time is not null").groupBy("source", bucket).agg(F.min("crawl_time").alias("first"), F.max("crawl_time").alias("last"))
    known = source_activity(wh, batch_id).unionByName(short.select("source", "first", "last"))
    activity = joined_periods(known, longest).withColumn("batch_id", F.lit(batch_id).cast("long"))
    wh.replace_partitions(activity, ACTIVITY)
    silent = silences(source_activity(wh), longest).where("resumed_at is null").drop("resumed_at")
    wh.append_new(silent.withColumn("month", F.year("silent_since") * 100 + F.month("silent_since")), ALARM)


def start_silence_watch(quotes: DataFrame, wh: Warehouse, checkpoint: str, longest: dt.timedelta = DAY, trigger: dict | None = None) -> StreamingQuery:
    """Watch a stream of scraped quotes; alarms are appended to the warehouse once each."""
    typed = type_quotes(quotes).select("source", "crawl_time")
    return (
        typed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: note_quotes(wh, batch, batch_id, longest))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
