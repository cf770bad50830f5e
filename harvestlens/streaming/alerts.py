"""Deviation alerts revised continuously as detail rows stream in.

A row dated ``D`` can change the alerts of its series on ``D`` (its own) and on
``D+1 .. D+30`` (their history).  Each micro-batch:

1. stores its rows by trade month and batch id (overwriting those partitions,
   so a re-executed batch stores them once);
2. lists the affected ``(series, date)`` keys, at most 31 per arrived
   series-day;
3. recomputes the alerts of exactly those keys with the batch alert operator,
   from the affected series' stored rows of the affected months and of the 30
   days before them;
4. replaces those keys' alerts in the alert table, partitioned by month
   (alerts are sparse, so a month partition stays small and a batch rewrites
   only a few of them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestlens.operators.alerts import ALERT_COLUMNS, HISTORY_DAYS, detect_alerts
from harvestlens.operators.summaries import SERIES
from harvestlens.sources.warehouse import Warehouse

DETAIL = "stream_price_detail"
LIVE = "ads_price_alert_live"
ALERT_KEY = [*SERIES, "alert_date"]


def _month(date: str | Column) -> Column:
    """A date's year and month as one number, such as 202501."""
    return F.year(date) * 100 + F.month(date)


def affected_keys(batch: DataFrame) -> DataFrame:
    """Series and dates whose alerts rows of ``batch`` can change."""
    days = batch.select(*SERIES, "trade_date").distinct()
    return days.select(
        *SERIES,
        F.explode(
            F.sequence(F.col("trade_date"), F.date_add("trade_date", HISTORY_DAYS))
        ).alias("alert_date"),
    ).distinct()


def revise_alerts(wh: Warehouse, batch: DataFrame, batch_id: int, now: dt.datetime) -> None:
    """Store one micro-batch of detail rows and revise the alerts it affects."""
    batch = batch.persist()
    try:
        _revise(wh, batch, batch_id, now)
    finally:
        batch.unpersist()


def _revise(wh: Warehouse, batch: DataFrame, batch_id: int, now: dt.datetime) -> None:
    trade_month = _month("trade_date").alias("trade_month")
    wh.replace_partitions(batch.select("*", trade_month, F.lit(batch_id).alias("batch_id")), DETAIL)
    keys = affected_keys(batch)
    # The dates alone are few, however many series the batch has.
    dates = batch.select("trade_date").distinct().select(
        F.explode(F.sequence("trade_date", F.date_add("trade_date", HISTORY_DAYS))).alias("alert_date")
    )
    span = dates.agg(F.min("alert_date").alias("lo"), F.max("alert_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return
    reach = dates.select(_month("alert_date").alias("m")).union(
        dates.select(_month(F.date_sub("alert_date", HISTORY_DAYS)))
    )
    # Months are few; as literals they prune the stored partitions.
    months_read = [row.m for row in reach.distinct().collect()]
    stored = wh.read(DETAIL).where(F.col("trade_month").isin(months_read)).drop("trade_month", "batch_id")
    series = batch.select(*SERIES).distinct()
    history = stored.join(series, SERIES, "left_semi")
    fresh = detect_alerts(history, span["lo"], span["hi"], now=now).join(
        keys, ALERT_KEY, "left_semi"
    )
    month = _month("alert_date")
    months = dates.select(month.alias("alert_month")).distinct()
    revised = fresh.withColumn("alert_month", month)
    if wh.exists(LIVE):
        current = wh.read(LIVE).join(months, "alert_month", "left_semi")
        revised = current.join(keys, ALERT_KEY, "left_anti").select(*revised.columns).unionByName(revised)
    wh.replace_partitions(revised.checkpoint(eager=True), LIVE, months)


def start_alert_stream(
    detail: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    now: dt.datetime,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Revise alerts in ``wh`` for every micro-batch of arriving detail rows."""
    return (
        detail.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: revise_alerts(wh, batch, batch_id, now))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_alerts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Alerts as of the last committed micro-batch."""
    return wh.read(LIVE).select(*ALERT_COLUMNS)
