"""Spells of price alerts, kept up to date as quotes arrive.

An episode is a run of a series' successive quoted dates that all have an alert.
A late quote can start, merge, split or end episodes far from its own date.  So
the job keeps one small row per series and quoted date, renews those that a batch
can change, and builds the episodes of the batch's series anew from these rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.operators.alerts import LEVELS
from harvestlens.operators.summaries import SERIES
from harvestlens.sources.warehouse import Warehouse, ensure_checkpoint_dir
from harvestlens.streaming.alerts import DETAIL, LIVE, affected_keys, revise_alerts

DAYS = "dws_price_alert_day"
EPISODES = "ads_price_alert_episode"
SEVERITY = {name: rank for rank, (name, _) in enumerate(LEVELS)}


def alert_days(detail: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per series and date with a price: its ``alerts``, greatest deviation and most severe level."""
    severity = F.element_at(F.create_map(*(F.lit(part) for item in SEVERITY.items() for part in item)), F.col("alert_level"))
    found = alerts.groupBy(*SERIES, F.col("alert_date").alias("trade_date")).agg(
        F.count("*").alias("alerts"), F.max("deviation_rate").alias("peak_rate"), F.min(severity).alias("severity")
    )
    quoted = detail.where("avg_price is not null").select(*SERIES, "trade_date").distinct()
    return quoted.join(found, [*SERIES, "trade_date"], "left").fillna(0, ["alerts"])


def alert_episodes(days: DataFrame) -> DataFrame:
    """Episodes from :func:`alert_days`: their dates, alerts, and the greatest deviation and worst level."""
    calm_before = F.count_if(F.col("alerts") == 0).over(Window.partitionBy(*SERIES).orderBy("trade_date"))
    peak = F.max(F.struct("peak_rate", (-F.unix_date("trade_date")).alias("day")))
    found = days.withColumn("calm", calm_before).where("alerts > 0").groupBy(*SERIES, "calm").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.sum("alerts").alias("alerts"),
        peak.alias("peak"),
        F.min("severity").alias("severity"),
    )
    return found.select(
        *SERIES,
        "start_date",
        "end_date",
        "alerts",
        "peak.peak_rate",
        F.date_from_unix_date((-F.col("peak.day")).cast("int")).alias("peak_date"),
        F.get(F.array(*map(F.lit, SEVERITY)), F.col("severity")).alias("peak_level"),
    )


def update_alert_episodes(wh: Warehouse, batch: DataFrame, batch_id: int, now: dt.datetime) -> None:
    """Add a batch of detail rows to the warehouse and mend the episodes that it changes.

    Batches are told apart by ``batch_id``; one that runs again replaces itself.
    """
    ensure_checkpoint_dir(wh.spark)
    batch = batch.checkpoint(eager=True)
    revise_alerts(wh, batch, batch_id, now)
    month = F.year("trade_date") * 100 + F.month("trade_date")
    keys = affected_keys(batch).withColumnRenamed("alert_date", "trade_date").withColumn("trade_month", month)
    # Months are few; as literals they prune the stored partitions.
    months = [row.trade_month for row in keys.select("trade_month").distinct().collect()]
    here = lambda table, column: wh.read(table).where(F.col(column).isin(months)).join(batch.select(*SERIES).distinct(), SERIES, "left_semi")
    days = alert_days(here(DETAIL, "trade_month"), here(LIVE, "alert_month")).join(keys, [*SERIES, "trade_date"], "left_semi")
    wh.replace_rows(days.withColumn("trade_month", month), DAYS, [*SERIES, "trade_date"], keys)

    series = batch.select(*SERIES).distinct()
    episodes = alert_episodes(wh.read(DAYS).join(series, SERIES, "left_semi")).withColumn("start_year", F.year("start_date"))
    years = wh.read(EPISODES).join(series, SERIES, "left_semi").select(*SERIES, "start_year").unionByName(episodes.select(*SERIES, "start_year"))
    wh.replace_rows(episodes, EPISODES, SERIES, years.distinct().checkpoint(eager=True))
