"""Scheduled jobs: each reads inputs, runs operators and stores the result.

Jobs are idempotent: rerunning one with the same inputs leaves the warehouse
as the first run did.  Summaries and trends replace whole partitions;
alerts and forecasts are appended with already-stored ids skipped.  Every job
returns the stored rows it is responsible for, so a caller can check them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.operators import alerts, forecast, monitoring, summaries, trends
from harvestlens.operators.detail import restate_touched_months
from harvestlens.sources.tables import DateLike, as_date, date_between
from harvestlens.sources.warehouse import Warehouse, ensure_checkpoint_dir

DAILY = "dws_price_daily_summary"
MONTHLY = "dws_price_monthly_summary"
TREND = "ads_price_trend_analysis"
ALERT = "ads_price_alert"
PREDICTION = "ads_price_prediction"
CRAWL_LOG = "ods_crawler_log"


@dataclass
class JobResult:
    """What a job stored and what it reports."""

    rows: DataFrame
    count: int | None = None
    failed: DataFrame | None = None


def month_span(start: DateLike, end: DateLike) -> tuple[dt.date, dt.date]:
    """First day of ``start``'s month and last day of ``end``'s month."""
    s, e = as_date(start), as_date(end)
    first = s.replace(day=1)
    nxt = (e.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def _with_month(df: DataFrame, col: str) -> DataFrame:
    return df.withColumns({"year": F.year(col), "month": F.month(col)})


def _days(spark: SparkSession, start: DateLike, end: DateLike) -> DataFrame:
    """Every ``day`` from ``start`` to ``end``."""
    span = F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))
    return spark.range(1).select(F.explode(span).alias("day"))


def daily_summary_job(
    spark: SparkSession, detail: DataFrame, wh: Warehouse, start: DateLike, end: DateLike
) -> JobResult:
    """Recompute the daily summary of every month that ``[start, end]`` touches
    and replace those month partitions; other months stay as stored."""
    first, last = month_span(start, end)
    daily = _with_month(summaries.daily_summary(detail, first, last), "summary_date")
    wh.replace_partitions(daily, DAILY, _with_month(_days(spark, first, last), "day"))
    stored = wh.read(DAILY).where(date_between("summary_date", first, last))
    return JobResult(stored.drop("year", "month"))


def restate_job(spark: SparkSession, detail: DataFrame, wh: Warehouse, cutoff: dt.datetime) -> JobResult:
    """Recompute the daily partitions of exactly the months holding rows
    crawled after ``cutoff`` (late or recrawled quotes)."""
    ensure_checkpoint_dir(spark)
    touched = restate_touched_months(detail, cutoff).checkpoint(eager=True)
    dated = detail if {"year", "month"} <= set(detail.columns) else _with_month(detail, "trade_date")
    # Months are few; as literals they prune a stored table's partitions.
    months = [row.year * 100 + row.month for row in touched.collect()]
    rows = dated.where((F.col("year") * 100 + F.col("month")).isin(months))
    daily = _with_month(summaries.daily_summary(rows), "summary_date")
    wh.replace_partitions(daily, DAILY, touched)
    return JobResult(touched)


def monthly_summary_job(
    spark: SparkSession,
    detail: DataFrame,
    wh: Warehouse,
    year: int | None = None,
    month: int | None = None,
) -> JobResult:
    """Monthly summary of one month (or, without arguments, of every month),
    replacing only those months' stored rows.

    The table is partitioned by year, so the other months of a touched year
    are read back, kept and rewritten with the new month.
    """
    ensure_checkpoint_dir(spark)
    if year is not None and month is not None:
        first = dt.date(year, month, 1)
        _, last = month_span(first, first)
        daily = summaries.daily_summary(detail, first, last)
    else:
        daily = summaries.daily_summary(detail)
    monthly = summaries.monthly_summary(daily, year, month).withColumn(
        "year", F.col("summary_year")
    )
    if year is None or month is None:
        wh.replace_partitions(monthly, MONTHLY, wh.read(MONTHLY).select("year"))
        return JobResult(wh.read(MONTHLY).select(*monthly.columns).drop("year"))
    touched = spark.createDataFrame([(year, month)], "year int, summary_month int")
    wh.replace_rows(monthly, MONTHLY, ["year", "summary_month"], touched)
    stored = wh.read(MONTHLY).where((F.col("year") == year) & (F.col("summary_month") == month))
    return JobResult(stored.select(*monthly.columns).drop("year"))


def trend_analysis_job(
    spark: SparkSession, detail: DataFrame, wh: Warehouse, start: DateLike, end: DateLike | None = None
) -> JobResult:
    """Trend signals for the quotes of each run date, stored under that date.

    A range run equals one run per date: each date's rows only look back.
    """
    end = start if end is None else end
    signals = trends.trend_signals(trends.moving_average_frames(detail, start, end))
    wh.replace_partitions(signals, TREND, _days(spark, start, end).withColumnRenamed("day", "analysis_date"))
    stored = wh.read(TREND).where(date_between("analysis_date", start, end))
    return JobResult(stored.select(*signals.columns))


def alert_detection_job(
    spark: SparkSession,
    detail: DataFrame,
    forecasts: DataFrame,
    wh: Warehouse,
    start: DateLike,
    end: DateLike | None = None,
    *,
    now: dt.datetime,
) -> JobResult:
    """Alerts with stored forecasts for a run date (or range), appended so a
    rerun adds nothing; reports the number of new alerts."""
    ensure_checkpoint_dir(spark)
    end = start if end is None else end
    found = alerts.alerts_with_forecast(detail, forecasts, start, end, now=now)
    found = found.withColumn("alert_month", F.year("alert_date") * 100 + F.month("alert_date"))
    new = wh.append_new(found, ALERT)
    s, e = as_date(start), as_date(end)
    stored = wh.read(ALERT).where(
        F.col("alert_month").between(s.year * 100 + s.month, e.year * 100 + e.month)
        & date_between("alert_date", s, e)
    )
    return JobResult(stored.select(*alerts.ALERT_COLUMNS), new.count())


def alert_backfill_job(
    spark: SparkSession,
    detail: DataFrame,
    forecasts: DataFrame,
    wh: Warehouse,
    as_of: DateLike,
    days: int = 7,
    *,
    now: dt.datetime,
) -> JobResult:
    """Alerts for each of the ``days`` days up to ``as_of`` in one plan."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    res = alert_detection_job(spark, detail, forecasts, wh, start, end, now=now)
    return JobResult(res.rows, res.rows.count())


def forecast_job(
    spark: SparkSession,
    detail: DataFrame,
    wh: Warehouse,
    *,
    now: dt.datetime,
    horizon: int = forecast.HORIZON,
    model_name: str = forecast.MODEL_NAME,
) -> JobResult:
    """Forecast every series with enough history and append the labelled rows,
    partitioned by the run's year and month; failed series are reported."""
    ensure_checkpoint_dir(spark)
    fitted = forecast.forecast_prices(detail, horizon).checkpoint(eager=True)
    records = forecast.forecast_records(fitted, now, model_name)
    wh.append_new(records, PREDICTION)
    stamp = now.strftime("%Y%m%d%H%M%S")
    stored = wh.read(PREDICTION).where(F.col("prediction_id").endswith("_" + stamp))
    return JobResult(stored.select(*records.columns), None, forecast.failed_series(fitted))


def crawl_log_job(spark: SparkSession, pages: DataFrame, sites: DataFrame, wh: Warehouse) -> JobResult:
    """Append page fetches that are not logged yet to the crawl log, by date."""
    ensure_checkpoint_dir(spark)
    new = wh.append_new(monitoring.crawl_log(pages, sites), CRAWL_LOG)
    return JobResult(wh.read(CRAWL_LOG), new.count())


CHANGES = "dwd_price_change_detail"


def price_changes_job(
    spark: SparkSession, wh: Warehouse, start: DateLike, end: DateLike
) -> JobResult:
    """Store day-over-day changes of the months ``[start, end]`` touches,
    replacing those month partitions of the change table.

    A series' previous priced day may lie in any earlier month, so changes are
    computed over the stored daily summary up to the last touched day (one row
    per series and date) and then cut to the touched months.  The daily summary
    job runs first.
    """
    first, last = month_span(start, end)
    daily = wh.read(DAILY).where(date_between("summary_date", None, last)).drop("year", "month")
    changes = summaries.price_changes(daily).where(date_between("trade_date", first, last))
    wh.replace_partitions(_with_month(changes, "trade_date"), CHANGES, _with_month(_days(spark, first, last), "day"))
    stored = wh.read(CHANGES).where(date_between("trade_date", first, last))
    return JobResult(stored.select(*changes.columns))


def history_backfill_job(
    spark: SparkSession,
    detail: DataFrame,
    forecasts: DataFrame,
    wh: Warehouse,
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    now: dt.datetime,
) -> JobResult:
    """First load of the daily, monthly, trend and alert tables for a date range.

    Leaves what the single jobs would leave when run for every date from
    ``start`` to ``end`` (by default all trade dates), each table in one plan.
    Monthly rows are built from the daily rows just stored.  Returns the number
    of stored rows per table, year and month.
    """
    ensure_checkpoint_dir(spark)
    if start is None or end is None:
        span = detail.agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last")).first()
        start, end = start or span.first, end or span.last
    if start is not None and end is not None:
        daily_summary_job(spark, detail, wh, start, end)
        first, last = month_span(start, end)
        daily = wh.read(DAILY).where(date_between("summary_date", first, last)).drop("year", "month")
        monthly = summaries.monthly_summary(daily).withColumn("year", F.col("summary_year"))
        months = _days(spark, first, last).select(F.year("day").alias("year"), F.month("day").alias("summary_month"))
        wh.replace_rows(monthly, MONTHLY, ["year", "summary_month"], months.distinct())
        trend_analysis_job(spark, detail, wh, start, end)
        alert_detection_job(spark, detail, forecasts, wh, start, end, now=now)

    def stored(name: str, table: str, year: Column, month: Column) -> DataFrame:
        rows = wh.read(table).groupBy(year.cast("int").alias("year"), month.cast("int").alias("month"))
        return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "year", "month", "rows")

    counts = stored("monthly_summary", MONTHLY, F.col("summary_year"), F.col("summary_month"))
    for name, table, day in (
        ("daily_summary", DAILY, "summary_date"), ("trend_signals", TREND, "analysis_date"), ("alerts", ALERT, "alert_date")
    ):
        counts = counts.unionByName(stored(name, table, F.year(day), F.month(day)))
    return JobResult(counts)
