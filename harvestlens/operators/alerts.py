"""Normal price ranges, deviation from them, graded alerts and alert counts.

A quote on day ``D`` is compared with its series' history: the rows dated
``D-30 .. D-1`` with a price.  The history is built from the exact per-day
aggregates of :func:`harvestlens.operators.summaries.daily_stats` with a
30-day range window per series, so the window sees one row per date instead of
every quote of a hot series.  Thresholds are tested on exact decimal sums:

* deviation ``|p - m| / m * 100 >= t``  <=>  ``100 * |n*p - S| >= t * S``
* ``p > m + 2s``  <=>  ``n*p - S > 0`` and ``(n*p - S)^2 (n-1) > 4 n (n*Q - S^2)``

where ``n``, ``S``, ``Q`` are the history's count, sum and sum of squares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, StringType, TimestampNTZType

from harvestlens.functions.numbers import PCT, PRICE, half_up
from harvestlens.functions.text import sha256_hex
from harvestlens.operators.summaries import SERIES, daily_stats, mean_of, stddev_of
from harvestlens.sources.tables import DateLike, as_date, date_between, restrict_dates

HISTORY_DAYS = 30

# Alert grades by deviation from the 30-day mean (percent, inclusive bounds),
# most severe first, and the alert types by position against the 2-sigma band.
LEVELS = [("level1", 50), ("level2", 30), ("level3", 15)]
SURGE, PLUNGE, ANOMALY = "surge", "plunge", "anomaly"

ALERT_COLUMNS = [
    "alert_id",
    "product_id",
    "product_name",
    "region_id",
    "region_name",
    "alert_time",
    "alert_level",
    "alert_type",
    "alert_date",
    "current_price",
    "normal_range_min",
    "normal_range_max",
    "deviation_rate",
    "predicted_price",
    "prediction_error",
    "is_handled",
    "handle_time",
    "handle_result",
]


def _history_from(start: DateLike) -> dt.date | None:
    start = as_date(start)
    return None if start is None else start - dt.timedelta(days=HISTORY_DAYS)


def history_stats(detail: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per series and quoted date in ``[start, end]``: count ``hn``, sum ``hs``
    and sum of squares ``hq`` of the prices dated ``D-30 .. D-1``.

    Reads only the dates the range needs; the window runs over one row per
    series and date.
    """
    hist = _days_with_history(_history_days(detail, start, end))
    return hist.where(date_between("trade_date", start, end)).select(*SERIES, "trade_date", "hn", "hs", "hq")


def _history_days(detail: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    rows = restrict_dates(detail, _history_from(start), end)
    return daily_stats(rows.select(*SERIES, "trade_date", "avg_price", "trade_volume"))


def _days_with_history(days: DataFrame) -> DataFrame:
    w = (
        Window.partitionBy(*SERIES)
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    return days.withColumns(
        {
            "hn": F.coalesce(F.sum("n").over(w), F.lit(0)),
            "hs": F.sum("s").over(w),
            "hq": F.sum("q").over(w),
        }
    )


def _bounds(hn: Column, hs: Column, hq: Column) -> tuple[Column, Column, Column]:
    mean = mean_of(hs, hn)
    sd = stddev_of(hs, hq, hn)
    lower = mean.cast("double") - sd * 2
    upper = mean.cast("double") + sd * 2
    return mean, lower, upper


def normal_range(detail: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Mean +/- two sample standard deviations of each series' previous 30 days.

    One row per series and quoted date in ``[start, end]``.  No history gives
    ``hist_rows`` 0 and NULLs; one history row gives a mean and NULL bounds.
    """
    h = history_stats(detail, start, end)
    mean, lower, upper = _bounds(F.col("hn"), F.col("hs"), F.col("hq"))
    return h.select(
        *SERIES,
        "trade_date",
        F.col("hn").cast("bigint").alias("hist_rows"),
        half_up(mean).alias("hist_mean"),
        half_up(lower).alias("normal_range_min"),
        half_up(upper).alias("normal_range_max"),
    )


def newest_forecasts(forecasts: DataFrame, *keys: str) -> DataFrame:
    """The newest stored forecast per series, predict date and further ``keys``.

    Newest means greatest ``prediction_time``, then ``prediction_id``, then
    ``predicted_price``, so appended daily runs never multiply quotes.
    """
    order = F.struct("prediction_time", "prediction_id", "predicted_price")
    return forecasts.groupBy(*SERIES, *keys, "predict_date").agg(
        F.max_by("predicted_price", order).alias("forecast_price")
    )


def _with_history(
    detail: DataFrame, start: DateLike, end: DateLike, forecasts: DataFrame | None
) -> DataFrame:
    rows = restrict_dates(detail, start, end)
    hist = history_stats(detail, start, end)
    out = rows.join(hist, [*SERIES, "trade_date"], "left")
    if forecasts is not None:
        fc = newest_forecasts(forecasts).withColumnRenamed("predict_date", "trade_date")
        out = out.join(fc, [*SERIES, "trade_date"], "left")
    else:
        out = out.withColumn("forecast_price", F.lit(None).cast(PRICE))
    return out


def forecast_error(price: Column, forecast: Column) -> Column:
    err = half_up(F.abs(price - forecast) * 100 / forecast, PCT)
    return F.when(forecast > 0, err).otherwise(F.lit(0).cast(PCT))


def price_deviation(
    detail: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Every quote in range with its normal range, deviation and forecast error.

    Deviation is ``|price - mean| / mean * 100`` (0 without a positive mean,
    NULL without a price).  The forecast is the newest stored one for the
    quote's series and date.
    """
    d = _with_history(detail, start, end, forecasts)
    hn, hs, hq, p = F.col("hn"), F.col("hs"), F.col("hq"), F.col("avg_price")
    mean, lower, upper = _bounds(hn, hs, hq)
    dev = F.when(p.isNull(), F.lit(None).cast(PCT)).when(
        hs > 0, half_up(F.abs(p * hn - hs) * 100 / hs, PCT)
    ).otherwise(F.lit(0).cast(PCT))
    fc = F.col("forecast_price")
    err = F.when(p.isNull() & (fc > 0), F.lit(None).cast(PCT)).otherwise(forecast_error(p, fc))
    return d.select(
        "price_id",
        *SERIES,
        "trade_date",
        p.alias("current_price"),
        half_up(mean).alias("hist_mean"),
        half_up(lower).alias("normal_range_min"),
        half_up(upper).alias("normal_range_max"),
        dev.alias("deviation_rate"),
        fc.cast(PRICE).alias("predicted_price"),
        err.alias("prediction_error"),
    )


def _grade(p: Column, hn: Column, hs: Column) -> Column:
    gap = F.abs(p * hn - hs) * 100
    grade = F.lit(None).cast(StringType())
    for name, pct in reversed(LEVELS):
        grade = F.when(gap >= hs * pct, F.lit(name)).otherwise(grade)
    return F.when(p.isNotNull() & (hs > 0), grade)


def _alert_type(p: Column, hn: Column, hs: Column, hq: Column) -> Column:
    gap = p * hn - hs
    spread = hn * hq - hs * hs
    outside = (hn >= 2) & (gap * gap * (hn - 1) > spread * hn * 4)
    return (
        F.when(outside & (gap > 0), F.lit(SURGE))
        .when(outside & (gap < 0), F.lit(PLUNGE))
        .otherwise(F.lit(ANOMALY))
    )


def _alerts(
    detail: DataFrame,
    start: DateLike,
    end: DateLike,
    now: dt.datetime,
    forecasts: DataFrame | None,
) -> DataFrame:
    d = _with_history(detail.where(F.col("avg_price").isNotNull()), start, end, forecasts)
    hn, hs, hq, p = F.col("hn"), F.col("hs"), F.col("hq"), F.col("avg_price")
    d = d.withColumn("alert_level", _grade(p, hn, hs)).where(F.col("alert_level").isNotNull())
    _, lower, upper = _bounds(hn, hs, hq)
    fc = F.col("forecast_price")
    return d.select(
        sha256_hex(F.col("price_id")).alias("alert_id"),
        "product_id",
        "product_name",
        "region_id",
        "region_name",
        F.lit(now).cast(TimestampNTZType()).alias("alert_time"),
        "alert_level",
        _alert_type(p, hn, hs, hq).alias("alert_type"),
        F.col("trade_date").alias("alert_date"),
        p.cast(PRICE).alias("current_price"),
        half_up(lower).alias("normal_range_min"),
        half_up(upper).alias("normal_range_max"),
        F.when(hs > 0, half_up(F.abs(p * hn - hs) * 100 / hs, PCT)).alias("deviation_rate"),
        fc.cast(PRICE).alias("predicted_price"),
        forecast_error(p, fc).alias("prediction_error"),
        F.lit(0).cast(ByteType()).alias("is_handled"),
        F.lit(None).cast(TimestampNTZType()).alias("handle_time"),
        F.lit(None).cast(StringType()).alias("handle_result"),
    )


def detect_alerts(
    detail: DataFrame, start: DateLike = None, end: DateLike = None, *, now: dt.datetime
) -> DataFrame:
    """Quotes that stray at least 15 % from their series' 30-day mean, graded.

    ``level1`` at 50 % or more, ``level2`` at 30 %, ``level3`` at 15 %;
    ``surge`` above the 2-sigma band, ``plunge`` below it, else ``anomaly``.
    Repeated quotes give repeated alerts.  ``now`` stamps ``alert_time``.
    """
    return _alerts(detail, start, end, now, None)


def alerts_with_forecast(
    detail: DataFrame,
    forecasts: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    *,
    now: dt.datetime,
) -> DataFrame:
    """:func:`detect_alerts` plus the newest stored forecast and its error.

    The forecast side is reduced to one row per series and date before the
    join, so it never adds, drops or multiplies alerts.
    """
    return _alerts(detail, start, end, now, forecasts)


def alert_counts(
    detail: DataFrame, as_of: DateLike, days: int = 7, *, now: dt.datetime
) -> DataFrame:
    """Alerts per date, level and type over ``as_of - days + 1 .. as_of``."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    alerts = detect_alerts(detail, start, end, now=now)
    return alerts.groupBy("alert_date", "alert_level", "alert_type").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def forecast_warnings(
    forecasts: DataFrame, detail: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Forecasts for coming days that stray at least 15 % from recent prices.

    Takes the forecasts made on each date of ``[start, end]`` for that date or
    later, the newest of each day per series and predict date, and grades them
    like alerts against the series' prices of the 30 days before the run.

    Run dates join the series' daily statistics as days without prices, so one
    window gives the history of days with and without quotes.
    """
    made = forecasts.withColumn("run_date", F.to_date("prediction_time")).where(
        date_between("run_date", start, end) & (F.col("predict_date") >= F.col("run_date"))
    )
    newest = newest_forecasts(made.dropna(subset=SERIES), "run_date")
    days = _history_days(detail, start, end).select(*SERIES, "trade_date", "n", "s", "q")
    runs = newest.select(*SERIES, F.col("run_date").alias("trade_date")).distinct()
    blank = {c: F.lit(None).cast(days.schema[c].dataType) for c in ("n", "s", "q")}
    both = days.withColumn("is_run", F.lit(False)).unionByName(runs.withColumns({**blank, "is_run": F.lit(True)}))
    hist = _days_with_history(both).where("is_run").withColumnRenamed("trade_date", "run_date")
    hn, hs, hq, p = F.col("hn"), F.col("hs"), F.col("hq"), F.col("forecast_price")
    return (
        newest.join(hist.select(*SERIES, "run_date", "hn", "hs", "hq"), [*SERIES, "run_date"])
        .withColumn("alert_level", _grade(p, hn, hs))
        .where(F.col("alert_level").isNotNull())
        .select(
            *SERIES,
            "run_date",
            "predict_date",
            p.cast(PRICE).alias("predicted_price"),
            half_up(mean_of(hs, hn)).alias("hist_mean"),
            half_up(F.abs(p * hn - hs) * 100 / hs, PCT).alias("deviation_rate"),
            "alert_level",
            _alert_type(p, hn, hs, hq).alias("alert_type"),
        )
    )
