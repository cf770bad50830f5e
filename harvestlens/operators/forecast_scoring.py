"""Scoring stored forecasts against the daily mean prices that later occurred."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.operators.alerts import forecast_error
from harvestlens.operators.summaries import SERIES, daily_stats, finish_daily
from harvestlens.sources.tables import DateLike, restrict_dates


def actual_daily_prices(detail: DataFrame, wanted: DataFrame) -> DataFrame:
    """Daily mean prices of the (series, date) pairs in ``wanted``.

    The detail rows are cut down to the wanted pairs before aggregating, so the
    cost follows the forecasts, not the whole price history.
    """
    keys = wanted.select(*SERIES, F.col("predict_date").alias("trade_date")).distinct()
    rows = detail.join(keys, [*SERIES, "trade_date"], "left_semi")
    return finish_daily(daily_stats(rows)).select(
        *SERIES, F.col("summary_date").alias("predict_date"), F.col("avg_price").alias("actual")
    )


def forecast_accuracy(forecasts: DataFrame, detail: DataFrame) -> DataFrame:
    """Per model and horizon (days after training end): forecasts, matched ones,
    mean absolute percentage error and interval coverage."""
    actual = actual_daily_prices(detail, forecasts).where(F.col("actual") > 0)
    rows = forecasts.join(actual, [*SERIES, "predict_date"], "left").withColumn(
        "horizon", F.datediff("predict_date", "train_end_date").cast("int")
    )
    a = F.col("actual")
    ape = F.abs(F.col("predicted_price") - a) * 100 / a
    inside = (F.col("confidence_lower") <= a) & (a <= F.col("confidence_upper"))
    agg = rows.groupBy("model_name", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count(a).alias("matched"),
        F.avg(ape.cast("double")).alias("mape"),
        F.sum(F.when(a.isNotNull() & inside, 1).otherwise(0)).alias("covered"),
    )
    return agg.select(
        "model_name",
        "horizon",
        "forecasts",
        "matched",
        "mape",
        F.when(F.col("matched") > 0, F.col("covered") / F.col("matched")).alias("coverage"),
    )


def forecast_known_before(detail: DataFrame, forecasts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Each quote with the newest forecast that was already made before its trade date.

    A forecast serves from the day after it was made, but not before the day it
    is for, until a newer one does.  So each series' forecasts and trade dates
    are merged in order of time, one row per date each, and the newest forecast
    so far is carried along.  Quotes without a forecast have nulls.
    """
    quotes = restrict_dates(detail, start, end)
    made = F.struct("prediction_time", "predict_date", "prediction_id", "predicted_price")
    serves_from = F.greatest(F.date_add(F.to_date("prediction_time"), 1), "predict_date")
    newest = forecasts.groupBy(*SERIES, serves_from.alias("trade_date")).agg(F.max(made).alias("made"))
    dates = quotes.select(*SERIES, "trade_date").distinct()
    until_now = Window.partitionBy(*SERIES).orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = newest.withColumn("quoted", F.lit(False)).unionByName(dates.withColumn("quoted", F.lit(True)), allowMissingColumns=True)
    known = merged.withColumn("made", F.max("made").over(until_now)).where("quoted").select(*SERIES, "trade_date", "made.*")
    return quotes.join(known, [*SERIES, "trade_date"], "left").select(
        "price_id",
        *SERIES,
        "trade_date",
        F.col("avg_price").alias("current_price"),
        "prediction_time",
        "predict_date",
        "predicted_price",
        F.date_diff("trade_date", "predict_date").alias("stale_days"),
        F.when(F.col("avg_price").isNotNull(), forecast_error(F.col("avg_price"), F.col("predicted_price"))).alias("prediction_error"),
    )
