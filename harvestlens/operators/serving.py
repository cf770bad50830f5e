"""Queries behind the price application's screens: trends, current prices,
regional comparison, alert handling and listing, market map, period report
and the newest forecast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType

from harvestlens.functions.numbers import PRICE, VOLUME, half_up
from harvestlens.operators.summaries import SERIES, daily_stats, daily_summary, finish_daily, mean_of
from harvestlens.sources.tables import DateLike, as_date, date_between

# Alert actions and the handled state each one leaves behind.
HANDLED_BY_ACTION = {"handle": 1, "ignore": 1, "reopen": 0}


def _series(detail: DataFrame, product_id: str, region_id: str) -> DataFrame:
    return detail.where(
        (F.col("product_id") == F.lit(product_id)) & (F.col("region_id") == F.lit(region_id))
    )


def price_trend(
    detail: DataFrame, product_id: str, region_id: str, start: DateLike, end: DateLike
) -> DataFrame:
    """One series' daily summary over ``[start, end]``, ascending by date.

    The series and date filters reach the Parquet scan before aggregation.
    """
    d = daily_summary(_series(detail, product_id, region_id), start, end)
    return d.select(
        "summary_date",
        "avg_price",
        "max_price",
        "min_price",
        "total_volume",
        "market_count",
        "price_trend",
    ).orderBy("summary_date")


def current_prices(detail: DataFrame, as_of: DateLike) -> DataFrame:
    """The latest daily summary of every series at or before ``as_of``."""
    days = finish_daily(daily_stats(detail.where(F.col("trade_date") <= F.lit(as_date(as_of)))))
    cols = ["summary_date", "avg_price", "max_price", "min_price", "total_volume", "market_count"]
    latest = days.groupBy(*SERIES).agg(
        F.max_by(F.struct(*cols), F.col("summary_date")).alias("latest")
    )
    return latest.select(*SERIES, *[F.col(f"latest.{c}").alias(c) for c in cols])


def compare_prices(
    detail: DataFrame,
    regions_dim: DataFrame,
    product_id: str,
    regions: Iterable[str] | DataFrame,
    date: DateLike,
) -> DataFrame:
    """One product's daily prices across chosen regions on one date, cheapest first.

    ``regions`` is a list of region ids or a one-column DataFrame of them.
    Equal prices share a rank.  The ranking window holds at most one row per
    listed region.
    """
    day = as_date(date)
    rows = detail.where(
        (F.col("product_id") == F.lit(product_id)) & (F.col("trade_date") == F.lit(day))
    )
    if isinstance(regions, DataFrame):
        rows = rows.join(regions.select("region_id").distinct(), "region_id", "left_semi")
    else:
        rows = rows.where(F.col("region_id").isin(list(regions)))
    daily = daily_summary(rows).where(F.col("avg_price").isNotNull())
    names = F.broadcast(regions_dim.select("region_id", "region_name"))
    ranked = daily.join(names, "region_id", "left").withColumn(
        "price_rank", F.rank().over(Window.partitionBy("product_id").orderBy("avg_price"))
    )
    return ranked.select(
        "region_id",
        "region_name",
        "avg_price",
        "min_price",
        "max_price",
        F.col("price_rank").cast("int"),
    ).orderBy("price_rank", "region_id")


def latest_actions(actions: DataFrame) -> DataFrame:
    """The latest action per alert (greatest ``handle_time``, then ``action_id``)."""
    order = F.struct("handle_time", "action_id")
    state = F.struct("action", "handle_time", "handle_result")
    return actions.groupBy("alert_id").agg(F.max_by(state, order).alias("last"))


def apply_alert_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Set each alert's handled state from its latest recorded action.

    Actions are first reduced to one row per alert, so repeated alerts all get
    the same state and actions without an alert are dropped by the join.
    """
    handled = F.lit(None)
    for action, flag in HANDLED_BY_ACTION.items():
        handled = F.when(F.col("last.action") == action, F.lit(flag)).otherwise(handled)
    joined = alerts.join(latest_actions(actions), "alert_id", "left")
    has = F.col("last").isNotNull()
    return joined.select(
        *[
            c
            for c in alerts.columns
            if c not in ("is_handled", "handle_time", "handle_result")
        ],
        F.when(has, F.coalesce(handled, F.col("is_handled")))
        .otherwise(F.col("is_handled"))
        .cast(ByteType())
        .alias("is_handled"),
        F.when(has, F.col("last.handle_time")).otherwise(F.col("handle_time")).alias("handle_time"),
        F.when(has, F.col("last.handle_result"))
        .otherwise(F.col("handle_result"))
        .alias("handle_result"),
    ).select(*alerts.columns)


def list_alerts(
    alerts: DataFrame,
    alert_level: str | None = None,
    alert_type: str | None = None,
    is_handled: int | None = None,
    date_from: DateLike = None,
    date_to: DateLike = None,
    page: int = 1,
    size: int = 20,
) -> DataFrame:
    """One page of alerts, newest first, then by id and price.

    The sort with offset and limit plans as a top-k per partition, so a page
    never needs a full sort of the alert table.
    """
    cond = date_between("alert_date", date_from, date_to)
    if alert_level is not None:
        cond = cond & (F.col("alert_level") == alert_level)
    if alert_type is not None:
        cond = cond & (F.col("alert_type") == alert_type)
    if is_handled is not None:
        cond = cond & (F.col("is_handled") == is_handled)
    ordered = alerts.where(cond).orderBy(
        F.col("alert_date").desc(), F.col("alert_id").asc(), F.col("current_price").asc()
    )
    return ordered.offset((page - 1) * size).limit(size)


def market_heatmap(
    detail: DataFrame,
    markets: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    product_id: str | None = None,
) -> DataFrame:
    """Mean price, volume and quote count per market, with coordinates for a map.

    Quotes are aggregated per market before the join, so the join sees one
    row per market on each side.  Markets without coordinates, or at exactly
    (0, 0), are left out.
    """
    rows = detail.where(date_between("trade_date", start, end))
    if product_id is not None:
        rows = rows.where(F.col("product_id") == F.lit(product_id))
    agg = rows.groupBy("market_id").agg(
        mean_of(F.sum("avg_price"), F.count("avg_price")).alias("mean"),
        F.sum("trade_volume").alias("vol"),
        F.count(F.lit(1)).alias("quotes"),
    )
    placed = markets.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    ).select("market_id", "market_name", "latitude", "longitude")
    return agg.join(placed, "market_id").select(
        "market_id",
        "market_name",
        "latitude",
        "longitude",
        half_up(F.col("mean")).alias("avg_price"),
        F.col("vol").cast(VOLUME).alias("total_volume"),
        "quotes",
    )


def price_report(
    detail: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Period summary per product and region, with names, for export.

    The mean is the mean of daily means; dimension tables are of fixed size
    and are broadcast.
    """
    daily = daily_summary(detail, start, end)
    agg = daily.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_price").alias("mean"),
        F.max("max_price").alias("mx"),
        F.min("min_price").alias("mn"),
        F.sum("total_volume").alias("vol"),
    )
    pnames = F.broadcast(products.select("product_id", "product_name"))
    rnames = F.broadcast(regions.select("region_id", "region_name"))
    return (
        agg.join(pnames, "product_id", "left")
        .join(rnames, "region_id", "left")
        .select(
            "product_id",
            "product_name",
            "region_id",
            "region_name",
            "days",
            half_up(F.col("mean")).alias("avg_price"),
            F.col("mx").cast(PRICE).alias("max_price"),
            F.col("mn").cast(PRICE).alias("min_price"),
            F.col("vol").cast(VOLUME).alias("total_volume"),
        )
    )


def write_price_report(report: DataFrame, path: str) -> None:
    """Write the report as one CSV file with a header, for download.

    Only the finished rows are brought together; they are computed in parallel.
    """
    report.repartition(1).write.mode("overwrite").option("header", True).csv(path)


def latest_forecast(
    forecasts: DataFrame, product_id: str, region_id: str, days: int = 7
) -> DataFrame:
    """The first ``days`` predict dates of the newest stored run of one series.

    Rows repeated within that run all stay.
    """
    rows = _series(forecasts, product_id, region_id)
    w = Window.partitionBy(*SERIES)
    newest = rows.withColumn("newest", F.max("prediction_time").over(w)).where(
        F.col("prediction_time") == F.col("newest")
    )
    ranked = newest.withColumn(
        "day_rank", F.dense_rank().over(w.orderBy("predict_date"))
    ).where(F.col("day_rank") <= days)
    return ranked.select(
        "prediction_id",
        "predict_date",
        "predicted_price",
        "confidence_lower",
        "confidence_upper",
        "model_name",
    )


def alert_action_history(actions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every handling action in order per alert, with the state it leaves.

    ``step`` numbers an alert's actions by ``handle_time`` then ``action_id``;
    ``is_handled_after`` is 1 after 'handle' or 'ignore' and 0 after 'reopen';
    ``previous_action`` and ``minutes_since_previous`` describe the step
    before; ``alert_known`` tells whether the id belongs to a detected alert.
    The window per alert holds only that alert's few actions.
    """
    w = Window.partitionBy("alert_id").orderBy("handle_time", "action_id")
    handled = F.lit(None)
    for action, flag in HANDLED_BY_ACTION.items():
        handled = F.when(F.col("action") == action, F.lit(flag)).otherwise(handled)
    known = alerts.select("alert_id").distinct().withColumn("alert_known", F.lit(True))
    prev_time = F.lag("handle_time").over(w)
    out = actions.select(
        "alert_id",
        "action_id",
        "action",
        "handle_time",
        "handle_result",
        F.row_number().over(w).alias("step"),
        handled.cast(ByteType()).alias("is_handled_after"),
        F.lag("action").over(w).alias("previous_action"),
        ((F.unix_micros(F.col("handle_time").cast("timestamp")) - F.unix_micros(prev_time.cast("timestamp")))
         / 60_000_000).alias("minutes_since_previous"),
    )
    return out.join(known, "alert_id", "left").withColumn(
        "alert_known", F.coalesce(F.col("alert_known"), F.lit(False))
    )
