"""Daily and monthly price summaries, day-over-day changes, forecastable series.

All statistics are computed from one pre-aggregated row per
``(product_id, region_id, trade_date)`` holding the row count, the count, sum
and sum of squares of ``avg_price`` and the extremes.  Sums of decimals are
exact, so means, spreads and threshold tests do not depend on how Spark splits
the work, and later windows per series see at most one row per date however
many quotes a hot series receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.functions.numbers import PRICE, VOLUME, half_up, safe_ratio_pct
from harvestlens.sources.tables import DateLike, restrict_dates

SERIES = ["product_id", "region_id"]

# Daily spread labels: a day whose max exceeds 1.2 x mean is 'rising',
# else one whose min is below 0.8 x mean is 'falling', else 'stable'.
RISING, FALLING, STABLE = "rising", "falling", "stable"
UNCHANGED = "unchanged"


def daily_stats(detail: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact per-day building blocks of every price statistic.

    Columns: the keys, ``rows`` (all rows), ``n`` (non-NULL prices), ``s``
    (their sum), ``q`` (sum of squares), ``mx``, ``mn`` and ``vol``.
    """
    keys = keys or SERIES + ["trade_date"]
    p = F.col("avg_price")
    return detail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(p).alias("n"),
        F.sum(p).alias("s"),
        F.sum(p * p).alias("q"),
        F.max(p).alias("mx"),
        F.min(p).alias("mn"),
        F.sum("trade_volume").alias("vol"),
    )


def mean_of(s: Column, n: Column) -> Column:
    """Exact decimal mean ``s / n``; NULL when ``n`` is 0."""
    return F.when(n > 0, s / n)


def stddev_of(s: Column, q: Column, n: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares.

    The numerator ``n*q - s*s`` is formed exactly in decimal before the one
    conversion to double, so equal prices give exactly 0.
    """
    num = (n * q - s * s).cast("double")
    den = n.cast("double") * (n.cast("double") - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(num, F.lit(0.0)) / den))


def spread_label(mx: Column, mn: Column, s: Column, n: Column) -> Column:
    """Intraday spread label, comparing exact sums instead of rounded means."""
    return (
        F.when((n > 0) & (mx * n * 10 > s * 12), F.lit(RISING))
        .when((n > 0) & (mn * n * 10 < s * 8), F.lit(FALLING))
        .otherwise(F.lit(STABLE))
    )


def finish_daily(stats: DataFrame) -> DataFrame:
    """Turn :func:`daily_stats` rows into daily summary rows."""
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    return stats.select(
        F.col("trade_date").alias("summary_date"),
        "product_id",
        "region_id",
        half_up(mean_of(s, n)).alias("avg_price"),
        F.col("mx").cast(PRICE).alias("max_price"),
        F.col("mn").cast(PRICE).alias("min_price"),
        half_up(stddev_of(s, q, n)).alias("price_std"),
        F.col("vol").cast(VOLUME).alias("total_volume"),
        F.col("rows").cast("int").alias("market_count"),
        spread_label(F.col("mx"), F.col("mn"), s, n).alias("price_trend"),
    )


def daily_summary(detail: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per product, region and trade date: mean, extremes, sample spread of
    ``avg_price``, total volume, row count and the intraday spread label.

    ``market_count`` counts rows, repeats and NULL prices included.  A range
    run equals the union of single-date runs because each date is independent.
    """
    rows = restrict_dates(detail, start, end)
    return finish_daily(daily_stats(rows))


def _daily_for_months(daily: DataFrame) -> DataFrame:
    return daily.withColumns({"year": F.year("summary_date"), "month": F.month("summary_date")})


def monthly_summary(daily: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Per product, region and month from daily summary rows.

    The monthly mean is the mean of the daily means at their two decimals, so
    every day weighs the same.  Start and end prices are the daily means on the
    series' first and last summary dates of the month.
    """
    d = _daily_for_months(daily)
    if year is not None:
        d = d.where(F.col("year") == year)
    if month is not None:
        d = d.where(F.col("month") == month)
    first = F.min_by("avg_price", "summary_date")
    last = F.max_by("avg_price", "summary_date")
    agg = d.groupBy(*SERIES, "year", "month").agg(
        F.avg("avg_price").alias("m_avg"),
        F.max("max_price").alias("m_max"),
        F.min("min_price").alias("m_min"),
        first.alias("m_start"),
        last.alias("m_end"),
        F.sum("total_volume").alias("m_vol"),
    )
    return agg.select(
        F.col("year").alias("summary_year"),
        F.col("month").alias("summary_month"),
        *SERIES,
        half_up(F.col("m_avg")).alias("month_avg_price"),
        F.col("m_max").cast(PRICE).alias("month_max_price"),
        F.col("m_min").cast(PRICE).alias("month_min_price"),
        F.col("m_start").cast(PRICE).alias("month_start_price"),
        F.col("m_end").cast(PRICE).alias("month_end_price"),
        safe_ratio_pct(F.col("m_end") - F.col("m_start"), F.col("m_start")).alias(
            "month_change_rate"
        ),
        F.col("m_vol").cast(VOLUME).alias("total_volume"),
    )


def monthly_change(daily: DataFrame) -> DataFrame:
    """Per series and month: first and last observed daily price and the change.

    ``min_by``/``max_by`` on the date replace the pair of ranking windows and
    self-joins a row-numbering formulation would need.
    """
    d = _daily_for_months(daily)
    agg = d.groupBy(*SERIES, "year", "month").agg(
        F.min("summary_date").alias("start_date"),
        F.max("summary_date").alias("end_date"),
        F.min_by("avg_price", "summary_date").alias("start_price"),
        F.max_by("avg_price", "summary_date").alias("end_price"),
    )
    return agg.select(
        *SERIES,
        "year",
        "month",
        "start_date",
        "end_date",
        F.col("start_price").cast(PRICE),
        F.col("end_price").cast(PRICE),
        safe_ratio_pct(F.col("end_price") - F.col("start_price"), F.col("start_price")).alias(
            "change_rate"
        ),
    )


def price_changes(daily: DataFrame) -> DataFrame:
    """Change of each series' daily mean against its previous observed date.

    Days without a price are ignored; a series' first remaining date gives no
    row.  The window per series holds one row per date, never raw quotes.
    """
    w = Window.partitionBy(*SERIES).orderBy("summary_date")
    d = daily.where(F.col("avg_price").isNotNull()).withColumn(
        "prev_price", F.lag("avg_price").over(w)
    )
    change = F.col("avg_price") - F.col("prev_price")
    return d.where(F.col("prev_price").isNotNull()).select(
        F.concat_ws(
            "_", "product_id", "region_id", F.date_format("summary_date", "yyyyMMdd")
        ).alias("change_id"),
        *SERIES,
        F.col("summary_date").alias("trade_date"),
        F.col("prev_price").cast(PRICE),
        F.col("avg_price").cast(PRICE).alias("curr_price"),
        change.cast(PRICE).alias("price_change"),
        safe_ratio_pct(change, F.col("prev_price")).alias("price_change_rate"),
        F.when(change > 0, F.lit(RISING))
        .when(change < 0, F.lit(FALLING))
        .otherwise(F.lit(UNCHANGED))
        .alias("change_type"),
    )


def forecastable_series(detail: DataFrame, min_rows: int = 30) -> DataFrame:
    """Series with at least ``min_rows`` detail rows, counted as stored."""
    return (
        detail.groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("trade_date").alias("last_date"))
        .where(F.col("row_count") >= min_rows)
    )
