"""Forecasts for series with too few quotes for a model of their own.

All series teach one additive model of the log price:

    product and month  +  region  +  series  +  noise

The region term is shared by all products and the series term shrinks towards 0
the fewer quotes a series has, so a new series is priced like its product in
its region.  Forecasts start from the product's level in the last weeks, and
the interval comes from the quantiles of the noise on days left out of the means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.functions.numbers import half_up
from harvestlens.operators.forecast import HORIZON
from harvestlens.operators.summaries import SERIES

# Quotes at which a region's and a series' own mean count for half of its term.
REGION_PRIOR, SERIES_PRIOR = 20, 2
# Days over which quotes lose weight in a product's present level.
LEVEL_DAYS = 14.0
# The share of noise left out on either side, and the interval's growth a day.
TAIL, GROWTH = 0.025, 0.01
# Noise on the log scale assumed for products with too few quotes to show theirs.
UNKNOWN_NOISE = 0.5


def _mean(rest: Column, weight: Column, prior: float = 0.0) -> Column:
    return F.sum(rest * weight) / (F.sum(weight) + prior)


def forecast_sparse_series(detail: DataFrame, horizon: int = HORIZON, min_rows: int = 30) -> DataFrame:
    """Forecast every series with fewer than ``min_rows`` rows for the
    ``horizon`` days after the table's last trade date.

    Prices are NULL only for products without any positive price.  Quotes are
    first reduced to one row per series and date.
    """
    log = F.ln(F.col("avg_price").cast("double"))
    days = (
        detail.where(F.col("avg_price") > 0)
        .groupBy(*SERIES, "trade_date")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(log).alias("log"))
        .withColumn("month", F.trunc("trade_date", "month"))
    )
    log, n = F.col("log"), F.col("n")
    months = days.groupBy("product_id", "month").agg(_mean(log, n).alias("usual"), F.sum("n").alias("month_n"))
    rest = days.join(months, ["product_id", "month"]).withColumn("rest", log - F.col("usual"))
    regions = rest.groupBy("region_id").agg(_mean(F.col("rest"), n, REGION_PRIOR).alias("region"))
    rest = rest.join(regions, "region_id").withColumn("rest", F.col("rest") - F.col("region"))
    own = rest.groupBy(*SERIES).agg(_mean(F.col("rest"), n, SERIES_PRIOR).alias("own"), F.sum("n").alias("own_n"))
    rest = rest.join(own, SERIES).withColumn("rest", F.col("rest") - F.col("own"))

    # What a day's noise would be, had its quotes not counted in the means; a
    # month with no other day says nothing about it.
    others = F.nullif(1 - n / F.col("month_n"), F.lit(0.0)) * (1 - n / (F.col("own_n") + SERIES_PRIOR))
    rest = rest.withColumn("noise", F.try_divide("rest", others))

    last = detail.agg(F.max("trade_date")).first()[0]
    age = F.datediff(F.lit(last), "trade_date")
    weight = n * F.greatest(F.exp(-age / LEVEL_DAYS), F.lit(1e-200))
    products = rest.groupBy("product_id").agg(
        _mean(log - F.col("region") - F.col("own"), weight).alias("level"),
        F.percentile_approx("noise", [TAIL, 1 - TAIL], 1000).alias("noise"),
    )
    series = detail.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") < min_rows)
    known = series.join(products, "product_id", "left").join(regions, "region_id", "left").join(own.drop("own_n"), SERIES, "left")
    ahead = known.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    center = F.col("level") + F.coalesce("region", F.lit(0.0)) + F.coalesce("own", F.lit(0.0))
    wide = 1 + F.col("h") * GROWTH
    below, above = (F.coalesce(F.get("noise", F.lit(k)), F.lit(side * UNKNOWN_NOISE)) for k, side in enumerate((-1, 1)))

    def price(value: Column) -> Column:
        return F.greatest(half_up(F.exp(value)), F.lit(0.01).cast("decimal(10,2)"))

    found = {
        "predicted_price": center,
        "confidence_lower": center + F.least(below, F.lit(0.0)) * wide,
        "confidence_upper": center + F.greatest(above, F.lit(0.0)) * wide,
    }
    return ahead.select(
        *SERIES,
        F.date_add(F.lit(last), F.col("h")).alias("predict_date"),
        *[F.when(F.col("level").isNotNull(), price(value)).alias(name) for name, value in found.items()],
    )
