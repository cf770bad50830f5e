"""Forecasts of short series beat the product's recent mean and cover every series."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from harvestlens.operators.sparse_forecast import forecast_sparse_series
from tests.conftest import DATA_DIR, detail_rows

DAYS = 28


def test_short_series_take_product_and_region_level(spark):
    rows = [(f"a{i}", "P1", "R1", i, 10) for i in range(60)] + [(f"b{i}", "P1", "R2", i, 20) for i in range(60)]
    rows += [(f"c{i}", "P2", "R1", i, 30) for i in range(60)]
    rows += [("n1", "P2", "R2", 5, None), ("n2", "P3", "R1", 5, None), ("n3", "P3", "R1", 6, 0), ("n4", "P4", "R1", 7, 5)]
    found = forecast_sparse_series(detail_rows(spark, rows), 2).collect()
    assert {(r.product_id, r.region_id) for r in found} == {("P2", "R2"), ("P3", "R1"), ("P4", "R1")} and len(found) == 6
    assert {r.predict_date for r in found} == {dt.date(2025, 3, 2), dt.date(2025, 3, 3)}
    prices = {r.product_id: r for r in found}
    assert prices["P2"].predicted_price > 35  # dearer than in R1, as the other product is
    assert prices["P3"].predicted_price is None and prices["P3"].confidence_lower is None
    assert prices["P4"].confidence_lower < prices["P4"].predicted_price < prices["P4"].confidence_upper


def test_empty_table(spark):
    assert forecast_sparse_series(detail_rows(spark, [("a", "P", "R", 1, 1)]).limit(0)).count() == 0


def test_beats_the_mean_of_the_previous_weeks(spark):
    detail = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "price_detail.parquet"))
    cut = detail.agg(F.max("trade_date")).first()[0] - dt.timedelta(days=DAYS)
    past, priced = detail.where(F.col("trade_date") <= F.lit(cut)), detail.where("avg_price > 0")
    recent = F.col("trade_date").between(F.lit(cut - dt.timedelta(days=DAYS - 1)), F.lit(cut))
    means = priced.where(recent).groupBy("product_id").agg(F.avg("avg_price").alias("mean"))
    actual = priced.where(F.col("trade_date") > F.lit(cut)).groupBy("product_id", "region_id", F.col("trade_date").alias("predict_date")).agg(F.avg("avg_price").alias("actual"))
    scored = forecast_sparse_series(past, DAYS).join(actual, ["product_id", "region_id", "predict_date"]).join(means, "product_id")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")) / F.col("actual")).cast("double")
    inside = F.avg(F.col("actual").between(F.col("confidence_lower"), F.col("confidence_upper")).cast("int"))
    n, model, baseline, covered = scored.agg(F.count("*"), error("predicted_price"), error("mean"), inside).first()
    assert n >= 200 and model < 0.9 * baseline and covered >= 0.85
