"""Plan shape: filters reach the scan, and hot-path operators stay in the JVM."""

from __future__ import annotations

import datetime as dt
import os

from harvestlens.operators import alerts, summaries
from harvestlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_is_pushed_into_the_scan(spark, sf0001):
    detail = read_table(spark, sf0001, "price_detail")
    plan = _plan(summaries.daily_summary(detail, dt.date(2025, 1, 1), dt.date(2025, 1, 31)))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2025-01-01)" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    detail = read_table(spark, sf0001, "price_detail")
    plan = _plan(alerts.normal_range(detail))
    assert "ReadSchema: struct<product_id:string,region_id:string,avg_price:decimal(10,2),trade_date:date>" in plan


def test_stored_detail_is_pruned_by_month(spark, sf0001):
    import uuid

    from pyspark.sql import functions as F

    from harvestlens.session import shared_dir

    path = f"{shared_dir(spark)}/tests/detail-{uuid.uuid4().hex[:8]}"
    detail = read_table(spark, sf0001, "price_detail")
    detail.withColumns({"year": F.year("trade_date"), "month": F.month("trade_date")}).write.partitionBy(
        "year", "month").parquet(path)
    stored = spark.read.parquet(path)
    day = dt.date(2025, 3, 15)
    plan = _plan(alerts.detect_alerts(stored, day, day, now=dt.datetime(2026, 1, 1)))
    assert "PartitionFilters: [isnotnull(year" in plan and "202502" in plan and "202503" in plan
    got = sorted(map(repr, alerts.detect_alerts(stored, day, day, now=dt.datetime(2026, 1, 1)).collect()))
    want = sorted(map(repr, alerts.detect_alerts(detail, day, day, now=dt.datetime(2026, 1, 1)).collect()))
    assert got == want
