"""Scheduled jobs keep other partitions, rerun idempotently and report counts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from harvestlens.operators import summaries
from harvestlens.plans import jobs
from harvestlens.session import shared_dir
from harvestlens.sources.warehouse import Warehouse, register_warehouse
from tests.conftest import detail_rows

NOW = dt.datetime(2025, 6, 1, 9, 0, 0)


def _wh(spark):
    return Warehouse(spark, f"{shared_dir(spark)}/tests/wh-{uuid.uuid4().hex[:8]}")


def _detail(spark):
    rows = [(f"p{i:03d}", "P1", "R1", i % 70, 10 + (i * 7) % 5) for i in range(200)]
    rows += [("x1", "P1", "R1", 69, 40), ("x2", "P1", "R1", 69, 40)]
    return detail_rows(spark, rows)


def test_daily_job_keeps_other_months_and_is_idempotent(spark):
    wh, detail = _wh(spark), _detail(spark)
    jan, feb = dt.date(2025, 1, 5), dt.date(2025, 2, 3)
    jobs.daily_summary_job(spark, detail, wh, jan, jan)
    jobs.daily_summary_job(spark, detail, wh, feb, feb)
    first = sorted(wh.read("dws_price_daily_summary").collect(), key=repr)
    jobs.daily_summary_job(spark, detail, wh, feb, feb)
    assert sorted(wh.read("dws_price_daily_summary").collect(), key=repr) == first
    months = {(r.year, r.month) for r in first}
    assert months == {(2025, 1), (2025, 2)}


def _plain_orc(spark, wh, table):
    return sorted(spark.read.orc(wh.path(table)).collect(), key=repr)


def test_any_reader_sees_only_real_rows_also_in_an_emptied_month(spark):
    wh, detail = _wh(spark), _detail(spark)
    jobs.daily_summary_job(spark, detail, wh, dt.date(2025, 1, 1), dt.date(2025, 2, 28))
    want = summaries.daily_summary(detail, dt.date(2025, 1, 1), dt.date(2025, 2, 28))
    stored = _plain_orc(spark, wh, "dws_price_daily_summary")
    assert [tuple(r)[:10] for r in stored] == sorted((tuple(r) for r in want.collect()), key=repr) and len(stored) > 50
    january = detail.where("month(trade_date) = 1")
    jobs.daily_summary_job(spark, january, wh, dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert _plain_orc(spark, wh, "dws_price_daily_summary") == [r for r in stored if r.month == 1]
    register_warehouse(spark, wh.root, "emptied").collect()
    assert spark.table("emptied.dws_price_daily_summary").count() == sum(r.month == 1 for r in stored)


def test_monthly_job_replaces_only_its_month(spark):
    wh, detail = _wh(spark), _detail(spark)
    jobs.monthly_summary_job(spark, detail, wh, 2025, 1)
    jobs.monthly_summary_job(spark, detail, wh, 2025, 2)
    again = jobs.monthly_summary_job(spark, detail, wh, 2025, 2).rows.count()
    stored = wh.read("dws_price_monthly_summary").groupBy("summary_month").count().collect()
    assert {r.summary_month: r["count"] for r in stored} == {1: 1, 2: again}


def test_alert_job_rerun_adds_nothing(spark):
    wh, detail = _wh(spark), _detail(spark)
    empty_fc = spark.createDataFrame([], "prediction_id string, product_id string, region_id string, "
                                         "predict_date date, predicted_price decimal(10,2), prediction_time timestamp_ntz")
    day = dt.date(2025, 1, 1) + dt.timedelta(days=69)
    first = jobs.alert_detection_job(spark, detail, empty_fc, wh, day, now=NOW)
    assert first.count == first.rows.count() and first.count >= 2
    second = jobs.alert_detection_job(spark, detail, empty_fc, wh, day, now=NOW)
    assert second.count == 0 and second.rows.count() == first.count


def test_trend_job_replaces_only_its_date(spark):
    wh, detail = _wh(spark), _detail(spark)
    d1, d2 = dt.date(2025, 2, 1), dt.date(2025, 2, 2)
    a = jobs.trend_analysis_job(spark, detail, wh, d1).rows.count()
    b = jobs.trend_analysis_job(spark, detail, wh, d2).rows.count()
    jobs.trend_analysis_job(spark, detail, wh, d2)
    stored = wh.read("ads_price_trend_analysis").groupBy("analysis_date").count().collect()
    assert {r.analysis_date: r["count"] for r in stored} == {d1: a, d2: b}


def test_range_trend_run_equals_daily_runs(spark):
    wh1, wh2, detail = _wh(spark), _wh(spark), _detail(spark)
    d1, d2 = dt.date(2025, 2, 1), dt.date(2025, 2, 10)
    whole = sorted(jobs.trend_analysis_job(spark, detail, wh1, d1, d2).rows.collect(), key=repr)
    for k in range(10):
        jobs.trend_analysis_job(spark, detail, wh2, d1 + dt.timedelta(days=k))
    cols = whole[0].__fields__
    stored = wh2.read("ads_price_trend_analysis").select(*cols).collect()
    assert sorted(stored, key=repr) == whole


def test_restatement_recomputes_exactly_the_months_with_new_rows(spark):
    wh, detail = _wh(spark), _detail(spark)
    old = detail.where(F.col("trade_date") < dt.date(2025, 3, 1))
    jobs.daily_summary_job(spark, old, wh, dt.date(2025, 1, 1), dt.date(2025, 2, 28))
    before = {r.summary_date: r for r in wh.read("dws_price_daily_summary").collect()}
    cutoff = dt.datetime(2025, 2, 20)
    report = jobs.restate_job(spark, detail, wh, cutoff).rows.collect()
    late_months = {(r.trade_date.year, r.trade_date.month)
                   for r in detail.where(F.col("crawl_time") > F.lit(cutoff)).collect()}
    assert {(r.year, r.month) for r in report} == late_months
    stored = wh.read("dws_price_daily_summary").drop("year", "month")
    expected = jobs.summaries.daily_summary(detail).where(
        (F.year("summary_date") * 100 + F.month("summary_date")).isin([y * 100 + m for y, m in late_months]))
    restated = stored.where(
        (F.year("summary_date") * 100 + F.month("summary_date")).isin([y * 100 + m for y, m in late_months]))
    assert sorted(restated.collect(), key=repr) == sorted(expected.collect(), key=repr)
    untouched = [d for d in before if (d.year, d.month) not in late_months]
    now = {r.summary_date: tuple(r) for r in stored.collect()}
    assert untouched and all(now[d] == tuple(before[d])[:-2] for d in untouched)


def test_jobs_accept_an_empty_day(spark):
    wh, none = _wh(spark), _detail(spark).where("false")
    empty_fc = spark.createDataFrame([], "prediction_id string, product_id string, region_id string, "
                                         "predict_date date, predicted_price decimal(10,2), prediction_time timestamp_ntz")
    day = dt.date(2025, 1, 5)
    assert jobs.daily_summary_job(spark, none, wh, day, day).rows.count() == 0
    assert jobs.monthly_summary_job(spark, none, wh, 2025, 1).rows.count() == 0
    assert jobs.trend_analysis_job(spark, none, wh, day).rows.count() == 0
    assert jobs.price_changes_job(spark, wh, day, day).rows.count() == 0
    assert jobs.alert_backfill_job(spark, none, empty_fc, wh, day, now=NOW).count == 0
    assert jobs.forecast_job(spark, none, wh, now=NOW).rows.count() == 0


def test_partitions_that_lost_their_rows_are_emptied(spark):
    wh, detail = _wh(spark), _detail(spark)
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 28)
    left = detail.where(F.month("trade_date") != 2)
    jobs.daily_summary_job(spark, detail, wh, jan, feb)
    jobs.monthly_summary_job(spark, detail, wh)
    assert {r.summary_date.month for r in jobs.daily_summary_job(spark, left, wh, jan, feb).rows.collect()} == {1}
    jobs.monthly_summary_job(spark, left, wh, 2025, 2)
    assert 2 not in {r.summary_month for r in wh.read("dws_price_monthly_summary").collect()}
    jobs.trend_analysis_job(spark, detail, wh, feb)
    assert jobs.trend_analysis_job(spark, left, wh, feb).rows.count() == 0


def test_forecasts_are_stored_once(spark):
    wh, detail = _wh(spark), _detail(spark)
    first = jobs.forecast_job(spark, detail, wh, now=NOW).rows.count()
    assert first == jobs.forecast_job(spark, detail, wh, now=NOW).rows.count() == 7


FORECASTS = (
    "prediction_id string, product_id string, region_id string, predict_date date, "
    "predicted_price decimal(10,2), prediction_time timestamp_ntz"
)


def test_backfill_in_parts_equals_single_jobs(spark):
    detail, forecasts = _detail(spark), spark.createDataFrame([], FORECASTS)
    first, middle, last = dt.date(2025, 1, 10), dt.date(2025, 2, 10), dt.date(2025, 3, 11)
    parts, single = _wh(spark), _wh(spark)
    # The later part first, and once more.
    for start, end in [(middle + dt.timedelta(days=1), last), (first, middle), (first, middle)]:
        counts = jobs.history_backfill_job(spark, detail, forecasts, parts, start, end, now=NOW).rows
    jobs.daily_summary_job(spark, detail, single, first, last)
    for month in (1, 2, 3):
        jobs.monthly_summary_job(spark, detail, single, 2025, month)
    jobs.trend_analysis_job(spark, detail, single, first, last)
    jobs.alert_detection_job(spark, detail, forecasts, single, first, last, now=NOW)
    for table in (jobs.DAILY, jobs.MONTHLY, jobs.TREND, jobs.ALERT):
        got, want = (sorted(map(repr, wh.read(table).collect())) for wh in (parts, single))
        assert want and got == want
    assert {(r.table_name, r.month): r.rows for r in counts.collect()}[("monthly_summary", 2)] == 1


def test_backfill_of_an_empty_table_stores_nothing(spark):
    empty = _detail(spark).limit(0)
    res = jobs.history_backfill_job(spark, empty, spark.createDataFrame([], FORECASTS), _wh(spark), now=NOW)
    assert res.rows.count() == 0
