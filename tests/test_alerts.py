"""Worked cases for the 30-day normal range, deviation grades and forecasts."""

from __future__ import annotations

import datetime as dt

from harvestlens.operators import alerts
from tests.conftest import D, detail_rows

NOW = dt.datetime(2025, 3, 1, 9, 0, 0)
DAY = dt.date(2025, 1, 1) + dt.timedelta(days=40)


def _history_then(spark, today):
    rows = [("h1", "P1", "R1", 30, 9), ("h2", "P1", "R1", 35, 10), ("h3", "P1", "R1", 39, 11)]
    rows += [(f"t{i}", "P1", "R1", 40, p) for i, p in enumerate(today)]
    return detail_rows(spark, rows)


def test_normal_range_of_three_days(spark):
    out = alerts.normal_range(_history_then(spark, [15]), DAY, DAY).collect()
    assert [(r.hist_rows, r.hist_mean, r.normal_range_min, r.normal_range_max) for r in out] == [
        (3, D("10.00"), D("8.00"), D("12.00"))]


def test_grades_and_types(spark):
    today = [15, 13, 12, 11.50, 11.49, 7]
    out = alerts.detect_alerts(_history_then(spark, today), DAY, DAY, now=NOW).collect()
    got = sorted((r.current_price, r.alert_level, r.alert_type) for r in out)
    assert got == sorted([
        (D("15.00"), "level1", "surge"), (D("13.00"), "level2", "surge"),
        (D("12.00"), "level3", "anomaly"), (D("11.50"), "level3", "anomaly"),
        (D("7.00"), "level2", "plunge")])
    r = out[0]
    assert r.is_handled == 0 and r.handle_time is None and r.alert_time == NOW


def test_single_history_row_gives_null_band_and_anomaly(spark):
    detail = detail_rows(spark, [("h", "P1", "R1", 39, 10), ("t", "P1", "R1", 40, 20)])
    (r,) = alerts.detect_alerts(detail, DAY, DAY, now=NOW).collect()
    assert (r.alert_level, r.alert_type, r.normal_range_min) == ("level1", "anomaly", None)


def test_no_history_never_alerts(spark):
    detail = detail_rows(spark, [("t", "P1", "R1", 40, 20)])
    assert alerts.detect_alerts(detail, DAY, DAY, now=NOW).count() == 0
    (r,) = alerts.price_deviation(detail, DAY, DAY).collect()
    assert r.deviation_rate == D("0.00")


def test_history_excludes_the_day_and_older_than_30_days(spark):
    detail = detail_rows(spark, [("old", "P1", "R1", 9, 100), ("h", "P1", "R1", 10, 10),
                                 ("same", "P1", "R1", 40, 1), ("t", "P1", "R1", 40, 20)])
    out = {r.price_id: r for r in alerts.price_deviation(detail, DAY, DAY).collect()}
    assert out["t"].hist_mean == D("10.00") and out["t"].deviation_rate == D("100.00")


def test_alert_id_is_sha256_of_price_id(spark):
    import hashlib

    (r,) = alerts.detect_alerts(_history_then(spark, [15]), DAY, DAY, now=NOW).collect()
    assert r.alert_id == hashlib.sha256(b"t0").hexdigest()


def test_newest_forecast_is_used_once(spark):
    fc = spark.createDataFrame(
        [("old", "P1", "R1", DAY, D("10.00"), dt.datetime(2025, 1, 1)),
         ("new", "P1", "R1", DAY, D("12.00"), dt.datetime(2025, 1, 2))],
        "prediction_id string, product_id string, region_id string, predict_date date, "
        "predicted_price decimal(10,2), prediction_time timestamp_ntz")
    out = alerts.alerts_with_forecast(_history_then(spark, [15]), fc, DAY, DAY, now=NOW).collect()
    assert [(r.predicted_price, r.prediction_error) for r in out] == [(D("12.00"), D("25.00"))]


def test_counts_sum_to_alerts(spark):
    detail = _history_then(spark, [15, 13, 7])
    counts = alerts.alert_counts(detail, DAY, 7, now=NOW).collect()
    assert sum(r.alerts for r in counts) == alerts.detect_alerts(detail, DAY - dt.timedelta(days=6), DAY, now=NOW).count()
