"""Worked cases for the application queries."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark import TaskContext

from harvestlens.operators import serving
from tests.conftest import D, detail_rows

ALERT_DDL = (
    "alert_id string, alert_date date, current_price decimal(10,2), alert_level string, "
    "alert_type string, is_handled tinyint, handle_time timestamp_ntz, handle_result string"
)
ACTION_DDL = "action_id bigint, alert_id string, action string, handle_time timestamp_ntz, handle_result string"
T = dt.datetime(2025, 5, 1, 8, 0, 0)
DAY = dt.date(2025, 1, 1)


def _alerts(spark, ids):
    return spark.createDataFrame(
        [(a, DAY + dt.timedelta(days=i % 3), D(10 + i), "level1", "surge", 0, None, None) for i, a in enumerate(ids)],
        ALERT_DDL)


def test_ties_share_a_rank(spark):
    rows = [("a", "P1", "R1", 0, 10), ("b", "P1", "R2", 0, 10), ("c", "P1", "R3", 0, 12), ("d", "P2", "R1", 0, 1)]
    regions = spark.createDataFrame([("R1", "one"), ("R2", "two")], "region_id string, region_name string")
    out = serving.compare_prices(detail_rows(spark, rows), regions, "P1", ["R1", "R2", "R3", "R9"], DAY).collect()
    assert [(r.region_id, r.region_name, r.price_rank) for r in out] == [("R1", "one", 1), ("R2", "two", 1), ("R3", None, 3)]


def test_latest_action_wins_with_ties_to_the_greatest_id(spark):
    acts = spark.createDataFrame(
        [(1, "a1", "handle", T, "done"), (2, "a1", "reopen", T, " again "),
         (3, "a2", "ignore", T, None), (4, "a2", "reopen", T - dt.timedelta(hours=1), "x"),
         (5, "zz", "handle", T, "no alert")], ACTION_DDL)
    out = {r.alert_id: r for r in serving.apply_alert_actions(_alerts(spark, ["a1", "a2", "a3", "a1"]), acts).collect()}
    assert (out["a1"].is_handled, out["a1"].handle_result) == (0, " again ")
    assert (out["a2"].is_handled, out["a2"].handle_result, out["a2"].handle_time) == (1, None, T)
    assert (out["a3"].is_handled, out["a3"].handle_time) == (0, None)


def test_pages_are_newest_first_and_past_the_end_empty(spark):
    alerts = _alerts(spark, [f"id{i:02d}" for i in range(10)])
    p1 = serving.list_alerts(alerts, page=1, size=4).collect()
    p3 = serving.list_alerts(alerts, page=3, size=4).collect()
    assert [r.alert_date for r in p1] == sorted((r.alert_date for r in p1), reverse=True)
    assert len(p3) == 2 and serving.list_alerts(alerts, page=4, size=4).count() == 0
    level = serving.list_alerts(alerts, alert_level="level2", page=1, size=4)
    assert level.count() == 0


def test_newest_run_first_days(spark):
    ddl = ("prediction_id string, product_id string, region_id string, predict_date date, "
           "predicted_price decimal(10,2), confidence_lower decimal(10,2), confidence_upper decimal(10,2), "
           "model_name string, prediction_time timestamp_ntz")
    rows = [("old", "P1", "R1", DAY + dt.timedelta(days=h), D(1), D(0), D(2), "m", T) for h in range(7)]
    rows += [("new", "P1", "R1", DAY + dt.timedelta(days=h), D(1), D(0), D(2), "m", T + dt.timedelta(days=1)) for h in range(7)]
    rows += [("new", "P1", "R1", DAY, D(1), D(0), D(2), "m", T + dt.timedelta(days=1))]
    out = serving.latest_forecast(spark.createDataFrame(rows, ddl), "P1", "R1", 3).collect()
    assert {r.prediction_id for r in out} == {"new"} and len(out) == 4
    assert serving.latest_forecast(spark.createDataFrame(rows, ddl), "P1 ", "R1").count() == 0


def test_report_file_is_computed_in_parallel(spark, tmp_path):
    def with_task(batches):
        for batch in batches:
            yield batch.append_column("task", pa.array([TaskContext.get().partitionId()] * len(batch), pa.int32()))

    report = spark.range(0, 8, 1, 4).mapInArrow(with_task, "id long, task int")
    serving.write_price_report(report, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 1
    written = spark.read.option("header", True).csv(str(tmp_path / "csv"))
    assert written.select("task").distinct().count() == 4
