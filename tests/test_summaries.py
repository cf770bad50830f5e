"""Worked cases for daily and monthly summaries and day-over-day changes."""

from __future__ import annotations

import datetime as dt

from harvestlens.operators import summaries
from tests.conftest import D, detail_rows


def _daily(spark, prices, day=0):
    rows = [(f"p{i}", "P1", "R1", day, p) for i, p in enumerate(prices)]
    return summaries.daily_summary(detail_rows(spark, rows)).collect()


def test_daily_mean_spread_and_rising_label(spark):
    (r,) = _daily(spark, [10, 10, 16])
    assert (r.avg_price, r.price_std, r.price_trend, r.market_count) == (D("12.00"), D("3.46"), "rising", 3)


def test_daily_falling_label(spark):
    (r,) = _daily(spark, [10, 10, 7])
    assert (r.avg_price, r.price_std, r.price_trend) == (D("9.00"), D("1.73"), "falling")


def test_rising_wins_when_both_rules_hold(spark):
    assert _daily(spark, [5, 10, 15])[0].price_trend == "rising"


def test_exactly_on_both_bounds_is_stable(spark):
    assert _daily(spark, [8, 10, 12])[0].price_trend == "stable"


def test_single_row_has_no_spread(spark):
    (r,) = _daily(spark, [10])
    assert r.price_std is None and r.price_trend == "stable"


def test_null_prices_count_as_rows_but_not_in_the_mean(spark):
    (r,) = _daily(spark, [10, None, 14])
    assert (r.avg_price, r.market_count) == (D("12.00"), 3)
    (r,) = _daily(spark, [None, None])
    assert r.avg_price is None and r.price_trend == "stable" and r.market_count == 2


def test_range_run_equals_union_of_single_dates(spark):
    rows = [(f"p{i}", "P1", "R1", i % 5, 10 + i) for i in range(20)]
    detail = detail_rows(spark, rows)
    whole = sorted(summaries.daily_summary(detail).collect(), key=repr)
    parts = []
    for d in range(5):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=d)
        parts += summaries.daily_summary(detail, day, day).collect()
    assert whole == sorted(parts, key=repr)


def test_month_mean_weighs_days_equally(spark):
    rows = [("a", "P1", "R1", 0, 10), ("b", "P1", "R1", 0, 10), ("c", "P1", "R1", 0, 10),
            ("d", "P1", "R1", 1, 20)]
    (m,) = summaries.monthly_summary(summaries.daily_summary(detail_rows(spark, rows))).collect()
    assert (m.month_avg_price, m.month_start_price, m.month_end_price, m.month_change_rate) == (
        D("15.00"), D("10.00"), D("20.00"), D("100.00"))


def test_month_change_needs_a_positive_start(spark):
    rows = [("a", "P1", "R1", 0, 0), ("b", "P1", "R1", 3, 5)]
    (m,) = summaries.monthly_change(summaries.daily_summary(detail_rows(spark, rows))).collect()
    assert m.start_price == D("0.00") and m.change_rate is None


def test_changes_against_previous_observed_date(spark):
    rows = [("a", "P1", "R1", 0, 10), ("b", "P1", "R1", 3, 12), ("c", "P1", "R1", 4, 12)]
    out = sorted(summaries.price_changes(summaries.daily_summary(detail_rows(spark, rows))).collect(),
                 key=lambda r: r.trade_date)
    assert [(r.price_change, r.price_change_rate, r.change_type) for r in out] == [
        (D("2.00"), D("20.00"), "rising"), (D("0.00"), D("0.00"), "unchanged")]
    assert out[0].change_id == "P1_R1_20250104"


def test_forecastable_needs_enough_rows(spark):
    rows = [(f"a{i}", "P1", "R1", i, 10) for i in range(29)] + [(f"b{i}", "P2", "R1", i, 10) for i in range(30)]
    out = summaries.forecastable_series(detail_rows(spark, rows)).collect()
    assert [(r.product_id, r.row_count) for r in out] == [("P2", 30)]
