"""Worked cases for typing, validation, unit conversion, filling and ids."""

from __future__ import annotations

import datetime as dt

from harvestlens.operators import cleaning
from tests.conftest import D

FIELDS = cleaning.QUOTE_FIELDS
NOW = dt.datetime(2026, 1, 1, 8, 0, 0)


def raw(spark, rows):
    """Raw string quotes; each row is a dict of the fields it sets (made up for the test)."""
    base = {f: "" for f in FIELDS}
    base.update(product_name="白菜", market_name="M", trade_date="2025-03-07",
                crawl_time="2025-03-08 10:00:00", source="s")
    full = [tuple({**base, **r}[f] for f in FIELDS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in FIELDS))


def test_scraped_prices(spark):
    prices = ["￥3.50", "3.5元", "3.5元/斤", "1,200", "", "１２.５", "nan", "1e2", " ¥ 2.345 ", "-1"]
    out = cleaning.type_quotes(raw(spark, [{"wholesale_price": p} for p in prices])).collect()
    assert [r.wholesale_price for r in out] == [
        D("3.50"), D("3.50"), None, None, None, None, None, D("100.00"), D("2.35"), D("-1.00")]


def test_unparsable_volume_and_coordinates_are_zero(spark):
    (r,) = cleaning.type_quotes(raw(spark, [{"trade_volume": "500+", "latitude": "N/A"}])).collect()
    assert (r.trade_volume, r.latitude, r.longitude) == (D("0.00"), D("0.000000"), D("0.000000"))


def test_text_is_stripped_of_unicode_space(spark):
    # Padding made up for the test: ideographic space, no-break space, tab.
    (r,) = cleaning.type_quotes(raw(spark, [{"product_name": "　 白菜 \t", "spec": None}])).collect()
    assert (r.product_name, r.spec) == ("白菜", "")


def test_validation_rules_in_order(spark):
    cases = [{"market_name": ""}, {"wholesale_price": "-1"}, {"trade_date": "2026/02/07"},
             {"trade_date": "2026-02-30"}, {"trade_date": "07.03.2025"},
             {"wholesale_price": "0"}, {}, {"trade_date": "2026-2-7"}, {"retail_price": "abc"}]
    out = cleaning.validate_quotes(cleaning.type_quotes(raw(spark, cases))).collect()
    assert [r.reject_reason for r in out] == [
        "missing_field", "bad_price", "bad_date", "bad_date", "bad_date", None, None, None, None]


def _typed(spark, rows):
    return cleaning.valid_quotes(cleaning.validate_quotes(cleaning.type_quotes(raw(spark, rows))))


def test_units(spark):
    units = ["斤", "元/斤", "公斤", "千克", "kg", ""]
    out = cleaning.normalize_units(_typed(spark, [{"unit": u, "wholesale_price": "3", "trade_volume": "5"} for u in units]))
    got = [(r.unit, r.wholesale_price, r.trade_volume) for r in out.collect()]
    assert got == [("千克", D("6.00"), D("5.00")), ("千克", D("6.00"), D("5.00")),
                   ("千克", D("3.00"), D("5.00")), ("千克", D("3.00"), D("5.00")),
                   ("kg", D("3.00"), D("5.00")), ("", D("3.00"), D("5.00"))]
    twice = cleaning.normalize_units(out).collect()
    assert twice == out.collect()


def test_filling_prices(spark):
    rows = [{"wholesale_price": "4", "retail_price": "6"},
            {"wholesale_price": "0", "retail_price": "6", "avg_price": "0"},
            {"wholesale_price": "4.01", "retail_price": "4.02"},
            {"avg_price": "0"}]
    out = cleaning.impute_prices(_typed(spark, rows)).collect()
    assert [(r.avg_price, r.highest_price, r.lowest_price) for r in out] == [
        (D("5.00"), D("4.00"), D("4.00")), (D("6.00"), D("6.00"), D("6.00")),
        (D("4.02"), D("4.01"), D("4.01")), (D("0.00"), None, None)]


def test_ids_from_names(spark):
    rows = [{"product_name": "red pepper", "region": "R 1", "market_name": "east gate"},
            {"product_id": "P_X", "market_id": "M_Y"}]
    out = cleaning.assign_ids(_typed(spark, rows), NOW).collect()
    assert [(r.product_id, r.market_id) for r in out] == [("P__red_pepper", "M_R_1_east_gate"), ("P_X", "M_Y")]


def test_missing_crawl_time_takes_the_clock(spark):
    (r,) = cleaning.assign_ids(_typed(spark, [{"crawl_time": "garbage"}]), NOW).collect()
    assert r.crawl_time == NOW


def test_envelope_round_trips(spark):
    import json

    validated = cleaning.validate_quotes(cleaning.type_quotes(raw(spark, [{"wholesale_price": "2.5"}, {"trade_date": "x"}])))
    out = cleaning.wrap_raw(validated, "v1").collect()
    assert [r.status for r in out] == ["valid", "bad_date"]
    body = json.loads(out[0].raw_data)
    assert set(body) == set(FIELDS) and body["wholesale_price"] == 2.5 and body["avg_price"] is None
    assert out[0].dt == dt.date(2025, 3, 7) and out[1].dt is None


def test_detail_keeps_latest_crawl_and_scores_quality(spark):
    import hashlib

    rows = [{"wholesale_price": "4", "retail_price": "5", "region": "北汀区", "category": "蔬菜",
             "crawl_time": "2025-03-08 10:00:00", "trade_volume": "10"},
            {"wholesale_price": "4.5", "region": "北汀区", "category": "蔬菜",
             "crawl_time": "2025-03-09 10:00:00"}]
    quotes = cleaning.assign_ids(_typed(spark, rows), NOW)
    products = spark.createDataFrame([("P1", "C01", "蔬菜")], "product_id string, category_id string, category_name string")
    regions = spark.createDataFrame([("R2", "北汀区"), ("R1", "北汀区")], "region_id string, region_name string")
    (r,) = cleaning.build_price_detail(quotes, products, regions).collect()
    assert r.wholesale_price == D("4.50") and r.region_id == "R1" and r.category_id == "C01"
    assert r.data_quality_score == D("0.60")
    key = f"s|P_蔬菜_白菜|M_北汀区_M||2025-03-07"
    assert r.price_id == hashlib.sha256(key.encode()).hexdigest()
