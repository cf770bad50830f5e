"""One bad value, link or declaration never stops a run or spoils its neighbours."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from harvestlens.operators import cleaning, monitoring

NOW = dt.datetime(2025, 6, 1, 9, 0, 0)


def test_numbers_too_large_are_missing(spark):
    fields = {f: "" for f in cleaning.QUOTE_FIELDS}
    fields |= {
        "product_name": "x", "market_name": "m", "unit": "斤", "wholesale_price": "13800138000",
        "retail_price": "2.34499999999999", "highest_price": "99999999", "trade_volume": "1e15", "latitude": "396061234",
    }
    typed = cleaning.type_quotes(spark.createDataFrame([fields], ", ".join(f"{f} string" for f in fields)))
    (row,) = typed.collect()
    assert (row.wholesale_price, row.retail_price) == (None, Decimal("2.34"))
    assert (row.trade_volume, row.latitude) == (0, 0)
    (doubled,) = cleaning.normalize_units(typed).collect()
    assert (doubled.retail_price, doubled.highest_price) == (Decimal("4.68"), None)


def _pages(spark, rows):
    full = [(i, url, dt.datetime(2025, 5, 1, 8), status, html) for i, (url, status, html) in enumerate(rows)]
    return spark.createDataFrame(full, "page_id long, url string, fetch_time timestamp_ntz, http_status int, html string")


def _sites(spark):
    rows = [("b", "Shop.example", "shop", True), ("a", "shop.example", "market", False)]
    return spark.createDataFrame(rows, "site_name string, host string, layout string, enabled boolean")


def test_crawl_log_rows(spark):
    pages = _pages(spark, [("http://SHOP.example/1", 200, "x"), ("http://other.example/", 404, None)])
    rows = sorted(monitoring.crawl_log(pages, _sites(spark)).collect())
    assert [(r.log_id, r.crawler_name, r.status, r.error_msg) for r in rows] == [
        ("0", "market_spider", "200", None), ("1", None, "404", "HTTP status 404"),
    ]
