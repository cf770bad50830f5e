"""Detail upserts: independent of how arrivals are split into batches, and idempotent."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from harvestlens.operators import cleaning
from harvestlens.plans import ingest
from harvestlens.session import shared_dir
from harvestlens.sources.warehouse import Warehouse
from tests.test_cleaning import raw

NOW = dt.datetime(2026, 1, 1, 8, 0, 0)


def _wh(spark):
    return Warehouse(spark, f"{shared_dir(spark)}/tests/up-{uuid.uuid4().hex[:8]}")


def _dimensions(spark):
    products = spark.createDataFrame([("P1", "C01", "菜")], "product_id string, category_id string, category_name string")
    return products, spark.createDataFrame([("R1", "r")], "region_id string, region_name string")


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_loading_quotes_in_batches_in_any_order_gives_one_table(spark):
    rows = [{"wholesale_price": "4", "crawl_time": "2025-03-08 10:00:00"},
            {"wholesale_price": "5", "crawl_time": "2025-03-09 10:00:00"},
            {"wholesale_price": "6", "market_name": "N", "trade_date": "2025-04-01"}]
    landed, _ = cleaning.clean_quotes(raw(spark, rows), NOW)
    products, regions = _dimensions(spark)
    late, early = landed.where("wholesale_price = 5"), landed.where("wholesale_price <> 5")
    tables = []
    for order in ([landed], [landed, landed], [late, early], [early, late]):
        wh = _wh(spark)
        for part in order:
            stored = ingest.load_price_detail(spark, part, wh, products, regions, "v1")
        tables.append(_rows(stored))
    assert all(t == tables[0] for t in tables)
    assert sorted(r.wholesale_price for r in tables[0]) == [5, 6]


def test_loading_builds_the_detail_rows_once(spark):
    landed, _ = cleaning.clean_quotes(raw(spark, [{"spec": str(i)} for i in range(10)]), NOW)
    read = spark.sparkContext.accumulator(0)

    def counted(spec):
        read.add(1)
        return spec

    watched = landed.withColumn("spec", F.udf(counted, "string")("spec"))
    assert ingest.load_price_detail(spark, watched, _wh(spark), *_dimensions(spark), "v1").count() == 10
    # Once for the raw envelope and once for the detail rows.
    assert read.value == 20
