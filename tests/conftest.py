"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import SparkSession

from harvestlens.session import configure, ship_package

DATA_DIR = os.environ["TEST_DATA_DIR"]

DETAIL_DDL = (
    "price_id string, product_id string, product_name string, category_id string, "
    "market_id string, market_name string, region_id string, region_name string, "
    "avg_price decimal(10,2), wholesale_price decimal(10,2), retail_price decimal(10,2), "
    "highest_price decimal(10,2), lowest_price decimal(10,2), trade_volume decimal(15,2), "
    "trade_date date, crawl_time timestamp_ntz, source string, data_quality_score decimal(3,2)"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("harvestlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    configure(session)
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_DIR, "odd")


def D(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x))


def detail_rows(spark, rows):
    """Detail rows from ``(price_id, product, region, day, price)`` tuples;
    ``day`` counts from 2025-01-01, the other columns get plain values."""
    base = dt.date(2025, 1, 1)
    full = []
    for i, (pid, product, region, day, price) in enumerate(rows):
        full.append(
            (
                pid, product, "name", "C01", f"M{i % 3}", "market", region, "region",
                D(price), D(price), D(price), D(price), D(price), D("10"),
                base + dt.timedelta(days=day), dt.datetime(2025, 1, 1) + dt.timedelta(days=day, seconds=i),
                "spider", D("1.00"),
            )
        )
    return spark.createDataFrame(full, DETAIL_DDL)
