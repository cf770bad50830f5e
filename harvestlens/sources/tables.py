"""Reading the warehouse tables.

A warehouse root holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Filters are expressed with typed literals so Catalyst pushes them into the
Parquet scan (row-group skipping on ``trade_date``) and prunes unused columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under the warehouse folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_date(value: DateLike) -> dt.date | None:
    """Accept a date or an ISO ``yyyy-mm-dd`` string."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_between(col: str, start: DateLike, end: DateLike):
    """Inclusive date-range predicate; an open bound is simply left out."""
    cond = F.lit(True)
    start, end = as_date(start), as_date(end)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return cond


def scan_prices(
    detail: DataFrame,
    start: DateLike,
    end: DateLike,
    product_id: str | None = None,
    region_id: str | None = None,
) -> DataFrame:
    """Detail rows with ``start <= trade_date <= end``, optionally of one series.

    Ids compare as exact text.  Repeated rows are returned as often as stored.
    ``year`` and ``month`` of the trade date are added, as the warehouse
    partitions the table by them.
    """
    cond = F.lit(True)
    if product_id is not None:
        cond = cond & (F.col("product_id") == F.lit(product_id))
    if region_id is not None:
        cond = cond & (F.col("region_id") == F.lit(region_id))
    rows = restrict_dates(detail, start, end).where(cond)
    if {"year", "month"} <= set(detail.columns):
        return rows
    return rows.withColumns({"year": F.year("trade_date"), "month": F.month("trade_date")})


def restrict_dates(df: DataFrame, start: DateLike, end: DateLike, col: str = "trade_date") -> DataFrame:
    """Rows with ``start <= col <= end``.

    When the frame carries ``year`` and ``month`` partition columns (the
    stored detail table), an equivalent predicate on them is added, so Spark
    prunes whole month folders instead of listing and scanning every month.
    """
    out = df.where(date_between(col, start, end))
    start, end = as_date(start), as_date(end)
    if {"year", "month"} <= set(df.columns) and (start is not None or end is not None):
        ym = F.col("year") * 100 + F.col("month")
        if start is not None:
            out = out.where(ym >= start.year * 100 + start.month)
        if end is not None:
            out = out.where(ym <= end.year * 100 + end.month)
    return out
