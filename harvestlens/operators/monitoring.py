"""Crawl and data-quality monitoring: validation outcomes, duplicates, lateness,
source freshness, market coverage, stale series and page fetch health.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.functions.text import url_host
from harvestlens.operators.cleaning import finish_valid, price_id_of
from harvestlens.operators.summaries import SERIES, daily_stats, mean_of
from harvestlens.functions.numbers import half_up
from harvestlens.sources.tables import DateLike, as_date, date_between

VALID = "valid"


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Quotes per source and validation outcome (the reject reason or 'valid')."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit(VALID))
    return validated.groupBy("source", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def audit_quote_load(validated: DataFrame, now: dt.datetime) -> DataFrame:
    """What became of every scraped quote, per source and crawl day.

    ``scraped`` quotes are ``rejected``, ``stored`` as the detail row of their
    price id, or ``superseded`` by a later crawl of it; the three always add
    up.  A quote without a crawl time counts as crawled at ``now``.
    """
    crawled = F.coalesce(F.col("crawl_time"), F.lit(now).cast("timestamp_ntz"))
    day = ["source", "crawl_date"]
    scraped = validated.groupBy("source", F.to_date(crawled).alias("crawl_date")).agg(
        F.count(F.lit(1)).alias("scraped"), F.count("reject_reason").alias("rejected")
    )
    kept = (
        finish_valid(validated, now)
        .groupBy(price_id_of(F.col("trade_date")).alias("price_id"))
        .agg(F.max(F.struct("crawl_time", "source")).alias("last"))
    )
    stored = kept.groupBy("last.source", F.to_date("last.crawl_time").alias("crawl_date")).agg(
        F.count(F.lit(1)).alias("kept")
    )
    number = F.coalesce("kept", F.lit(0))
    return scraped.join(stored, day, "left").select(
        *day,
        "scraped",
        "rejected",
        (F.col("scraped") - F.col("rejected") - number).alias("superseded"),
        number.alias("stored"),
    )


def duplicate_quotes(detail: DataFrame) -> DataFrame:
    """Price ids stored more than once, with copies, distinct versions and crawl span.

    Versions of an id are told apart by a 64-bit hash of all columns, so only
    the id, the hash and the crawl time are shuffled.  Hashes skip NULLs, hence
    the places of the NULLs are hashed too.
    """
    version = F.xxhash64(*detail.columns, *[F.col(c).isNull() for c in detail.columns])
    versions = detail.groupBy("price_id", version.alias("version")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("crawl_time").alias("first"), F.max("crawl_time").alias("last")
    )
    per_id = versions.groupBy("price_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_crawl"),
        F.max("last").alias("last_crawl"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "price_id",
        F.col("copies").cast("bigint"),
        "versions",
        "first_crawl",
        "last_crawl",
    )


def late_quotes(detail: DataFrame) -> DataFrame:
    """How many days after the trade date quotes were crawled, per source and month."""
    lag = F.datediff(F.to_date("crawl_time"), F.col("trade_date"))
    return (
        detail.withColumn("lag_days", lag)
        .groupBy("source", F.year("trade_date").alias("year"), F.month("trade_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag_days") > 1, 1)).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def source_freshness(detail: DataFrame, as_of: DateLike) -> DataFrame:
    """Per source: newest trade date and crawl, and quotes of the last 7 days."""
    day = as_date(as_of)
    week = day - dt.timedelta(days=6)
    rows = detail.where(F.col("trade_date") <= F.lit(day))
    agg = rows.groupBy("source").agg(
        F.max("trade_date").alias("last_trade_date"),
        F.max("crawl_time").alias("last_crawl"),
        F.count(F.when(F.col("trade_date") >= F.lit(week), 1)).alias("rows_last_7_days"),
    )
    return agg.withColumn(
        "days_since", F.datediff(F.lit(day), F.col("last_trade_date")).cast("int")
    )


def market_coverage(
    markets: DataFrame,
    detail: DataFrame,
    regions: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Per region: registered active markets, markets that quoted, products quoted.

    Quotes are reduced to distinct (market, product) pairs before they meet the
    market table; the region table is of fixed size and drives the output so
    that regions without activity show zeros.
    """
    pairs = (
        detail.where(date_between("trade_date", start, end))
        .select("market_id", "product_id")
        .distinct()
    )
    home = markets.select("market_id", F.col("region_id").alias("market_region")).distinct()
    quoting = (
        pairs.join(home, "market_id")
        .groupBy("market_region")
        .agg(
            F.countDistinct("market_id").alias("quoting_markets"),
            F.countDistinct("product_id").alias("products"),
        )
        .withColumnRenamed("market_region", "region_id")
    )
    active = (
        markets.where(F.col("is_active") == 1)
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("active_markets"))
    )
    base = regions.select("region_id", "region_name")
    out = base.join(active, "region_id", "left").join(quoting, "region_id", "left")
    return out.select(
        "region_id",
        "region_name",
        F.coalesce("active_markets", F.lit(0)).cast("bigint").alias("active_markets"),
        F.coalesce("quoting_markets", F.lit(0)).cast("bigint").alias("quoting_markets"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
    )


def stale_series(detail: DataFrame, as_of: DateLike, max_gap_days: int = 7) -> DataFrame:
    """Series whose latest quote at or before ``as_of`` is more than
    ``max_gap_days`` old, with that day's mean price."""
    day = as_date(as_of)
    days = daily_stats(detail.where(F.col("trade_date") <= F.lit(day)))
    last = days.groupBy(*SERIES).agg(
        F.max("trade_date").alias("last_date"),
        F.max_by(F.struct("s", "n"), F.col("trade_date")).alias("last"),
    )
    gap = F.datediff(F.lit(day), F.col("last_date"))
    return last.where(gap > max_gap_days).select(
        *SERIES,
        "last_date",
        gap.cast("int").alias("gap_days"),
        half_up(mean_of(F.col("last.s"), F.col("last.n"))).alias("last_price"),
    )


def page_fetch_report(pages: DataFrame) -> DataFrame:
    """Crawl health per host and HTTP status."""
    empty = F.col("html").isNull() | ~F.col("html").rlike(r"(?U)\S")
    return pages.groupBy(url_host(F.col("url")).alias("host"), "http_status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct("url").alias("urls"),
        F.count(F.when(empty, 1)).alias("empty_bodies"),
        F.max("fetch_time").alias("last_fetch"),
    )


# The crawler that fetches sites of each page layout.
CRAWLERS = {"bulletin": "agriculture_spider", "market": "market_spider", "shop": "ecommerce_spider"}


def crawl_log(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """One log row per stored page fetch, failed ones included.

    The crawler follows from the layout of the site with the page's host,
    enabled or not (of several, the one with the least name); it is NULL for
    unknown hosts.  Stored pages carry no duration.
    """
    layouts = sites.groupBy(F.lower("host").alias("host")).agg(F.min_by("layout", "site_name").alias("layout"))
    crawler = F.lit(None).cast("string")
    for layout, name in CRAWLERS.items():
        crawler = F.when(F.col("layout") == layout, F.lit(name)).otherwise(crawler)
    status = F.col("http_status").cast("string")
    known = pages.drop("layout").withColumn("host", F.lower(url_host(F.col("url")))).join(F.broadcast(layouts), "host", "left")
    return known.select(
        F.col("page_id").cast("string").alias("log_id"),
        crawler.alias("crawler_name"),
        "url",
        status.alias("status"),
        F.when(F.col("http_status") != 200, F.concat(F.lit("HTTP status "), status)).alias("error_msg"),
        F.lit(None).cast("bigint").alias("duration"),
        F.col("fetch_time").cast("timestamp_ntz").alias("log_time"),
        F.to_date("fetch_time").alias("dt"),
    )


def successful_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and a body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def page_latest_fetch(pages: DataFrame) -> DataFrame:
    """The newest successful fetch of each URL (ties to the greatest page id).

    The winners are chosen on narrow columns; only then are bodies read.
    """
    ok = successful_pages(pages)
    latest = ok.groupBy("url").agg(F.max(F.struct("fetch_time", "page_id")).alias("p"))
    return ok.join(latest.select("p.page_id"), "page_id", "left_semi").select(*pages.columns)
