"""Ingest jobs: scraped quotes and dumps into the landing layer, and landed
quotes into the raw envelope and price detail tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.functions.numbers import COORD, PRICE
from harvestlens.operators import cleaning, dumps, extraction
from harvestlens.operators.detail import latest_per_price_id
from harvestlens.sources import exports, landing
from harvestlens.sources.warehouse import Warehouse, ensure_checkpoint_dir

RAW = "ods_agri_price_raw"
DETAIL = "dwd_agri_price_detail"


def _land(validated: DataFrame, now: dt.datetime, landing_path: str, quarantine_path: str) -> DataFrame:
    """Land valid quotes and quarantine the rest; returns the landed ones as a
    reader of the landing files sees them, without what earlier runs landed."""
    validated = validated.checkpoint(eager=True)
    landed = cleaning.finish_valid(validated, now)
    landing.land_quotes(landed, landing_path)
    landing.quarantine(cleaning.rejected_quotes(validated), quarantine_path)
    return landing.as_landed(landed)


def ingest_quote_items(
    spark: SparkSession, raw: DataFrame, landing_path: str, quarantine_path: str, now: dt.datetime
) -> DataFrame:
    """Clean scraped quotes, land the valid ones by trade date and quarantine
    the rest; returns the quotes that this run landed.

    Typed and validated quotes are written once to the shared checkpoint
    folder, so the raw strings are parsed in a single pass and both outputs
    read the typed rows.
    """
    ensure_checkpoint_dir(spark)
    return _land(cleaning.validate_quotes(cleaning.type_quotes(raw)), now, landing_path, quarantine_path)


def process_json_dumps(
    spark: SparkSession,
    records: DataFrame,
    sources: list[str],
    csv_path: str | None,
    now: dt.datetime,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Clean the dump records of the listed sources and export them.

    A listed source without records contributes nothing.  The cleaned rows
    are written once to the checkpoint folder, then exported to CSV (one
    folder per source) and, when a URL is given, appended to the relational
    ``raw_price_data`` table.
    """
    ensure_checkpoint_dir(spark)
    flat = dumps.clean_flat_records(dumps.records_of_sources(records, sources), now)
    flat = flat.checkpoint(eager=True)
    if csv_path:
        exports.write_csv(flat, csv_path)
    if jdbc_url:
        exports.write_jdbc(flat, jdbc_url, jdbc_properties)
    return flat


def load_price_detail(
    spark: SparkSession,
    landed: DataFrame,
    wh: Warehouse,
    products: DataFrame,
    regions: DataFrame,
    version: str,
) -> DataFrame:
    """Load landed quotes into the raw envelope table (by ``dt``) and upsert
    them into the detail table (by year and month of the trade date).

    Only the month partitions the batch touches are rewritten; within them the
    latest crawl of each price id wins, so loading the same quotes twice, or
    in batches in any order, gives the same table.
    """
    ensure_checkpoint_dir(spark)
    envelope = cleaning.wrap_raw(
        landed.withColumns(
            {
                "trade_date": F.date_format("trade_date", "yyyy-MM-dd"),
                "reject_reason": F.lit(None).cast("string"),
            }
        ),
        version,
    )
    wh._writer(envelope, RAW, "append").save(wh.path(RAW))
    batch = cleaning.build_price_detail(landed, products, regions).checkpoint(eager=True)
    return upsert_detail(spark, wh, batch, dated_ids=True)


def upsert_detail(spark: SparkSession, wh: Warehouse, batch: DataFrame, dated_ids: bool = False) -> DataFrame:
    """Upsert detail rows into the stored detail table by ``price_id``.

    The touched year-month partitions are the batch's own months plus the
    months where stored versions of the batch's ids live (found by a semi-join
    on the id column alone).  Ids made by ``build_price_detail`` contain the
    trade date, so their versions share a month: with ``dated_ids`` other months
    are not searched.  Only the touched months are read, merged (the latest
    crawl of each price id wins) and rewritten.  Returns the stored table.
    """
    ensure_checkpoint_dir(spark)
    batch = batch.select(*cleaning.DETAIL_COLUMNS).withColumns(
        {"year": F.year("trade_date"), "month": F.month("trade_date")}
    )
    stored = wh.read(DETAIL)
    months = batch.select("year", "month")
    if not dated_ids:
        ids = batch.select("price_id").distinct()
        months = months.unionByName(stored.join(ids, "price_id", "left_semi").select("year", "month"))
    touched = months.distinct().checkpoint(eager=True)
    current = stored_months(stored, touched)
    merged = latest_per_price_id(current.select(*batch.columns).unionByName(batch).drop("year", "month"))
    merged = merged.withColumns({"year": F.year("trade_date"), "month": F.month("trade_date")})
    wh.replace_partitions(merged.checkpoint(eager=True), DETAIL, touched)
    return wh.read(DETAIL).select(*cleaning.DETAIL_COLUMNS)


def stored_months(stored: DataFrame, months: DataFrame) -> DataFrame:
    """The rows of a table partitioned by year and month that lie in ``months``.

    Months are few; as literals they prune the stored partitions.
    """
    wanted = [row.year * 100 + row.month for row in months.select("year", "month").collect()]
    return stored.where((F.col("year") * 100 + F.col("month")).isin(wanted))


# Fields a shop quote carries from its page; the others are '' (or NULL prices).
SHOP_KEPT = [
    "product_name", "spec", "unit", "region", "market_name", "source", "source_url",
    "retail_price", "wholesale_price", "trade_volume",
]


def _typed_page_quotes(parsed: DataFrame, as_of: dt.date) -> DataFrame:
    """Typed raw quotes from parsed price-list and shop pages, crawled at fetch time.

    List records are typed by the scraped-quote rules; shop quotes keep the
    prices typed at extraction and carry ``as_of`` as their trade date.
    """
    lists = extraction.price_list_quotes(parsed, "fetch_time")
    raw = lists.select(
        *[
            (F.coalesce(F.col(f), F.lit("")) if f in lists.columns else F.lit("")).alias(f)
            for f in cleaning.QUOTE_FIELDS
            if f not in ("source", "source_url")
        ],
        "source",
        "source_url",
        "fetch_time",
    )
    fetched = F.col("fetch_time").cast("timestamp_ntz")
    typed_lists = raw.select(
        *[(fetched if f == "crawl_time" else c).alias(f) for f, c in cleaning.type_columns().items()]
    )
    shop_cols = {f: F.lit("") for f in cleaning.QUOTE_FIELDS}
    shop_cols.update({f: F.lit(None).cast(PRICE) for f in cleaning.PRICE_FIELDS})
    shop_cols.update({f: F.col(f) for f in SHOP_KEPT})
    shop_cols.update(
        {
            "latitude": F.lit(0).cast(COORD),
            "longitude": F.lit(0).cast(COORD),
            "trade_date": F.date_format("trade_date", "yyyy-MM-dd"),
            "crawl_time": fetched,
        }
    )
    shops = extraction.shop_quotes(parsed, as_of, "fetch_time")
    return typed_lists.unionByName(shops.select(*[shop_cols[f].alias(f) for f in cleaning.QUOTE_FIELDS]))


def ingest_price_pages(
    spark: SparkSession,
    pages: DataFrame,
    sites: DataFrame,
    as_of: dt.date,
    now: dt.datetime,
    landing_path: str,
    quarantine_path: str,
    links_path: str | None = None,
) -> DataFrame:
    """Crawl ingest from stored pages: extract quotes from bulletin, market and
    shop pages, clean and land them like scraped quotes, and store the new
    follow-up links; returns the quotes that this run landed.

    Each page is parsed once, and what it yields is written to the shared
    checkpoint folder for the quotes and the links.
    """
    ensure_checkpoint_dir(spark)
    parsed = extraction.parse_pages(pages, carry=("fetch_time",)).checkpoint(eager=True)
    validated = cleaning.validate_quotes(_typed_page_quotes(parsed, as_of))
    if links_path:
        extraction.new_links(parsed, pages, sites).write.mode("append").parquet(links_path)
    return _land(validated, now, landing_path, quarantine_path)
