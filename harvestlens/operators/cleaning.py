"""Cleaning scraped quotes: typing, validation, unit conversion, price filling,
id assignment, the raw-layer envelope and the detail rows built from them.

Each step is a column-expression projection, so a chain of them compiles into
one whole-stage-generated scan with no shuffle; only :func:`build_price_detail`
groups, by ``price_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from harvestlens.functions.dates import parse_ymd
from harvestlens.functions.numbers import COORD, PRICE, SCORE, VOLUME, half_up, parse_number
from harvestlens.functions.text import blank_to_empty, sha256_hex, strip_ws
from harvestlens.operators.detail import latest_per_price_id

# The 22 fields of a scraped quote, in their natural order.
QUOTE_FIELDS = [
    "product_id",
    "product_name",
    "category",
    "spec",
    "unit",
    "wholesale_price",
    "retail_price",
    "highest_price",
    "lowest_price",
    "avg_price",
    "market_id",
    "market_name",
    "market_type",
    "region",
    "address",
    "latitude",
    "longitude",
    "trade_volume",
    "trade_date",
    "crawl_time",
    "source",
    "source_url",
]
PRICE_FIELDS = ["wholesale_price", "retail_price", "highest_price", "lowest_price", "avg_price"]
CHECKED_PRICES = ["wholesale_price", "retail_price", "highest_price", "lowest_price"]
NUMBER_FIELDS = {"trade_volume": VOLUME, "latitude": COORD, "longitude": COORD}
TEXT_FIELDS = [
    f for f in QUOTE_FIELDS if f not in PRICE_FIELDS and f not in NUMBER_FIELDS and f != "crawl_time"
]

# Currency marks removed from scraped prices: full-width yen, yen, yuan.
CURRENCY_MARKS = "￥¥元"
# Units: jin (half a kilogram), the kilogram spelled two ways.
JIN, GONGJIN, KILOGRAM = "斤", "公斤", "千克"
CRAWL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Validation rules, in the order they are tried.
MISSING_FIELD, BAD_PRICE, BAD_DATE = "missing_field", "bad_price", "bad_date"


def scraped_price(text: Column) -> Column:
    """A scraped price: currency marks dropped, then a strict ASCII decimal, else NULL."""
    bare = strip_ws(F.translate(strip_ws(text), CURRENCY_MARKS, ""))
    return parse_number(bare, PRICE)


def type_quotes(raw: DataFrame) -> DataFrame:
    """Typed quotes from raw scraped strings.

    Text is stripped of Unicode white space with NULL as ''; prices that are
    not plain decimals become NULL; unparsable volumes and coordinates become
    0; ``trade_date`` stays text for validation; ``crawl_time`` is parsed.
    """
    cols = type_columns()
    return raw.select(*[cols[f].alias(f) for f in QUOTE_FIELDS])


def type_columns() -> dict[str, Column]:
    """The typing expression of each quote field, over raw string columns."""
    cols = {}
    for f in QUOTE_FIELDS:
        if f in PRICE_FIELDS:
            cols[f] = scraped_price(F.col(f))
        elif f in NUMBER_FIELDS:
            dtype = NUMBER_FIELDS[f]
            cols[f] = F.coalesce(parse_number(strip_ws(F.col(f)), dtype), F.lit(0).cast(dtype))
        elif f == "crawl_time":
            text = strip_ws(F.col(f))
            cols[f] = F.try_to_timestamp(text, F.lit(CRAWL_TIME_FORMAT)).cast(TimestampNTZType())
        else:
            cols[f] = blank_to_empty(F.col(f))
    return cols


def reject_reason() -> Column:
    """The first validation rule a typed quote breaks, or NULL."""
    missing = (
        (F.col("product_name") == "") | (F.col("market_name") == "") | (F.col("trade_date") == "")
    )
    negative = F.lit(False)
    for f in CHECKED_PRICES:
        negative = negative | F.coalesce(F.col(f) < 0, F.lit(False))
    return (
        F.when(missing, F.lit(MISSING_FIELD))
        .when(negative, F.lit(BAD_PRICE))
        .when(parse_ymd(F.col("trade_date")).isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(None).cast(StringType()))
    )


def validate_quotes(typed: DataFrame) -> DataFrame:
    """Every typed quote with ``reject_reason``: the first failing rule, else NULL."""
    return typed.withColumn("reject_reason", reject_reason())


def valid_quotes(validated: DataFrame) -> DataFrame:
    """Quotes that passed validation, without the reason column."""
    return validated.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_quotes(validated: DataFrame) -> DataFrame:
    """Quotes kept apart for review, with their reason."""
    return validated.where(F.col("reject_reason").isNotNull())


def normalize_units(quotes: DataFrame) -> DataFrame:
    """Per-jin prices doubled to per-kilogram; '公斤' relabelled without doubling.

    Volumes are never converted, and a doubled price too large for its column is
    NULL.  Applying it twice equals applying it once.
    """
    unit = F.col("unit")
    is_kg = unit.contains(GONGJIN)
    is_jin = ~is_kg & unit.contains(JIN)
    cols = {f: F.when(is_jin, (F.col(f) * 2).try_cast(PRICE)).otherwise(F.col(f)) for f in PRICE_FIELDS}
    cols["unit"] = F.when(is_kg | is_jin, F.lit(KILOGRAM)).otherwise(unit)
    return quotes.withColumns(cols)


def _present(col: Column) -> Column:
    return col.isNotNull() & (col != 0)


def impute_prices(quotes: DataFrame) -> DataFrame:
    """Fill a missing (NULL or 0) average, highest or lowest price.

    The average takes the mean of wholesale and retail, or whichever exists;
    highest and lowest both take wholesale first, then retail.
    """
    w, r = F.col("wholesale_price"), F.col("retail_price")
    both = half_up((w + r) / 2)
    fill_avg = F.when(_present(w) & _present(r), both).when(_present(w), w).when(_present(r), r)
    fill_edge = F.when(_present(w), w).when(_present(r), r)

    def fill(name: str, value: Column) -> Column:
        c = F.col(name)
        return F.when(_present(c), c).otherwise(F.coalesce(value, c)).cast(PRICE)

    return quotes.withColumns(
        {
            "avg_price": fill("avg_price", fill_avg),
            "highest_price": fill("highest_price", fill_edge),
            "lowest_price": fill("lowest_price", fill_edge),
        }
    )


def assign_ids(quotes: DataFrame, now: dt.datetime) -> DataFrame:
    """Fill empty product and market ids from names, and a missing crawl time.

    New ids are ``P_<category>_<name>`` and ``M_<region>_<market>`` with ASCII
    spaces turned into '_'.
    """

    def part(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    product = F.concat(F.lit("P_"), part("category"), F.lit("_"), part("product_name"))
    market = F.concat(F.lit("M_"), part("region"), F.lit("_"), part("market_name"))
    return quotes.withColumns(
        {
            "product_id": F.when(
                F.col("product_id") == "", F.translate(product, " ", "_")
            ).otherwise(F.col("product_id")),
            "market_id": F.when(F.col("market_id") == "", F.translate(market, " ", "_")).otherwise(
                F.col("market_id")
            ),
            "crawl_time": F.coalesce(
                F.col("crawl_time"), F.lit(now).cast(TimestampNTZType())
            ),
        }
    )


def finish_valid(validated: DataFrame, now: dt.datetime) -> DataFrame:
    """Valid quotes converted, filled and identified, ``trade_date`` as a date."""
    clean = assign_ids(impute_prices(normalize_units(valid_quotes(validated))), now)
    return clean.withColumn("trade_date", parse_ymd(F.col("trade_date")))


def clean_quotes(raw: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The whole cleaning chain: ``(landed quotes, rejected quotes)``.

    Landed quotes have ``trade_date`` as a date.
    """
    validated = validate_quotes(type_quotes(raw))
    return finish_valid(validated, now), rejected_quotes(validated)


def wrap_raw(validated: DataFrame, version: str) -> DataFrame:
    """The raw-layer envelope: the quote as a JSON object, plus status and date.

    NULL fields are written as JSON null so parsing gives the row back.
    """
    options = {"ignoreNullFields": "false", "timestampNTZFormat": CRAWL_TIME_FORMAT}
    return validated.select(
        F.to_json(F.struct(*QUOTE_FIELDS), options).alias("raw_data"),
        "crawl_time",
        "source",
        F.lit(version).alias("data_version"),
        F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("status"),
        parse_ymd(F.col("trade_date")).alias("dt"),
    )


DETAIL_COLUMNS = [
    "price_id",
    "product_id",
    "product_name",
    "category_id",
    "market_id",
    "market_name",
    "region_id",
    "region_name",
    "avg_price",
    "wholesale_price",
    "retail_price",
    "highest_price",
    "lowest_price",
    "trade_volume",
    "trade_date",
    "crawl_time",
    "source",
    "data_quality_score",
]


def price_id_of(trade_date: Column) -> Column:
    """Stable price id: SHA-256 of ``source|product_id|market_id|spec|yyyy-MM-dd``."""
    key = F.concat_ws(
        "|",
        F.col("source"),
        F.col("product_id"),
        F.col("market_id"),
        F.col("spec"),
        F.date_format(trade_date, "yyyy-MM-dd"),
    )
    return sha256_hex(key)


def build_price_detail(
    quotes: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """Detail rows from cleaned quotes: one per price id, the latest crawl winning.

    Region and category names are matched to the fixed-size dimension tables,
    which are broadcast.  An unknown region keeps its name as its id.  The
    quality score is the share of five inputs present: wholesale, retail,
    volume, a known region, a known category.
    """
    trade_date = F.col("trade_date")
    if dict(quotes.dtypes)["trade_date"] == "string":
        trade_date = parse_ymd(trade_date)
    q = quotes.withColumn("trade_date", trade_date).withColumn(
        "price_id", price_id_of(F.col("trade_date"))
    )
    region_ids = F.broadcast(
        regions.groupBy(F.col("region_name").alias("region")).agg(
            F.min("region_id").alias("known_region_id")
        )
    )
    category_ids = F.broadcast(
        products.groupBy(F.col("category_name").alias("category")).agg(
            F.min("category_id").alias("category_id")
        )
    )
    q = q.join(region_ids, "region", "left").join(category_ids, "category", "left")
    score = (
        _present(F.col("wholesale_price")).cast("int")
        + _present(F.col("retail_price")).cast("int")
        + _present(F.col("trade_volume")).cast("int")
        + F.col("known_region_id").isNotNull().cast("int")
        + F.col("category_id").isNotNull().cast("int")
    )
    rows = q.select(
        "price_id",
        "product_id",
        "product_name",
        "category_id",
        "market_id",
        "market_name",
        F.coalesce(F.col("known_region_id"), F.col("region")).alias("region_id"),
        F.col("region").alias("region_name"),
        *PRICE_FIELDS[4:],
        *PRICE_FIELDS[:4],
        "trade_volume",
        "trade_date",
        "crawl_time",
        "source",
        (score / 5).cast(SCORE).alias("data_quality_score"),
    ).select(*DETAIL_COLUMNS)
    return latest_per_price_id(rows)
