"""Publishing cleaned quotes to a message broker topic and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from harvestlens.operators.cleaning import QUOTE_FIELDS
from harvestlens.sources.landing import LANDED_SCHEMA

TOPIC = "price-data"
MESSAGE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "true",
}


def quote_messages(quotes: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One keyless message per quote: the 22 fields as a UTF-8 JSON object."""
    return quotes.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast(BinaryType()).alias("key"),
        F.to_json(F.struct(*QUOTE_FIELDS), MESSAGE_OPTIONS).alias("value"),
    )


# Fields without which a message is no quote.
REQUIRED = ["product_id", "product_name", "market_id", "market_name", "trade_date", "crawl_time"]


def read_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quotes from the values of messages, and the messages that hold none.

    The latter are returned as received.
    """
    options = {**MESSAGE_OPTIONS, "columnNameOfCorruptRecord": "_unreadable"}
    parsed = F.from_json(F.col("value").cast("string"), f"{LANDED_SCHEMA}, _unreadable string", options)
    read = messages.withColumn("_quote", parsed)
    whole = F.col("_quote").isNotNull() & F.col("_quote._unreadable").isNull()
    for field in REQUIRED:
        whole = whole & F.col(f"_quote.{field}").isNotNull()
    return read.where(whole).select(*[f"_quote.{f}" for f in QUOTE_FIELDS]), read.where(~whole).drop("_quote")


def publish(messages: DataFrame, bootstrap_servers: str) -> None:
    """Deliver messages with Spark's Kafka sink (needs the Kafka connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def publish_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Deliver a stream of messages continuously; returns the running query."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
