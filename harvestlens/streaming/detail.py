"""Keeping the price detail table current from a stream of quote messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from harvestlens.operators.cleaning import build_price_detail
from harvestlens.plans.ingest import upsert_detail
from harvestlens.sources.broker import read_messages
from harvestlens.sources.warehouse import Warehouse
from harvestlens.streaming.ingest import AVAILABLE_NOW


def start_detail_load(
    messages: DataFrame,
    wh: Warehouse,
    products: DataFrame,
    regions: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Upsert the quotes of arriving messages into the stored detail table.

    The latest crawl of each price id wins, so order, batching and repeated
    delivery of messages do not matter, and a micro-batch that runs again after
    a stop changes nothing.  Messages that hold no quote are stored as received
    in ``quarantine_path``.  Returns the two running queries.
    """
    quotes, unreadable = read_messages(messages)
    trigger = trigger or AVAILABLE_NOW

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = build_price_detail(batch, products, regions).persist()
        try:
            upsert_detail(wh.spark, wh, rows, dated_ids=True)
        finally:
            rows.unpersist()

    load = quotes.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/detail")
    aside = unreadable.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
    return [load.trigger(**trigger).start(), aside.trigger(**trigger).start(quarantine_path)]
