"""Daily summaries kept current while detail rows stream in.

The stream is aggregated per ``(series, trade_date)`` into exact building
blocks (row count, count, sum and sum of squares of prices, extremes, volume)
held in Spark's state store, in update mode.  Each micro-batch upserts the
changed days into a table partitioned by year and month, rewriting only the
touched months.  State is one row per series and day, independent of quote
volume; a late row simply updates its own day.  A re-executed micro-batch
emits the same rows, so the upsert is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestlens.operators.summaries import SERIES, daily_stats, finish_daily
from harvestlens.sources.warehouse import Warehouse

STATS = "dws_price_daily_stats"
DAY_KEY = [*SERIES, "trade_date"]


def start_daily_summary_stream(
    detail: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain exact daily statistics in ``wh`` from a stream of detail rows."""
    stats = daily_stats(detail)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Persisted, so that the state behind the batch is evaluated once.
        rows = batch.withColumns({"year": F.year("trade_date"), "month": F.month("trade_date")}).persist()
        try:
            wh.replace_rows(rows, STATS, DAY_KEY, rows.select(*DAY_KEY, "year", "month"))
        finally:
            rows.unpersist()

    return (
        stats.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_daily_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The daily summary as of the last committed micro-batch."""
    return finish_daily(wh.read(STATS))
