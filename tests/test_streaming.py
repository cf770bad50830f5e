"""Streaming jobs equal their batch operators, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import uuid

from harvestlens.operators import alerts, summaries
from harvestlens.session import shared_dir
from harvestlens.sources.warehouse import Warehouse
from harvestlens.streaming import alerts as live
from harvestlens.streaming import summaries as stream_summaries
from tests.conftest import DETAIL_DDL, detail_rows

NOW = dt.datetime(2025, 6, 1, 9, 0, 0)


def _rows(spark):
    # Later chunks hold late rows for early dates, which revise earlier alerts.
    early = [(f"a{i:03d}", "P1", "R1", i % 40, 10 + (i * 7) % 5) for i in range(120)]
    late = [(f"b{i:03d}", "P1", "R1", 5 + i % 10, 30) for i in range(10)]
    more = [(f"c{i:03d}", "P2", "R1", i % 40, 20) for i in range(40)]
    return detail_rows(spark, early), detail_rows(spark, late + more)


def _run(spark, chunks, start):
    folder = f"{shared_dir(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"
    src = f"{folder}/arrivals"
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{src}/chunk={i}")
        stream = (spark.readStream.schema(DETAIL_DDL).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        start(stream, folder).awaitTermination()
    return folder


def test_daily_summary_stream_equals_batch(spark):
    first, second = _rows(spark)
    holder = {}

    def start(stream, folder):
        holder["wh"] = Warehouse(spark, f"{folder}/wh")
        return stream_summaries.start_daily_summary_stream(stream, holder["wh"], f"{folder}/ckpt")

    _run(spark, [first, second], start)
    got = sorted(stream_summaries.current_daily_summary(spark, holder["wh"]).collect(), key=repr)
    assert got == sorted(summaries.daily_summary(first.unionByName(second)).collect(), key=repr)


def test_alert_stream_equals_batch(spark):
    first, second = _rows(spark)
    holder = {}

    def start(stream, folder):
        holder["wh"] = Warehouse(spark, f"{folder}/wh")
        return live.start_alert_stream(stream, holder["wh"], f"{folder}/ckpt", NOW)

    _run(spark, [first, second], start)
    got = sorted(live.current_alerts(spark, holder["wh"]).collect(), key=repr)
    want = sorted(alerts.detect_alerts(first.unionByName(second), now=NOW).collect(), key=repr)
    assert len(want) > 0 and got == want


def _quote(day, crawl_hour, price):
    return {"product_id": "P1", "product_name": "n", "category": "c", "spec": "", "market_id": "M1", "market_name": "m", "region": "r",
            "avg_price": price, "trade_date": dt.date(2025, 1, day), "crawl_time": dt.datetime(2025, 2, 1, crawl_hour), "source": "s"}
