"""Round trips through landing, CSV export, JDBC-free export rows and broker messages."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from harvestlens.operators import cleaning
from harvestlens.session import shared_dir
from harvestlens.sources import broker
from tests.test_cleaning import raw

NOW = dt.datetime(2026, 1, 1, 8, 0, 0)


def _folder(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_messages_parse_back_to_rows(spark):
    landed, _ = cleaning.clean_quotes(raw(spark, [{"wholesale_price": "2.5"}, {}]), NOW)
    msgs = broker.quote_messages(landed).collect()
    assert {m.topic for m in msgs} == {"price-data"} and all(m.key is None for m in msgs)
    parsed = [json.loads(m.value) for m in msgs]
    assert parsed[0]["wholesale_price"] == 2.5 and parsed[0]["trade_date"] == "2025-03-07"
    assert parsed[0]["crawl_time"] == "2025-03-08 10:00:00"
