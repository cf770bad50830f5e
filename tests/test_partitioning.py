"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

import pytest

from harvestlens.operators import alerts, summaries
from harvestlens.sources.tables import read_table

NOW = dt.datetime(2026, 1, 1)
QUERIES = {
    "daily": lambda d: summaries.daily_summary(d),
    "alerts": lambda d: alerts.detect_alerts(d, now=NOW),
    "monthly": lambda d: summaries.monthly_summary(summaries.daily_summary(d)),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_for_any_partitioning(spark, odd, name):
    detail = read_table(spark, odd, "price_detail")
    one = QUERIES[name](detail.coalesce(1)).collect()
    many = QUERIES[name](detail.repartition(7, "price_id")).collect()
    assert sorted(one, key=repr) == sorted(many, key=repr)
