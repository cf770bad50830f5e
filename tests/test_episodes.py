"""Alert episodes follow late quotes, and do not depend on how quotes are split into batches."""

from __future__ import annotations

import datetime as dt
import uuid

from harvestlens.operators.alerts import detect_alerts
from harvestlens.plans.episodes import EPISODES, alert_days, alert_episodes, update_alert_episodes
from harvestlens.session import shared_dir
from harvestlens.sources.warehouse import Warehouse
from tests.conftest import detail_rows

NOW = dt.datetime(2025, 6, 1)


def stored(spark, batches):
    wh = Warehouse(spark, f"{shared_dir(spark)}/tests/episodes-{uuid.uuid4().hex[:8]}")
    for number, batch in batches:
        update_alert_episodes(wh, batch, number, NOW)
    return sorted(map(tuple, wh.read(EPISODES).drop("start_year").collect()))


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_late_quotes_split_merge_and_end_episodes(spark):
    calm = [(f"a{i}", "P1", "R1", i, 10) for i in range(20)]
    high = [("h1", "P1", "R1", 22, 14), ("h2", "P1", "R1", 25, 16), ("h2", "P1", "R1", 25, 16)]
    first = detail_rows(spark, [*calm, *high])
    (one,) = stored(spark, [(0, first)])
    assert one[:5] == ("P1", "R1", day(22), day(25), 3) and one[6:] == (day(25), "level1")
    # A late quote at the usual price between the two dates splits the episode.
    between = detail_rows(spark, [("b", "P1", "R1", 23, 10)])
    both = stored(spark, [(0, first), (1, between)])
    assert [row[2:5] for row in both] == [(day(22), day(22), 1), (day(25), day(25), 2)]
    # A high one at that date, later still, joins them again, and a repeated batch changes nothing.
    again = detail_rows(spark, [("c", "P1", "R1", 23, 15)])
    merged = stored(spark, [(0, first), (1, between), (2, again), (2, again)])
    assert [row[2:5] for row in merged] == [(day(22), day(25), 4)]
    # With high prices in the history, it is the early low ones that stray.
    history = detail_rows(spark, [(f"l{i}{k}", "P1", "R1", i, 15) for i in range(20) for k in range(30)])
    assert [row[2:5] for row in stored(spark, [(0, first), (1, history)])] == [(day(1), day(19), 19)]


def test_batches_do_not_matter(spark):
    rows = [(f"p{i}", f"P{i % 3}", "R1", (i * 17) % 80, [10, 10, 13, None, 11, 10, 16][i % 7]) for i in range(240)]
    detail = detail_rows(spark, rows)
    alerts = detect_alerts(detail, now=NOW)
    want = sorted(map(tuple, alert_episodes(alert_days(detail, alerts)).collect()))
    assert len(want) > 5 and sum(row[4] for row in want) == alerts.count()
    parts = [detail.where(f"crc32(price_id) % 3 = {k}") for k in range(3)]
    assert stored(spark, list(enumerate(parts))) == stored(spark, [(0, detail)]) == want
