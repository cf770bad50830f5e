"""Silent sources are found alike however quotes arrive, and each alarm is raised once."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from harvestlens.session import shared_dir
from harvestlens.sources.warehouse import Warehouse
from harvestlens.streaming import silence

START = dt.datetime(2025, 1, 1)


def quotes(spark, rows):
    return spark.createDataFrame([(s, None if h is None else START + dt.timedelta(hours=h)) for s, h in rows], "source string, crawl_time timestamp_ntz")


def watched(spark, batches):
    wh = Warehouse(spark, f"{shared_dir(spark)}/tests/silence-{uuid.uuid4().hex[:8]}")
    for number, rows in enumerate(batches):
        silence.note_quotes(wh, quotes(spark, rows), number)
    hours = lambda time: None if time is None else (time - START) / dt.timedelta(hours=1)
    found = {(r.source, hours(r.silent_since), hours(r.resumed_at)) for r in silence.silences(silence.source_activity(wh)).collect()}
    return found, sorted((r.source, hours(r.silent_since)) for r in wh.read(silence.ALARM).collect())


def expected(rows):
    latest, found = max(h for _, h in rows if h is not None), set()
    for source in {s for s, _ in rows}:
        times = sorted({h for s, h in rows if s == source and h is not None})
        found |= {(source, a, b) for a, b in zip(times, [*times[1:], None]) if (latest if b is None else b) - a > 24}
    return found


def test_order_and_batches_do_not_matter(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.choice([None, *range(0, 700, 7)])) for _ in range(60)] + [("c", 10), ("c", 34), ("c", 58.5)]
    for parts in (1, 4):
        rng.shuffle(rows)
        assert watched(spark, [rows[k::parts] for k in range(parts)])[0] == expected(rows)


def test_an_alarm_is_raised_while_the_source_is_silent_and_only_once(spark):
    batches = [[("a", 0), ("b", 0)], [("b", 25)], [("b", 30)], [("b", 30)], [("a", 40)], [("a", 12)], []]
    found, alarms = watched(spark, batches)
    assert alarms == [("a", 0)]
    # The late quote at 12 has shortened the silence.
    assert found == {("a", 12, 40), ("b", 0, 25)}
