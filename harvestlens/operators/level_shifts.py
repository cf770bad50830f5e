"""Dates on which a series' price moved to a lasting new level.

A series' daily prices are cut into runs so that the squared distances from each
run's mean, plus a price for every cut, are least.  Dynamic programming finds the
best of all ways to cut exactly.  Each series is one row with its daily prices,
so however many quotes it has, a task handles a few thousand numbers at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.functions.numbers import half_up, safe_ratio_pct
from harvestlens.operators.summaries import SERIES, daily_summary

LEAST_RUN = 7
# Costs this close, relative to the series' total spread, count as equal.
SAME = 1e-10


def best_cuts(cents: np.ndarray, least: int = LEAST_RUN) -> list[int]:
    """Places where the runs after the first begin, when whole numbers are cut at the least cost.

    A cut costs twice the noise, which is half the mean squared step between
    neighbours, times the logarithm of the series' length.  At equal cost fewer
    cuts win, then earlier ones.
    """
    n = len(cents)
    if n < 2 * least:
        return []
    x = (cents - int(np.median(cents))).astype(float)
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    price = (np.diff(x) ** 2).mean() * np.log(n)
    tie = SAME * (squares[-1] + price)
    # cost[k], cuts[k] and following[k]: of the best way to cut the values from k on.
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for k in range(n - least, -1, -1):
        ends = np.arange(k + least, n + 1)
        spread = squares[ends] - squares[k] - (sums[ends] - sums[k]) ** 2 / (ends - k)
        total = np.maximum(spread, 0) + price + cost[ends]
        equal = ends[total <= total.min() + tie]
        fewest = equal[cuts[equal] + (equal < n) == (cuts[equal] + (equal < n)).min()]
        following[k] = fewest[0]
        cost[k], cuts[k] = total[fewest[0] - k - least], cuts[fewest[0]] + (fewest[0] < n)
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, series in enumerate(batch["prices"]):
            cents = series.values.field("cents").to_numpy()
            cuts = best_cuts(cents)
            for before, cut, after in zip([0, *cuts], cuts, [*cuts[1:], len(cents)]):
                rows.append((row, series[cut]["day"].as_py(), int(cents[before:cut].sum()), cut - before, int(cents[cut:after].sum()), after - cut))
        chosen = batch.select(SERIES).take(pa.array([r[0] for r in rows], pa.int64()))
        values = [pa.array([r[1] for r in rows], pa.date32()), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(2, 6))]
        yield pa.RecordBatch.from_arrays([*chosen.columns, *values], [*SERIES, "shift_date", "sum_before", "n_before", "sum_after", "n_after"])


def price_level_shifts(detail: DataFrame) -> DataFrame:
    """One row per lasting change of a series' daily mean price.

    ``level_before`` and ``level_after`` are the mean prices of the runs of at
    least seven quoted days before and after ``shift_date``, the first day at
    the new level.  Days without a price are passed over.
    """
    daily = daily_summary(detail).where("avg_price is not null")
    day = F.struct(F.col("summary_date").alias("day"), (F.col("avg_price") * 100).cast("long").alias("cents"))
    series = daily.groupBy(*SERIES).agg(F.array_sort(F.collect_list(day)).alias("prices")).where(F.size("prices") >= 2 * LEAST_RUN)
    # Fitting takes longer than its few bytes suggest, so Spark is not to merge small partitions.
    parts = int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = "shift_date date, sum_before long, n_before long, sum_after long, n_after long"
    found = series.repartition(parts, *SERIES).mapInArrow(_shifts, f"product_id string, region_id string, {columns}")
    level = lambda side: F.col(f"sum_{side}").cast("decimal(20,0)") / (F.col(f"n_{side}") * 100)
    before, after = F.col("sum_before") * F.col("n_after"), F.col("sum_after") * F.col("n_before")
    return found.select(
        *SERIES,
        "shift_date",
        half_up(level("before")).alias("level_before"),
        half_up(level("after")).alias("level_after"),
        safe_ratio_pct((after - before).cast("decimal(20,0)"), before.cast("decimal(20,0)")).alias("change_rate"),
    )
