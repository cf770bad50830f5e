"""Level shifts equal the best of all ways to cut a series, tried one by one."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from math import log

import numpy as np
import pytest

from harvestlens.operators.level_shifts import best_cuts, price_level_shifts
from tests.conftest import detail_rows


def brute_force(cents, least):
    """Exact costs of all ways to cut, compared by cost, number of cuts and first different cut."""
    n = len(cents)

    def ways(start):
        yield []
        for cut in range(start + least, n - least + 1):
            for rest in ways(cut):
                yield [cut, *rest]

    def spread(part):
        return sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))

    steps = [(b - a) ** 2 for a, b in zip(cents, cents[1:])]
    price = sum(steps) / len(steps) * log(n)
    cost = lambda cuts: round(float(sum(spread(cents[a:b]) for a, b in zip([0, *cuts], [*cuts, n]))) + price * len(cuts), 6)
    return min(ways(0), key=lambda cuts: (cost(cuts), len(cuts), cuts))


@pytest.mark.parametrize("seed", range(30))
def test_cuts_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 12, 5), rng.integers(1, 6, 5))
    cents = (levels * rng.integers(1, 3) + rng.integers(0, 1 + seed % 3, len(levels))).tolist()
    if len(cents) >= 4:
        assert best_cuts(np.array(cents), 2) == brute_force([int(c) for c in cents], 2)


def test_planted_shifts_are_found_and_dated(spark):
    noise = [0.1, -0.1, 0.0, 0.05, -0.05]
    rows = [(f"a{i}", "P1", "R1", 2 * i, (10 if i < 20 else 20) + noise[i % 5]) for i in range(40)]
    rows += [(f"b{i}", "P2", "R1", i, 10 if i < 20 else 20) for i in range(40)]
    rows += [(f"c{i}", "P3", "R1", i, 5) for i in range(40)] + [(f"d{i}", "P4", "R1", i, i // 6) for i in range(13)]
    rows += [(f"e{i}", "P5", "R1", i, 0 if i < 20 else 3) for i in range(40)] + [("n", "P2", "R1", 50, None)]
    found = price_level_shifts(detail_rows(spark, rows)).collect()
    first = dt.date(2025, 1, 1)
    assert sorted(map(repr, map(tuple, found))) == sorted(
        repr((p, "R1", first + dt.timedelta(days=d), *map(_decimal, v)))
        for p, d, v in [("P1", 40, ("10.00", "20.00", "100.00")), ("P2", 20, ("10.00", "20.00", "100.00")), ("P5", 20, ("0.00", "3.00", None))]
    )


def _decimal(text):
    from decimal import Decimal

    return None if text is None else Decimal(text)
