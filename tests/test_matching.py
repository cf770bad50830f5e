"""Misspelt names get the id of the one registered name nearby, as a comparison of all pairs finds."""

from __future__ import annotations

import random

from harvestlens.operators.matching import match_misspelt_names, match_quality, nearest_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compared(name):
    return "".join(c.lower() if c.isascii() else c for c in name if not c.isspace())


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abB苹果é 　") for _ in range(rng.randrange(6)))
    known = [(f"i{k % 90}", rng.choice("xy"), word()) for k in range(120)] + [("long", "x", "z" * 300), (None, "x", "q"), ("n", "x", None)]
    asked = [(rng.choice("xyz"), word()) for _ in range(300)] + [("x", "z" * 299), ("x", "z" * 5000), ("x", None), (None, "a")]
    want = set()
    for place, name in asked:
        near = {}
        for key, own, other in known:
            if None not in (place, name, key, other) and own == place and (far := distance(compared(name), compared(other))) <= 1:
                near.setdefault(far, set()).add(key)
        if near and len(near[min(near)]) == 1:
            want.add((place, compared(name), *near[min(near)], min(near)))
    found = nearest_names(spark.createDataFrame(asked, "place string, name string"), spark.createDataFrame(known, "id string, place string, name string"))
    rows = [(r.place, r.name, r.id, r.distance) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_quotes_keep_their_rows_and_markets_their_region(spark):
    products = spark.createDataFrame([("P1", "白菜"), ("P2", "菠菜"), ("P3", "Apple")], "product_id string, product_name string")
    markets = spark.createDataFrame([("M1", "North Market", "R1"), ("M2", "North Market", "R2")], "market_id string, market_name string, region_id string")
    regions = spark.createDataFrame([("R1", "east"), ("R2", "west")], "region_id string, region_name string")
    rows = [("白采", "NorthMarkt", "east", "old"), ("白采", "NorthMarkt", "east", "old"), ("某菜", "north market", "West", "old"), (" aple", "North  Market", "west", None)]
    quotes = spark.createDataFrame(rows, "product_name string, market_name string, region string, product_id string")
    found = match_misspelt_names(quotes, products, markets, regions)
    assert sorted((r.product_name, r.product_id, r.market_id) for r in found.collect()) == sorted(
        [("白采", "P1", "M1"), ("白采", "P1", "M1"), ("某菜", None, None), (" aple", "P3", "M2")], key=str
    )


def test_quality_counts_wrong_and_missing_ids(spark):
    rows = [("a", "a"), ("b", "a"), (None, "a"), ("c", None), ("d", "d")]
    (quality,) = match_quality(spark.createDataFrame(rows, "found string, true string"), "found", "true").collect()
    assert (quality.precision, quality.recall) == (0.5, 0.5)
