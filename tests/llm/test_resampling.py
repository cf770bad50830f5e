"""Resampling towards a target collection, against a plain computation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from harvestlens.llm.crc import BLOCK, span_crcs
from harvestlens.llm.resampling import resample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_span_sums_equal_zlib():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 4000).astype(np.uint8)
    lengths = np.array([1, 2, 3, 4, 5, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 2 * BLOCK + 1, 777] * 9)
    starts = rng.integers(0, len(data) - 777, len(lengths))
    want = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert span_crcs(data, starts, lengths).tolist() == want
    assert len(span_crcs(data, starts[:0], lengths[:0])) == 0


def plain(docs, target, percent, width, buckets, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[k : k + n]) for n in range(1, width + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    own = [(i, *features(text)) for i, text in docs]
    s, t = Counter(b for _, _, found in own for b in found), Counter(b for text in target for b in features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in range(buckets)]
    rows, order = [], []
    for i, words, found in own:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(chance)))
        rows.append((i, len(found), weight, score))
        if words >= least:
            order.append((-score, i))
    drawn = {i: k + 1 for k, (_, i) in enumerate(sorted(order)[: percent * len(order) // 100])}
    return sorted((*row, drawn.get(row[0])) for row in rows)


@pytest.mark.parametrize(("width", "percent"), [(1, 10), (3, 50), (1, 100), (2, 0)])
def test_equals_a_plain_computation(corpus, docs_of, width, percent):
    rng = random.Random(width)
    words = ["price", "MARKET", "Ähre", "苹果", "x" * 70, "y" * 200, "a-b", "7"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "...", "one", "x" * 3000, "long text " * 20_000]
    target = ["苹果 price " * 30, None, "", "market"]
    found = resample(docs_of(texts), corpus.createDataFrame([(t,) for t in target], "text string"), percent, 7, width, 500, 5)
    assert sorted(map(tuple, found.collect())) == plain(list(enumerate(texts)), target, percent, width, 500, 5)


def test_repeated_rows_null_ids_and_empty_tables(corpus):
    docs = corpus.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "d e f")], "doc_id long, text string")
    target = docs.select("text")
    rows = resample(docs, target, 100, 7, least_words=2).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4] and sum(r.doc_id == 1 for r in rows) == 2
    assert resample(docs.limit(0), target, 50, 7).count() == 0
    assert resample(docs, target.limit(0), 50, 7).count() == 4


def test_draws_what_resembles_the_target(corpus, docs_of):
    texts = ["apples and pears cost more today " * 5] * 50 + ["engines need oil and new filters " * 5] * 150
    found = resample(docs_of(texts), corpus.createDataFrame([("pears and apples today " * 5000,)], "text string"), 20, 7)
    drawn = [r.doc_id for r in found.where("rank is not null").collect()]
    assert len(drawn) == 40 and sum(i < 50 for i in drawn) > 30
