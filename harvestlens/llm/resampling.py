"""Drawing the documents that look most like a target text collection.

Words, or runs of words, are hashed to buckets.  A bucket's gain is the log of
how much more often the target collection uses it than the documents do.  A
document's weight is the mean gain of its features, and adding independent
Gumbel noise before taking the highest scores draws without replacement in
proportion to the weights' exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.llm.crc import span_crcs
from harvestlens.llm.tables import stored

# About so many bytes are hashed at a time.
CHUNK_BYTES = 1 << 20
SPACE = 32
# Each byte with A to Z lower-cased; 0 where it belongs to no word.
WORD_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)


@dataclass
class Words:
    """The words of several texts in one byte array, each followed by one space.

    ``places`` holds where each word begins, and the array's end; ``owner`` the
    number of the text that each is from.
    """

    joined: np.ndarray
    places: np.ndarray
    owner: np.ndarray


def split_words(texts: list[bytes | None]) -> Words:
    """Words of UTF-8 texts; none for null."""
    ends = np.cumsum([len(text or b"") + 1 for text in texts])
    data = WORD_BYTE[np.frombuffer(b"\0".join(text or b"" for text in texts) + b"\0", np.uint8)]
    inside = data != 0
    after = np.concatenate([[False], inside[:-1]])
    joined = data[inside | after]
    joined[joined == 0] = SPACE
    places = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
    return Words(joined, places, np.searchsorted(ends, np.flatnonzero(inside & ~after), "right"))


def feature_buckets(words: Words, width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of every run of 1 to ``width`` words of a text, and the number of that text.

    They come in chunks of bounded size, in no stated order.
    """
    places, owner = words.places, words.owner
    for n in range(1, width + 1):
        runs = np.flatnonzero(owner[: max(len(owner) - n + 1, 0)] == owner[n - 1 :])
        so_far = np.cumsum(places[runs + n] - places[runs])
        cuts = np.searchsorted(so_far, np.arange(CHUNK_BYTES, so_far[-1] if len(so_far) else 0, CHUNK_BYTES))
        for some in np.split(runs, cuts):
            codes = span_crcs(words.joined, places[some], places[some + n] - 1 - places[some])
            yield codes % np.uint32(buckets), owner[some]


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many features of all of ``texts(text)`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _ in feature_buckets(split_words(batch["text"].to_pylist()), width, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "times"])

    # One row per bucket reaches the driver, whatever the number of texts.
    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, times long")
    found = parts.groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["times"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, with one count added everywhere."""
    s, t = documents.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(docs: DataFrame, gains: np.ndarray, width: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = len(batch), split_words(batch["text"].to_pylist())
            many, gain = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            for found, owner in feature_buckets(words, width, len(gains)):
                many += np.bincount(owner, minlength=rows)
                gain += np.bincount(owner, gains[found], rows).astype(np.int64)
            columns = [np.bincount(words.owner, minlength=rows), many, gain // np.maximum(many, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return read.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, width: int = 1, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble ``target(text)``.

    Features are all runs of 1 to ``width`` words, repeats counted; words are
    runs of letters, digits and characters beyond ASCII, with A to Z
    lower-cased.  Only documents of at least ``least_words`` words are counted
    and drawn.  The noise comes from a hash of ``seed`` and ``doc_id``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, from
    1 for the highest score, null for documents that are not drawn; equal
    scores rank by ``doc_id``.  A null or empty text has no features and weight
    0.  Every row gives a row: repeated rows take a rank each, and a document
    without ``doc_id`` counts as one whose id is an empty text.  Other columns
    are not read.
    """
    gains = bucket_gains(bucket_counts(docs, width, buckets), bucket_counts(target, width, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(_weights(docs, gains, width).withColumn("score", F.col("weight") + noise), "resampling-scores")

    # Scores are thousandths of logarithms, so only some ten thousand differ.  From
    # how many rows have each, the first rank of each score follows.
    long_enough = F.col("n_words") >= least_words
    sizes = scored.where(long_enough).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.coalesce(F.sum("count").over(higher), F.lit(0)))
    quota = (scored.where(long_enough).count() * percent) // 100
    cut = before.where(F.col("before") < quota).agg(F.min("score")).first()[0]

    columns = ["doc_id", "n_features", "weight", "score"]
    if cut is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = long_enough & (F.col("score") >= cut)
    within = Window.partitionBy("score").orderBy("doc_id", "n_features")
    place = F.col("before") + F.row_number().over(within)
    drawn = scored.where(high).join(F.broadcast(before.select("score", "before")), "score").withColumn("place", place)
    ranked = drawn.select(*columns, F.when(F.col("place") <= quota, F.col("place")).alias("rank"))
    return ranked.union(scored.where(~high).select(*columns, F.lit(None).cast("long").alias("rank")))
