"""Quality rules for documents: plain counts and a learned verdict.

The verdict is a logistic regression on hashed word and character n-grams,
trained on labelled documents and calibrated on others, so that its output is
a probability to which a fixed threshold applies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from harvestlens.llm.labelled import training_texts
from harvestlens.llm.words import WordHashes, mixed

# Features: n-grams hash into this many weights, words and characters apart.
BUCKETS = 1 << 16
CHARS = 4
# About this many labelled documents are used, a quarter of them to calibrate.
TRAINING_ROWS = 4000
MIN_WORDS, MAX_REPEATED_PERCENT, MIN_QUALITY = 50, 50, 0.5

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
HASHES = WordHashes()
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str, codes: np.ndarray) -> list[int]:
    """The counts named in :data:`COUNTS`, given the text's word hashes."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(codes) > 3:
        runs = mixed(codes, 3)
        order = np.argsort(runs, kind="stable")
        same = runs[order[1:]] == runs[order[:-1]]
        covered = np.zeros(len(codes), bool)
        for places in (order[1:][same], order[:-1][same]):
            for k in range(3):
                covered[places + k] = True
        repeated = int(np.count_nonzero(covered))
    chars = len(text) - sum(map(text.count, SPACES))
    return [len(codes), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated]


def ngrams(data: bytes, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices of a text's word uni- and bigrams, and of its character n-grams."""
    words = np.concatenate([codes, mixed(codes, 2)]) if len(codes) > 1 else codes
    chars = np.frombuffer(data, np.uint8).astype(np.uint32)
    n = max(len(chars) - CHARS + 1, 0)
    joined = np.zeros(n, np.uint32)
    for k in range(CHARS):
        joined = joined << np.uint32(8) | chars[k : n + k]
    hashed = (joined * np.uint32(2_654_435_761)) >> np.uint32(16)
    return (words % np.uint64(BUCKETS)).astype(np.int64), hashed.astype(np.int64) + BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """Weights of all n-grams, and the slope and shift that calibrate their sum."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, data: bytes, codes: np.ndarray) -> float:
        """How likely a text is of good quality; half of the score comes from either kind of n-gram."""
        score = sum(float(self.weights[part].mean()) for part in ngrams(data, codes) if len(part))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index, value = [], []
        for text in batch["text"].to_pylist():
            data = text.encode()
            own = [np.unique(part, return_counts=True) for part in ngrams(data, HASHES.of(data.split()))]
            index.append(np.concatenate([i for i, _ in own]).astype(np.int32))
            value.append(np.concatenate([n / max(n.sum(), 1) for _, n in own]).astype(np.float32))
        arrays = [pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32())), batch["label"]]
        yield pa.RecordBatch.from_arrays(arrays, ["index", "value", "label"])


def fit_line(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression, by damped Newton steps."""
    scale = float(np.abs(x).max()) or 1.0
    design, found = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.05
        found += np.linalg.solve(curve, design.T @ (y - p) - 0.05 * found)
    return float(found[0] / scale), float(found[1])


# One batch of training rows: weight indices and values of all its n-grams, how
# many of them each row has, each row's label and its share in the fit.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _scores(weights: np.ndarray, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    index, value, sizes = batch[:3]
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.bincount(row, weights[index] * value, len(sizes)), row


def fit_weights(batches: list[Batch], steps: int = 60) -> np.ndarray:
    """Logistic regression on sparse features by Adam over all rows.

    Batches are gone through one by one, so memory holds one copy of the rows.
    """
    weights, mean, square = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    for step in range(1, steps + 1):
        slope = 1e-7 * weights
        for batch in batches:
            score, row = _scores(weights, batch)
            error = batch[4] * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - batch[3])
            slope += np.bincount(batch[0], error[row] * batch[1], 2 * BUCKETS)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the verdict to ``labels(doc_id, quality)``; None unless both labels occur.

    About ``rows`` labelled documents are turned into counts on the executors;
    only those counts reach the driver.
    """
    found = training_texts(docs, labels, "quality", rows)
    table = found.mapInArrow(_features, "index array<int>, value array<float>, label int").toArrow()
    y = table["label"].to_numpy().astype(float)
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        return None
    # Both labels count alike in the fit, and held-out rows not at all.
    share = np.where(held, 0.0, np.where(y == 1, 0.5 / y[~held].sum(), 0.5 / (1 - y[~held]).sum()))
    batches, start = [], 0
    for part in table.to_batches():
        rows = slice(start, start := start + len(part))
        index, value = (part[c].flatten().to_numpy() for c in ("index", "value"))
        batches.append((index, value, part["index"].value_lengths().to_numpy(), y[rows], share[rows]))
    weights = fit_weights(batches)
    score = np.concatenate([_scores(weights, batch)[0] for batch in batches])
    return QualityModel(weights.astype(np.float32), *fit_line(score[held], y[held]))


def judge(texts: pa.Array, model: QualityModel | None) -> tuple[np.ndarray, np.ndarray, list[float | None], np.ndarray]:
    """Counts, rule failures, probabilities and final verdicts of a batch of texts."""
    counts, quality = [], []
    for text in texts:
        text = text.as_py() or ""
        data = text.encode()
        codes = HASHES.of(data.split())
        counts.append(text_counts(text, codes))
        quality.append(model and model.probability(data, codes))
    table = np.array(counts, np.int64).reshape(-1, len(COUNTS))
    failed = (table[:, 0] < MIN_WORDS) | (100 * table[:, 4] > MAX_REPEATED_PERCENT * table[:, 0])
    good = np.array([q is None or q >= MIN_QUALITY for q in quality], bool)
    return table, failed, quality, ~failed & good


def quality_verdicts(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Counts, rules and verdict for the whole text of every document.

    Words are runs of characters other than ASCII white space.  Returns
    ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in three-word runs that occur more than
    once), ``base_failed`` (fewer than 50 words, or more than half of them
    repeated), ``quality`` (the model's probability, null without a model) and
    ``kept`` (neither failed nor less likely good than bad).

    A null text counts as empty and fails.  Every row gives a row; columns
    other than ``doc_id`` and ``text`` are not read.
    """

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, failed, quality, kept = judge(batch["text"], model)
            columns = [pa.array(table[:, k]) for k in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns, pa.array(failed), pa.array(quality, pa.float64()), pa.array(kept)],
                ["doc_id", *COUNTS, "base_failed", "quality", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, quality double, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(verdicts, schema)


def drop_low_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`quality_verdicts` keeps."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch["text"], model)[3]))

    return docs.mapInArrow(keep, docs.schema)
