"""Toxic spans and document scores by a linear-chain conditional random field.

Documents are labelled as a whole, so token labels are derived first: a word
feature (the word itself or its beginning) that occurs in many toxic documents
and hardly in others marks the tokens of toxic documents that have it.  The
field learns to tag such tokens, with one weight per feature and one per pair
of neighbouring tags.

Most words have no weighted feature.  A run of them multiplies the chain by a
power of one fixed 2 x 2 matrix, so forward-backward over a whole text takes
steps only at the few words that matter, and its marginals are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.labelled import training_texts
from harvestlens.llm.quality import fit_line
from harvestlens.llm.tables import stored

# About this many labelled documents are used for training.
TRAINING_ROWS = 12_000
# A feature counts as toxic from this many toxic documents on, if at least this
# share of the documents it occurs in (evened out for label frequencies) is toxic.
MIN_DOCUMENTS, MIN_SHARE = 4, 0.95
PREFIXES = (4, 5, 6)
# Texts are learned from in runs of this many words, and so many runs are stepped
# through together.
SEGMENT, TOGETHER = 64, 4096
TOXIC = 0.7
SPAN = 0.5

WORD = re.compile(r"\w+")


def lowered(text: str) -> str:
    """``text`` in lower case, character by character where that keeps its length."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def word_features(word: str) -> list[str]:
    """The word and its beginnings, marked with a trailing hyphen."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]


@dataclass
class TagModel:
    """Feature weights, the tags' transition scores and the score calibration.

    Tag 1 is toxic.  ``change[a, b]`` is the score of tag ``b`` after ``a``, and
    the weights add to tag 1.
    """

    weights: dict[str, float]
    change: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def evidence(self, word: str) -> float:
        """Sum of a word's feature weights."""
        found = self.known.get(word)
        if found is None:
            found = sum(self.weights.get(name, 0.0) for name in word_features(word))
            if len(self.known) < 200_000:
                self.known[word] = found
        return found

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, right = np.linalg.eig(np.exp(self.change))
        return values.real, right.real, np.linalg.inv(right.real)

    def _after(self, gap: int) -> np.ndarray:
        """Transitions over ``gap`` words, all but the last without evidence, up to a factor."""
        values, right, left = self._steps
        return (right * (values / values.max()) ** gap) @ left

    def marginals(self, places: list[int], evidence: list[float], length: int) -> np.ndarray:
        """Probability of tag 1 at each place with evidence in a text of ``length`` words."""
        gain = [np.array([1.0, np.exp(e)]) for e in evidence]
        forward, backward, at = [], [], -1
        state = np.array([1.0, 0.0])  # a text begins after a clean word
        for place, factor in zip(places, gain):
            state = (state @ self._after(place - at)) * factor
            state, at = state / state.sum(), place
            forward.append(state)
        state, at = self._after(length - 1 - places[-1]) @ np.ones(2), places[-1]
        for place, factor in zip(reversed(places), reversed(gain)):
            if place != at:
                state, at = self._after(at - place) @ (state * last), place
            state, last = state / state.sum(), factor
            backward.append(state)
        both = np.array(forward) * np.array(backward[::-1])
        return both[:, 1] / both.sum(1)

    def tag(self, text: str) -> tuple[float, list[dict]]:
        """A text's raw score and the character ranges of its toxic words.

        The score adds up the odds of the words' being toxic, on a log scale.
        """
        words = WORD.findall(lowered(text))
        marked = [(k, e) for k, e in enumerate(map(self.evidence, words)) if e]
        if not marked:
            return 0.0, []
        chances = self.marginals([k for k, _ in marked], [e for _, e in marked], len(words))
        score = float(np.log1p((chances / np.maximum(1 - chances, 1e-6)).sum()))
        toxic = {k: float(p) for (k, _), p in zip(marked, chances) if p >= SPAN}
        if not toxic:
            return score, []
        found = enumerate(WORD.finditer(lowered(text)))
        return score, [{"begin": m.start(), "end": m.end(), "chance": toxic[k]} for k, m in found if k in toxic]

    def probability(self, score: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50))))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts.update((name, label) for name in {f for w in set(WORD.findall(lowered(text))) for f in word_features(w)})
        rows = list(counts.items())
        yield pa.RecordBatch.from_arrays(
            [pa.array([f for (f, _), _ in rows], pa.string()), pa.array([y for (_, y), _ in rows], pa.int32()), pa.array([n for _, n in rows], pa.int64())],
            ["feature", "label", "documents"],
        )


def toxic_features(texts: DataFrame) -> list[str]:
    """Word features that tell toxic documents from others, most frequent first."""
    sizes = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    counts = texts.mapInArrow(_feature_counts, "feature string, label int, documents long")
    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("documents")).otherwise(0))
    found = counts.groupBy("feature").agg(of(1).alias("toxic"), of(0).alias("clean")).where(F.col("toxic") >= MIN_DOCUMENTS)
    rate = F.col("toxic") / max(sizes.get(1, 0), 1)
    telling = found.where(rate >= MIN_SHARE * (rate + F.col("clean") / max(sizes.get(0, 0), 1)))
    return [row.feature for row in telling.orderBy(F.desc("toxic"), "feature").collect()]


# A run of words: whether its text is toxic, its length, and the place and number
# of each telling feature in it.
Run = tuple[int, int, list[int], list[int]]


def segments(text: str, label: int, known: dict[str, int]) -> Iterator[Run]:
    """The whole text as runs of words, with the features numbered in ``known``."""
    words = WORD.findall(lowered(text))
    for start in range(0, len(words), SEGMENT):
        own = words[start : start + SEGMENT]
        found = [(k, known[name]) for k, word in enumerate(own) for name in word_features(word) if name in known]
        yield label, len(own), [k for k, _ in found], [n for _, n in found]


def _train_segments(features: list[str]):
    known = {name: k for k, name in enumerate(features)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [s for t, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist()) for s in segments(t, y, known)]
            # In a run without telling words no word is tagged, whatever its text.
            labels = [label if places else 0 for label, _, places, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array([r[1] for r in rows], pa.int32())]
                + [pa.array([r[k] for r in rows], pa.list_(pa.int32())) for k in (2, 3)],
                ["label", "length", "places", "features"],
            )

    return cut


class _Runs:
    """Runs that are stepped through together, position by position."""

    def __init__(self, runs: list[tuple[Run, int]]) -> None:
        shape = max(length for (_, length, _, _), _ in runs), len(runs)
        self.times = np.array([times for _, times in runs], float)
        self.real = np.arange(shape[0])[:, None] < np.array([length for (_, length, _, _), _ in runs])
        self.row = np.repeat(np.arange(len(runs)), [len(places) for (_, _, places, _), _ in runs])
        self.at = np.array([k for (_, _, places, _), _ in runs for k in places], int)
        self.index = np.array([n for (_, _, _, names), _ in runs for n in names], int)
        self.tags = np.zeros(shape, int)
        self.tags[self.at, self.row] = np.array([label for (label, _, _, _), _ in runs])[self.row]

    def seen(self) -> np.ndarray:
        """How often each tag follows each."""
        before = np.concatenate([np.zeros((1, len(self.times)), int), self.tags[:-1]])
        weight = np.broadcast_to(self.times, self.real.shape)[self.real]
        return np.bincount((2 * before + self.tags)[self.real], weight, 4).reshape(2, 2)

    def compare(self, weights: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the tags exceed the model's expectation by, per feature, and the expected pairs of tags."""
        width, n = self.real.shape
        gain = np.zeros((width, n))
        np.add.at(gain, (self.at, self.row), weights[self.index])
        factor = np.stack([np.ones_like(gain), np.exp(np.clip(gain, -30, 30))], 2)
        move = np.exp(change)
        forward, backward = np.empty((width + 1, n, 2)), np.ones((width + 1, n, 2))
        forward[0] = [1.0, 0.0]
        for t in range(width):
            state = forward[t] @ move * factor[t]
            forward[t + 1] = state / state.sum(1, keepdims=True)
        for t in range(width - 1, -1, -1):
            state = (backward[t + 1] * factor[t]) @ move.T
            backward[t] = np.where(self.real[t, :, None], state / state.sum(1, keepdims=True), 1.0)
        pairs = forward[:-1, :, :, None] * move * (factor * backward[1:])[:, :, None, :]
        pairs *= (self.real * self.times / pairs.sum((2, 3)))[:, :, None, None]
        wrong = self.tags * self.times - pairs[..., 1].sum(2)
        return np.bincount(self.index, wrong[self.at, self.row], len(weights)), pairs.sum((0, 1))


def fit_tags(runs: list[tuple[Run, int]], features: list[str], steps: int = 150) -> TagModel:
    """Maximise the likelihood of the tags of word runs by gradient ascent.

    Each run comes with the number of times it occurs.  The words with a
    telling feature are tagged in runs of toxic texts, and no others.
    """
    blocks = [_Runs(runs[k : k + TOGETHER]) for k in range(0, len(runs), TOGETHER)]
    weights, change = np.zeros(len(features)), np.array([[0.0, -3.0], [0.0, -3.0]])
    seen = sum(block.seen() for block in blocks)
    often = sum(np.bincount(block.index, block.times[block.row], len(features)) for block in blocks)
    for _ in range(steps):
        found = [block.compare(weights, change) for block in blocks]
        weights += 0.5 * (sum(wrong for wrong, _ in found) / np.sqrt(often + 1) - 0.01 * weights)
        change += 2.0 * (seen - sum(pairs for _, pairs in found)) / seen.sum() - 0.001 * change
    return TagModel(dict(zip(features, weights.tolist())), change)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TagModel | None:
    """Fit the field to ``labels(doc_id, toxic)``; None if no word tells toxic documents from others.

    The field learns from the whole text of all drawn documents, about ``rows``
    of them, and the score is calibrated on the same.
    """
    texts = stored(training_texts(docs, labels, "toxic", rows), "toxicity-texts")
    features = toxic_features(texts)
    if not features:
        return None
    cut = texts.mapInArrow(_train_segments(features), "label int, length int, places array<int>, features array<int>")
    # Most runs hold no telling word, so they are alike and are counted, not repeated.
    alike = cut.groupBy("label", "length", "places", "features").count().collect()
    model = fit_tags(sorted((tuple(row[:4]), row[4]) for row in alike), features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.tag(text)[0] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), batch["label"]], ["score", "label"])

    scored = texts.mapInArrow(score, "score double, label int").toArrow()
    model.slope, model.shift = fit_line(scored["score"].to_numpy(), scored["label"].to_numpy().astype(float))
    model.known = {}
    return model


def score_toxicity(docs: DataFrame, model: TagModel | None) -> DataFrame:
    """Score the whole text of every document and find its toxic words.

    Returns ``doc_id``, ``score`` (the probability that the document is toxic,
    0 without a model), ``toxic`` (true from 0.7 on) and ``spans``, the
    ``begin``, ``end`` and ``chance`` of each toxic word, counted in
    characters.  A null or empty text scores as one without telling words.
    Every row gives a row; columns other than ``doc_id`` and ``text`` are not
    read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])
        for batch in batches:
            found = [model.tag(text.as_py() or "") if model else (0.0, []) for text in batch["text"]]
            scores = [model.probability(raw) if model else 0.0 for raw, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array([s >= TOXIC for s in scores], pa.bool_()), pa.array([s for _, s in found], pa.list_(span))],
                ["doc_id", "score", "toxic", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, toxic boolean, spans array<struct<begin: int, end: int, chance: double>>"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def drop_toxic(docs: DataFrame, model: TagModel | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`score_toxicity` does not call toxic."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not model or model.probability(model.tag(text.as_py() or "")[0]) < TOXIC for text in batch["text"]]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
