"""Whitening of vectors: uncorrelated components with variance 1.

Each task reduces its centred rows to one triangular factor, block by block,
and factors are reduced together in the same way until one is left.  Its
principal directions are those of all rows, and no product of large numbers is
ever summed, as a covariance matrix would need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.bidiagonal import principal_directions

# Entries become whole numbers: the floor of SCALE times the entry, plus SHIFT.
SCALE, SHIFT = 1024, 100_000
# So many factors are reduced to one by a task.
TOGETHER = 64
WHITENED = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass
class Fit:
    """Number of vectors, exact sums by dimension, and the directions with their eigenvalues."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0

    def whitened(self, far: np.ndarray) -> np.ndarray:
        return (far / self.n) @ self.directions.T / np.sqrt(self.values)


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(flat) % len(column) or (np.diff(column.offsets.to_numpy()) != len(flat) // len(column)).any():
        raise ValueError("vectors differ in length")
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(column), -1) + SHIFT


def _rows(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(matrix), pa.list_(pa.float64()))], ["row"])


def _triangle(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One triangular factor of all rows in ``blocks``."""
    factor = None
    for block in blocks:
        factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), mode="r")
    if factor is not None:
        yield _rows(factor)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray, int]:
    """Number of vectors, exact sums by dimension, and the number of tasks that had any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                found = _whole(batch["embedding"])
                n, total = n + len(found), found.sum(0) + (total if n else 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)), pa.array(total)], ["dimension", "n", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "dimension long, n long, total long").groupBy("dimension")
    found = parts.agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.count("*").alias("tasks")).orderBy("dimension").collect()
    if len({row.n for row in found}) > 1:
        raise ValueError("vectors differ in length")
    return (found[0].n if found else 0), np.array([row.total for row in found], np.int64), (found[0].tasks if found else 0)


def fit_whitening(vectors: DataFrame, components: int) -> Fit | None:
    """The ``components`` directions of greatest spread of complete ``vectors``; None without any.

    Directions without spread are left out.
    """
    n, sums, tasks = _sums(vectors)
    if n == 0:
        return None

    def reduce_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _triangle((_whole(b["embedding"]) * n - sums) / n for b in batches if len(b))

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _triangle(np.array(b["row"].to_pylist()) for b in batches if len(b))

    factors = vectors.select("embedding").mapInArrow(reduce_vectors, "row array<double>")
    while tasks > 1:
        # Rows may be dealt in any way: the sum of their squares stays the same.
        tasks = ceil(tasks / TOGETHER)
        factors = factors.repartition(tasks).mapInArrow(reduce_factors, "row array<double>")
    square = np.zeros((len(sums), len(sums)))
    for k, row in enumerate(factors.collect()):
        square[k] = row.row
    values, directions = principal_directions(square, components)
    fit = Fit(n, sums, directions, values / n, float((square**2).sum() / n))
    fit.identity_error = _identity_error(vectors, fit)
    return fit


def _identity_error(vectors: DataFrame, fit: Fit) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    many = len(fit.values)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((many + 1, many))
        for batch in batches:
            if len(batch):
                found = fit.whitened(_whole(batch["embedding"]) * fit.n - fit.sums)
                total += np.vstack([found.T @ found, found.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    parts = vectors.select("embedding").mapInArrow(multiply, "place long, total double")
    total = np.zeros((many + 1) * many)
    for row in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[row.place] = row.total / fit.n
    products, mean = total[: many * many].reshape(many, many), total[many * many :]
    return float(np.abs(products - np.outer(mean, mean) - np.eye(many)).max(initial=0.0))


def _exact_squares(far: np.ndarray) -> list[Decimal]:
    """Sum of squares of each row, however large."""
    fits = float(np.abs(far).max(initial=0)) ** 2 * far.shape[1] < 2.0**62
    return [Decimal(int(total)) for total in ((far if fits else far.astype(object)) ** 2).sum(1)]


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Each vector of ``vectors(vec_id, embedding)`` on the directions of greatest spread.

    Entries count as whole numbers, the floor of 1024 times the entry plus
    100,000.  Returns one row per vector and direction: ``vec_id``,
    ``component`` (from 1, the direction of greatest spread), ``n`` (vectors in
    all), ``deviation`` (squared distance from the mean, times n squared,
    exact), ``whitened``, ``explained`` (the direction's share of all variance)
    and ``identity_error`` (the greatest difference between the covariance of
    the whitened vectors and the identity).

    Vectors that are null or empty or hold a null or non-finite entry take no
    part.  Repeated rows and rows without ``vec_id`` do.  Directions without
    spread have no rows, so equal vectors, one vector and an empty table give
    none.  All vectors must have one length.  Other columns are not read.
    """
    complete = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", "embedding").where(complete)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {WHITENED}"
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.values):
        return vectors.sparkSession.createDataFrame([], schema)
    many = len(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            far = _whole(batch["embedding"]) * fit.n - fit.sums
            row = np.repeat(np.arange(len(far)), many)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(far))),
                    pa.array(np.full(len(row), fit.n)),
                    pa.array(_exact_squares(far), pa.decimal128(38, 0)).take(pa.array(row)),
                    pa.array(fit.whitened(far).ravel()),
                    pa.array(np.tile(fit.values / fit.trace, len(far))),
                    pa.array(np.full(len(row), fit.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)
