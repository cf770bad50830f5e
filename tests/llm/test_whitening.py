"""Whitening against the eigenvectors of a plainly computed covariance."""

import numpy as np
import pytest

from harvestlens.llm.bidiagonal import principal_directions
from harvestlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def whitened(corpus, rows, components=8, parts=5):
    table = corpus.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(parts)
    return whiten(table, components).collect()


def test_equals_a_plain_computation(corpus):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(0.05, 0.5, 12)).astype(np.float32)
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [])]
    found = whitened(corpus, list(enumerate(vectors.tolist())) + odd)
    assert len(found) == 400 * 8

    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    far = x * 400 - x.sum(0)
    values, directions = np.linalg.eigh((far / 400).T @ (far / 400) / 400)
    values, directions = values[::-1], directions[:, ::-1]
    want = (far / 400) @ directions[:, :8] / np.sqrt(values[:8])
    got = np.zeros((400, 8))
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 400 and row.deviation == int((far[row.vec_id] ** 2).sum())
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)


def test_vectors_without_spread(corpus):
    assert whitened(corpus, []) == []
    assert whitened(corpus, [(1, [0.5, 1.0])]) == []
    assert whitened(corpus, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]) == []
    line = whitened(corpus, [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [1.0, 1.0])])
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 6)) for r in line) == [(0, 1, 1.414214), (1, 1, 0.707107), (1, 1, 0.707107)]
    with pytest.raises(Exception, match="differ in length"):
        whitened(corpus, [(1, [0.5, 1.0]), (2, [0.5])])


def test_deviation_beyond_64_bits(corpus):
    found = whitened(corpus, [(1, [3e12, 0.0]), (2, [-3e12, 0.0])])
    entry = int(1024 * float(np.float32(3e12)))
    assert {int(r.deviation) for r in found} == {(2 * entry) ** 2}


@pytest.mark.parametrize("scale", [np.ones(20), np.logspace(0, -7, 20), np.repeat([3.0, 1.0, 0.0], [2, 8, 10])])
def test_directions_equal_the_singular_value_decomposition(scale):
    square = np.linalg.qr(np.random.default_rng(2).normal(size=(50, 20)) * scale, mode="r")
    values, directions = principal_directions(square, 20)
    want = np.linalg.svd(square, compute_uv=False) ** 2
    assert np.allclose(values, want[: len(values)], rtol=1e-10) and want[len(values) :].sum() < 1e-12 * want[0]
    assert np.allclose(directions @ directions.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(square.T @ square @ directions.T, directions.T * values, atol=1e-13 * want[0])


def test_equal_singular_values_get_different_directions():
    values, directions = principal_directions(np.diag([2.0, 3.0, 2.0, 2.0, 0.0]), 5)
    assert np.allclose(values, [9, 4, 4, 4]) and np.allclose(directions @ directions.T, np.eye(4))
