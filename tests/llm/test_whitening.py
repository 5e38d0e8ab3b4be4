"""Whitening against a dense eigenvalue solver, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fleetscope.llm.whitening import Inertia, fit_whitening, identity_error, leading_components, whiten

_random = np.random.default_rng(5)
_turn = np.linalg.qr(_random.standard_normal((48, 48)))[0]
SPECTRA = {
    "random": (lambda x: x.T @ x)(_random.standard_normal((90, 48))),
    "low rank": (lambda x: x.T @ x)(_random.standard_normal((7, 48))),
    "equal": _turn @ np.diag([3.0] * 40 + [1.0] * 8) @ _turn.T,
    "nearly equal": np.diag([1e6] + [1.0] * 20 + [1 - 1e-9] * 20),
    "steep": _turn @ np.diag(10.0 ** -np.arange(0, 12, 0.25)) @ _turn.T,
    "one": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_components_match_a_dense_solver(name):
    matrix = SPECTRA[name]
    values, vectors = leading_components(matrix, 32)
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > 1e-10 * want.sum()][:32]
    assert len(values) == len(want)
    assert np.abs(values - want).max() <= 1e-13 * want[0]
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    shifts = np.array([*(want + 1e-9 * want[0]), -1.0])
    assert Inertia(matrix).above(shifts).tolist() == [int((np.linalg.eigvalsh(matrix) > s).sum()) for s in shifts]


def test_rows_are_whitened(spark):
    x = _random.standard_normal((400, 12)) @ _random.standard_normal((12, 12)) + 1e6
    odd = [None, [], [1.0], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    rows = [(k, list(map(float, v)), "clash") for k, v in enumerate(x)] + [(None, list(map(float, x[0])), "clash")] + [(900, v, "clash") for v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)
    model = fit_whitening(table, components=5)
    got = whiten(table, model).collect()
    assert model.rows == len(got) == 401 and {r["vec_id"] for r in got} == {None, *range(400)}
    used = np.vstack([x, x[:1]])
    values, vectors = np.linalg.eigh(np.cov(used.T, bias=True))
    want = (used - used.mean(axis=0)) @ (vectors / np.sqrt(values))[:, ::-1][:, :5]
    made = np.array([r["whitened"] for r in sorted(got, key=lambda r: 400 if r["vec_id"] is None else r["vec_id"])])
    assert np.abs(np.abs(made) - np.abs(want)).max() < 1e-6
    assert np.abs(model.explained - values[::-1][:5] / values.sum()).max() < 1e-9
    assert identity_error(table, model) < 1e-9


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for rows, n in ((table, 2), (table.limit(0), 0)):
        model = fit_whitening(rows)
        assert (model.rows, len(model.values), identity_error(rows, model)) == (n, 0, 0.0)
        assert [r["whitened"] for r in whiten(rows, model).collect()] == [[]] * n
