"""Whitening against numpy's own decomposition, with equal and clustered eigenvalues."""

import numpy as np
import pytest

from revledger.llm.jobs import whitened_vectors
from revledger.llm.whitening import eigenvectors, fit_whitening, whitened


def symmetric(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 50, 40),
        [5.0] * 3 + [2.0] * 4 + [0.0] * 3,
        [3 + 1e-9, 3, 3 - 1e-9, 1, 1 - 1e-8, 1e-5, 0],
        np.concatenate([1 + np.arange(20) * 1e-8, [7, 9]]),
        1e6 + np.arange(12) * 1e-3,
        [0.0, 0.0],
        [4.0],
        1e-30 * np.arange(5),
    ],
)
def test_eigenvectors_reach_double_precision(values):
    a = symmetric(np.array(values, float))
    found, x = eigenvectors(a)
    size = max(np.abs(a).max(), 1e-300)
    assert np.allclose(found, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * size)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 1e-13 * size * len(a)


def vectors(spark, rows):
    """Vectors with extra columns named like those of the operator."""
    return spark.createDataFrame(
        [(i, v, 1, "w") for i, v in rows], "vec_id long, embedding array<float>, pos int, whitened string"
    ).repartition(3)


def sample(n=300, width=12, seed=3):
    draw = np.random.default_rng(seed)
    x = draw.standard_normal((n, width)) * np.linspace(0.1, 2, width) @ draw.standard_normal((width, width))
    return [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]


def odd_rows():
    return [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11), (904, [])]


def test_whitened_vectors_are_uncorrelated(spark):
    rows = vectors(spark, sample() + odd_rows())
    (model,) = fit_whitening(rows).values()
    found = {r["vec_id"]: r["whitened"] for r in whitened(rows, model).collect()}
    assert set(found) == set(range(300))
    w = np.array(list(found.values()))
    assert w.shape[1] == 8
    assert np.abs(w.T @ w / len(w) - np.eye(8)).max() < 1e-10
    assert model.identity_error < 1e-10


def test_job_matches_numpy(spark, tmp_path):
    rows = sample() + [(300, [0.25] * 12), (300, [0.25] * 12)] + odd_rows()
    vectors(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = [(i, v) for i, v in rows if i < 900]
    x = np.floor(1024 * np.array([v for _, v in kept], float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    c = x - sums / n
    values, components = np.linalg.eigh(c.T @ c / n)
    values, components = values[::-1], components[:, ::-1]
    expected = c @ components / np.sqrt(values)
    deviation = np.square(n * x - sums).sum(1)

    found = whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(found) == 8 * n
    assert (found["n"] == n).all() and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-8
    by_row = found.sort_values(["vec_id", "component"])
    assert by_row["deviation"].tolist() == np.repeat(deviation, 8).tolist()
    for k in range(8):
        mine = by_row[by_row["component"] == k + 1]
        got = mine["whitened"].to_numpy()
        sign = np.sign(got[0] * expected[0, k])
        assert np.allclose(got * sign, expected[:, k], atol=1e-9)
        assert np.allclose(mine["explained"], values[k] / values.sum(), rtol=1e-10)


def test_few_empty_and_mixed_vectors(spark, tmp_path):
    same = vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert len(fit_whitening(same)[2].variances) == 0
    assert [r["whitened"] for r in whitened(same, fit_whitening(same)[2]).collect()] == [[], []]

    mixed = vectors(spark, [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0]), (4, [3.0])])
    assert {w: len(m.variances) for w, m in fit_whitening(mixed).items()} == {1: 1, 2: 1}

    vectors(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_vectors(spark, str(tmp_path)).count() == 0
