"""Whitened vectors against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from pinwheel.llm import whitening


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 0, 0], [1e6, 1, 1e-3, 0], [3, 3 - 1e-12, 2], list(range(1, 41)), [7]])
def test_spectrum_of_known_values(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (q * np.array(values, dtype=float)) @ q.T
    matrix = (matrix + matrix.T) / 2
    found = whitening.Spectrum(matrix, 32)
    wanted = sorted((v for v in values if v), reverse=True)[:32]
    assert np.allclose(found.values, wanted, rtol=1e-9)
    assert np.allclose(found.vectors @ found.vectors.T, np.eye(len(wanted)), atol=1e-12)
    assert np.allclose(matrix @ found.vectors.T, found.vectors.T * found.values, atol=1e-12 * max(values) * 40)


def test_negative_pivots_count_negative_eigenvalues():
    rng = np.random.default_rng(2)
    for n in (1, 2, 7, 30):
        matrix = rng.standard_normal((n, n))
        matrix += matrix.T
        np.fill_diagonal(matrix, 0)  # no single row is a usable pivot at first
        assert whitening.negative_pivots(matrix) == (np.linalg.eigvalsh(matrix) < -1e-12).sum()


def test_against_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).round(4)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [rows[0], (900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [math.nan] * 6, 1), (903, [math.inf] + [0.0] * 5, 1), (904, [1.0], 1), (905, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(4)
    got = whitening.whiten(df, spark).toPandas()

    x = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, onto = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ onto / np.sqrt(values))[:, ::-1]
    deviation = ((n * x - total) ** 2).sum(axis=1)
    assert len(got) == n * 6 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for component, rows_of in got.groupby("component"):
        rows_of = rows_of.drop_duplicates("vec_id").set_index("vec_id").sort_index()
        wanted = white[:300, component - 1]
        assert np.allclose(rows_of.whitened * np.sign(rows_of.whitened @ wanted), wanted, atol=1e-7)
        assert (rows_of.deviation == deviation[:300]).all()
        assert np.allclose(rows_of.explained, values[::-1][component - 1] / values.sum())


def test_nothing_to_whiten(spark):
    equal = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert whitening.whiten(equal, spark).count() == 0
    assert whitening.whiten(equal.limit(0), spark).schema.names == whitening.whiten(equal.limit(1), spark).schema.names
