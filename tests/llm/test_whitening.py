"""Whitened vectors against a plain eigen-decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import whitening


def rows(spark, vectors, extra=()):
    return spark.createDataFrame([(i, v, "clash") for i, v in [*enumerate(vectors), *extra]],
                                 "vec_id long, embedding array<float>, deviation string").repartition(3)


def whitened(spark, frame, most=32):
    used, by = whitening.fit(frame, most)
    found = used.select("vec_id", whitening.whitened(F.col("embedding"), by).alias("w")).collect()
    return by, {r.vec_id: r.w for r in found}


def test_against_all_eigenvalues(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((700, 40)) * rng.uniform(0.05, 1, 40)).astype(np.float32)
    vectors[100:300] = vectors[0]  # many copies of one vector
    odd = [(9000, None), (9001, []), (9002, [float("nan")] * 40), (9003, [1.0] * 39 + [None]), (9004, [float("inf")] * 40), (9005, [1.0, 2.0])]
    by, found = whitened(spark, rows(spark, vectors.tolist(), odd))
    steps = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = steps - steps.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    assert by.n == 700 and by.explained == pytest.approx(values[::-1][:32] / values.sum(), rel=1e-9) and by.identity_error < 1e-9
    assert set(found) == set(range(700))
    places = np.array([found[i].whitened for i in range(700)])
    assert np.abs(np.abs(places) - np.abs((centred @ axes / np.sqrt(values))[:, ::-1][:, :32])).max() < 1e-6
    assert np.abs(places.T @ places / 700 - np.eye(32)).max() < 1e-9
    sums = steps.sum(axis=0)
    assert [found[i].deviation for i in range(700)] == [sum((700 * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in steps]


def test_flat_directions_have_no_component(spark):
    by, found = whitened(spark, rows(spark, [[1.0, 0.0, 2.0], [3.0, 0.0, 2.0], [5.0, 0.0, 2.0]]))
    assert by.variances == pytest.approx([64 ** 2 * 8 / 3]) and len(found[0].whitened) == 1
    by, found = whitened(spark, rows(spark, [[1.0, 2.0]] * 4))
    assert len(by.variances) == 0 and [list(x.whitened) for x in found.values()] == [[]] * 4
    assert whitening.fit(rows(spark, []))[1] is None


@pytest.mark.parametrize("values", [[3.0] * 20 + [1.0] * 20, [2.0 ** -i for i in range(40)], [1.0] + [0.0] * 39, [5.0]])
def test_no_eigenvalue_is_missed(values):
    axes, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    found, vectors = whitening.leading_components(axes * values @ axes.T, 32)
    expected = [v for v in values if v > whitening.NO_VARIANCE * sum(values)][:32]
    assert found == pytest.approx(expected, rel=1e-9) and np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert whitening.count_below(axes * values @ axes.T, 2.5) == sum(v < 2.5 for v in values)
