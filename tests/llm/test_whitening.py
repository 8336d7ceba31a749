"""Whitened vectors against a direct eigendecomposition."""

import numpy as np

from tagseries.llm import whitening


def _expected(vectors, k):
    x = np.floor(np.array(vectors, float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :k] / np.sqrt(variances[:k])
    return ((n * x - sums) ** 2).sum(axis=1), white, variances[:k] / variances.sum()


def _check(spark, vectors, k=4):
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x int").repartition(3)
    got = whitening.whiten_vectors(docs, k).orderBy("vec_id", "component").toPandas()
    deviation, white, explained = _expected([np.float32(v) for v in vectors], k)
    found = got["whitened"].to_numpy().reshape(-1, k)
    assert np.allclose(found * np.sign((found * white).sum(axis=0)), white, atol=1e-9)
    assert (got["deviation"].to_numpy().reshape(-1, k) == deviation[:, None]).all()
    assert np.allclose(got["explained"][:k], explained, rtol=1e-9)
    assert got["identity_error"].max() < 1e-9


def test_short_vectors_are_solved_at_once(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((60, 5)) * [5, 4, 3, 2, 1]).tolist()
    _check(spark, vectors + vectors[:1] * 50)


def test_long_vectors_converge_through_the_filter(spark):
    rng = np.random.default_rng(1)
    _check(spark, (rng.standard_normal((400, 48)) * np.linspace(3, 1, 48)).tolist())


def test_fewer_directions_than_components(spark):
    vectors = [[float(i), 2.0 * i, 1.0] for i in range(5)]
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>")
    got = whitening.whiten_vectors(docs).collect()
    assert {r.component for r in got} == {1, 2, 3}
    assert all((r.whitened is None) == (r.component > 1) for r in got)


def test_unusable_vectors_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], [2.0, 1.0], [3.0, 3.5], None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1e38, 1.0], [1.0, 2.0, 3.0]]
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id int, embedding array<double>")
    assert {r.vec_id for r in whitening.whiten_vectors(docs).collect()} == {0, 1, 2}
    assert whitening.whiten_vectors(docs.limit(0)).count() == 0
    same = whitening.whiten_vectors(docs.where("vec_id = 0")).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, None)] * 2
