"""Whitening against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm.whitening import OFFSET, SCALE, Whitening, product_sums, vector_sums

SCHEMA = "vec_id long, embedding array<double>, n string"


def frame(spark, vectors, parts=3):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


@pytest.mark.parametrize("spread", [0.3, 5e5])
def test_sums_and_map_equal_plain_arithmetic(spark, spread):
    vectors = (np.random.default_rng(5).normal(size=(150, 6)) * spread * [1, 2, 3, 0, .5, 1]).tolist()
    rows = frame(spark, vectors)
    x = np.floor(SCALE * np.array(vectors)).astype(np.int64) + OFFSET
    n, low, high, sums = vector_sums(rows, "embedding")
    assert (n, low.tolist(), high.tolist(), sums) == (150, x.min(0).tolist(), x.max(0).tolist(), x.sum(0).tolist())
    shifted = (x - low).astype(object)
    exact = shifted.T @ shifted
    found = product_sums(rows, "embedding", low, high)
    assert all(found.get((i, j), 0) == exact[i, j] for i in range(6) for j in range(i, 6))

    whitening = Whitening.fit(rows, components=4)
    got = rows.select("vec_id", whitening.transform(F.col("embedding")).alias("w")).orderBy("vec_id").collect()
    centred = (n * x.astype(object) - x.sum(0))
    assert [int(r.w.deviation) for r in got] == (centred**2).sum(axis=1).tolist()
    white = np.array([r.w.whitened for r in got])
    assert np.abs(white.T @ white / n - np.eye(4)).max() < 1e-9 and whitening.identity_error < 1e-9
    variance = np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True))[::-1]
    assert np.allclose(whitening.explained, variance[:4] / variance.sum())


def test_unusable_vectors_are_left_out(spark):
    good = [[0.0, 1.0], [1.0, 0.5], [0.5, 2.0], [0.5, 2.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [1.0, float("inf")], [1.0], [1.0, 2.0, 3.0]]
    rows = frame(spark, good + odd)
    whitening = Whitening.fit(rows)
    assert whitening.n == 4 and whitening.sums == np.floor(SCALE * np.array(good) + OFFSET).sum(0).tolist()
    got = rows.select("vec_id", whitening.transform(F.col("embedding")).alias("w")).where("w is not null").collect()
    assert sorted(r.vec_id for r in got) == [0, 1, 2, 3] and all(len(r.w.whitened) == 2 for r in got)


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        rows = frame(spark, vectors)
        whitening = Whitening.fit(rows)
        got = rows.select(whitening.transform(F.col("embedding")).alias("w")).where("w is not null").collect()
        assert whitening.identity_error == 0 and len(got) == whitening.n
        assert all((r.w.deviation, r.w.whitened) == (0, []) for r in got)
