"""Search and whitening of vectors against NumPy over small made-up tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendrisk.llm import search, whitening


@pytest.fixture(scope="module")
def vectors(spark):
    draw = random.Random(3)
    good = [[draw.gauss(0, 0.3) for _ in range(20)] for _ in range(150)]
    # Ties: vectors that occur more than once, some a great many times.
    good += good[:10] + [good[4]] * 40
    odd = [None, [], [0.0] * 20, [math.nan] * 20, [None] * 20, [1.0, 2.0], [0.5, 2.0], [math.inf] * 20]
    return spark.createDataFrame(list(enumerate(good + odd)), "vec_id long, embedding array<float>").withColumn("score", F.lit("x")).repartition(5)


def usable(vectors, size):
    rows = {r.vec_id: r.embedding for r in vectors.collect()}
    return {i: np.array(v, np.float64) for i, v in rows.items() if v and None not in v and len(v) == size and np.isfinite(v).all()}


@pytest.mark.parametrize("shard_rows, stride", [(8192, 2048), (40, 7)])
def test_best_products_match_all_pairs(vectors, monkeypatch, shard_rows, stride):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(search, "BLOCK_QUERIES", shard_rows)
    found = [search.Shard(np.arange(len(x)), x) for x in [np.floor(256 * np.stack(list(usable(vectors, 20).values())))]]
    monkeypatch.setattr(search, "STRIDE", stride)
    expected = set()
    for size in (20, 2):
        whole = {i: np.floor(256 * v).astype(int) for i, v in usable(vectors, size).items()}
        for own in (i for i in whole if i % 3 == 0):
            best = sorted((-int(whole[own] @ v), i) for i, v in whole.items() if i != own)[:5]
            expected |= {(own, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
            if size == 20:
                ids, scores = found[0].search(-1, whole[own].astype(float), 3)
                assert len(ids) == 3 and (np.diff(scores) <= 0).all()
    got = search.top_products(vectors, vectors.where("vec_id % 3 = 0")).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_large_numbers_stay_exact(spark):
    rows = [(0, [2.0**20, 1.0]), (1, [2.0**20, 2.0**-8]), (2, [2.0**20, 0.0]), (3, [2.0**20, 2.0**-8])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search.top_products(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score - 2**56) for r in got] == [(1, 256), (3, 256), (2, 0)]


def test_no_vectors(vectors):
    none = vectors.where("false")
    assert search.top_products(none, none).count() == 0
    assert search.top_products(vectors, none).count() == 0
    assert whitening.whiten(none).count() == 0


def test_whitened_values_match_numpy(vectors):
    whole = {i: np.floor(64 * v).astype(int) for i, v in usable(vectors, 20).items()}
    fit = np.unique(np.stack(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    got = {}
    for r in whitening.whiten(vectors, 6).where("n > 5").collect():
        got.setdefault(r.vec_id, []).append(r)
    assert got.keys() == whole.keys()
    for i, rows in got.items():
        rows.sort(key=lambda r: r.component)
        expected = (whole[i] - sums / n) @ turn[:, :6] / np.sqrt(values[:6])
        assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-9)
        assert np.allclose([r.explained for r in rows], values[:6] / values.sum())
        assert {int(r.deviation) for r in rows} == {int(((n * whole[i] - sums) ** 2).sum())}
        assert rows[0].n == n and rows[0].identity_error < 1e-9


def test_polarised_covariance_is_exact():
    # Large values with small differences, where squares before centring would lose all digits.
    rows = np.array([[10**12 + a, 10**12 - a * b, b] for a in range(-3, 4) for b in range(3)], np.int64)
    centre = rows.sum(axis=0) // len(rows)
    centred = rows - centre
    found = whitening.polarise(len(rows), [int(v) for v in centred.sum(axis=0)], [int(v) for v in whitening.pair_squares(centred)])
    assert np.allclose(found, np.cov(centred.T.astype(float), bias=True), rtol=1e-14)
    huge = np.array([[2**40, -(2**41)], [3, 5]])
    assert int(whitening.pair_squares(huge)[1]) == 2**82 + 25


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(3)], "vec_id long, embedding array<float>")
    got = whitening.whiten(df).collect()
    assert len(got) == 6 and {(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in got} == {(None, 0.0, None, 0)}
