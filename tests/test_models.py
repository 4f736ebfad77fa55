"""Models against independent NumPy computations, and split invariants."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendrisk.operators import features, linear, pca, preprocess
from spendrisk.plans import model_jobs


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return model_jobs.prepared_revisions(spark, sf001)


def test_pca_matches_numpy(spark, sf001, prepared):
    fit = model_jobs.pca_fit(spark, sf001)
    feats = fit.features
    x = prepared.select(*[F.col(f).cast("double") for f in feats]).toPandas().to_numpy(dtype=float)
    med = np.nanmedian(x, axis=0)
    x = np.where(np.isnan(x), med, x)
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / np.where(std > 0, std, 1.0)
    values, vectors = np.linalg.eigh(z.T @ z / len(z))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    ratios = values / values.sum()
    assert np.allclose(fit.ratios, ratios, atol=1e-9)
    for j in range(fit.kept):
        gap = min(abs(values[j] - values[i]) for i in range(len(values)) if i != j)
        if gap < 1e-6:
            continue
        v = vectors[:, j] * np.sign(vectors[np.argmax(np.abs(vectors[:, j])), j])
        assert np.allclose(fit.components[:, j], v, atol=1e-6)
    assert np.allclose(fit.components.T @ fit.components, np.eye(fit.kept), atol=1e-9)
    means = pca.scores(prepared, fit).select(
        *[F.avg(F.col("scores")[j]).alias(f"m{j}") for j in range(fit.kept)]).first()
    assert all(abs(means[f"m{j}"]) < 1e-9 for j in range(fit.kept))


def test_selected_factor_is_most_correlated(spark, sf001, prepared):
    fit = model_jobs.pca_fit(spark, sf001)
    chosen = model_jobs.factor(spark, sf001)
    scored = pca.scores(prepared, fit).filter(F.col("y").isNotNull()).toPandas()
    s = np.vstack(scored["scores"].to_numpy())
    y = scored["y"].to_numpy(dtype=float)
    corr = [np.corrcoef(s[:, j], y)[0, 1] for j in range(fit.kept)]
    best = int(np.argmax(np.abs(corr)))
    assert chosen.component == f"PC{best + 1}"
    assert math.isclose(chosen.correlation, corr[best], rel_tol=1e-6)
    assert chosen.feature == fit.features[int(np.argmax(np.abs(fit.components[:, best])))]


def test_linear_fit_matches_least_squares(spark, sf001, prepared):
    rows, fit = model_jobs.linear_model(spark, sf001)
    train = rows.filter(F.col("split") == "train").select("__x", "__y").toPandas()
    slope, intercept = np.polyfit(train["__x"], train["__y"], 1)
    assert math.isclose(fit.slope, slope, rel_tol=1e-7) and math.isclose(fit.intercept, intercept, rel_tol=1e-7)
    scored = linear.score_linear(rows, fit).toPandas()
    assert scored["prediction"].between(0, 1).all()
    assert len(scored) == fit.test_rows


def newton_logistic(x, y, iters=50):
    """Minimise 0.5 |w|^2 + sum c_y logloss with an unpenalised intercept."""
    n = len(y)
    c = np.where(y == 1, n / (2.0 * y.sum()), n / (2.0 * (n - y.sum())))
    a = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(a.shape[1])
    pen = np.ones(a.shape[1])
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (c * (p - y)) + pen * w
        hess = (a * (c * p * (1 - p))[:, None]).T @ a + np.diag(pen)
        w -= np.linalg.solve(hess, grad)
    return w


def test_feature_sets_exclude_outcomes():
    for mode in ("full", "stability-only"):
        for name, feats in features.feature_sets(mode).items():
            assert not set(feats) & features.NEVER_FEATURES
    assert features.feature_sets("stability-only")["categorical"] == []


def test_covariances_of_large_and_constant_values(spark):
    rng = np.random.default_rng(8)
    x = np.column_stack([1e9 + rng.normal(size=3000), rng.normal(size=3000), np.full(3000, 0.1)])
    rows = spark.createDataFrame([(*r, 1) for r in x.tolist()], "a double, b double, c double, y int").repartition(5)
    medians = preprocess.fit_medians(rows, ["a", "b", "c"])
    n, means, cov = preprocess.moments(rows, [F.col(f) - medians.medians[f] for f in "abc"])
    assert n == 3000 and np.allclose(cov, np.cov(x.T, ddof=0), atol=1e-9) and cov[2, 2] == 0
    # A label that never changes goes with no component.
    fit = pca.fit_pca(rows, ["a", "b", "c"], 3)
    assert pca.select_factor(rows, fit, "y").correlation is None
