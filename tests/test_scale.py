"""Steps that must not move or merge more than they need, however many rows there are."""

import datetime

import numpy as np
from compare import rows_of_spark
from pyspark.sql import functions as F

from spendrisk.operators import features, preprocess
from spendrisk.sources.forecasts import ingest_revisions
from spendrisk.sources.tables import read_forecast_revisions


def test_medians_need_no_merged_sketches(spark, monkeypatch):
    monkeypatch.setattr(F, "percentile_approx", None)
    monkeypatch.setattr(preprocess, "BRACKET_VALUES", 20)
    rng = np.random.default_rng(1)
    columns = {"wide": np.exp(rng.normal(size=4000) * 30), "ties": np.repeat([-1.5, 0.0, -0.0, 2.5], 1000), "ends": np.repeat([-np.inf, 3.0, 4.0, np.inf], 1000)}
    df = spark.createDataFrame(list(zip(*[v.tolist() for v in columns.values()], strict=True)), list(columns))
    assert preprocess.fit_medians(df, list(columns)).medians == {f: float(np.median(v)) for f, v in columns.items()}


def test_revisions_are_shuffled_once_up_to_their_history(spark, sf001):
    clean = ingest_revisions(read_forecast_revisions(spark, sf001), by_event=True).clean
    plan = features.with_revision_history(clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert rows_of_spark(clean) == rows_of_spark(ingest_revisions(read_forecast_revisions(spark, sf001)).clean)


def test_categories_of_all_features_are_counted_in_one_scan(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("a", None), (None, 2)], "x string, y int")
    counts = preprocess.category_counts(rows, ["x", "y"])
    assert counts._jdf.queryExecution().executedPlan().toString().count("Scan") == 1
    assert sorted(map(tuple, counts.collect())) == [("x", "a", 2), ("x", "b", 1), ("y", "1", 2), ("y", "2", 1)]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    columns = [rng.normal(size=3001) * 10.0 ** rng.integers(-3, 6, 3001), rng.integers(-4, 5, 3001).astype(float)]
    rows = spark.createDataFrame([*zip(*(c.tolist() for c in columns), [None] * 3001, strict=True)], "a double, b double, c double")
    probs = [i / 10 for i in range(11)]
    found = preprocess.quantiles(rows, ["a", "b", "c"], probs)
    for f, c in zip("ab", columns, strict=True):
        np.testing.assert_allclose(found[f], np.quantile(c, probs), rtol=1e-12)
    assert found["c"] == []
