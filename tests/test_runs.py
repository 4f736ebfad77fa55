"""End-to-end runs: round trips, held-out accuracy and approximation bounds."""

import math

import pytest
from pyspark.sql import functions as F

from spendrisk.operators import analytics, evaluation
from spendrisk.plans import model_jobs, runs, scored_jobs
from spendrisk.session import output_dir
from spendrisk.sources.runs import RUN_TABLES, load_run
from spendrisk.sources.tables import read_forecast_revisions, read_scored_forecasts


def test_workflow_run_round_trips(spark, sf001):
    path = output_dir(spark, "workflow-test")
    metrics = runs.pca_linear_workflow_run(spark, sf001, output_path=path).collect()
    saved = load_run(spark, path)
    assert saved.target == "forecast_failed_flag"
    assert saved.metrics.collect() == metrics
    assert runs.reload_run(spark, sf001, path).collect() == metrics
    assert set(saved.tables) == set(RUN_TABLES)
    assert saved.tables["predictions"].count() == metrics[0]["test_rows"]
    expected_variance = model_jobs.pca_variance(spark, sf001).collect()
    assert sorted(saved.tables["variance"].collect()) == sorted(expected_variance)


def test_reload_names_a_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="variance"):
        load_run(spark, str(tmp_path / "no-run"))


def test_logistic_run_ranks_held_out_events(spark, sf001):
    row = runs.logistic_failure_model_run(spark, sf001).first()
    assert row["train_rows"] > row["test_rows"] > 0
    assert row["roc_auc"] > 0.7
    assert 0 < row["brier"] < 0.25


def test_raw_upload_is_scored_by_the_history_model(spark, sf001):
    raw = read_forecast_revisions(spark, sf001)
    scored = runs.score_upload(spark, sf001, raw)
    assert scored.select("score_source").distinct().collect()[0][0] == "model"
    stats = scored.agg(F.min("p").alias("lo"), F.max("p").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert 0 <= stats["lo"] <= stats["hi"] <= 1
    assert stats["n"] == model_jobs.clean_revisions(spark, sf001).count()
    unscored = read_scored_forecasts(spark, sf001).drop("predicted_failure_probability")
    assert runs.score_upload(spark, sf001, unscored).count() > 0


def test_upload_with_scores_keeps_them(spark, sf001):
    rows = runs.auto_score(spark, sf001)
    assert rows.filter(F.col("score_source") != "upload").count() == 0
    assert rows.count() == scored_jobs.scored_rows(spark, sf001).count()


def test_approximations_stay_within_their_bounds(spark, sf001):
    exact = scored_jobs.roc_auc(spark, sf001).first()["roc_auc"]
    approx = scored_jobs.approx_roc_auc(spark, sf001).first()["roc_auc_approx"]
    assert abs(exact - approx) <= 0.005
    rows = scored_jobs.scored_rows(spark, sf001).filter(F.col("y").isNotNull())
    for r in scored_jobs.approx_box_summary(spark, sf001).collect():
        values = sorted(x[0] for x in rows.filter(F.col("y") == r["y"]).select("p").collect())
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.001 * n + 1
    exact_sup = model_jobs.clean_revisions(spark, sf001).groupBy("programme_id").agg(
        F.count_distinct("supplier_id").alias("exact"))
    approx_sup = model_jobs.approx_programme_suppliers(spark, sf001)
    for r in exact_sup.join(approx_sup, "programme_id").collect():
        assert abs(r["suppliers_approx"] - r["exact"]) <= 0.05 * r["exact"]
    medians = {r["feature"]: r for r in model_jobs.impute_median(spark, sf001).collect()}
    for r in model_jobs.approx_impute_median(spark, sf001).collect():
        assert r["non_null"] == medians[r["feature"]]["non_null"]
        assert r["dropped"] == medians[r["feature"]]["dropped"]


def test_dashboard_refresh_falls_back_and_writes_every_table(spark, sf001):
    index = runs.dashboard_refresh(spark, sf001, region="Nowhere").collect()
    assert len(index) == len(runs.DASHBOARD_TABLES)
    assert all(r["fell_back"] for r in index)
    scoped = {r["table_name"]: r["rows"] for r in runs.dashboard_refresh(spark, sf001, region="UK").collect()}
    assert scoped["portfolio_kpis"] == 1


def test_kpis_per_programme_add_up(spark, sf001):
    total = scored_jobs.portfolio_kpis(spark, sf001).first()["rows"]
    per = scored_jobs.programme_kpis(spark, sf001).agg(F.sum("rows")).first()[0]
    assert per == total
    alerts = scored_jobs.programme_alerts(spark, sf001)
    assert alerts.count() == 3 * scored_jobs.programme_kpis(spark, sf001).count()


def test_exact_quartiles_against_numpy(spark, sf001):
    import numpy as np

    rows = analytics.usable(scored_jobs.scored(spark, sf001)).filter(F.col("y").isNotNull())
    got = {r["y"]: r for r in evaluation.box_summary(rows).collect()}
    for y, r in got.items():
        p = np.array([x[0] for x in rows.filter(F.col("y") == y).select("p").collect()])
        q1, med, q3 = np.percentile(p, [25, 50, 75])
        assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)


def test_csv_export_reads_back_typed(spark, sf001, tmp_path):
    from spendrisk.sources.tables import coerce_types, read_csv_text
    from spendrisk.sources import schemas

    path = str(tmp_path / "flagged")
    flagged = scored_jobs.threshold_scored(spark, sf001, export_path=path)
    back = read_csv_text(spark, path)
    assert back.count() == flagged.count()
    typed = coerce_types(back.withColumnRenamed("p", "predicted_failure_probability"), schemas.SCORED_FORECASTS)
    assert dict(typed.dtypes)["predicted_failure_probability"] == "double"
    assert dict(typed.dtypes)["revision_number"] == "int"
    original = sorted(r["p"] for r in flagged.select("p").collect())
    assert sorted(r[0] for r in typed.select("predicted_failure_probability").collect()) == original
    odd = spark.createDataFrame([("0.5", "NA", "2"), (" 0.25 ", "", "x")], "p string, spend string, rev string")
    got = coerce_types(odd.toDF("predicted_failure_probability", "forecast_spend", "revision_number"),
                       schemas.SCORED_FORECASTS).collect()
    picked = [(r["predicted_failure_probability"], r["forecast_spend"], r["revision_number"]) for r in got]
    assert picked == [(0.5, None, 2), (0.25, None, None)]
