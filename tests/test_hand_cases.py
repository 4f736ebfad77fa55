"""Small hand-worked cases with known answers, built in the test."""

import math

import pytest
from pyspark.sql import functions as F

from spendrisk.functions.columns import change_pct, payment_days, risk_band, safe_ratio, yes_no
from spendrisk.operators import alerts, analytics, evaluation, preprocess, trends
from spendrisk.operators.features import join_dimension
from spendrisk.sources.suppliers import ingest_suppliers


def test_change_pct_and_ratio(spark):
    df = spark.createDataFrame([(100.0, 10.0, 100.0, 50.0), (0.0, 5.0, 100.0, 0.0), (None, None, 100.0, None),
                                (100.0, None, None, None)], "prev double, chg double, f double, c double")
    got = df.select(change_pct("chg", "prev").alias("pct"), safe_ratio("f", "c").alias("r")).collect()
    assert [r["pct"] for r in got] == [0.1, 0.0, 0.0, None]
    assert [r["r"] for r in got][:3] == [2.0, None, None]


def test_payment_days_and_flags(spark):
    df = spark.createDataFrame([("45 days", "Yes"), ("2/10 net 30", "No"), ("on receipt", "yes"), (None, " No")],
                               "t string, f string")
    got = df.select(payment_days("t").alias("d"), yes_no("f").alias("y")).collect()
    assert [r["d"] for r in got] == [45, 2, None, None]
    assert [r["y"] for r in got] == [1, 0, None, None]


def test_first_supplier_line_wins_and_misses_keep_nulls(spark):
    raw = spark.createDataFrame(
        [(" A ", "Framework", 1), ("A", "T&M", 2), ("\tB\t", None, 3), ("   ", "Cost Plus", 4)],
        "supplier_id string, contract_type string, source_row bigint")
    for c in ("strategic_flag", "new_supplier_flag", "supplier_profile", "region", "payment_terms"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    raw = raw.withColumn("otif_pct", F.lit(float("nan"))).withColumn("avg_lead_time_days", F.lit(None).cast("int")) \
        .withColumn("quality_incidents_ytd", F.lit(None).cast("int"))
    dim = ingest_suppliers(raw)
    rows = {r["supplier_id"]: r for r in dim.collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["contract_type"] == "Framework"
    assert rows["A"]["otif_pct"] is None
    fact = spark.createDataFrame([("A", 1), ("C", 2)], "supplier_id string, n int")
    joined = {r["supplier_id"]: r for r in join_dimension(fact, dim, "supplier_id").collect()}
    assert joined["A"]["contract_type"] == "Framework" and joined["C"]["contract_type"] is None
    assert join_dimension(fact, dim, "supplier_id").count() == 2


def test_median_and_population_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    med = preprocess.fit_medians(df, ["x"])
    assert med.medians["x"] == 2.5 and med.non_null["x"] == 4
    df4 = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    scale = preprocess.fit_scaling(df4, preprocess.fit_medians(df4, ["x"]))
    assert scale.means["x"] == 4.0
    assert math.isclose(scale.stds["x"], 3.5355339, rel_tol=1e-6)


def test_mode_ties_and_unseen_categories(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    modes = preprocess.fit_modes(df, ["k"])
    assert modes.modes["k"] == "a"
    slots = preprocess.category_dictionary(df, modes).orderBy("slot").collect()
    assert [(r.slot, r.category) for r in slots] == [(1, "a"), (2, "b"), (3, "c")]
    scored = spark.createDataFrame([(None,), ("z",)], "k string").select(modes.filled("k").alias("k")).collect()
    assert [r["k"] for r in scored] == ["a", "z"]


def test_lead_time_buckets_keep_empty_ones(spark):
    rows = spark.createDataFrame([(30, 0.1), (31, 0.2), (120, 0.3), (121, 0.4)], "days_before_period int, p double")
    got = {r["bucket_order"]: r for r in analytics.lead_time_risk(rows).collect()}
    assert [got[i]["rows"] for i in range(1, 6)] == [1, 1, 0, 1, 1]
    assert got[3]["mean_p"] is None and got[1]["mean_p"] == 0.1


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.25,), (0.5,), (0.51,), (None,)], "m double")
    assert [r[0] for r in df.select(risk_band("m")).collect()] == ["Green", "Amber", "Red", "Unknown"]


def test_exposure_formulas(spark):
    view = spark.createDataFrame([("P1", 100.0, 0.25), ("P1", 300.0, 0.75)], "programme_id string, forecast_spend double, p double")
    exposure = analytics.programme_exposure(view).first()
    assert exposure["expected_at_risk_spend"] == 200.0
    assert analytics.at_risk_spend(view).first()["at_risk_spend"] == 250.0


def test_one_supplier_alert_is_amber(spark):
    rows = spark.createDataFrame([(85.0, 31, 2)], "otif_pct double, avg_lead_time_days int, quality_incidents_ytd int")
    got = {r["family"]: r for r in alerts.risk_alerts(rows.withColumn("p", F.lit(0.5))).collect()}
    assert got["supplier_delay_risk"]["hits"] == ["lead_time"]
    assert got["supplier_delay_risk"]["status"] == "Amber"
    assert got["demand_spike"]["status"] == "Green"


def test_trend_building(spark):
    monthly = spark.createDataFrame([("2025-01", 0.2), ("2025-02", 0.2), ("2025-03", 0.4)], "forecast_period string, p double")
    row = trends.trend_direction(monthly).first()
    assert math.isclose(row["recent_mean"], 0.26666667, rel_tol=1e-6)
    assert math.isclose(row["previous_mean"], 0.2) and row["direction"] == "building"


def test_calibration_buckets_and_constant_scores(spark):
    scores = [0, 0, 0, 0, 0, 0.1, 0.2, 0.3, 0.9, 1]
    df = spark.createDataFrame([(float(s), i % 2) for i, s in enumerate(scores)], "p double, y int")
    got = sorted((r["bucket"], r["rows"]) for r in evaluation.calibration(df).collect())
    assert got == [(1, 5), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1)]
    flat = spark.createDataFrame([(0.3, 0), (0.3, 1)], "p double, y int")
    assert evaluation.calibration(flat).count() == 0


def test_ranking_measures(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 0)], "p double, y int")
    assert math.isclose(evaluation.roc_auc(df).first()["roc_auc"], 0.583333, rel_tol=1e-5)
    assert math.isclose(evaluation.average_precision(df).first()["average_precision"], 0.5)
    assert math.isclose(evaluation.pr_curve(df).first()["pr_area"], 0.583333, rel_tol=1e-5)
    assert math.isclose(evaluation.brier_score(df).first()["brier"], 0.2545)
    roc = sorted((r["step"], r["fpr"], r["tpr"]) for r in evaluation.roc_curve(df).collect())
    assert roc[0] == (0, 0.0, 0.0) and roc[-1] == (4, 1.0, 1.0)


def test_watchlist_with_few_suppliers(spark):
    rows = spark.createDataFrame([("S1", 0.1), ("S2", 0.5), ("S3", 0.9)], "supplier_id string, p double")
    for c in ("commodity", "contract_type", "supplier_profile", "region"):
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    got = analytics.supplier_watchlist(rows, 5).collect()
    assert len(got) == 6
    lows = sorted((r["position"], r["supplier_id"]) for r in got if r["watch_group"] == "lowest")
    assert lows == [(1, "S1"), (2, "S2"), (3, "S3")]


def test_scope_filter_falls_back(spark):
    flagged = spark.createDataFrame([("P1", "UK", "T&M", "Stable", 0.4)],
                                    "programme_id string, region string, contract_type string, supplier_profile string, p double")
    got = analytics.scope_filter(flagged, region="Mars").collect()
    assert len(got) == 1 and got[0]["fell_back"] is True
    kept = analytics.scope_filter(flagged, region="UK").collect()
    assert kept[0]["fell_back"] is False


def test_approx_auc_falls_back_when_one_range_holds_both_classes(spark):
    rows = [(0.5, i % 2) for i in range(200)] + [(0.9, 1), (0.1, 0)]
    df = spark.createDataFrame(rows, "p double, y int")
    exact = evaluation.roc_auc(df).first()["roc_auc"]
    got = evaluation.approx_roc_auc(df, bins=1).first()["roc_auc_approx"]
    assert abs(got - exact) < 1e-12
