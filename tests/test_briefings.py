"""The facts that each role is briefed on, worked out by hand. All rows are made up for the test."""

from pyspark.sql import functions as F

from data import tables
from spendrisk.operators import analytics, context
from spendrisk.plans import assessment_jobs, scored_jobs

ROWS = [
    # programme, supplier, contract, profile, commodity, period, spend, score
    ("P1", "S1", "Fixed", "Stable", "Steel", "2025-01", 100.0, 0.2),
    ("P1", "S1", "Fixed", "Stable", "Cable", "2025-02", 300.0, 0.4),
    ("P1", "S2", "T&M", "Volatile", "Steel", "2025-02", 100.0, 0.9),
    ("P1", "S2", "T&M", "Volatile", "Steel", "2025-13", 50.0, 0.9),
    ("P2", "S3", None, "Stable", "Cable", "2025-01\n", None, 0.6),
]


def test_facts_of_every_role(spark):
    names = ["programme_id", "supplier_id", "contract_type", "supplier_profile", "commodity", "forecast_period", "forecast_spend", "predicted_failure_probability"]
    made = spark.createDataFrame(ROWS, ", ".join(f"{n} {'double' if n in names[-2:] else 'string'}" for n in names))
    given = spark.read.parquet(f"{tables('odd')}/scored_forecasts.parquet").limit(0)
    view = analytics.scored_view(given.unionByName(made, allowMissingColumns=True))
    model = {"model_factor": "po_count", "model_roc_auc": 0.71, "model_drivers": "po_count, forecast_spend"}
    told = {(r.persona, r.scope): {f.key: f.value for f in r.facts} for r in context.role_context(view, model).collect()}
    assert len(told) == 4 * 3
    director = told["programme_director", "P1"]
    assert (director["next_period"], director["next_period_forecast"], director["next_period_mean_p"], director["next_period_band"]) == ("2025-02", "400.00", "0.65", "Red")
    assert (director["model_factor"], director["model_roc_auc"], director["model_drivers"]) == ("po_count", "0.71", "po_count, forecast_spend")
    assert "next_period" not in told["programme_director", "P2"]
    buyer = told["commercial_manager", "P1"]
    assert [buyer[k] for k in context.EXTREMES] == ["Fixed (30.0%)", "T&M (90.0%)", "Volatile (90.0%)", "Steel (66.7%)", "S2 (90.0%)"]
    assert told["commercial_manager", "P2"]["best_contract"] == "Unknown (60.0%)"
    assert told["cfo", "ALL"]["riskiest_programmes"] == "P1, P2" and "riskiest_programmes" not in told["cfo", "P1"]
    assert told["cfo", "P1"]["at_risk_spend"] == "275.00" and told["project_controls", "ALL"]["model_drivers"] == model["model_drivers"]


def test_portfolio_facts_equal_the_rankings(spark, sf001):
    extremes = {r.item: f"{r.value} ({r.mean_p * 100:.1f}%)" for r in scored_jobs.commercial_extremes(spark, sf001).collect()}
    rows = assessment_jobs.role_context(spark, sf001).where("scope = 'ALL'").select("persona", F.map_from_entries("facts").alias("facts")).collect()
    facts = {r.persona: r.facts for r in rows}
    assert {k: facts["commercial_manager"][k] for k in context.EXTREMES} == extremes
    outlook = scored_jobs.latest_outlook(spark, sf001).first()
    assert facts["programme_director"]["next_period"] == outlook.latest_period and facts["programme_director"]["next_period_band"] == outlook.band
    assert facts["programme_director"]["model_drivers"].count(",") == 4 and float(facts["programme_director"]["model_roc_auc"]) > 0.4
