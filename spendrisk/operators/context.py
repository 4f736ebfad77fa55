"""Briefing facts per role and scope, for a text-model prompt.

Scopes are every programme plus the whole portfolio ('ALL'). The facts come
from aggregates over all scopes at once and from a saved model run; each role picks
its named facts, nulls are skipped and numbers are written to two decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.columns import risk_band, valid_period
from spendrisk.functions.ordering import _null_safe_join
from spendrisk.operators import analytics, pca
from spendrisk.operators.assessments import alert_summary, scope_extremes
from spendrisk.sources.runs import SavedRun

# Facts each role is briefed on, in briefing order.
ROLE_FACTS = {
    "programme_director": ["rows", "mean_p", "high_risk_share", "next_period", "next_period_forecast", "next_period_mean_p",
                           "next_period_band", "forecast_total", "actual_total", "committed_total",
                           "mean_commitment_ratio", "mean_stability", "supplier_delay_risk_status",
                           "cost_volatility_status", "demand_spike_status", "model_factor", "model_roc_auc", "model_drivers"],
    "commercial_manager": ["rows", "suppliers", "mean_p", "high_risk_share", "best_contract", "worst_contract",
                           "riskiest_profile", "riskiest_commodity", "riskiest_supplier", "supplier_delay_risk_status",
                           "cost_volatility_status"],
    "cfo": ["forecast_total", "actual_total", "committed_total", "at_risk_spend", "at_risk_share", "mean_p", "riskiest_programmes"],
    "project_controls": ["rows", "mean_p", "mean_stability", "high_risk_share", "mean_revision", "mean_days_before",
                         "supplier_delay_risk_status", "cost_volatility_status", "demand_spike_status", "red_alert_count",
                         "model_drivers"],
}
EXTREMES = ["best_contract", "worst_contract", "riskiest_profile", "riskiest_commodity", "riskiest_supplier"]
MODEL_FACTS = ["model_factor", "model_roc_auc", "model_drivers"]
DRIVERS = 5


def next_period(rows: DataFrame, by: list[str]) -> DataFrame:
    """The latest readable period of each scope with its forecast total, mean risk and band."""
    periods = rows.withColumn("next_period", valid_period("forecast_period")).where("next_period is not null")
    each = periods.groupBy(*by, "next_period").agg(
        F.coalesce(F.sum("forecast_spend"), F.lit(0.0)).alias("next_period_forecast"), F.avg("p").alias("next_period_mean_p"))
    latest = each.groupBy(*by).agg(F.max(F.struct("next_period", "next_period_forecast", "next_period_mean_p")).alias("latest"))
    return latest.select(*by, "latest.*").withColumn("next_period_band", risk_band("next_period_mean_p"))


def model_facts(run: SavedRun) -> dict[str, str | float | None]:
    """What a saved model run says about the drivers of risk."""
    chosen, metrics = run.tables["selected_factor"].first(), run.metrics.first()
    number = int(chosen.component.removeprefix("PC"))
    drivers = pca.driver_ranking(run.tables["loadings"], number, DRIVERS).orderBy("rank").collect()
    return {"model_factor": chosen.feature, "model_roc_auc": metrics.roc_auc, "model_drivers": ", ".join(d.feature for d in drivers)}


def scope_facts(view: DataFrame, model: dict | None = None) -> DataFrame:
    """One row per scope with every fact any role needs. Those of a ``model`` are the same for all."""
    rows = analytics.usable(view)

    def block(by: list[str]) -> DataFrame:
        kpis = analytics.portfolio_kpis(rows, by)
        alerts = alert_summary(rows, by).select(
            *by, "supplier_delay_risk_status", "cost_volatility_status", "demand_spike_status",
            F.size("red_alerts").alias("red_alert_count"))
        weighted = F.when(F.col("forecast_spend").isNotNull() & F.col("p").isNotNull(),
                          F.col("forecast_spend") * F.col("p"))
        exposure = view.groupBy(*by).agg(F.sum(weighted).alias("at_risk_spend"),
                                         F.sum("forecast_spend").alias("__spend"))
        exposure = exposure.withColumn(
            "at_risk_share", F.when(F.col("__spend") > 0, F.col("at_risk_spend") / F.col("__spend"))).drop("__spend")
        extremes = scope_extremes(rows, by)
        named = [F.when(F.col(e).isNotNull(), F.format_string("%s (%.1f%%)", e, F.col(f"{e}_mean_p") * 100)).alias(e) for e in EXTREMES]
        extremes, period = extremes.select(*by, *named), next_period(rows, by)
        if by:
            out = _null_safe_join(_null_safe_join(kpis, alerts, by), exposure, by)
            out = _null_safe_join(_null_safe_join(out, extremes, by), period, by, "left")
            out = out.withColumn("riskiest_programmes", F.lit(None).cast("string"))
            return out.withColumn("scope", F.coalesce(F.col("programme_id"), F.lit("UNASSIGNED"))).drop(*by)
        out = kpis
        top = analytics.riskiest_programmes(rows).agg(F.array_sort(F.collect_list(F.struct("rank", "programme_id"))).alias("top"))
        top = top.select(F.array_join("top.programme_id", ", ").alias("riskiest_programmes"))
        for part in (alerts, exposure, extremes, period, top):
            row = part.first()
            for c in part.columns:
                out = out.withColumn(c, F.lit(row[c] if row else None).cast(part.schema[c].dataType))
        return out.withColumn("scope", F.lit("ALL"))

    facts = block(["programme_id"]).unionByName(block([]))
    model = model or {}
    return facts.select("*", *[F.lit(model.get(f)).cast("double" if f == "model_roc_auc" else "string").alias(f) for f in MODEL_FACTS])


def _text(c: Column, kind) -> Column:
    if kind in ("double", "float"):
        return F.format_string("%.2f", c)
    return c.cast("string")


def role_context(view: DataFrame, model: dict | None = None) -> DataFrame:
    """persona, scope, facts (ordered key/value pairs), context_text."""
    facts = scope_facts(view, model)
    types = dict(facts.dtypes)
    entries = []
    for persona, keys in ROLE_FACTS.items():
        for pos, key in enumerate(keys):
            entries.append(F.struct(F.lit(persona).alias("persona"), F.lit(pos).alias("pos"),
                                    F.lit(key).alias("key"), _text(F.col(key), types[key]).alias("value")))
    long = facts.select("scope", F.inline(F.array(*entries))).filter(F.col("value").isNotNull())
    grouped = long.groupBy("persona", "scope").agg(
        F.array_sort(F.collect_list(F.struct("pos", "key", "value"))).alias("__facts"))
    pairs = F.transform("__facts", lambda f: F.struct(f["key"].alias("key"), f["value"].alias("value")))
    text = F.array_join(F.transform("__facts", lambda f: F.concat(f["key"], F.lit(": "), f["value"])), "\n")
    return grouped.select("persona", "scope", pairs.alias("facts"), text.alias("context_text"))
