"""Role assessments: state codes and the numbers behind them, per scope.

Each assessment joins small per-scope aggregates (KPIs, alerts, trends,
outlooks) and applies fixed rules with ``when`` chains. With ``by`` set to a
key such as ``programme_id`` one job covers every scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.functions.columns import valid_period
from spendrisk.functions.ordering import _null_safe_join
from spendrisk.operators import alerts, analytics, trends


def _single_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the single row of ``right`` to every row of ``left`` by value."""
    row = right.first()
    out = left
    for c in right.columns:
        out = out.withColumn(c, F.lit(row[c] if row is not None else None).cast(right.schema[c].dataType))
    return out


def alert_summary(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per scope: each family's status and hits as columns, plus the Red families in order."""
    long = alerts.risk_alerts(rows, by)
    aggs = []
    for fam in alerts.FAMILIES:
        aggs += [
            F.max(F.when(F.col("family") == fam, F.col("status"))).alias(f"{fam}_status"),
            F.max(F.when(F.col("family") == fam, F.col("score"))).alias(f"{fam}_score"),
            F.max(F.when(F.col("family") == fam, F.col("hits"))).alias(f"{fam}_hits"),
        ]
    wide = long.groupBy(*by).agg(*aggs)
    red = F.array_compact(F.array(*[
        F.when(F.col(f"{fam}_status") == "Red", F.lit(fam)) for fam in alerts.FAMILIES
    ]))
    return wide.withColumn("red_alerts", red)


def _by_mean_risk(has: Column, high: str, middle: str, low: str) -> Column:
    """A state by mean risk; 'no_data' without usable rows."""
    m = F.col("mean_p")
    return F.when(~has, F.lit("no_data")).when(m >= 0.55, high).when(m >= 0.35, middle).otherwise(low)


def _lead_theme() -> Column:
    return (F.when(F.col("supplier_delay_risk_status") != "Green", F.lit("supplier_delay"))
            .when(F.col("cost_volatility_status") != "Green", F.lit("cost_volatility")).otherwise(F.lit("none")))


def _delivery_gap() -> Column:
    f, a = F.col("forecast_total"), F.col("actual_total")
    return F.coalesce((f > 0) & ((f - a) / f > 0.15), F.lit(False))


def _control_state(has: Column) -> Column:
    return (F.when(~has, F.lit("no_data")).when(F.col("mean_stability") < 0.45, "strained")
            .when(F.col("high_risk_share") >= 0.35, "mixed").otherwise("steady"))


def commercial_assessment(rows: DataFrame, dim_risk: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Exposure state, lead alert theme, best contract type and hotspots (one row)."""
    kpis = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"))
    alert = alert_summary(rows)
    extremes = {r["item"]: r["value"] for r in analytics.commercial_extremes(dim_risk, watchlist).collect()}
    out = _single_row_join(kpis, alert)
    has = F.col("n") > 0
    state, theme = _by_mean_risk(has, "elevated", "uneven", "contained"), _lead_theme()

    def item(name: str) -> Column:
        return F.when(has, F.lit(extremes.get(name)).cast("string"))

    return out.select(
        state.alias("state"), F.when(has, F.col("mean_p")).alias("mean_p"), F.when(has, theme).alias("lead_theme"),
        item("best_contract").alias("best_contract"), item("riskiest_profile").alias("riskiest_profile"),
        item("riskiest_commodity").alias("riskiest_commodity"), item("riskiest_supplier").alias("riskiest_supplier"),
    )


def cfo_assessment(view: DataFrame) -> DataFrame:
    """Affordability state, risk-adjusted exposure, concentration and delivery gap (one row)."""
    rows = analytics.usable(view)
    kpis = analytics.portfolio_kpis(rows)
    exposure = analytics.at_risk_spend(view).select("at_risk_spend", "at_risk_share", "top_programmes")
    out = _single_row_join(kpis, exposure)
    has = F.col("rows") > 0
    state = _by_mean_risk(has, "pressured", "narrowing", "intact")
    kept = ["mean_p", "at_risk_spend", "at_risk_share", "top_programmes", "forecast_total", "actual_total"]
    return out.select(state.alias("state"), *[F.when(has, F.col(c)).alias(c) for c in kept],
                      F.when(has, _delivery_gap()).alias("delivery_gap"))


def controls_assessment(rows: DataFrame, first_driver: str | None = None) -> DataFrame:
    """Control state, risk trend, first driver and the Red alert families (one row)."""
    kpis = analytics.portfolio_kpis(rows).select("rows", "mean_stability", "high_risk_share")
    trend = trends.trend_direction(rows).select(F.col("direction").alias("trend"))
    out = _single_row_join(_single_row_join(kpis, trend), alert_summary(rows).select("red_alerts"))
    has = F.col("rows") > 0
    return out.select(
        _control_state(has).alias("state"), F.when(has, F.col("mean_stability")).alias("mean_stability"),
        F.when(has, F.col("high_risk_share")).alias("high_risk_share"), F.when(has, F.col("trend")).alias("trend"),
        F.when(has, F.coalesce(F.col("red_alerts"), F.array().cast("array<string>"))).alias("red_alerts"),
        F.when(has, F.lit(first_driver).cast("string")).alias("first_driver"),
    )


def scope_extremes(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per scope: best and worst contract type, riskiest profile, commodity and supplier, each with its mean risk."""
    named = {"contract_type": F.lit("Unknown"), "supplier_profile": F.lit("Unknown"), "commodity": F.lit("Unknown"),
             "supplier_id": F.lit(None).cast("string")}
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.coalesce(F.col(c), missing).alias("category"))
                      for c, missing in named.items()])
    means = rows.select(*by, "p", F.inline(pairs)).groupBy(*by, "dimension", "category").agg(F.avg("p").alias("mean_p"))
    riskiest_first = Window.partitionBy(*by, "dimension").orderBy(F.col("mean_p").desc(), F.col("category").asc_nulls_last())
    ranked = means.withColumn("rank", F.row_number().over(riskiest_first))
    # The best contract type is chosen from those that the risk ranking lists.
    listed = (F.col("dimension") == "contract_type") & (F.col("rank") <= analytics.DEFAULT_DIMENSION_TOP)

    def riskiest(dimension: str) -> Column:
        return F.max(F.when((F.col("dimension") == dimension) & (F.col("rank") == 1), F.struct("mean_p", "category")))

    found = {
        "best_contract": F.min(F.when(listed, F.struct("mean_p", "category"))), "worst_contract": riskiest("contract_type"),
        "riskiest_profile": riskiest("supplier_profile"), "riskiest_commodity": riskiest("commodity"),
        "riskiest_supplier": riskiest("supplier_id"),
    }
    columns = [c for name, struct in found.items() for c in (struct["category"].alias(name), struct["mean_p"].alias(f"{name}_mean_p"))]
    return ranked.groupBy(*by).agg(*columns)


def scope_assessments(view: DataFrame, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """The commercial, finance and project-controls assessments of every scope.

    Each scope is judged by its own rows alone; one without a usable score has the
    state 'no_data' and nulls.
    """
    by = list(by)
    rows = analytics.usable(view)
    weighted = F.sum(F.col("forecast_spend") * F.col("p")).alias("at_risk_spend")
    out = view.groupBy(*by).agg(weighted, F.sum("forecast_spend").alias("all_spend"))
    for part in (analytics.portfolio_kpis(rows, by), alert_summary(rows, by), trends.scope_trends(rows, by),
                 scope_extremes(rows, by)):
        out = _null_safe_join(out, part, by, "left")
    has = F.col("rows").isNotNull()
    share = F.when(F.col("all_spend") > 0, F.col("at_risk_spend") / F.col("all_spend"))

    def kept(*columns: str) -> list[Column]:
        return [F.when(has, F.col(c)).alias(c) for c in columns]

    return out.withColumn("at_risk_share", share).select(
        *by, _by_mean_risk(has, "elevated", "uneven", "contained").alias("commercial_state"),
        F.when(has, _lead_theme()).alias("lead_theme"),
        *kept("best_contract", "riskiest_profile", "riskiest_commodity", "riskiest_supplier"),
        _by_mean_risk(has, "pressured", "narrowing", "intact").alias("cfo_state"),
        *kept("mean_p", "at_risk_spend", "at_risk_share", "forecast_total", "actual_total"),
        F.when(has, _delivery_gap()).alias("delivery_gap"), _control_state(has).alias("control_state"),
        *kept("mean_stability", "high_risk_share", "trend"),
        F.when(has, F.coalesce("red_alerts", F.array().cast("array<string>"))).alias("red_alerts"),
    )


# Budget pressure tests, in order: (name, condition on the KPI columns).
def _pressure_tests() -> list[tuple[str, Column]]:
    f, a, c = F.col("forecast_total"), F.col("actual_total"), F.col("committed_total")
    return [
        ("uncommitted_spend", (f > 0) & ((f - c) / f > 0.20)),
        ("spend_shortfall", (f > 0) & ((f - a) / f > 0.15)),
        ("low_commitment", F.col("mean_commitment_ratio") < 0.60),
        ("unstable_forecasts", F.col("mean_stability") < 0.45),
        ("overspend", F.col("mean_variance") < 0),
    ]


def director_assessment(rows: DataFrame, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Per scope: budget pressure points and the first two quoted, overall state,
    budget confidence, two leading alert families, trend, next-period warning."""
    by = list(by)
    kpis = analytics.portfolio_kpis(rows, by)
    alert = alert_summary(rows, by)
    monthly = trends.monthly_means(rows, "forecast_period", by)
    trend = trends.trend_from_months(monthly, by, min_months=3).select(*by, F.col("direction").alias("trend"))
    periods = rows.withColumn("__period", valid_period("forecast_period"))
    per_period = periods.filter(F.col("__period").isNotNull()).groupBy(*by, "__period").agg(F.avg("p").alias("pm"))
    outlook = per_period.groupBy(*by).agg(F.max_by("pm", "__period").alias("next_period_mean_p"))
    out = _null_safe_join(_null_safe_join(_null_safe_join(kpis, alert, by), _left(trend, kpis, by), by),
                          _left(outlook, kpis, by), by)
    tests = _pressure_tests()
    hits = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in tests]))
    out = out.withColumn("pressure_hits", hits).withColumn("budget_pressure", F.size("pressure_hits"))
    m, hs, bp = F.col("mean_p"), F.col("high_risk_share"), F.col("budget_pressure")
    state = (F.when((m >= 0.55) | (hs >= 0.45) | (bp >= 3), "pressured")
             .when((m >= 0.35) | (hs >= 0.25) | (bp >= 2), "exposed").otherwise("controlled"))
    confidence = F.when((bp >= 3) | (m >= 0.55), "low").when((bp >= 2) | (m >= 0.35), "moderate").otherwise("high")
    ranked = F.array(*[
        F.struct(
            (-F.col(f"{fam}_score")).alias("neg"), F.lit(i).alias("order"), F.lit(fam).alias("family"),
            F.col(f"{fam}_status").alias("status"), F.col(f"{fam}_hits").alias("hits"))
        for i, fam in enumerate(alerts.FAMILIES)
    ])
    live = F.filter(F.array_sort(ranked), lambda s: s["status"].isin("Red", "Amber"))
    nxt = F.col("next_period_mean_p")
    warning = F.when(nxt >= 0.55, "pressure_point").when(nxt >= 0.35, "watch").otherwise("none")
    return out.select(
        *by, "rows", "mean_p", "high_risk_share", "budget_pressure",
        F.slice("pressure_hits", 1, 2).alias("pressure_quoted"), state.alias("overall_state"),
        confidence.alias("budget_confidence"),
        F.transform(F.slice(live, 1, 2), lambda s: s["family"]).alias("leading_alerts"),
        F.slice(F.get(live, F.lit(0))["hits"], 1, 2).alias("leader_hits"),
        "trend", nxt.alias("next_period_mean_p"), warning.alias("next_period_warning"),
    )


def _left(table: DataFrame, keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """``table`` completed to every scope of ``keys`` (missing scopes get nulls)."""
    scopes = keys.select(*by)
    rest = [c for c in table.columns if c not in by]
    renamed = table
    for k in by:
        renamed = renamed.withColumnRenamed(k, f"__t_{k}")
    cond = None
    for k in by:
        c = scopes[k].eqNullSafe(renamed[f"__t_{k}"])
        cond = c if cond is None else cond & c
    return scopes.join(renamed, cond, "left").select(*by, *rest)
