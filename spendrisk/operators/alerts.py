"""Rule-based alert families over scored rows, overall or per group in one job.

Means are over rows (not suppliers) with a non-null value; a missing column,
a null mean or a zero denominator is not a hit, and the divisor stays 3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.columns import change_pct

FAMILIES = ["supplier_delay_risk", "cost_volatility", "demand_spike"]

# Alert thresholds, per family and test: (test name, statistic, comparison, limit).
ALERT_TESTS = {
    "supplier_delay_risk": [
        ("otif", "mean_otif", "<", 85.0),
        ("lead_time", "mean_lead_time", ">", 30.0),
        ("quality", "mean_quality", ">", 2.0),
    ],
    "cost_volatility": [
        ("stability", "mean_stability", "<", 0.5),
        ("change_pct", "mean_abs_change_pct", ">", 0.3),
        ("direction", "direction_share", "<", 0.6),
    ],
    "demand_spike": [
        ("change_count", "mean_change_count", ">", 5.0),
        ("scope_churn", "mean_scope_churn", ">", 1.5),
        ("change_impact", "mean_change_impact", ">", 1.5),
    ],
}


def _avg(rows: DataFrame, column: str | Column, alias: str) -> Column:
    if isinstance(column, str) and column not in rows.columns:
        return F.lit(None).cast("double").alias(alias)
    c = F.col(column) if isinstance(column, str) else column
    return F.avg(c.cast("double")).alias(alias)


def alert_statistics(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The nine statistics behind the tests, per group, in one aggregate."""
    has_change = "forecast_change" in rows.columns and "previous_forecast_spend" in rows.columns
    pct = F.abs(change_pct("forecast_change", "previous_forecast_spend")) if has_change else None
    direction = F.col("forecast_change_direction") if "forecast_change_direction" in rows.columns else F.lit(None)
    stats = rows.groupBy(*by).agg(
        _avg(rows, "otif_pct", "mean_otif"),
        _avg(rows, "avg_lead_time_days", "mean_lead_time"),
        _avg(rows, "quality_incidents_ytd", "mean_quality"),
        _avg(rows, "forecast_stability_score", "mean_stability"),
        (F.avg(pct) if pct is not None else F.lit(None).cast("double")).alias("mean_abs_change_pct"),
        F.count_if(direction == "UP").alias("ups"),
        F.count_if(direction == "DOWN").alias("downs"),
        _avg(rows, "programme_change_count", "mean_change_count"),
        _avg(rows, "programme_scope_churn_index", "mean_scope_churn"),
        _avg(rows, "programme_change_impact_index", "mean_change_impact"),
    )
    moves = F.col("ups") + F.col("downs")
    return stats.withColumn(
        "direction_share", F.when(moves > 0, F.greatest("ups", "downs") / moves)
    )


def _hit(stat: str, op: str, limit: float) -> Column:
    c = F.col(stat)
    test = c < limit if op == "<" else c > limit
    return F.coalesce(test, F.lit(False))


def risk_alerts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Three rows per group: family, score (hits / 3), status, hits in test order."""
    stats = alert_statistics(rows, by)
    families = []
    for family in FAMILIES:
        names = [F.when(_hit(stat, op, limit), F.lit(name)) for name, stat, op, limit in ALERT_TESTS[family]]
        families.append(F.struct(F.lit(family).alias("family"), F.array_compact(F.array(*names)).alias("hits")))
    long = stats.select(*by, F.inline(F.array(*families)))
    n = F.size("hits")
    return long.select(
        *by,
        "family",
        (n / 3.0).alias("score"),
        F.when(n >= 2, F.lit("Red")).when(n == 1, F.lit("Amber")).otherwise(F.lit("Green")).alias("status"),
        "hits",
    )
