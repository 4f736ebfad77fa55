"""Jobs over a scored forecast export (``scored_forecasts`` in a tables folder).

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a
lazy DataFrame (small statistics may be read on the way, never rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.operators import alerts, analytics, evaluation, trends
from spendrisk.session import output_dir
from spendrisk.sources.tables import read_scored_forecasts, write_csv

FLAGGED_COLUMNS = ["programme_id", "supplier_id", "commodity", "forecast_period", "revision_number",
                   "forecast_spend", "p", "y", "predicted_failure_flag"]


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored export as a view with ``p`` and ``y`` (NaN read as null)."""
    return analytics.scored_view(read_scored_forecasts(spark, tables_dir))


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a usable score."""
    return analytics.usable(scored(spark, tables_dir))


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a usable score and a 0/1 outcome."""
    return evaluation.valid_scores(scored(spark, tables_dir))


# --- evaluation -------------------------------------------------------------

def calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = scored(spark, tables_dir)
    return evaluation.calibration(evaluation.valid_scores(view), scored=analytics.usable(view))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_curve(labelled_rows(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.pr_curve(labelled_rows(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(labelled_rows(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(labelled_rows(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.average_precision(labelled_rows(spark, tables_dir))


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.brier_score(labelled_rows(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.confusion_matrix(labelled_rows(spark, tables_dir), threshold)


def classification_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.classification_report(labelled_rows(spark, tables_dir), threshold)


def model_evaluation_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.evaluation_by_scope(labelled_rows(spark, tables_dir), threshold)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.histogram(scored_rows(spark, tables_dir))


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.box_summary(scored_rows(spark, tables_dir))


def approx_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_box_summary(scored_rows(spark, tables_dir))


# --- upload handling ----------------------------------------------------------

def threshold_scored(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                     export_path: str | None = None) -> DataFrame:
    """Flag rows with a usable score and export them as CSV with a header."""
    flagged = analytics.threshold_scored(scored(spark, tables_dir), threshold).select(*FLAGGED_COLUMNS)
    path = export_path or output_dir(spark, "threshold_scored")
    write_csv(flagged, path)
    return flagged


def scope_filter(spark: SparkSession, tables_dir: str, programme: str | None = None, region: str | None = None,
                 contract_type: str | None = None, supplier_profile: str | None = None,
                 min_risk: float = 0.0) -> DataFrame:
    flagged = analytics.threshold_scored(scored(spark, tables_dir), 0.5)
    narrowed = analytics.scope_filter(flagged, programme, region, contract_type, supplier_profile, min_risk)
    return narrowed.select(*FLAGGED_COLUMNS, "fell_back")


def risk_points(spark: SparkSession, tables_dir: str, x: str = "forecast_spend",
                y: str = analytics.SCORE) -> DataFrame:
    return analytics.risk_points(scored(spark, tables_dir), x, y)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_values(scored(spark, tables_dir))


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.numeric_columns(read_scored_forecasts(spark, tables_dir))


# --- risk analytics -----------------------------------------------------------

def dimension_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dimension_risk(scored_rows(spark, tables_dir))


def group_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.group_risk(scored_rows(spark, tables_dir))


def risk_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.risk_matrix(scored_rows(spark, tables_dir))


def revision_fade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revision_fade(scored_rows(spark, tables_dir))


def lead_time_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.lead_time_risk(scored_rows(spark, tables_dir))


def monthly_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_risk(scored_rows(spark, tables_dir))


def latest_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_outlook(scored_rows(spark, tables_dir))


def programme_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.programme_exposure(scored_rows(spark, tables_dir))


def at_risk_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.at_risk_spend(scored(spark, tables_dir))


def spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.spend_trend(scored(spark, tables_dir))


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.portfolio_kpis(scored_rows(spark, tables_dir))


def programme_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.portfolio_kpis(scored_rows(spark, tables_dir), by=["programme_id"])


def risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.risk_alerts(scored_rows(spark, tables_dir))


def programme_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.risk_alerts(scored_rows(spark, tables_dir), by=["programme_id"])


def supplier_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three alert families for every supplier in one job (null is a group)."""
    return alerts.risk_alerts(scored_rows(spark, tables_dir), by=["supplier_id"])


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.trend_direction(scored_rows(spark, tables_dir))


def programme_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.programme_trends(scored_rows(spark, tables_dir))


def supplier_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.supplier_watchlist(scored_rows(spark, tables_dir))


def lower_risk_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scored_rows(spark, tables_dir)
    return analytics.lower_risk_options(analytics.dimension_risk(rows), analytics.portfolio_mean(rows))


def commercial_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scored_rows(spark, tables_dir)
    return analytics.commercial_extremes(analytics.dimension_risk(rows), analytics.supplier_watchlist(rows))


def riskiest_programmes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.riskiest_programmes(scored_rows(spark, tables_dir))


def top_risk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_risk_rows(scored_rows(spark, tables_dir))
