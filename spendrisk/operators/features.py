"""Derived revision columns and the model-ready (prepared) revisions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.functions.columns import change_pct, parse_day, period_start, safe_ratio, strip_space
from spendrisk.functions.ordering import BROADCAST_MAX_ROWS, small_side
from spendrisk.sources.suppliers import JOINED_COLUMNS

KEY = ["event_id", "forecast_version_date"]

# Feature sets in their fixed order. Outcome columns (actual spend, variance,
# absolute error, actual minus committed, the label) and keys are never features.
PCA_FEATURES = [
    "forecast_spend",
    "revision_number",
    "previous_forecast_spend",
    "forecast_change",
    "forecast_stability_score",
    "days_before_period",
    "committed_spend",
    "commitment_ratio",
    "po_count",
    "programme_change_count",
    "programme_scope_churn_index",
    "programme_change_impact_index",
    "forecast_version_month",
    "forecast_version_quarter",
    "forecast_period_month",
    "forecast_change_pct",
    "forecast_to_committed_ratio",
]
NUMERIC_FEATURES = PCA_FEATURES + [
    "otif_pct",
    "avg_lead_time_days",
    "quality_incidents_ytd",
    "payment_terms_days",
    "strategic_flag_num",
    "new_supplier_flag_num",
]
CATEGORICAL_FEATURES = [
    "programme_id",
    "commodity",
    "supplier_id",
    "forecast_period",
    "forecast_change_direction",
    "confidence_band",
    "contract_type",
    "supplier_profile",
    "region",
    "payment_terms",
]
STABILITY_ONLY = ["forecast_stability_score"]
NEVER_FEATURES = {
    "forecast_failed_flag",
    "actual_spend",
    "variance",
    "absolute_error",
    "actual_minus_committed",
    "forecast_period_end_date",
    "period_end_date",
    "event_id",
}
TARGET = "forecast_failed_flag"


def feature_sets(mode: str = "full") -> dict[str, list[str]]:
    """The ordered feature lists of each model for a feature mode."""
    if mode == "full":
        return {"pca": list(PCA_FEATURES), "numeric": list(NUMERIC_FEATURES), "categorical": list(CATEGORICAL_FEATURES)}
    if mode == "stability-only":
        return {"pca": list(STABILITY_ONLY), "numeric": list(STABILITY_ONLY), "categorical": []}
    raise ValueError(f"unknown feature mode {mode!r}; use 'full' or 'stability-only'")


def usable_features(columns: list[str], wanted: list[str], target: str = TARGET) -> list[str]:
    """``wanted`` features present in ``columns``, never the target or an outcome column."""
    present = set(columns)
    return [c for c in wanted if c in present and c != target and c not in NEVER_FEATURES]


def outcome_expressions(threshold: float = 0.176) -> list:
    """Signed error, absolute error and the rule-based failure flag as columns."""
    variance = F.col("actual_spend") - F.col("forecast_spend")
    abs_err = F.abs(variance)
    rule = (
        F.when(abs_err.isNull(), F.lit(None))
        .when(F.col("actual_spend") == 0, F.when(abs_err > 0, 1).otherwise(0))
        .when(F.try_divide(abs_err, F.col("actual_spend")) > threshold, 1)
        .otherwise(0)
    )
    return [variance.alias("variance"), abs_err.alias("absolute_error"), rule.cast("int").alias("rule_failed_flag")]


def outcome_columns(clean: DataFrame, threshold: float = 0.176) -> DataFrame:
    """Signed error, absolute error and the rule-based failure flag per revision."""
    return clean.select(*KEY, *outcome_expressions(threshold))


def with_revision_history(clean: DataFrame) -> DataFrame:
    """Adds revision number, previous forecast, change, direction and stability.

    The window is per event (a handful of revisions), so no task ever holds
    more than one event's rows.
    """
    w = Window.partitionBy("event_id").orderBy("forecast_version_date")
    prev = F.lag("forecast_spend").over(w)
    out = clean.withColumn("revision_number", F.row_number().over(w).cast("int")).withColumn(
        "previous_forecast_spend", prev
    )
    change = F.col("forecast_spend") - F.col("previous_forecast_spend")
    out = out.withColumn("forecast_change", change)
    direction = (
        F.when(F.col("forecast_change") > 0, F.lit("UP"))
        .when(F.col("forecast_change") < 0, F.lit("DOWN"))
        .when(F.col("forecast_change") == 0, F.lit("FLAT"))
    )
    stability = F.when(
        F.col("forecast_change").isNotNull(), safe_ratio(F.abs(F.col("forecast_change")), "forecast_spend")
    )
    return out.withColumn("forecast_change_direction", direction).withColumn("forecast_stability_score", stability)


def revision_history(clean: DataFrame) -> DataFrame:
    return with_revision_history(clean).select(
        *KEY,
        "revision_number",
        "previous_forecast_spend",
        "forecast_change",
        "forecast_change_direction",
        "forecast_stability_score",
    )


def commitment_expressions():
    period_end = F.last_day(period_start("forecast_period"))
    return [
        period_end.alias("period_end_date"),
        F.datediff(period_end, F.col("forecast_version_date")).cast("int").alias("days_before_period"),
        safe_ratio("committed_spend", "forecast_spend").alias("commitment_ratio"),
        (F.col("actual_spend") - F.col("committed_spend")).alias("actual_minus_committed"),
    ]


def commitment_columns(clean: DataFrame) -> DataFrame:
    """Period end, lead time in days, commitment ratio, actual minus committed."""
    return clean.select(*KEY, *commitment_expressions())


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join adding only dimension columns the fact lacks.

    The dimension is broadcast only after its row count is checked against
    ``max_broadcast_rows``; beyond it the join is a shuffle join, which
    adaptive execution splits when one key is hot.
    """
    extra = [c for c in dim.columns if c != key and c not in fact.columns]
    return fact.join(small_side(dim.select(key, *extra), max_broadcast_rows), on=key, how="left")


def calendar_and_ratio_features() -> list:
    """Features that a row's own dates and amounts give, whatever their source."""
    return [
        F.month("forecast_version_date").alias("forecast_version_month"),
        F.quarter("forecast_version_date").alias("forecast_version_quarter"),
        F.month(period_start("forecast_period")).alias("forecast_period_month"),
        change_pct("forecast_change", "previous_forecast_spend").alias("forecast_change_pct"),
        safe_ratio("forecast_spend", "committed_spend").alias("forecast_to_committed_ratio"),
    ]


def upload_features(upload: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Uploaded forecast rows with calendar and ratio features and supplier attributes.

    Derived columns of the upload, such as its revision numbers, are taken as given,
    and every row stays.
    """
    dated = upload.withColumns({"supplier_id": strip_space("supplier_id"),
                                "forecast_version_date": parse_day("forecast_version_date")})
    featured = dated.select("*", *calendar_and_ratio_features())
    return join_dimension(featured, suppliers.select("supplier_id", *JOINED_COLUMNS), "supplier_id")


def prepare_features(clean: DataFrame, suppliers: DataFrame | None = None) -> DataFrame:
    """Clean revisions plus history, commitment, calendar and ratio features and
    supplier attributes. Steps whose inputs are missing are skipped (see
    ``missing_inputs``)."""
    base = clean.drop("source_file", "loaded_at")
    hist = with_revision_history(base)
    out = hist.select(
        *hist.columns,
        *commitment_expressions(),
        (F.col("actual_spend") - F.col("forecast_spend")).alias("variance"),
        F.abs(F.col("actual_spend") - F.col("forecast_spend")).alias("absolute_error"),
        *calendar_and_ratio_features(),
    )
    if suppliers is not None and "supplier_id" in suppliers.columns:
        dim = suppliers.select("supplier_id", *[c for c in JOINED_COLUMNS if c in suppliers.columns])
        out = join_dimension(out, dim, "supplier_id")
    return out.select(*[c for c in PREPARED_COLUMNS if c in out.columns])


PREPARED_COLUMNS = [
    "event_id", "programme_id", "supplier_id", "commodity", "forecast_period", "forecast_version_date",
    "forecast_spend", "actual_spend", "forecast_failed_flag", "forecast_period_end_date", "confidence_band",
    "committed_spend", "po_count", "programme_change_count", "programme_scope_churn_index",
    "programme_change_impact_index", "revision_number", "previous_forecast_spend", "forecast_change",
    "forecast_change_direction", "forecast_stability_score", "period_end_date", "days_before_period",
    "commitment_ratio", "actual_minus_committed", "variance", "absolute_error", "forecast_version_month",
    "forecast_version_quarter", "forecast_period_month", "forecast_change_pct", "forecast_to_committed_ratio",
    *JOINED_COLUMNS,
]


def missing_inputs(prepared: DataFrame) -> list[str]:
    """Prepared columns that could not be built because their inputs were absent."""
    return [c for c in PREPARED_COLUMNS if c not in prepared.columns]


def select_features(columns: list[str], mode: str = "full", target: str = TARGET) -> list[tuple[str, int, str]]:
    """(feature_set, position, feature) for every usable feature of each set."""
    rows = []
    for name, wanted in feature_sets(mode).items():
        for i, f in enumerate(usable_features(columns, wanted, target), start=1):
            rows.append((name, i, f))
    return rows
