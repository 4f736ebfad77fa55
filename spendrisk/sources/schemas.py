"""Declared schemas of the landed tables (no inference at read time)."""

from pyspark.sql import types as T

FORECAST_REVISIONS = T.StructType(
    [
        T.StructField("programme_id", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("forecast_period", T.StringType()),
        T.StructField("forecast_version_date", T.StringType()),
        T.StructField("forecast_spend", T.DoubleType()),
        T.StructField("actual_spend", T.DoubleType()),
        T.StructField("forecast_failed_flag", T.IntegerType()),
        T.StructField("forecast_period_end_date", T.StringType()),
        T.StructField("confidence_band", T.StringType()),
        T.StructField("committed_spend", T.DoubleType()),
        T.StructField("po_count", T.IntegerType()),
        T.StructField("programme_change_count", T.IntegerType()),
        T.StructField("programme_scope_churn_index", T.DoubleType()),
        T.StructField("programme_change_impact_index", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SUPPLIER_ATTRIBUTES = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("strategic_flag", T.StringType()),
        T.StructField("new_supplier_flag", T.StringType()),
        T.StructField("supplier_profile", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("payment_terms", T.StringType()),
        T.StructField("otif_pct", T.DoubleType()),
        T.StructField("avg_lead_time_days", T.IntegerType()),
        T.StructField("quality_incidents_ytd", T.IntegerType()),
        T.StructField("source_row", T.LongType()),
    ]
)

# The scored export: the 25-column forecast layout, supplier attributes as
# joined at export, and the model's probability.
SCORED_FORECASTS = T.StructType(
    [
        T.StructField("programme_id", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("forecast_period", T.StringType()),
        T.StructField("forecast_version_date", T.StringType()),
        T.StructField("forecast_spend", T.DoubleType()),
        T.StructField("actual_spend", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("absolute_error", T.DoubleType()),
        T.StructField("forecast_failed_flag", T.IntegerType()),
        T.StructField("forecast_period_end_date", T.StringType()),
        T.StructField("revision_number", T.IntegerType()),
        T.StructField("previous_forecast_spend", T.DoubleType()),
        T.StructField("forecast_change", T.DoubleType()),
        T.StructField("forecast_change_direction", T.StringType()),
        T.StructField("forecast_stability_score", T.DoubleType()),
        T.StructField("days_before_period", T.IntegerType()),
        T.StructField("confidence_band", T.StringType()),
        T.StructField("committed_spend", T.DoubleType()),
        T.StructField("commitment_ratio", T.DoubleType()),
        T.StructField("po_count", T.IntegerType()),
        T.StructField("actual_minus_committed", T.DoubleType()),
        T.StructField("programme_change_count", T.IntegerType()),
        T.StructField("programme_scope_churn_index", T.DoubleType()),
        T.StructField("programme_change_impact_index", T.DoubleType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("supplier_profile", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("payment_terms", T.StringType()),
        T.StructField("otif_pct", T.DoubleType()),
        T.StructField("avg_lead_time_days", T.IntegerType()),
        T.StructField("quality_incidents_ytd", T.IntegerType()),
        T.StructField("predicted_failure_probability", T.DoubleType()),
    ]
)

# The published layout of a forecast upload ends before the supplier attributes.
FORECAST_UPLOAD = T.StructType(SCORED_FORECASTS.fields[:25])

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("scope", T.StringType()),
        T.StructField("persona", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("top_drivers", T.ArrayType(T.StringType())),
        T.StructField("reply_text", T.StringType()),
    ]
)
