"""Realised forecast accuracy of clean revisions, by revision number.

Where the dashboards show predicted risk fading over revisions, this measures
it on outcomes: how often each revision missed by the error rule, how large the
relative error was, and how often the upstream label disagrees with the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.operators.features import outcome_expressions, with_revision_history


def revision_accuracy(clean: DataFrame, threshold: float = 0.176) -> DataFrame:
    """Per revision number: revisions, revisions with a known outcome, the rule
    failure rate, the upstream failure rate, mean absolute percentage error
    (actual spend above 0) and the share where upstream label and rule differ."""
    joined = with_revision_history(clean).select(
        "revision_number", "actual_spend", "forecast_failed_flag", *outcome_expressions(threshold))
    known = F.col("rule_failed_flag").isNotNull()
    both = known & F.col("forecast_failed_flag").isNotNull()
    ape = F.when(F.col("actual_spend") > 0, F.col("absolute_error") / F.col("actual_spend"))
    return joined.groupBy("revision_number").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(known).alias("with_outcome"),
        F.avg("rule_failed_flag").alias("rule_failure_rate"),
        F.avg("forecast_failed_flag").alias("upstream_failure_rate"),
        F.avg(ape).alias("mean_abs_pct_error"),
        F.avg(F.when(both, (F.col("forecast_failed_flag") != F.col("rule_failed_flag")).cast("double"))).alias(
            "label_disagreement"),
    )
