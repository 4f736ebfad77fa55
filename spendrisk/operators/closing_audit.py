"""Closing forecasts as they were known when their period ended, against what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.columns import period_start
from spendrisk.sources.forecasts import KEY, parse_revisions, winner_struct

SCOPE = ["programme_id", "forecast_period"]


def closing_forecast_audit(raw: DataFrame) -> DataFrame:
    """What each programme reported for a period at its end, and what later landings added or restated.

    An event's closing forecast is that of its latest revision dated within the period.
    Both states come from one pass over the raw rows: the same landing rules pick a
    winner among all rows and one among those loaded before the period was over.
    """
    landing = winner_struct(SCOPE)
    usable = F.col("quarantine_reason").isNull()
    in_time = F.col("loaded_at") < F.add_months(period_start("forecast_period"), 1).cast("timestamp_ntz")
    revisions = parse_revisions(raw).groupBy(*KEY).agg(
        F.max(F.when(usable, landing)).alias("now"), F.max(F.when(usable & in_time, landing)).alias("then"))

    def closing(state: str):
        spend = F.col(f"{state}.forecast_spend")
        dated = F.col("forecast_version_date") <= F.last_day(period_start("now.forecast_period"))
        return F.max(F.when(spend.isNotNull() & dated, F.struct("forecast_version_date", spend.alias("spend"))))["spend"]

    events = (
        revisions.where(F.col("now").isNotNull())
        .groupBy("event_id", *[F.col(f"now.{c}").alias(c) for c in SCOPE])
        .agg(closing("then").alias("then"), closing("now").alias("now"))
        .where("then IS NOT NULL OR now IS NOT NULL")
    )
    known, current = F.col("then"), F.coalesce("now", F.lit(0.0))
    total = lambda amount, condition: F.sum(F.when(condition, amount).otherwise(0.0))
    return events.groupBy(*SCOPE).agg(
        total(known, known.isNotNull()).alias("reported"),
        total(current, known.isNull()).alias("late"),
        total(current - known, known.isNotNull()).alias("restated"),
        F.sum(current).alias("current"),
        F.count_if(known.isNull()).alias("late_events"),
        F.count_if(current != known).alias("restated_events"),
    )
