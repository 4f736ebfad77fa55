"""How a supplier's earlier forecasts turned out, as known on the day of each revision."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.functions.columns import period_start, safe_ratio

# Money is added up exactly, so that an event can be taken out of a total again.
MONEY = "decimal(28,6)"
TALLIES = ["closed", "failed", "paired", "spent", "planned"]


def supplier_track_record(clean: DataFrame) -> DataFrame:
    """Closed events of the supplier before each revision, the share that failed and spend over forecast.

    An event counts once, by its latest revision dated within its period, for revisions
    made after the period ended. Periods are whole months, so events are first totalled per
    supplier and month and the running totals see one row per month, however many
    rows a supplier has. A revision made after its own event closed has that event taken out.
    """
    period_end = F.last_day(period_start("forecast_period"))
    in_period = F.when(
        F.col("forecast_version_date") <= period_end,
        F.struct("forecast_version_date", "forecast_failed_flag", "actual_spend", "forecast_spend"))
    rows = clean.select(
        "event_id", "forecast_version_date", "supplier_id", period_end.alias("period_end"),
        F.trunc("forecast_version_date", "month").alias("month"),
        F.max(in_period).over(Window.partitionBy("event_id")).alias("closing"))

    counts = F.coalesce(F.col("closing.forecast_failed_flag").isin(0, 1), F.lit(False))
    both = counts & F.col("closing.actual_spend").isNotNull() & F.col("closing.forecast_spend").isNotNull()
    tally = {
        "closed": counts.cast("long"),
        "failed": F.when(counts, F.col("closing.forecast_failed_flag")).otherwise(0).cast("long"),
        "paired": both.cast("long"),
        "spent": F.when(both, F.col("closing.actual_spend")).otherwise(0.0).cast(MONEY),
        "planned": F.when(both, F.col("closing.forecast_spend")).otherwise(0.0).cast(MONEY),
    }
    closed = rows.where(F.col("forecast_version_date") == F.col("closing.forecast_version_date")).select(
        "supplier_id", F.trunc("period_end", "month").alias("month"), *[v.alias(k) for k, v in tally.items()])
    asked = rows.select("supplier_id", "month").distinct().select("*", *[F.lit(0).cast(t).alias(k) for k, t in closed.dtypes[2:]])
    months = closed.union(asked).groupBy("supplier_id", "month").agg(*[F.sum(k).alias(k) for k in TALLIES])
    earlier = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.select("supplier_id", "month", *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(k) for k in TALLIES])

    own_closed = F.col("period_end") < F.col("forecast_version_date")
    others = {k: F.col(k) - F.when(own_closed, v).otherwise(0) for k, v in tally.items()}
    record = rows.join(known, ["supplier_id", "month"]).select("event_id", "forecast_version_date", "supplier_id", *[v.alias(k) for k, v in others.items()])
    return record.select(
        "event_id", "forecast_version_date", "supplier_id", F.col("closed").alias("closed_events"),
        safe_ratio(F.col("failed").cast("double"), F.col("closed").cast("double")).alias("failure_rate"),
        F.when(F.col("paired") > 0, safe_ratio(F.col("spent").cast("double"), F.col("planned").cast("double"))).alias("spend_ratio"))
