"""Why a programme's forecast for a period moved from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ["programme_id", "forecast_period"]


def forecast_change_bridge(clean: DataFrame) -> DataFrame:
    """Opening total, new forecasts, increases, decreases and closing total per month.

    An event stands at a month's end where its latest revision put it, so only months
    with revisions can change a total. Revisions are first reduced to one row per event
    and month; the running total then sees one row per month of a programme and period.
    """
    month_end = (
        clean.filter(F.col("forecast_spend").isNotNull())
        .groupBy(*SCOPE, "event_id", F.trunc("forecast_version_date", "month").alias("month"))
        .agg(F.max_by("forecast_spend", "forecast_version_date").alias("now"))
    )
    before = F.lag("now").over(Window.partitionBy(*SCOPE, "event_id").orderBy("month"))
    moved = month_end.withColumn("before", before)
    change = F.col("now") - F.col("before")

    def total(amount, condition):
        return F.sum(F.when(condition, amount).otherwise(0.0))

    months = moved.groupBy(*SCOPE, "month").agg(
        total(F.col("now"), F.col("before").isNull()).alias("new_forecasts"),
        total(change, change > 0).alias("increases"),
        total(change, change < 0).alias("decreases"),
        F.count_if(F.col("before").isNull()).alias("new_events"),
        F.count_if(change != 0).alias("changed_events"),
    )
    earlier = Window.partitionBy(*SCOPE).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("new_forecasts") + F.col("increases") + F.col("decreases")
    opened = months.withColumn("opening", F.coalesce(F.sum(net).over(earlier), F.lit(0.0)))
    return opened.select(
        *SCOPE, "month", "opening", "new_forecasts", "increases", "decreases",
        (F.col("opening") + net).alias("closing"), "new_events", "changed_events",
    )
