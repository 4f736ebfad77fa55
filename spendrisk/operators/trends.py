"""Whether predicted failure risk is building, easing or stable.

Monthly means form a short series per group (bounded by the calendar), so the
per-group windows here see at most one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.functions.columns import parse_day, period_start

SOURCES = ["forecast_period", "forecast_period_end_date", "forecast_version_date"]
STEP = 0.05


def _month(column: str):
    if column == "forecast_period":
        return period_start(column)
    return F.trunc(parse_day(F.col(column).cast("string")), "month")


def monthly_means(rows: DataFrame, source: str, by: Sequence[str] = ()) -> DataFrame:
    months = rows.withColumn("month", _month(source)).filter(F.col("month").isNotNull())
    return months.groupBy(*by, "month").agg(F.avg("p").alias("mean_p"))


def direction_of(delta):
    return (
        F.when(delta.isNull(), F.lit(None).cast("string"))
        .when(delta > STEP, F.lit("building"))
        .when(delta < -STEP, F.lit("easing"))
        .otherwise(F.lit("stable"))
    )


def trend_from_months(monthly: DataFrame, by: Sequence[str] = (), min_months: int = 2) -> DataFrame:
    """Recent (last three monthly means) against previous (up to three before
    those; with three months or fewer, all but the newest)."""
    by = list(by)
    newest_first = Window.partitionBy(*by).orderBy(F.col("month").desc())
    ranked = monthly.withColumn("__r", F.row_number().over(newest_first))
    per = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg(F.when(F.col("__r") <= 3, F.col("mean_p"))).alias("__recent"),
        F.avg(F.when((F.col("__r") >= 4) & (F.col("__r") <= 6), F.col("mean_p"))).alias("__prev_long"),
        F.avg(F.when(F.col("__r") >= 2, F.col("mean_p"))).alias("__prev_short"),
    )
    enough = F.col("months") >= min_months
    recent = F.when(enough, F.col("__recent"))
    previous = F.when(enough, F.when(F.col("months") > 3, F.col("__prev_long")).otherwise(F.col("__prev_short")))
    return per.select(
        *by,
        "months",
        recent.alias("recent_mean"),
        previous.alias("previous_mean"),
        (recent - previous).alias("delta"),
        direction_of(recent - previous).alias("direction"),
    )


def trend_direction(rows: DataFrame, min_months: int = 2) -> DataFrame:
    """One row: the first source column with enough months, and its trend."""
    first_count = None
    for source in SOURCES:
        if source not in rows.columns:
            continue
        monthly = monthly_means(rows, source)
        months = monthly.count()
        if first_count is None:
            first_count = months
        if months >= min_months:
            return trend_from_months(monthly, min_months=min_months).select(
                F.lit(source).alias("source_column"), "months", "recent_mean", "previous_mean", "delta", "direction"
            )
    spark = rows.sparkSession
    return spark.range(1).select(
        F.lit(None).cast("string").alias("source_column"), F.lit(first_count or 0).cast("int").alias("months"),
        F.lit(None).cast("double").alias("recent_mean"), F.lit(None).cast("double").alias("previous_mean"),
        F.lit(None).cast("double").alias("delta"), F.lit(None).cast("string").alias("direction"),
    )


def scope_trends(rows: DataFrame, by: Sequence[str], min_months: int = 2) -> DataFrame:
    """``by..., trend``: the rule of ``trend_direction`` for every scope in one scan.
    Each scope takes its own first source column with enough months."""
    months = F.array(*[F.struct(F.lit(i).alias("source"), _month(c).alias("month"))
                       for i, c in enumerate(SOURCES) if c in rows.columns])
    dated = rows.select(*by, "p", F.inline(months)).filter(F.col("month").isNotNull())
    monthly = dated.groupBy(*by, "source", "month").agg(F.avg("p").alias("mean_p"))
    found = trend_from_months(monthly, [*by, "source"], min_months).filter(F.col("months") >= min_months)
    return found.groupBy(*by).agg(F.min_by("direction", "source").alias("trend"))


def programme_trends(rows: DataFrame, min_months: int = 2) -> DataFrame:
    """The trend rule per programme over its monthly means of the period."""
    named = rows.filter(F.col("programme_id").isNotNull())
    monthly = monthly_means(named, "forecast_period", ["programme_id"])
    return trend_from_months(monthly, ["programme_id"], min_months)
