"""Ingest of raw forecast revision extracts into the clean revisions table.

Raw extracts carry repeats (files loaded twice), re-sends, restatements of an
event revision, late landings and junk text. The clean table holds one row per
event and version date: the latest landing wins, then the larger source file,
then the larger forecast (null lowest). Rows that cannot be keyed are kept
aside in a quarantine table with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.columns import event_key, nan_to_null, parse_day, strip_space, valid_period

DOUBLE_COLUMNS = [
    "forecast_spend",
    "actual_spend",
    "committed_spend",
    "programme_scope_churn_index",
    "programme_change_impact_index",
]

CLEAN_COLUMNS = [
    "event_id",
    "programme_id",
    "supplier_id",
    "commodity",
    "forecast_period",
    "forecast_version_date",
    "forecast_spend",
    "actual_spend",
    "forecast_failed_flag",
    "forecast_period_end_date",
    "confidence_band",
    "committed_spend",
    "po_count",
    "programme_change_count",
    "programme_scope_churn_index",
    "programme_change_impact_index",
    "source_file",
    "loaded_at",
]

KEY = ["event_id", "forecast_version_date"]

# Which landing of an event revision is current: latest load, then the larger
# source file, then the larger forecast spend (null sorts lowest).
WINNER_ORDER = ["loaded_at", "source_file", "forecast_spend"]


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame


def parse_revisions(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``quarantine_reason`` (null for rows that can be keyed)."""
    typed = raw.withColumn("supplier_id", strip_space("supplier_id"))
    for c in DOUBLE_COLUMNS:
        typed = typed.withColumn(c, nan_to_null(c))
    typed = (
        typed.withColumn("raw_forecast_period", F.col("forecast_period"))
        .withColumn("raw_forecast_version_date", F.col("forecast_version_date"))
        .withColumn("forecast_period", valid_period("forecast_period"))
        .withColumn("forecast_version_date", parse_day("forecast_version_date"))
        .withColumn("forecast_period_end_date", parse_day("forecast_period_end_date"))
    )
    reason = (
        F.when(F.col("programme_id").isNull(), F.lit("missing programme_id"))
        .when(F.col("supplier_id").isNull(), F.lit("missing supplier_id"))
        .when(F.col("commodity").isNull(), F.lit("missing commodity"))
        .when(F.col("forecast_period").isNull(), F.lit("invalid forecast_period"))
        .when(F.col("forecast_version_date").isNull(), F.lit("invalid forecast_version_date"))
    )
    return typed.withColumn("quarantine_reason", reason).withColumn(
        "event_id", event_key("programme_id", "supplier_id", "commodity", "forecast_period")
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rows that failed parsing, with their raw key text and the reason."""
    return parsed.filter(F.col("quarantine_reason").isNotNull()).select(
        "programme_id",
        "supplier_id",
        "commodity",
        F.col("raw_forecast_period").alias("forecast_period"),
        F.col("raw_forecast_version_date").alias("forecast_version_date"),
        "source_file",
        "loaded_at",
        "quarantine_reason",
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per reason, with the landing window they came from."""
    return quarantine.groupBy("quarantine_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("source_files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def winner_struct(columns: list[str] | None = None) -> Column:
    """A struct whose maximum is the current landing of an event revision.

    The ordering fields lead; the remaining columns follow so that exact
    repeats collapse and any residual tie is broken the same way every time.
    """
    rest = [c for c in (columns or CLEAN_COLUMNS) if c not in WINNER_ORDER]
    return F.struct(*[F.col(c) for c in WINNER_ORDER], *[F.col(c) for c in rest])


def latest_landings(rows: DataFrame, keep: Column | None = None) -> DataFrame:
    """One row per event and version date: the maximum of ``winner_struct``.

    A grouped ``max`` rather than a window: partial aggregation collapses
    repeats map-side, so a hot key never lands whole in one task. Exact repeats
    of a row collapse in the same aggregate, with no separate shuffle. Rows
    failing ``keep`` take no part (they are masked inside the aggregate, so
    the parsing they depend on is computed once, not again in a filter).
    """
    candidate = winner_struct() if keep is None else F.when(keep, winner_struct())
    picked = rows.groupBy(*KEY).agg(F.max(candidate).alias("w"))
    if keep is not None:
        picked = picked.filter(F.col("w").isNotNull())
    return picked.select(*[F.col(f"w.{c}").alias(c) if c not in KEY else F.col(c) for c in CLEAN_COLUMNS])


def ingest_revisions(raw: DataFrame, by_event: bool = False) -> IngestResult:
    """Parse, quarantine and merge raw extracts into clean revisions (lazy).

    ``by_event`` brings all landings of an event together first. Steps that go on event by event,
    such as the revision history, then need no shuffle and no sort of their own.
    """
    parsed = parse_revisions(raw)
    keyed = parsed.select(*CLEAN_COLUMNS, "quarantine_reason")
    if by_event:
        clean = latest_landings(keyed.where("quarantine_reason IS NULL").repartition("event_id"))
    else:
        clean = latest_landings(keyed, F.col("quarantine_reason").isNull())
    return IngestResult(clean=clean, quarantine=quarantine_rows(parsed))
