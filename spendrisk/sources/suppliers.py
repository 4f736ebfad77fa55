"""Supplier master file → supplier dimension (one row per trimmed key)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.columns import nan_to_null, payment_days, strip_space, yes_no

ATTRIBUTE_COLUMNS = [
    "contract_type",
    "strategic_flag",
    "new_supplier_flag",
    "supplier_profile",
    "region",
    "payment_terms",
    "otif_pct",
    "avg_lead_time_days",
    "quality_incidents_ytd",
]


# Columns the supplier dimension contributes to prepared forecast rows.
JOINED_COLUMNS = [
    "contract_type",
    "supplier_profile",
    "region",
    "payment_terms",
    "otif_pct",
    "avg_lead_time_days",
    "quality_incidents_ytd",
    "payment_terms_days",
    "strategic_flag_num",
    "new_supplier_flag_num",
]


def ingest_suppliers(raw: DataFrame) -> DataFrame:
    """Trim keys, drop empty keys, keep the first line (smallest ``source_row``) per key.

    ``min`` over a struct led by ``source_row`` is a grouped aggregate with
    map-side partial aggregation; lines equal in ``source_row`` are copies.
    """
    keyed = raw.withColumn("supplier_id", strip_space("supplier_id")).filter(
        F.col("supplier_id").isNotNull() & (F.col("supplier_id") != "")
    )
    first = keyed.groupBy("supplier_id").agg(
        F.min(F.struct("source_row", *ATTRIBUTE_COLUMNS)).alias("w")
    )
    dim = first.select("supplier_id", *[F.col(f"w.{c}").alias(c) for c in ATTRIBUTE_COLUMNS])
    return dim.select(
        "supplier_id",
        *[c if c != "otif_pct" else nan_to_null("otif_pct").alias("otif_pct") for c in ATTRIBUTE_COLUMNS],
        payment_days("payment_terms").alias("payment_terms_days"),
        yes_no("strategic_flag").alias("strategic_flag_num"),
        yes_no("new_supplier_flag").alias("new_supplier_flag_num"),
    )
