"""Skewed input: a hot event revision and a hot supplier, against brute force.

The rows are made up for the test: one event revision is landed 300 times
(a file loaded again and again, plus restatements), and one supplier holds
most of the revisions.
"""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from spendrisk.operators import analytics
from spendrisk.operators.preprocess import fit_medians
from spendrisk.sources import schemas
from spendrisk.sources.forecasts import ingest_revisions


def made_up_rows():
    base = datetime.datetime(2025, 1, 1, 8, 0)
    rows = []
    for i in range(300):  # the hot event revision
        rows.append(("PRG00001", "Steel", "SUP0000001", "2025-03", "2025-01-15", 1000.0 + (i % 7), 900.0, 0,
                     "2025-03-31", "High", 500.0, 1, 3, 1.0, 1.0, f"file_{i % 5:02d}.csv",
                     base + datetime.timedelta(minutes=i % 40)))
    for j in range(200):  # many events of the hot supplier, a few of others
        supplier = "SUP0000001" if j % 10 else f"SUP{j:07d}"
        rows.append(("PRG00002", "Cable", supplier, f"2025-{1 + j % 12:02d}", f"2024-12-{1 + j % 28:02d}",
                     float(j), 10.0 * j, j % 2, None, None, None, None, None, None, None, "file_a.csv", base))
    return rows


def brute_force(rows):
    cols = [f.name for f in schemas.FORECAST_REVISIONS.fields]
    df = pd.DataFrame(rows, columns=cols)
    df["event_id"] = df.programme_id + "|" + df.supplier_id + "|" + df.commodity + "|" + df.forecast_period
    df["spend_key"] = df.forecast_spend.fillna(float("-inf"))
    df = df.sort_values(["loaded_at", "source_file", "spend_key"])
    winners = df.groupby(["event_id", "forecast_version_date"]).tail(1)
    return {(r.event_id, r.forecast_version_date): (r.forecast_spend, r.source_file, r.loaded_at)
            for r in winners.itertuples()}


def test_hot_keys_ingest_like_brute_force(spark):
    rows = made_up_rows()
    raw = spark.createDataFrame(rows, schemas.FORECAST_REVISIONS).repartition(7)
    clean = ingest_revisions(raw).clean.collect()
    got = {(r["event_id"], r["forecast_version_date"].isoformat()): (r["forecast_spend"], r["source_file"],
                                                                      r["loaded_at"]) for r in clean}
    assert got == brute_force(rows)


def test_hot_supplier_group_figures(spark):
    rows = made_up_rows()
    raw = spark.createDataFrame(rows, schemas.FORECAST_REVISIONS)
    view = raw.withColumn("p", (F.col("forecast_spend") % 10) / 10.0)
    got = {r["supplier_id"]: r for r in analytics.supplier_summary(view).collect()}
    pdf = pd.DataFrame(rows, columns=[f.name for f in schemas.FORECAST_REVISIONS.fields])
    pdf["p"] = (pdf.forecast_spend % 10) / 10.0
    want = pdf.groupby("supplier_id").p.agg(["mean", "count"])
    for supplier, r in want.iterrows():
        assert got[supplier]["rows"] == r["count"]
        assert abs(got[supplier]["mean_p"] - r["mean"]) < 1e-12


def test_medians_narrow_to_the_exact_middle(spark):
    """Many distinct values, heavy ties, an even count, NaN and null, and a feature without values."""
    rows = spark.range(60_001).select(
        ((F.col("id") * 7919) % 60_001).cast("double").alias("spread"),
        F.when(F.col("id") > 0, F.sqrt(F.col("id") * 31 % 60_001)).alias("even"),
        F.when(F.col("id") % 3 == 0, F.col("id").cast("double")).otherwise(5.0).alias("tied"),
        F.when(F.col("id") < 4, F.col("id").cast("double")).otherwise(float("nan")).alias("few"),
        F.when(F.col("id") < 30_000, 1.0).when(F.col("id") < 60_000, 2.0).alias("halves"),
        F.lit(None).cast("double").alias("empty"),
    )
    fit = fit_medians(rows, rows.columns)
    values = rows.toPandas().astype(float)
    assert fit.dropped == ["empty"]
    assert {f: fit.medians[f] for f in fit.kept} == {f: values[f].median() for f in fit.kept}
