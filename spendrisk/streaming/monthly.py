"""Monthly mean predicted failure risk kept up to date as scored rows stream in.

A streaming aggregation keeps (sum of p, rows) per month in the checkpointed
state store, so a restart neither loses nor double counts a batch. Each
trigger appends the complete result (one row per month, bounded by the
calendar) under its batch id; readers take the newest batch. Nothing is
deleted, and a replayed batch only repeats identical rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.functions.columns import nan_to_null, period_start
from spendrisk.session import output_dir
from spendrisk.sources import schemas
from spendrisk.sources.tables import stream_source


def monthly_state(stream: DataFrame) -> DataFrame:
    p = nan_to_null(F.col("predicted_failure_probability"))
    month = period_start("forecast_period")
    rows = stream.select(p.alias("p"), month.alias("month")).filter(F.col("p").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("month").agg(F.sum("p").alias("sum_p"), F.count(F.lit(1)).alias("rows"))


def write_result(result_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "month", (F.col("sum_p") / F.col("rows")).alias("mean_p"),
            (F.col("sum_p") / F.col("rows") * 100).alias("risk_pct"), F.col("rows").cast("long").alias("rows"),
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"),
        ).write.mode("append").partitionBy("batch_id").parquet(result_path)

    return handle


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The monthly result of the newest batch.

    A batch that was run again has written more than one attempt; sums of another
    order may differ in their last digit, so one attempt is read.
    """
    results = spark.read.parquet(result_path)
    newest = results.agg(F.max(F.struct(F.col("batch_id").cast("long").alias("batch_id"), "attempt")).alias("last")).first()["last"]
    if newest is None:
        return results.drop("batch_id", "attempt")
    return results.filter((F.col("batch_id") == newest["batch_id"]) & (F.col("attempt") == newest["attempt"])).drop("batch_id", "attempt")


def start_monthly_stream(spark: SparkSession, source_path: str, result_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         file_glob: str | None = None):
    reader = spark.readStream.schema(schemas.SCORED_FORECASTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    state = monthly_state(reader.parquet(source_path))
    writer = state.writeStream.outputMode("complete").foreachBatch(write_result(result_path)).option(
        "checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_monthly_risk(spark: SparkSession, tables_dir: str, base_path: str | None = None) -> DataFrame:
    base = base_path or output_dir(spark, "monthly_risk_stream")
    result = os.path.join(base, "monthly_risk")
    source, file_glob = stream_source(spark, tables_dir, "scored_forecasts")
    query = start_monthly_stream(spark, source, result, os.path.join(base, "_checkpoint"), file_glob=file_glob)
    query.awaitTermination()
    return read_result(spark, result)
