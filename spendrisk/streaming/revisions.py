"""Continuous ingest of revision extracts, surviving stops and restarts.

Each micro-batch is parsed and quarantined by the batch rules, reduced to its
own winners per event revision, and appended to a landing log partitioned by
batch id. Nothing is ever deleted: a batch re-run after a restart appends the
same rows again, and because the winner rule (latest landing, then larger
file, then larger forecast, then the remaining columns) is associative,
commutative and idempotent, the clean table, the winner per event and version
date over the whole log, does not depend on batch boundaries, arrival order,
restarts or replays. ``compact`` writes that result as a new snapshot.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendrisk.session import output_dir
from spendrisk.sources import schemas
from spendrisk.sources.forecasts import CLEAN_COLUMNS, latest_landings, parse_revisions, quarantine_rows
from spendrisk.sources.tables import stream_source


def merge_batch(base_path: str):
    """foreachBatch handler writing one batch's winners and quarantine rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_revisions(batch)
        valid = parsed.filter(F.col("quarantine_reason").isNull()).select(*CLEAN_COLUMNS)
        winners = latest_landings(valid).withColumn("batch_id", F.lit(batch_id).cast("long"))
        winners.write.mode("append").partitionBy("batch_id").parquet(os.path.join(base_path, "landings"))
        quarantine_rows(parsed).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "append").partitionBy("batch_id").parquet(os.path.join(base_path, "quarantine"))

    return handle


def start_revision_stream(spark: SparkSession, source_path: str, base_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          file_glob: str | None = None):
    """Start the ingest stream from ``source_path`` (files of raw extracts)."""
    reader = spark.readStream.schema(schemas.FORECAST_REVISIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_path)
    writer = stream.writeStream.foreachBatch(merge_batch(base_path)).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_table(spark: SparkSession, base_path: str) -> DataFrame:
    """The clean revisions: the winner per event revision over every landed batch."""
    landings = os.path.join(base_path, "landings")
    log = spark.read.schema(_landing_schema(spark)).parquet(landings)
    return latest_landings(log.select(*CLEAN_COLUMNS))


def quarantine_table(spark: SparkSession, base_path: str) -> DataFrame:
    """Quarantined rows over every landed batch; a replayed batch's copies are identical rows."""
    return spark.read.parquet(os.path.join(base_path, "quarantine")).distinct()


def compact(spark: SparkSession, base_path: str) -> DataFrame:
    """Write the current clean table as a new snapshot folder and read it back."""
    snapshot = os.path.join(base_path, "snapshots", uuid.uuid4().hex)
    clean_table(spark, base_path).write.parquet(snapshot)
    return spark.read.parquet(snapshot)


def _landing_schema(spark: SparkSession) -> T.StructType:
    fields = {f.name: f for f in schemas.FORECAST_REVISIONS.fields}
    out = []
    for c in CLEAN_COLUMNS:
        if c == "event_id":
            out.append(T.StructField("event_id", T.StringType()))
        elif c in ("forecast_version_date", "forecast_period_end_date"):
            out.append(T.StructField(c, T.DateType()))
        else:
            out.append(fields[c])
    return T.StructType(out + [T.StructField("batch_id", T.LongType())])


def stream_forecast_revisions(spark: SparkSession, tables_dir: str, base_path: str | None = None) -> DataFrame:
    """Stream the landed extracts through to the clean revisions table."""
    base = base_path or output_dir(spark, "revision_stream")
    source, file_glob = stream_source(spark, tables_dir, "forecast_revisions")
    query = start_revision_stream(spark, source, base, os.path.join(base, "_checkpoint"), file_glob=file_glob)
    query.awaitTermination()
    return compact(spark, base)
