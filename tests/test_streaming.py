"""Streams fed in pieces, stopped and restarted, end equal to the batch jobs."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from spendrisk.operators import analytics
from spendrisk.sources.forecasts import ingest_revisions
from spendrisk.sources.tables import read_forecast_revisions, read_scored_forecasts
from spendrisk.streaming import monthly, revisions


def pieces(df, order_col, n, workdir):
    """Write ``df`` as ``n`` single-file pieces in ``order_col`` order; returns the file paths."""
    if order_col:
        ranked = df.withColumn("__piece", F.ntile(n).over(Window.orderBy(order_col)))
    else:
        ranked = df.withColumn("__piece", (F.monotonically_increasing_id() % n).cast("int") + 1)
    files = []
    for i in range(1, n + 1):
        out = os.path.join(workdir, f"stage-{i}")
        ranked.filter(F.col("__piece") == i).drop("__piece").coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return files


def feed(files, source_dir):
    for f in files:
        shutil.copy(f, os.path.join(source_dir, os.path.basename(os.path.dirname(f)) + ".parquet"))


def test_revision_stream_survives_restarts_and_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    raw = read_forecast_revisions(spark, odd)
    files = pieces(raw, "loaded_at", 4, work)
    base, ckpt = os.path.join(work, "clean"), os.path.join(work, "checkpoint")
    # Late arrivals: the newest piece lands first, the oldest last.
    for batch in ([files[2]], [files[3], files[0]], [files[1]]):
        feed(batch, source)
        revisions.start_revision_stream(spark, source, base, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = revisions.clean_table(spark, base)
    expected = ingest_revisions(raw).clean
    assert rows_of_spark(streamed) == rows_of_spark(expected)
    quarantined = revisions.quarantine_table(spark, base).drop("batch_id")
    assert rows_of_spark(quarantined) == rows_of_spark(ingest_revisions(raw).quarantine.distinct())
    # Running batch 0 (the first piece fed) again appends the same rows and changes nothing.
    handler = revisions.merge_batch(base)
    handler(spark.read.parquet(files[2]), 0)
    assert rows_of_spark(revisions.clean_table(spark, base)) == rows_of_spark(expected)


def test_monthly_stream_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="monthly-test-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    scored = read_scored_forecasts(spark, odd)
    files = pieces(scored, None, 3, work)
    result, ckpt = os.path.join(work, "result"), os.path.join(work, "checkpoint")
    for batch in ([files[1]], [files[0], files[2]]):
        feed(batch, source)
        monthly.start_monthly_stream(spark, source, result, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r["month"]: r for r in monthly.read_result(spark, result).collect()}
    want = {r["month"]: r for r in analytics.monthly_risk(analytics.usable(analytics.scored_view(scored))).collect()}
    assert set(got) == set(want)
    for m, r in want.items():
        assert got[m]["rows"] == r["rows"]
        assert abs(got[m]["mean_p"] - r["mean_p"]) < 1e-12
