"""The report on a saved run, and tables and exports that read back as written."""

import numpy as np
import pytest

from spendrisk.operators import evaluation
from spendrisk.plans import model_jobs, runs, scored_jobs
from spendrisk.session import output_dir
from spendrisk.sources.tables import read_csv_text, write_csv


@pytest.fixture(scope="module")
def run_path(spark, sf001):
    path = output_dir(spark, "reported-run")
    runs.pca_linear_workflow_run(spark, sf001, output_path=path)
    return path


def test_report_of_a_saved_run(spark, sf001, run_path, tmp_path):
    out = f"{tmp_path}/report"
    shown = runs.linear_report_run(spark, sf001, run_path, out).toPandas()
    tested = spark.read.parquet(f"{run_path}/predictions").toPandas()
    for measure in ("prediction", "residual"):
        part = shown[shown.measure == measure]
        expected, edges = np.histogram(tested[measure], 30)
        counts = part.groupby("bin")["count"].sum().reindex(range(1, 31), fill_value=0).to_numpy()
        # A value next to an edge may count on either side.
        assert np.abs(np.cumsum(counts) - np.cumsum(expected)).max() <= 2 and counts.sum() == len(tested)
        assert np.allclose(part.bin_low, edges[part.bin - 1]) and np.allclose(part.bin_high, edges[part.bin])
    assert shown[shown.measure == "residual"].y.isna().all() and set(shown[shown.measure == "prediction"].y) == {0.0, 1.0}
    factor = spark.read.parquet(f"{run_path}/selected_factor").first()
    loadings = spark.read.parquet(f"{run_path}/loadings").where(f"component = '{factor.component}'").toPandas()
    top = spark.read.parquet(f"{out}/loadings").orderBy("rank").toPandas()
    assert top.abs_loading.tolist() == sorted(loadings.loading.abs(), reverse=True)[:12] and top.feature[0] == factor.feature
    points = spark.read.parquet(f"{out}/points").toPandas()
    metrics = spark.read.parquet(f"{run_path}/metrics").first()
    assert np.allclose(points.prediction, np.clip(metrics.intercept + metrics.slope * points.factor_value, 0, 1))
    assert spark.read.parquet(f"{out}/calibration").toPandas()["rows"].sum() == len(tested) == len(points)
    assert spark.read.parquet(f"{out}/boxes").count() == 2


def test_report_names_a_missing_table(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError, match="variance"):
        runs.linear_report_run(spark, sf001, f"{tmp_path}/nothing")


def test_histograms_of_odd_columns(spark):
    rows = spark.createDataFrame([(1.0, 5.0, None), (1.0, float("nan"), None), (None, 7.0, None)], "a double, b double, c double")
    got = sorted(map(tuple, evaluation.histograms(rows, {"a": None, "b": None, "c": None}, 2).collect()))
    assert got == [("a", 1, None, 1.0, 1.0, 2), ("b", 1, None, 5.0, 6.0, 1), ("b", 2, None, 6.0, 7.0, 1)]
    assert evaluation.histograms(rows.where("false"), {"a": "b"}).count() == 0


@pytest.mark.parametrize("job", [model_jobs.pca_variance, model_jobs.pca_loadings, model_jobs.pca_scores, model_jobs.select_factor])
def test_decomposition_tables_are_written(spark, sf001, tmp_path, job):
    returned = job(spark, sf001, output_path=f"{tmp_path}/table")
    written = spark.read.parquet(f"{tmp_path}/table")
    assert written.count() == returned.count() > 0 and written.columns == returned.columns


def test_exported_text_reads_back(spark, tmp_path):
    # Made up for the test: text that CSV has to quote, with spaces at its ends.
    texts = ['Pipes, "large"', " two\nlines ", '"', "\\", "plain"]
    write_csv(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int"), f"{tmp_path}/out")
    assert sorted(r.text for r in read_csv_text(spark, f"{tmp_path}/out").collect()) == sorted(texts)


def test_flagged_rows_are_exported_unchanged(spark, odd, tmp_path):
    flagged = scored_jobs.threshold_scored(spark, odd, export_path=f"{tmp_path}/flagged")
    back = read_csv_text(spark, f"{tmp_path}/flagged")
    values = lambda df: sorted(str(r[0]) for r in df.select("commodity").collect())
    assert values(back) == values(flagged)
