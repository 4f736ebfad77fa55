"""Jobs with other than their usual parameters, and inputs that change or come as folders."""

import json

import pytest
from pyspark.sql import functions as F

from data import tables
from spendrisk.operators import recommendations
from spendrisk.plans import model_jobs, runs
from spendrisk.streaming import monthly, revisions


@pytest.fixture(scope="module")
def small():
    return tables("sf0.001")


def test_one_component_and_one_feature(spark, small):
    assert model_jobs.pca_variance(spark, small, n_components=1).count() == 1
    assert model_jobs.pca_fit(spark, small, mode="stability-only").kept == 1


def test_linear_fit_takes_factor_and_fraction(spark, small):
    usual = model_jobs.linear_fit(spark, small, factor="po_count").first()
    other = model_jobs.linear_fit(spark, small, factor="po_count", fraction=0.5).first()
    assert "po_count" in usual.asDict().values() and usual != other


def test_driver_ranking_tiers(spark, small):
    rows = model_jobs.driver_ranking(spark, small, top_n=30).orderBy("rank").collect()
    top = rows[0].abs_loading
    assert [r.abs_loading for r in rows] == sorted((r.abs_loading for r in rows), reverse=True)
    assert all(r.tier == ("High" if r.abs_loading >= 0.6 * top else "Medium" if r.abs_loading >= 0.3 * top else "Low") for r in rows)
    assert all(r.reason and r.effect for r in rows)


def test_run_scores_the_rows_it_reports(spark, small, tmp_path):
    out = f"{tmp_path}/run"
    summary = runs.logistic_failure_model_run(spark, small, fraction=0.6, output_path=out).first()
    assert spark.read.option("header", True).csv(f"{out}/scored_test_rows").count() == summary.test_rows


def test_folder_tables_and_new_files(spark, small, tmp_path):
    for name in ("forecast_revisions", "supplier_attributes", "scored_forecasts"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    address = f"file://{tmp_path}"
    clean = model_jobs.clean_revisions(spark, address).count()
    assert revisions.stream_forecast_revisions(spark, str(tmp_path)).count() == clean
    assert monthly.stream_monthly_risk(spark, str(tmp_path)).count() > 1
    more = spark.read.parquet(f"{small}/forecast_revisions.parquet").withColumn("programme_id", F.concat(F.lit("X"), "programme_id"))
    more.write.mode("append").parquet(f"{tmp_path}/forecast_revisions.parquet")
    assert model_jobs.clean_revisions(spark, address).count() == 2 * clean


def test_batch_run_again_gives_one_row_a_month(spark, tmp_path):
    path = f"{tmp_path}/monthly"
    for total in (0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1):
        batch = spark.createDataFrame([("2025-01-01", total, 3)], "month string, sum_p double, rows long")
        monthly.write_result(path)(batch, 4)
    assert monthly.read_result(spark, path).count() == 1


@pytest.mark.parametrize("reply, expected", [
    ('[{"improvement": 12.50, "effort": 1e5}]', [("12.50", "1e5")]),
    ('{"improvement": "a", "improvement": "b"}', [("b", "")]),
    ('[{"improvement": "a"}] see [1]', []),
    ('{"improvement": "a"} {"improvement": "b"}', []),
    ('[1, null, {"effort": 4.0}, {"effort": "late"}]', [("", "4.0")]),
    ("[NaN]", []), ("", []), (None, []), (json.dumps("text"), []),
])
def test_reply_parsing(reply, expected):
    assert [(r["improvement"], r["effort"]) for r in recommendations.parse_reply(reply)] == expected
