"""Plan hygiene: no Python UDFs, pruned scans, results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from spendrisk.operators import analytics, evaluation
from spendrisk.plans import assessment_jobs, scored_jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [scored_jobs.roc_curve, scored_jobs.dimension_risk, scored_jobs.programme_alerts,
                                 scored_jobs.box_summary, assessment_jobs.director_assessment])
def test_no_python_in_plans(spark, sf001, job):
    # Replies are left out: Spark's JSON functions rewrite numbers (12.50 as 12.5), so a Python parser keeps their text.
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(scored_jobs.roc_auc(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema:")[1]
        assert "supplier_id" not in read and "commodity" not in read


def test_results_do_not_depend_on_partitioning(spark, sf001):
    view = scored_jobs.scored(spark, sf001)
    one = evaluation.valid_scores(view.coalesce(1))
    many = evaluation.valid_scores(view.repartition(13, F.rand(3)))
    assert rows_of_spark(evaluation.roc_auc(one)) == rows_of_spark(evaluation.roc_auc(many))
    assert rows_of_spark(evaluation.pr_curve(one)) == rows_of_spark(evaluation.pr_curve(many))
    rows_one, rows_many = analytics.usable(view.coalesce(1)), analytics.usable(view.repartition(7))
    assert rows_of_spark(evaluation.box_summary(rows_one)) == rows_of_spark(evaluation.box_summary(rows_many))
