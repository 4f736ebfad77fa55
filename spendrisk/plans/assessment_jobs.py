"""Role assessments, briefing context and model-reply recommendations as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendrisk.operators import analytics, assessments, context
from spendrisk.operators import recommendations as recs
from spendrisk.plans import runs, scored_jobs
from spendrisk.session import output_dir
from spendrisk.sources.runs import load_run
from spendrisk.sources.tables import read_model_replies


def commercial_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scored_jobs.scored_rows(spark, tables_dir)
    return assessments.commercial_assessment(rows, analytics.dimension_risk(rows), analytics.supplier_watchlist(rows))


def cfo_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assessments.cfo_assessment(scored_jobs.scored(spark, tables_dir))


def controls_assessment(spark: SparkSession, tables_dir: str, first_driver: str | None = None) -> DataFrame:
    return assessments.controls_assessment(scored_jobs.scored_rows(spark, tables_dir), first_driver)


def director_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One assessment row per programme."""
    return assessments.director_assessment(scored_jobs.scored_rows(spark, tables_dir), ["programme_id"])


def programme_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commercial, finance and controls view of every programme in one job."""
    return assessments.scope_assessments(scored_jobs.scored(spark, tables_dir), ["programme_id"])


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recs.recommendations(read_model_replies(spark, tables_dir))


def role_context(spark: SparkSession, tables_dir: str, run_path: str | None = None) -> DataFrame:
    """Per role and scope (each programme and the portfolio), the named facts a
    role is briefed on as key/value pairs, and the same facts as one text block.

    The model's facts come from the workflow run saved in ``run_path``; without one, it is run first.
    """
    if run_path is None:
        run_path = output_dir(spark, "pca_linear_run")
        runs.pca_linear_workflow_run(spark, tables_dir, output_path=run_path)
    return context.role_context(scored_jobs.scored(spark, tables_dir), context.model_facts(load_run(spark, run_path)))
