"""End-to-end runs: PCA analysis, the PCA-plus-linear workflow (and its reload),
the logistic failure model, scoring any upload, and the dashboard tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.operators import analytics, evaluation, features, linear, logistic, pca
from spendrisk.plans import model_jobs
from spendrisk.session import output_dir, stored
from spendrisk.sources.runs import load_run, save_run
from spendrisk.sources.tables import read_scored_forecasts, write_csv


def pca_analysis_run(spark: SparkSession, tables_dir: str, n_components: float | int = 0.95, mode: str = "full",
                     output_path: str | None = None) -> DataFrame:
    """Decompose the prepared features and save variance, loadings, scores
    (with the label), class means and top loadings; returns the variance rows."""
    prepared = model_jobs.prepared_revisions(spark, tables_dir)
    feats = features.usable_features(prepared.columns, features.feature_sets(mode)["pca"])
    if not feats:
        raise ValueError("no feature remains after selection")
    fit = model_jobs.pca_fit(spark, tables_dir, n_components, mode)
    out = output_path or output_dir(spark, "pca_analysis")
    variance = pca.variance_table(spark, fit)
    loadings = pca.loadings_table(spark, fit)
    scores = pca.scores(prepared, fit)
    tables = {
        "variance": variance,
        "loadings": loadings,
        "scores": scores,
        "class_means": pca.class_means(scores, fit),
        "top_loadings": pca.top_loadings(loadings, 10),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(out, name))
    return spark.read.parquet(os.path.join(out, "variance"))


REQUIRED = ["forecast_period_end_date", "event_id"]


def pca_linear_workflow_run(spark: SparkSession, tables_dir: str, target: str = features.TARGET,
                            n_components: float | int = 0.95, fraction: float = 0.8, threshold: float = 0.5,
                            output_path: str | None = None) -> DataFrame:
    """Prepare, pick the factor, split, fit, score, evaluate and save the run."""
    prepared = model_jobs.prepared_revisions(spark, tables_dir)
    missing = [c for c in [target, *REQUIRED] if c not in prepared.columns]
    feats = features.usable_features(prepared.columns, features.PCA_FEATURES, target)
    if missing or not feats:
        raise ValueError(f"cannot run the workflow: missing {missing or 'every feature'}")
    fit = model_jobs.pca_fit(spark, tables_dir, n_components, target=target)
    chosen = model_jobs.factor(spark, tables_dir, target, n_components)
    rows = linear.split_rows(prepared, target, chosen.feature, fraction)
    line = linear.fit_linear(rows, target, chosen.feature)
    scored = linear.score_linear(rows, line, threshold)
    metrics = linear.regression_metrics(spark, line, scored, threshold)
    out = output_path or output_dir(spark, "pca_linear_run")
    save_run(spark, out, {
        "variance": pca.variance_table(spark, fit),
        "loadings": pca.loadings_table(spark, fit),
        "scores": pca.scores(prepared, fit, target=target),
        "selected_factor": pca.factor_table(spark, chosen),
        "metrics": metrics,
        "predictions": linear.score_linear(rows, line, threshold, with_factor=True),
    }, {"target": target, "n_components": n_components, "train_frac": fraction, "threshold": threshold,
        "factor": chosen.feature, "component": chosen.component, "dropped_features": fit.dropped})
    return spark.read.parquet(os.path.join(out, "metrics"))


def reload_run(spark: SparkSession, tables_dir: str, run_path: str | None = None) -> DataFrame:
    """Reload a saved workflow run without refitting and return its metrics row.
    Without a folder, the workflow is run once and its folder reloaded."""
    if run_path is None:
        run_path = output_dir(spark, "pca_linear_run")
        pca_linear_workflow_run(spark, tables_dir, output_path=run_path)
    return load_run(spark, run_path).metrics


def linear_report_run(spark: SparkSession, tables_dir: str, run_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """The report on a saved workflow run, from its tables alone.

    Writes ``distributions`` of predictions and residuals, the twelve largest ``loadings`` of the selected
    component, ``points`` with factor and prediction of each test row, ``boxes`` with the predictions per
    target value and, for a binary target, ``calibration`` by decile. Returns the distributions.
    Without a folder, the workflow is run once first.
    """
    if run_path is None:
        run_path = output_dir(spark, "pca_linear_run")
        pca_linear_workflow_run(spark, tables_dir, output_path=run_path)
    run = load_run(spark, run_path)
    tested, chosen = run.tables["predictions"], run.tables["selected_factor"].first()
    scores = tested.select(F.col("prediction").alias("p"), "y")
    measures = {"prediction": "y", "residual": None}
    report = {
        "distributions": evaluation.histograms(tested, measures),
        "loadings": pca.top_loadings(run.tables["loadings"].where(F.col("component") == chosen.component), 12),
        "points": tested.select("event_id", "forecast_version_date", F.lit(chosen.feature).alias("factor"), "factor_value", "prediction", "y"),
        "boxes": evaluation.box_summary(scores),
    }
    if run.metrics.first().binary_target:
        report["calibration"] = evaluation.calibration(evaluation.valid_scores(scores))
    out = output_path or output_dir(spark, "linear_report")
    for name, table in report.items():
        table.write.parquet(os.path.join(out, name))
    return spark.read.parquet(os.path.join(out, "distributions"))


def logistic_failure_model_run(spark: SparkSession, tables_dir: str, mode: str = "full", fraction: float = 0.8,
                               threshold: float = 0.5, output_path: str | None = None) -> DataFrame:
    """Fit on earlier events, score later ones, evaluate and export everything."""
    out = output_path or output_dir(spark, "logistic_run")
    model = model_jobs.logistic_model(spark, tables_dir, mode, fraction)
    rows = model_jobs.logistic_rows(spark, tables_dir, fraction)
    scored = model_jobs.logistic_scored_rows(spark, tables_dir, mode, threshold, fraction)
    write_csv(scored, os.path.join(out, "scored_test_rows"))
    valid = evaluation.valid_scores(scored, "predicted_failure_probability", features.TARGET)
    evaluation.classification_report(valid, threshold).write.parquet(
        os.path.join(out, "classification_report"))
    logistic.coefficient_ranking(model.coefficients(spark)).write.parquet(
        os.path.join(out, "top_coefficients"))
    model.save(os.path.join(out, "model"))
    ranking = evaluation.ranking_summary(valid).select("roc_auc", "average_precision")
    counts = rows.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(F.col("split") == "test").alias("test_rows"))
    brier = evaluation.brier_score(valid).select("brier")
    summary = evaluation.attach(evaluation.attach(counts, ranking, []), brier, [])
    return summary.select("train_rows", "test_rows", "roc_auc", "average_precision", "brier")


def has_scores(upload: DataFrame, score: str = analytics.SCORE) -> bool:
    if score not in upload.columns:
        return False
    return not analytics.usable(analytics.scored_view(upload, score)).isEmpty()


def score_upload(spark: SparkSession, tables_dir: str, upload: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scored rows of any upload, flagged at the threshold.

    The upload's own scores are used when it has any usable one. Otherwise it
    is prepared (raw extracts go through ingest first), missing model inputs
    are added as typed nulls, and it is scored with the logistic model fitted
    on all labelled history.
    """
    source = "upload"
    if not has_scores(upload):
        if "loaded_at" in upload.columns:
            from spendrisk.sources.forecasts import ingest_revisions

            clean = ingest_revisions(upload).clean
            upload = features.prepare_features(clean, model_jobs.supplier_dimension(spark, tables_dir))
        model = model_jobs.history_model(spark, tables_dir)
        for c in model.numeric + model.categorical:
            if c not in upload.columns:
                upload = upload.withColumn(c, F.lit(None).cast("string" if c in model.categorical else "double"))
        # Written once, as scoring joins a table for every categorical feature.
        upload = model.probabilities(stored(upload.drop(analytics.SCORE), "upload"))
        source = "model"
    rows = analytics.usable(analytics.scored_view(upload))
    return rows.withColumn("predicted_failure_flag", (F.col("p") >= threshold).cast("int")).withColumn(
        "score_source", F.lit(source))


def auto_score(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score the scored export as an upload (its own scores are used)."""
    scored = score_upload(spark, tables_dir, read_scored_forecasts(spark, tables_dir), threshold)
    return scored.select("programme_id", "supplier_id", "commodity", "forecast_period", "revision_number",
                         "forecast_spend", "p", "y", "predicted_failure_flag", "score_source")


DASHBOARD_TABLES = {
    "portfolio_kpis": analytics.portfolio_kpis,
    "dimension_risk": analytics.dimension_risk,
    "group_risk": analytics.group_risk,
    "risk_matrix": analytics.risk_matrix,
    "revision_fade": analytics.revision_fade,
    "lead_time_risk": analytics.lead_time_risk,
    "monthly_risk": analytics.monthly_risk,
    "latest_outlook": analytics.latest_outlook,
    "programme_exposure": analytics.programme_exposure,
    "supplier_watchlist": analytics.supplier_watchlist,
    "top_risk_rows": analytics.top_risk_rows,
    "histogram": evaluation.histogram,
    "confusion_matrix": lambda rows: evaluation.confusion_matrix(evaluation.valid_scores(rows)),
    "roc_curve": lambda rows: evaluation.roc_curve(evaluation.valid_scores(rows)),
    "pr_curve": lambda rows: evaluation.pr_curve(evaluation.valid_scores(rows)),
    "calibration": lambda rows: evaluation.calibration(evaluation.valid_scores(rows), scored=rows),
}


def _write_tables(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Write every dashboard table of ``rows`` under ``out``; returns (table, rows).

    The rows are written first, so that scoring runs once and not for each table.
    """
    rows = stored(rows, "scored_rows")
    written = []
    for name, build in DASHBOARD_TABLES.items():
        path = os.path.join(out, name)
        build(rows).write.parquet(path)
        written.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "table_name string, rows bigint")


def upload_dashboard_run(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                         output_path: str | None = None) -> DataFrame:
    """Score the upload if needed, then write its summary, chart tables and
    evaluation; returns an index of the written tables."""
    flagged = score_upload(spark, tables_dir, read_scored_forecasts(spark, tables_dir), threshold)
    return _write_tables(spark, flagged, output_path or output_dir(spark, "upload_dashboard"))


def dashboard_refresh(spark: SparkSession, tables_dir: str, programme: str | None = None, region: str | None = None,
                      contract_type: str | None = None, supplier_profile: str | None = None,
                      min_risk: float = 0.0, output_path: str | None = None) -> DataFrame:
    """Recompute every dashboard table for one scope over the stored scored
    rows, without refitting; an empty scope falls back to all rows."""
    view = analytics.scored_view(read_scored_forecasts(spark, tables_dir))
    rows = analytics.usable(view)
    cond = F.lit(True)
    for column, value in (("programme_id", programme), ("region", region), ("contract_type", contract_type),
                          ("supplier_profile", supplier_profile)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    if min_risk and min_risk > 0:
        cond = cond & (F.col("p") >= F.lit(float(min_risk)))
    scoped = rows.filter(cond)
    fell_back = scoped.isEmpty()
    if fell_back:
        scoped = rows
    index = _write_tables(spark, scoped, output_path or output_dir(spark, "dashboard_refresh"))
    return index.withColumn("fell_back", F.lit(fell_back))
