"""Jobs from raw revision extracts and the supplier file to fitted models.

Each job takes ``(spark, tables_dir)`` plus optional parameters. The prepared
revisions table and fitted models are built once per session and input
folder, then reused: the prepared table is written by columns under the checkpoint
folder (cut lineage, survives executor loss) and fits are small objects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.operators import backtest, bridge, closing_audit, drift, features, linear, logistic, pca, preprocess, split, track_record
from spendrisk.session import output_dir, stored
from spendrisk.sources.forecasts import ingest_revisions
from spendrisk.sources.suppliers import ingest_suppliers
from spendrisk.sources.tables import read_forecast_revisions, read_supplier_attributes, table_path

_MEMO: dict = {}


def _memo_key(spark: SparkSession, tables_dir: str, *parts) -> tuple:
    """Changes whenever files of the input are added, removed or rewritten, on any file system."""
    stamps = []
    for name in ("forecast_revisions", "supplier_attributes"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if files.exists(path):
            whole = files.getContentSummary(path)
            stamps.append((files.getFileStatus(path).getModificationTime(), whole.getFileCount(), whole.getLength()))
    return (spark.sparkContext.applicationId, tables_dir, tuple(stamps), *parts)


def _remember(key: tuple, build):
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


# --- ingest ---------------------------------------------------------------------

def clean_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean revisions, written once per session."""
    def build():
        return stored(ingest_revisions(read_forecast_revisions(spark, tables_dir)).clean, "clean")
    return _remember(_memo_key(spark, tables_dir, "clean"), build)


def supplier_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build():
        return stored(ingest_suppliers(read_supplier_attributes(spark, tables_dir)), "suppliers")
    return _remember(_memo_key(spark, tables_dir, "suppliers"), build)


def ingest_forecast_revisions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Parse, quarantine, merge and write the clean revisions table."""
    result = ingest_revisions(read_forecast_revisions(spark, tables_dir))
    out = output_path or output_dir(spark, "clean_revisions")
    result.quarantine.write.parquet(os.path.join(out, "quarantine"))
    result.clean.write.parquet(os.path.join(out, "revisions"))
    return spark.read.parquet(os.path.join(out, "revisions"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the ingest sets aside, counted per reason."""
    from spendrisk.sources.forecasts import quarantine_summary as summarize

    return summarize(ingest_revisions(read_forecast_revisions(spark, tables_dir)).quarantine)


def ingest_supplier_attributes(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Build and write the supplier dimension (one row per trimmed key)."""
    out = output_path or output_dir(spark, "supplier_dimension")
    ingest_suppliers(read_supplier_attributes(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def derive_outcome_columns(spark: SparkSession, tables_dir: str, threshold: float = 0.176) -> DataFrame:
    return features.outcome_columns(ingest_revisions(read_forecast_revisions(spark, tables_dir)).clean, threshold)


def derive_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.revision_history(ingest_revisions(read_forecast_revisions(spark, tables_dir)).clean)


def derive_commitment_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.commitment_columns(ingest_revisions(read_forecast_revisions(spark, tables_dir)).clean)


def revision_accuracy(spark: SparkSession, tables_dir: str, threshold: float = 0.176) -> DataFrame:
    """Realised accuracy of clean revisions per revision number."""
    from spendrisk.operators.accuracy import revision_accuracy as accuracy

    return accuracy(clean_revisions(spark, tables_dir), threshold)


def forecast_change_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved each programme's forecast for a period, month by month."""
    return bridge.forecast_change_bridge(ingest_revisions(read_forecast_revisions(spark, tables_dir)).clean)


def closing_forecast_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each programme reported at a period's end, and what later landings changed."""
    return closing_audit.closing_forecast_audit(read_forecast_revisions(spark, tables_dir))


def supplier_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision with its supplier's record as known on that day."""
    return track_record.supplier_track_record(clean_revisions(spark, tables_dir))


def approx_programme_suppliers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct suppliers per programme (HyperLogLog++)."""
    clean = ingest_revisions(read_forecast_revisions(spark, tables_dir)).clean
    return clean.groupBy("programme_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("supplier_id", rsd).alias("suppliers_approx"))


# --- preparation ---------------------------------------------------------------

def prepared_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared revisions table, written once per session."""
    def build():
        clean = ingest_revisions(read_forecast_revisions(spark, tables_dir), by_event=True).clean
        return stored(features.prepare_features(clean, supplier_dimension(spark, tables_dir)), "prepared")
    return _remember(_memo_key(spark, tables_dir, "prepared"), build)


def prepare_features(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Build, report and write the prepared revisions table."""
    clean = ingest_revisions(read_forecast_revisions(spark, tables_dir), by_event=True).clean
    prepared = features.prepare_features(clean, ingest_suppliers(read_supplier_attributes(spark, tables_dir)))
    missing = features.missing_inputs(prepared)
    if missing:
        print(f"prepare_features: columns not built for lack of inputs: {', '.join(missing)}")
    out = output_path or output_dir(spark, "prepared_revisions")
    prepared.write.parquet(out)
    return spark.read.parquet(out)


def event_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8, guarded: bool = True) -> DataFrame:
    return split.event_split(clean_revisions(spark, tables_dir), fraction, guarded)


def select_features(spark: SparkSession, tables_dir: str, mode: str = "full") -> DataFrame:
    """The feature lists, checked against the prepared table's columns."""
    columns = prepared_revisions(spark, tables_dir).columns
    rows = features.select_features(columns, mode)
    return spark.createDataFrame(rows, "feature_set string, position int, feature string")


def open_forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts without an outcome differ from the history, feature by feature."""
    return drift.open_forecast_drift(prepared_revisions(spark, tables_dir))


# --- preprocessing fits ---------------------------------------------------------

def _pca_features(spark: SparkSession, tables_dir: str, mode: str = "full", target: str = features.TARGET):
    prepared = prepared_revisions(spark, tables_dir)
    return prepared, features.usable_features(prepared.columns, features.feature_sets(mode)["pca"], target)


def median_fit(spark: SparkSession, tables_dir: str, mode: str = "full") -> preprocess.MedianFit:
    def build():
        prepared, feats = _pca_features(spark, tables_dir, mode)
        return preprocess.fit_medians(prepared, feats)
    return _remember(_memo_key(spark, tables_dir, "medians", mode), build)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_fit(spark, tables_dir).table(spark)


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, feats = _pca_features(spark, tables_dir)
    return preprocess.fit_medians(prepared, feats, approx=True).table(spark)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_revisions(spark, tables_dir)
    return preprocess.fit_scaling(prepared, median_fit(spark, tables_dir)).table(spark)


def _training_events(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    def build():
        prepared = prepared_revisions(spark, tables_dir)
        return split.with_split(prepared, fraction).filter(F.col("split") == "train")
    return _remember(_memo_key(spark, tables_dir, "train_events", fraction), build)


def mode_fit(spark: SparkSession, tables_dir: str, mode: str = "full") -> preprocess.ModeFit:
    def build():
        train = _training_events(spark, tables_dir)
        feats = features.usable_features(train.columns, features.feature_sets(mode)["categorical"])
        return preprocess.fit_modes(train, feats)
    return _remember(_memo_key(spark, tables_dir, "modes", mode), build)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mode_fit(spark, tables_dir).table(spark)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _training_events(spark, tables_dir)
    return preprocess.category_dictionary(train, mode_fit(spark, tables_dir))


# --- PCA ------------------------------------------------------------------------

def pca_fit(spark: SparkSession, tables_dir: str, n_components: float | int | str = 0.95, mode: str = "full",
            target: str = features.TARGET) -> pca.PcaFit:
    """PCA of the prepared features; ``n_components`` is a count ('5', 5) or a variance fraction ('0.95')."""

    def build():
        prepared, feats = _pca_features(spark, tables_dir, mode, target)
        if not feats:
            raise ValueError("no feature remains after selection")
        medians = median_fit(spark, tables_dir, mode) if target == features.TARGET else None
        return pca.fit_pca(prepared, feats, n_components, medians)
    return _remember(_memo_key(spark, tables_dir, "pca", n_components, mode, target), build)


def _written(spark: SparkSession, table: DataFrame, name: str, output_path: str | None) -> DataFrame:
    """``table`` as written to ``output_path``, or to a new folder."""
    out = output_path or output_dir(spark, name)
    table.write.parquet(out)
    return spark.read.parquet(out)


def pca_variance(spark: SparkSession, tables_dir: str, n_components: float | int = 0.95, output_path: str | None = None) -> DataFrame:
    return _written(spark, pca.variance_table(spark, pca_fit(spark, tables_dir, n_components)), "pca_variance", output_path)


def pca_loadings(spark: SparkSession, tables_dir: str, n_components: float | int = 0.95, output_path: str | None = None) -> DataFrame:
    return _written(spark, pca.loadings_table(spark, pca_fit(spark, tables_dir, n_components)), "pca_loadings", output_path)


def pca_scores(spark: SparkSession, tables_dir: str, n_components: float | int = 0.95, output_path: str | None = None) -> DataFrame:
    scores = pca.scores(prepared_revisions(spark, tables_dir), pca_fit(spark, tables_dir, n_components))
    return _written(spark, scores, "pca_scores", output_path)


def pca_class_means(spark: SparkSession, tables_dir: str, n_components: float | int = 0.95) -> DataFrame:
    fit = pca_fit(spark, tables_dir, n_components)
    return pca.class_means(pca.scores(prepared_revisions(spark, tables_dir), fit), fit)


def top_loadings(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    return pca.top_loadings(pca_loadings(spark, tables_dir), top_n)


def factor(spark: SparkSession, tables_dir: str, target: str = features.TARGET,
           n_components: float | int = 0.95) -> pca.Factor:
    def build():
        fit = pca_fit(spark, tables_dir, n_components, target=target)
        return pca.select_factor(prepared_revisions(spark, tables_dir), fit, target)
    return _remember(_memo_key(spark, tables_dir, "factor", target, n_components), build)


def select_factor(spark: SparkSession, tables_dir: str, target: str = features.TARGET, output_path: str | None = None) -> DataFrame:
    return _written(spark, pca.factor_table(spark, factor(spark, tables_dir, target)), "selected_factor", output_path)


def driver_ranking(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    chosen = factor(spark, tables_dir)
    return pca.driver_ranking(pca_loadings(spark, tables_dir), chosen.component_number, top_n)


# --- straight-line model --------------------------------------------------------

def linear_model(spark: SparkSession, tables_dir: str, target: str = features.TARGET, factor_name: str | None = None,
                 fraction: float = 0.8):
    def build():
        chosen = factor_name or factor(spark, tables_dir, target).feature
        rows = linear.split_rows(prepared_revisions(spark, tables_dir), target, chosen, fraction)
        return rows, linear.fit_linear(rows, target, chosen)
    return _remember(_memo_key(spark, tables_dir, "linear", target, factor_name, fraction), build)


def linear_fit(spark: SparkSession, tables_dir: str, target: str = features.TARGET, factor: str | None = None,
               fraction: float = 0.8) -> DataFrame:
    _rows, fit = linear_model(spark, tables_dir, target, factor, fraction)
    return fit.table(spark)


def linear_score(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                 output_path: str | None = None) -> DataFrame:
    rows, fit = linear_model(spark, tables_dir)
    scored = linear.score_linear(rows, fit, threshold)
    out = output_path or output_dir(spark, "linear_scores")
    scored.write.parquet(out)
    return spark.read.parquet(out)


def regression_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    rows, fit = linear_model(spark, tables_dir)
    return linear.regression_metrics(spark, fit, linear.score_linear(rows, fit, threshold), threshold)


# --- logistic model -------------------------------------------------------------

def logistic_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Prepared rows with a 0/1 label, split chronologically by event."""
    def build():
        labelled = prepared_revisions(spark, tables_dir).filter(F.col(features.TARGET).isin(0, 1))
        return split.with_split(labelled, fraction)
    return _remember(_memo_key(spark, tables_dir, "logistic_rows", fraction), build)


def logistic_model(spark: SparkSession, tables_dir: str, mode: str = "full",
                   fraction: float = 0.8) -> logistic.LogisticModel:
    def build():
        rows = logistic_rows(spark, tables_dir, fraction)
        sets = features.feature_sets(mode)
        numeric = features.usable_features(rows.columns, sets["numeric"])
        categorical = features.usable_features(rows.columns, sets["categorical"])
        if not numeric and not categorical:
            raise ValueError("no feature remains after selection")
        train = rows.filter(F.col("split") == "train")
        return logistic.fit_logistic(train, numeric, categorical)
    return _remember(_memo_key(spark, tables_dir, "logistic", mode, fraction), build)


def history_model(spark: SparkSession, tables_dir: str, mode: str = "full") -> logistic.LogisticModel:
    """The logistic model and its preprocessing, fitted on all labelled history (used to score uploads)."""
    def build():
        prepared = prepared_revisions(spark, tables_dir)
        labelled = prepared.filter(F.col(features.TARGET).isin(0, 1))
        sets = features.feature_sets(mode)
        numeric = features.usable_features(prepared.columns, sets["numeric"])
        categorical = features.usable_features(prepared.columns, sets["categorical"])
        return logistic.fit_logistic(labelled, numeric, categorical)
    return _remember(_memo_key(spark, tables_dir, "history_model", mode), build)


def logistic_fit(spark: SparkSession, tables_dir: str, mode: str = "full", model_path: str | None = None) -> DataFrame:
    model = logistic_model(spark, tables_dir, mode)
    model.save(model_path or output_dir(spark, "logistic_model"))
    return model.coefficients(spark)


def logistic_scored_rows(spark: SparkSession, tables_dir: str, mode: str = "full", threshold: float = 0.5,
                         fraction: float = 0.8) -> DataFrame:
    model = logistic_model(spark, tables_dir, mode, fraction)
    test = logistic_rows(spark, tables_dir, fraction).filter(F.col("split") == "test").drop("split")
    scored = model.probabilities(test)
    return scored.withColumn(
        "predicted_failure_flag", (F.col("predicted_failure_probability") >= threshold).cast("int"))


def logistic_score(spark: SparkSession, tables_dir: str, mode: str = "full", threshold: float = 0.5) -> DataFrame:
    scored = logistic_scored_rows(spark, tables_dir, mode, threshold)
    return scored.select("event_id", "forecast_version_date", "predicted_failure_probability",
                         "predicted_failure_flag", F.col(features.TARGET).cast("int").alias("y"))


def coefficient_slopes(spark: SparkSession, tables_dir: str, mode: str = "full") -> DataFrame:
    """Every coefficient with the slope of the training objective there, which proves the optimum."""
    train = logistic_rows(spark, tables_dir).where("split = 'train'")
    return logistic.coefficient_slopes(logistic_model(spark, tables_dir, mode), train)


def failure_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure model refitted before each quarter and measured on it."""
    rows = prepared_revisions(spark, tables_dir).filter(F.col(features.TARGET).isin(0, 1))
    sets = features.feature_sets()
    return backtest.backtest_by_quarter(rows, *[features.usable_features(rows.columns, sets[s]) for s in ("numeric", "categorical")])


def logistic_coefficients(spark: SparkSession, tables_dir: str, mode: str = "full") -> DataFrame:
    return logistic.coefficient_ranking(logistic_model(spark, tables_dir, mode).coefficients(spark))
