"""Straight-line failure model on one selected factor, fitted on earlier events."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.functions.columns import clip01, nan_to_null
from spendrisk.operators import evaluation
from spendrisk.operators.split import with_split

KEYS = ["event_id", "forecast_version_date"]


@dataclass(frozen=True)
class LinearFit:
    target: str
    factor: str
    train_rows: int
    test_rows: int
    intercept: float
    slope: float

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(asdict(self).values())],
                                     "target string, factor string, train_rows bigint, test_rows bigint, "
                                     "intercept double, slope double")


def split_rows(prepared: DataFrame, target: str, factor: str, fraction: float = 0.8) -> DataFrame:
    """Rows with a usable factor and target, then the event split of those rows."""
    x = nan_to_null(F.col(factor).cast("double"))
    y = nan_to_null(F.col(target).cast("double"))
    usable = prepared.withColumn("__x", x).withColumn("__y", y).filter(
        F.col("__x").isNotNull() & F.col("__y").isNotNull())
    return with_split(usable, fraction)


def fit_linear(rows: DataFrame, target: str, factor: str) -> LinearFit:
    """Least squares of target on the raw factor over training rows; a constant
    factor gives slope 0 and the mean target."""
    train = F.col("split") == "train"
    stats = rows.agg(
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_test"),
        F.regr_slope(F.when(train, F.col("__y")), F.when(train, F.col("__x"))).alias("slope"),
        F.regr_intercept(F.when(train, F.col("__y")), F.when(train, F.col("__x"))).alias("intercept"),
        F.var_pop(F.when(train, F.col("__x"))).alias("var_x"),
        F.avg(F.when(train, F.col("__y"))).alias("mean_y"),
    ).first()
    if not stats["n_train"] or not stats["n_test"]:
        raise ValueError("the chronological split left an empty training or test side")
    if stats["var_x"] is None or stats["var_x"] == 0 or stats["slope"] is None:
        slope, intercept = 0.0, float(stats["mean_y"])
    else:
        slope, intercept = float(stats["slope"]), float(stats["intercept"])
    return LinearFit(target, factor, int(stats["n_train"]), int(stats["n_test"]), intercept, slope)


def score_linear(rows: DataFrame, fit: LinearFit, threshold: float = 0.5, with_factor: bool = False) -> DataFrame:
    """Test rows: clipped prediction, flag at the threshold, residual, target, and on request ``factor_value``."""
    test = rows.filter(F.col("split") == "test")
    prediction = clip01(F.lit(fit.intercept) + F.lit(fit.slope) * F.col("__x"))
    return test.select(*KEYS, prediction.alias("prediction"), F.col("__y").alias("y"), F.col("__x").alias("factor_value")).select(
        *KEYS,
        "prediction",
        (F.col("prediction") >= threshold).cast("int").alias("predicted_flag"),
        (F.col("y") - F.col("prediction")).alias("residual"),
        "y",
        *["factor_value"] * with_factor,
    )


def regression_metrics(spark: SparkSession, fit: LinearFit, scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Error measures, R², positive rate and, for a binary target, ROC AUC."""
    s = scored.agg(
        F.avg(F.abs("residual")).alias("mae"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("sst"),
        F.avg("predicted_flag").alias("positive_rate"),
        F.bool_and(F.col("y").isin(0.0, 1.0)).alias("binary"),
        F.count_if(F.col("y") == 1.0).alias("pos"),
        F.count_if(F.col("y") == 0.0).alias("neg"),
    ).first()
    sse, sst = s["sse"], s["sst"]
    if sst is None or sse is None:
        r2 = None
    elif sst == 0:
        r2 = 1.0 if sse == 0 else 0.0
    else:
        r2 = 1.0 - sse / sst
    binary = bool(s["binary"]) if s["binary"] is not None else False
    auc = None
    if binary and s["pos"] and s["neg"]:
        valid = scored.select(F.col("prediction").alias("p"), F.col("y").cast("int").alias("y"))
        auc = evaluation.roc_auc(valid).first()["roc_auc"]
    row = (fit.target, fit.factor, fit.train_rows, fit.test_rows, fit.intercept, fit.slope, s["mae"], s["rmse"],
           r2, float(threshold), s["positive_rate"], binary, auc)
    return spark.createDataFrame([row], METRICS_SCHEMA)


METRICS_SCHEMA = ("target string, factor string, train_rows bigint, test_rows bigint, intercept double, "
                  "slope double, mae double, rmse double, r2 double, threshold double, positive_rate double, "
                  "binary_target boolean, roc_auc double")
