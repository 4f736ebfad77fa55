"""Principal components of the standardised numeric forecast features.

Fitting needs exact medians, then one pass for means and population covariances of
the median-filled features. Only the k x k covariance matrix reaches the Spark driver, where
NumPy solves the eigenproblem. Scores are dot products written as column
expressions, so projecting every revision is a plain map inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendrisk.functions.columns import nan_to_null
from spendrisk.operators.preprocess import MedianFit, ScaleFit, filled_moments, fit_medians, moments


# A variance of at most this share of the squared mean is a constant's rounding error.
CONSTANT = 1e-14


@dataclass
class PcaFit:
    features: list[str]  # kept features, in feature-set order
    dropped: list[str]
    medians: MedianFit
    scaling: ScaleFit
    eigenvalues: np.ndarray  # all, descending
    components: np.ndarray  # features x kept components, sign-normalised
    kept: int

    @property
    def ratios(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def component_names(self) -> list[str]:
        return [f"PC{i}" for i in range(1, self.kept + 1)]

    def standardized(self, f: str) -> Column:
        return self.scaling.standardized(f, self.medians.filled(f))

    def score_columns(self) -> list[Column]:
        z = [self.standardized(f) for f in self.features]
        cols = []
        for j in range(self.kept):
            expr = None
            for i, zi in enumerate(z):
                term = zi * F.lit(float(self.components[i, j]))
                expr = term if expr is None else expr + term
            cols.append(expr)
        return cols


def components_to_keep(ratios: np.ndarray, n_components: float | int) -> int:
    """An integer keeps that many; a fraction keeps the fewest whose cumulative
    ratio is strictly greater than it (all when none is)."""
    if isinstance(n_components, int) or (isinstance(n_components, float) and n_components >= 1
                                         and float(n_components).is_integer()):
        return max(0, min(int(n_components), len(ratios)))
    cumulative = np.cumsum(ratios)
    above = np.nonzero(cumulative > float(n_components))[0]
    return int(above[0]) + 1 if len(above) else len(ratios)


def fit_pca(df: DataFrame, features: Sequence[str], n_components: float | int = 0.95,
            medians: MedianFit | None = None) -> PcaFit:
    """Fit on ``df``; ``medians`` may be a fit already made over the same rows and features."""
    medians = medians if medians is not None and medians.features == list(features) else fit_medians(df, features)
    kept = medians.kept
    if not kept:
        raise ValueError("no numeric feature has any value; nothing to decompose")
    rows, scaling, cov = filled_moments(df, medians)
    if rows < 2:
        raise ValueError("at least two rows are needed for a decomposition")
    scales = np.array([scaling.scale(f) for f in kept])
    cov = cov / np.outer(scales, scales)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order]
    for j in range(vectors.shape[1]):
        biggest = int(np.argmax(np.abs(vectors[:, j])))
        if vectors[biggest, j] < 0:
            vectors[:, j] = -vectors[:, j]
    total = values.sum()
    ratios = values / total if total > 0 else np.zeros_like(values)
    n_keep = components_to_keep(ratios, n_components)
    if n_keep < 1:
        raise ValueError("at least one component must be kept")
    return PcaFit(kept, medians.dropped, medians, scaling, values, vectors[:, :n_keep], n_keep)


def variance_table(spark: SparkSession, fit: PcaFit) -> DataFrame:
    ratios = fit.ratios[: fit.kept]
    cumulative = np.cumsum(fit.ratios)[: fit.kept]
    rows = [(f"PC{j + 1}", j + 1, float(ratios[j]), float(cumulative[j])) for j in range(fit.kept)]
    return spark.createDataFrame(rows, "component string, component_number int, variance_ratio double, "
                                       "cumulative_ratio double")


def loadings_table(spark: SparkSession, fit: PcaFit) -> DataFrame:
    rows = [(f, f"PC{j + 1}", j + 1, float(fit.components[i, j]))
            for i, f in enumerate(fit.features) for j in range(fit.kept)]
    return spark.createDataFrame(rows, "feature string, component string, component_number int, loading double")


def scores(df: DataFrame, fit: PcaFit, keys: Sequence[str] = ("event_id", "forecast_version_date"),
           target: str = "forecast_failed_flag") -> DataFrame:
    """Every row projected on the kept components, with the label attached."""
    y = F.col(target) if target in df.columns else F.lit(None)
    return df.select(*keys, F.array(*fit.score_columns()).alias("scores"), y.alias("y"))


def class_means(score_rows: DataFrame, fit: PcaFit) -> DataFrame:
    """Mean score of each component per non-null label value (one aggregate)."""
    aggs = [F.avg(F.col("scores")[j]).alias(f"s{j}") for j in range(fit.kept)]
    wide = score_rows.filter(F.col("y").isNotNull()).groupBy("y").agg(F.count(F.lit(1)).alias("rows"), *aggs)
    parts = F.array(*[F.struct(F.lit(f"PC{j + 1}").alias("component"), F.col(f"s{j}").alias("mean_score"))
                      for j in range(fit.kept)])
    return wide.select(F.col("y").cast("int").alias("y"), "rows", F.inline(parts)).select(
        "y", "component", "mean_score", "rows")


def top_loadings(loadings: DataFrame, top_n: int = 10) -> DataFrame:
    w = Window.partitionBy("component_number").orderBy(F.abs("loading").desc(), F.col("feature").asc())
    ranked = loadings.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_n)
    return ranked.select("component", "component_number", "rank", "feature", "loading",
                         F.abs("loading").alias("abs_loading"))


@dataclass(frozen=True)
class Factor:
    target: str
    component: str
    component_number: int
    correlation: float | None
    feature: str
    loading: float


def select_factor(df: DataFrame, fit: PcaFit, target: str = "forecast_failed_flag") -> Factor:
    """Component most correlated (in absolute value) with the target, then its
    most heavily loaded feature. Correlation is guarded: a constant side gives
    null instead of a division error."""
    t = nan_to_null(F.col(target).cast("double"))
    rows = df.where(t.isNotNull())
    some = rows.select(t).first()
    best, best_corr = 0, None
    if some:
        # Scores are sums of features, so the covariances of the features give theirs.
        fill = [fit.medians.medians[f] for f in fit.features]
        middle, scale = [fit.scaling.means[f] for f in fit.features], [fit.scaling.scale(f) for f in fit.features]
        _, means, cov = moments(rows, [*[F.col(f) for f in fit.features], t], [*fill, some[0]], [*middle, some[0]], [*scale, 1.0])
        cov[np.diag(cov) <= CONSTANT * means**2] = 0
        with_target = cov[:-1, -1] @ fit.components
        spread = np.sqrt(np.clip(np.einsum("ij,ik,kj->j", fit.components, cov[:-1, :-1], fit.components), 0, None) * cov[-1, -1])
        for j in range(fit.kept):
            corr = float(with_target[j] / spread[j]) if spread[j] > 0 else None
            if corr is not None and (best_corr is None or abs(corr) > abs(best_corr)):
                best, best_corr = j, corr
    column = np.abs(fit.components[:, best])
    i = int(np.argmax(column))  # first maximum: ties go to the earlier feature in set order
    return Factor(target, f"PC{best + 1}", best + 1, best_corr, fit.features[i], float(fit.components[i, best]))


def factor_table(spark: SparkSession, factor: Factor) -> DataFrame:
    return spark.createDataFrame(
        [(factor.target, factor.component, factor.correlation, factor.feature, factor.loading)],
        "target string, component string, correlation double, feature string, loading double",
    )


# How each numeric feature is computed, and what a high value says about the forecast.
FEATURE_NOTES = {
    "revision_number": ("counts the versions of one forecast up to this one", "it has been rewritten many times"),
    "days_before_period": ("counts the days from the version date to the end of the period", "it was made early"),
    "forecast_spend": ("is the amount that this version forecasts", "much money rides on it"),
    "previous_forecast_spend": ("is the amount of the version before", "it started from a large amount"),
    "forecast_change": ("is this version's amount less that of the version before", "it has just been raised"),
    "forecast_change_pct": ("is the last change as a share of the amount before it", "its last step was large for its size"),
    "forecast_stability_score": ("compares the last change with the amount forecast", "the score has moved far from its usual level"),
    "committed_spend": ("is the amount already ordered when the version was made", "large orders stand behind it"),
    "commitment_ratio": ("divides the ordered amount by the forecast", "most of it is already on order"),
    "forecast_to_committed_ratio": ("divides the forecast by the ordered amount", "little of it is on order yet"),
    "po_count": ("counts the purchase orders behind the line", "it is the sum of many orders"),
}


def driver_ranking(loadings: DataFrame, component_number: int, top_n: int = 10) -> DataFrame:
    """Top features of one component with a High / Medium / Low tier and a reason."""
    comp = loadings.filter(F.col("component_number") == component_number)
    strongest = F.max(F.abs("loading")).over(Window.partitionBy("component_number"))
    w = Window.partitionBy("component_number").orderBy(F.abs("loading").desc(), F.col("feature").asc())
    ranked = comp.withColumn("m", strongest).withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= top_n)
    a = F.abs("loading")
    tier = F.when(a >= 0.6 * F.col("m"), "High").when(a >= 0.3 * F.col("m"), "Medium").otherwise("Low")
    feature = F.col("feature")
    reason, effect = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (computed, high) in FEATURE_NOTES.items():
        reason = F.when(feature == name, f"{name} {computed}.").otherwise(reason)
        effect = F.when(feature == name, f"A high value means that {high}.").otherwise(effect)
    return ranked.select(
        "rank", "feature", "loading", a.alias("abs_loading"), tier.alias("tier"),
        F.coalesce(reason, F.concat(feature, F.lit(" is taken from the revision as it stands."))).alias("reason"),
        F.coalesce(effect, F.concat(F.lit("Forecasts differ in "), feature, F.lit("."))).alias("effect"),
    )
