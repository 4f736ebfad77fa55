"""Whether forecasts that await their outcome look like the history a model learned from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.sums import sum_arrays
from spendrisk.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET, usable_features
from spendrisk.operators.preprocess import category_counts, quantiles
from spendrisk.session import checkpoint_dir

# An empty bin counts as this share, which keeps the logarithm finite.
LEAST_SHARE = 0.0001
# Numbers are binned by the deciles of history.
BINS = 10


def _count_bins(rows: DataFrame, edges: dict[str, list[float]], texts: list[str]) -> list[tuple]:
    """``feature, bin, history, now, outside`` for the bins of numbers and, as null, for missing values of all features."""
    def measure(batch: pa.RecordBatch) -> np.ndarray:
        is_open, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        found = []
        for x, cuts in zip(columns, [*edges.values(), *[[]] * len(texts)], strict=True):
            place = np.where(np.isnan(x), 0, 1 + np.searchsorted(cuts[1:-1], x))
            outside = is_open & ((x < cuts[0]) | (x > cuts[-1])) if cuts else np.zeros(len(x), bool)
            found += [np.bincount(place[chosen], minlength=BINS + 1) for chosen in (~is_open, is_open, outside)]
        return np.concatenate(found).astype(np.float64)

    missing = [F.when(F.col(f).isNotNull(), 0.0) for f in texts]
    values = [c.alias(f"v{i}") for i, c in enumerate([*[F.col(f).cast("double") for f in edges], *missing])]
    sums = sum_arrays(rows.select("open", *values), measure)
    counts = [] if sums is None else sums.astype(int).reshape(-1, 3, BINS + 1).transpose(0, 2, 1).tolist()
    return [(f, str(place) if place else None, *found) for f, bins in zip([*edges, *texts], counts) for place, found in enumerate(bins)
            if any(found) and not (place and f in texts)]


def open_forecast_drift(prepared: DataFrame) -> DataFrame:
    """Missing values, unseen values and population stability of each feature, open rows against history.

    Numbers fall into the deciles of history, texts into a bin for each value. Tasks count their
    rows, so that only counts are shuffled; the deciles and the numbers in them reach the Spark driver.
    Shares of nothing are null, and so is the drift of a feature without values on one side.
    """
    checkpoint_dir(prepared.sparkSession)
    numeric = usable_features(prepared.columns, NUMERIC_FEATURES)
    texts = usable_features(prepared.columns, CATEGORICAL_FEATURES)
    rows = prepared.where(F.col(TARGET).isNull() | F.col(TARGET).isin(0, 1)).withColumn("open", F.col(TARGET).isNull())

    deciles = quantiles(rows.where("NOT open"), numeric, [i / BINS for i in range(BINS + 1)])
    edges = {f: sorted(set(deciles[f])) for f in numeric}
    numbers = prepared.sparkSession.createDataFrame(_count_bins(rows, edges, texts), "feature string, bin string, history long, now long, outside long")
    none = F.lit(0).cast("long")
    history = category_counts(rows.where("NOT open"), texts).select("feature", "category", "rows", none, none)
    now = category_counts(rows.where("open"), texts).select("feature", "category", none, "rows", none)
    bins = numbers.union(history).union(now).groupBy("feature", "bin").agg(*[F.sum(c).alias(c) for c in ("history", "now", "outside")]).checkpoint()

    filled = F.col("bin").isNotNull()
    total = lambda c, condition: F.sum(F.when(condition, F.col(c)).otherwise(0))
    totals = bins.groupBy("feature").agg(
        total("history", filled).alias("all_history"), total("now", filled).alias("all_now"),
        total("history", ~filled).alias("no_history"), total("now", ~filled).alias("no_now"))
    share = lambda part, whole: F.greatest(F.try_divide(F.col(part), F.col(whole)), F.lit(LEAST_SHARE))
    h, o = share("history", "all_history"), share("now", "all_now")
    unseen = F.col("outside") + F.when(F.col("feature").isin(texts) & (F.col("history") == 0), F.col("now")).otherwise(0)
    both = (F.col("all_history") > 0) & (F.col("all_now") > 0)
    return bins.join(F.broadcast(totals), "feature").groupBy("feature", *totals.columns[1:]).agg(
        F.sum(F.when(filled, unseen)).alias("unseen"), F.sum(F.when(filled, (o - h) * F.log(o / h))).alias("sum")
    ).select(
        "feature", F.try_divide(F.col("no_history"), F.col("no_history") + F.col("all_history")).alias("null_history"),
        F.try_divide(F.col("no_now"), F.col("no_now") + F.col("all_now")).alias("null_open"),
        F.when(both, F.try_divide(F.col("unseen"), F.col("all_now"))).alias("unseen_share"), F.when(both, F.col("sum")).alias("drift"))
