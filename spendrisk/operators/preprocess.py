"""Fitted preprocessing statistics: medians, modes, scaling and category vocabularies.

Fitting runs as distributed aggregates; only a few numbers per feature come back to
the Spark driver, where they become column expressions for scoring. Categories stay
in a table, which is joined to rows that are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.functions.columns import nan_to_null
from spendrisk.functions.ordering import global_positions
from spendrisk.functions.sums import sum_arrays

SKETCH_ACCURACY = 10000
# Values are placed by so many bits of their binary form at a time, the leading ones first.
STEP_BITS = 12
# A range of numbers with at most so many different values in the table is sorted as a whole.
BRACKET_VALUES = 10_000
SIGN, ALL_BITS = np.uint64(1 << 63), np.uint64(2**64 - 1)


def _numeric(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


@dataclass
class MedianFit:
    features: list[str]
    non_null: dict[str, int]
    medians: dict[str, float | None]

    @property
    def kept(self) -> list[str]:
        return [f for f in self.features if self.non_null.get(f, 0) > 0]

    @property
    def dropped(self) -> list[str]:
        return [f for f in self.features if self.non_null.get(f, 0) == 0]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, int(self.non_null.get(f, 0)), self.medians.get(f), self.non_null.get(f, 0) == 0)
                for f in self.features]
        schema = "feature string, non_null bigint, median double, dropped boolean"
        return spark.createDataFrame(rows, schema)

    def filled(self, f: str) -> Column:
        return F.coalesce(_numeric(f), F.lit(self.medians[f]).cast("double"))


def _numbers(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f).cast("double").alias(f"v{i}") for i, f in enumerate(features)])


def _places(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the doubles ``x``; both zeros have one."""
    bits = (x + 0.0).view(np.uint64)
    return np.where(bits & SIGN, bits ^ ALL_BITS, bits | SIGN)


def _value(place: int) -> float:
    """The double at a place; beyond the infinities, the infinity next to it."""
    bits = np.array([place], np.uint64)
    x = float(np.where(bits & SIGN, bits ^ SIGN, bits ^ ALL_BITS).view(np.float64)[0])
    return x if x == x else float("inf") if place >> 63 else float("-inf")


@dataclass(frozen=True)
class _Range:
    """All doubles of feature number ``feature`` whose places begin with the same ``bits`` bits, ``lead``."""

    feature: int
    bits: int = 0
    lead: int = 0

    def ends(self) -> tuple[float, float]:
        free = 64 - self.bits
        return _value(self.lead << free), _value((self.lead << free) + (1 << free) - 1)

    def parts(self) -> int:
        return min(STEP_BITS, 64 - self.bits)


def _count_parts(rows: DataFrame, ranges: list[_Range]) -> list[np.ndarray]:
    """How many values lie in each part of each range."""
    def measure(batch: pa.RecordBatch) -> np.ndarray:
        found, placed = [], {}
        for r in ranges:
            if r.feature not in placed:
                x = batch.column(r.feature).to_numpy(zero_copy_only=False)
                placed[r.feature] = _places(x[~np.isnan(x)])
            places = placed[r.feature]
            if r.bits:
                places = places[places >> np.uint64(64 - r.bits) == r.lead]
            part = places >> np.uint64(64 - r.bits - r.parts()) & np.uint64((1 << r.parts()) - 1)
            found.append(np.bincount(part.astype(np.int64), minlength=1 << r.parts()))
        return np.concatenate(found).astype(np.float64)

    counts = sum_arrays(rows, measure)
    ends = np.cumsum([1 << r.parts() for r in ranges])
    return np.split(np.zeros(ends[-1]) if counts is None else counts, ends[:-1])


def order_statistics(df: DataFrame, features: Sequence[str], ranks: Callable[[int], Iterable[int]]) -> tuple[dict[str, int], dict[str, dict[int, float]]]:
    """Number of values of each feature, and the values at the ``ranks`` wanted of so many, counted from 0.

    Each scan counts the values by the next bits of their binary form, which narrows the range
    that holds a rank at least as much as a sort by these bits would. Two scans nearly always leave few different
    values, which are counted and sorted.
    """
    rows = _numbers(df, features)
    counts = dict(enumerate(_count_parts(rows, [_Range(i) for i in range(len(features))])))
    non_null = {f: int(counts[i].sum()) for i, f in enumerate(features)}
    found: dict[str, dict[int, float]] = {f: {} for f in features}
    # Ranks still to be found, by the range that holds them, with their places counted from its start.
    searched = {_Range(i): {rank: rank for rank in ranks(n)} for i, n in enumerate(non_null.values()) if n}
    parts = {r: counts[r.feature] for r in searched}
    while searched:
        inner: dict[_Range, dict[int, int]] = {}
        inside: dict[_Range, int] = {}
        for r, wanted in searched.items():
            until = np.cumsum(parts[r])
            for rank, place in wanted.items():
                j = int(np.searchsorted(until, place, side="right"))
                part = _Range(r.feature, r.bits + r.parts(), (r.lead << r.parts()) + j)
                inner.setdefault(part, {})[rank] = place - int(until[j] - parts[r][j])
                inside[part] = int(parts[r][j])
        ready = [r for r in inner if r.bits > STEP_BITS or inside[r] <= BRACKET_VALUES]
        for r, values in _sorted_values(rows, ready).items():
            until = np.cumsum([count for _, count in values])
            for rank, place in inner.pop(r).items():
                found[features[r.feature]][rank] = values[int(np.searchsorted(until, place, side="right"))][0]
        searched = inner
        if searched:
            parts = dict(zip(searched, _count_parts(rows, list(searched)), strict=True))
    return non_null, found


def quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """Exact quantiles of each feature, interpolated between the values next to ``(n - 1) * q``; none without values."""
    places = lambda n: [(n - 1) * q for q in probs]
    non_null, values = order_statistics(df, features, lambda n: {int(side(p)) for p in places(n) for side in (np.floor, np.ceil)})

    def between(found: dict[int, float], place: float) -> float:
        low = found[int(place)]
        return low + (found[int(place) + 1] - low) * (place % 1) if place % 1 else low

    return {f: [between(values[f], p) for p in places(n)] if n else [] for f, n in non_null.items()}


def _sorted_values(rows: DataFrame, ranges: list[_Range]) -> dict[_Range, list[tuple[float, int]]]:
    """The different values in each range with their numbers, for ranges that have few."""
    if not ranges:
        return {}
    ends = [r.ends() for r in ranges]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (r, (low, high)) in enumerate(zip(ranges, ends, strict=True)):
                x = batch.column(r.feature).to_numpy(zero_copy_only=False)
                # Both zeros are one value.
                values, counts = np.unique(x[(x >= low) & (x <= high)] + 0.0, return_counts=True)
                if len(values):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i, np.int32)), pa.array(values), pa.array(counts)], ["range", "value", "count"])

    picked = rows.mapInArrow(pick, "range int, value double, count long")
    counts = picked.groupBy("range", "value").agg(F.sum("count").alias("count")).persist()
    few = [r["range"] for r in counts.groupBy("range").agg(F.count("value").alias("n")).where(F.col("n") <= BRACKET_VALUES).collect()]
    values: dict[_Range, list[tuple[float, int]]] = {ranges[i]: [] for i in few}
    for r in counts.where(F.col("range").isin(few)).collect():
        values[ranges[r["range"]]].append((r["value"], r["count"]))
    counts.unpersist()
    return {r: sorted(v) for r, v in values.items()}


def fit_medians(df: DataFrame, features: Sequence[str], approx: bool = False, accuracy: int = SKETCH_ACCURACY) -> MedianFit:
    """Median of each feature over non-null, non-NaN values.

    Exact by default, without shuffling the rows. ``approx`` takes one scan with a
    bounded-memory sketch whose rank error is at most ``non_null / accuracy``.
    """
    features = list(features)
    if not features:
        return MedianFit([], {}, {})
    if approx:
        row = df.agg(*[F.count(_numeric(f)) for f in features], *[F.percentile_approx(_numeric(f), 0.5, accuracy) for f in features]).first()
        non_null = {f: int(row[i]) for i, f in enumerate(features)}
        medians = dict(zip(features, row[len(features):], strict=True))
    else:
        non_null, values = order_statistics(df, features, lambda n: {(n - 1) // 2, n // 2})
        medians = {f: (values[f][(n - 1) // 2] + values[f][n // 2]) / 2 for f, n in non_null.items() if n}
    return MedianFit(features, non_null, {f: medians.get(f) for f in features})


@dataclass
class ScaleFit:
    features: list[str]
    means: dict[str, float]
    stds: dict[str, float]

    def scale(self, f: str) -> float:
        s = self.stds[f]
        return s if s and s > 0 else 1.0

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.means[f], self.stds[f], self.scale(f)) for f in self.features]
        return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")

    def standardized(self, f: str, filled: Column) -> Column:
        return (filled - F.lit(self.means[f])) / F.lit(self.scale(f))


def moments(df: DataFrame, values: Sequence[Column], fill: Sequence[float] | None = None, middle: Sequence[float] | None = None,
            scale: Sequence[float] | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, and means and population covariances of ``values``.

    Missing values are taken from ``fill``; then ``middle`` is taken off and the rest divided by ``scale``. Tasks
    add up products of matrices. Values should count from somewhere near their middle, so that nothing is lost when the means are taken off.
    """
    def measure(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([np.ones(len(batch)), *[c.to_numpy(zero_copy_only=False) for c in batch.columns]])
        if fill is not None:
            x[:, 1:] = np.where(np.isnan(x[:, 1:]), fill, x[:, 1:])
        x[:, 1:] = (x[:, 1:] - (0 if middle is None else middle)) / (1 if scale is None else scale)
        return (x.T @ x).ravel()

    sums = sum_arrays(df.select(*[v.cast("double").alias(f"v{i}") for i, v in enumerate(values)]), measure)
    if sums is None:
        return 0, np.zeros(len(values)), np.zeros((len(values),) * 2)
    sums = sums.reshape(len(values) + 1, -1)
    means = sums[0, 1:] / sums[0, 0]
    return int(sums[0, 0]), means, sums[1:, 1:] / sums[0, 0] - np.outer(means, means)


def filled_moments(df: DataFrame, medians: MedianFit) -> tuple[int, ScaleFit, np.ndarray]:
    """Number of rows, and means, deviations and covariances of the median-filled kept features."""
    kept = medians.kept
    # A median is within one deviation of the mean.
    middle = np.array([medians.medians[f] for f in kept])
    rows, means, cov = moments(df, [F.col(f) for f in kept], middle, middle)
    deviations = np.sqrt(np.clip(np.diag(cov), 0, None))
    named = lambda values: dict(zip(kept, values.tolist(), strict=True))
    return rows, ScaleFit(kept, named(middle + means), named(deviations)), cov


def fit_scaling(df: DataFrame, medians: MedianFit) -> ScaleFit:
    """Mean and population deviation of each median-filled kept feature."""
    return filled_moments(df, medians)[1] if medians.kept else ScaleFit([], {}, {})


@dataclass
class ModeFit:
    features: list[str]
    modes: dict[str, str | None]
    mode_rows: dict[str, int]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.modes.get(f), int(self.mode_rows.get(f, 0))) for f in self.features]
        return spark.createDataFrame(rows, "feature string, mode string, mode_rows bigint")

    def filled(self, f: str) -> Column:
        mode = self.modes.get(f)
        c = F.col(f).cast("string")
        return F.coalesce(c, F.lit(mode)) if mode is not None else c


def category_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, category, rows) over non-null values.

    One scan serves all features: each batch of rows is counted column by column, and only its counts are grouped.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f, column in zip(features, batch.columns, strict=True):
                found = column.drop_null().value_counts()
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array([f] * len(found)), found.field("values"), found.field("counts")], ["feature", "category", "rows"])

    texts = df.select(*[F.col(f).cast("string").alias(f"v{i}") for i, f in enumerate(features)])
    counts = texts.mapInArrow(count, "feature string, category string, rows long")
    return counts.groupBy("feature", "category").agg(F.sum("rows").alias("rows"))


def fit_modes(df: DataFrame, features: Sequence[str]) -> ModeFit:
    """Most frequent value per feature; ties go to the smallest value."""
    return modes_of(category_counts(df, features), features) if features else ModeFit([], {}, {})


def modes_of(counts: DataFrame, features: Sequence[str]) -> ModeFit:
    """The modes that a table of ``category_counts`` gives."""
    features = list(features)
    best = counts.groupBy("feature").agg(
        F.min_by(F.struct("category", "rows"), F.struct((-F.col("rows")).alias("neg"), F.col("category"))).alias("w")
    ).collect()
    modes = {r["feature"]: r["w"]["category"] for r in best}
    rows = {r["feature"]: int(r["w"]["rows"]) for r in best}
    return ModeFit(features, {f: modes.get(f) for f in features}, {f: rows.get(f, 0) for f in features})


def indicator_name(feature: str, category: str) -> str:
    return f"cat__{feature}_{category}"


def category_dictionary(df: DataFrame, modes: ModeFit) -> DataFrame:
    """``feature, category, slot, indicator``: the distinct mode-filled values, numbered per feature in code-point order.

    The dictionary grows with the categories, suppliers among them, so it is numbered in parallel and
    stays a table: all values are put in one order, and a feature's slots start after those of the ones before.
    """
    if not modes.features:
        return df.sparkSession.createDataFrame([], "feature string, category string, slot int, indicator string")
    filled = df.select(*[modes.filled(f).alias(f) for f in modes.features])
    values = category_counts(filled, modes.features).select("feature", "category")
    placed, _ = global_positions(values, [F.col("feature"), F.col("category")])
    before = placed.groupBy("feature").agg((F.min("position") - 1).alias("before"))
    indicator = F.concat(F.lit("cat__"), "feature", F.lit("_"), "category")
    # One row per feature.
    return placed.join(F.broadcast(before), "feature").select(
        "feature", "category", (F.col("position") - F.col("before")).cast("int").alias("slot"), indicator.alias("indicator"))


def encode_categories(df: DataFrame, modes: ModeFit, dictionary: DataFrame, name: str = "slots") -> DataFrame:
    """``df`` with the slot of each feature's mode-filled value as an array; unknown values have null."""
    taken = []
    for i, f in enumerate(modes.features):
        slots = dictionary.where(F.col("feature") == f).select(F.col("category").alias("__category"), F.col("slot").alias(f"__slot{i}"))
        df = df.join(slots, modes.filled(f) == F.col("__category"), "left").drop("__category")
        taken.append(f"__slot{i}")
    return df.withColumn(name, F.array(*taken)).drop(*taken)
