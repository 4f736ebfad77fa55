"""Whitened embeddings: uncorrelated components of variance 1, the strongest first.

Components are rounded down to whole numbers, so everything up to the covariance is exact. For every
dimension, and for the sum of every two, the squares of the centred values are added
up. By polarisation, var(a + b) - var(a) - var(b) is twice the covariance of a and b,
so these variances give the whole matrix. Only they come to the Spark driver, about
half the square of the number of dimensions, to be split into eigenvectors. Copies of a
vector count once in the fit, however often they occur.

Defined cases: null vectors and those with null or non-finite components are left out; vectors
of each length are whitened on their own; a component without variance explains nothing and
has null as its value; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.tables import read_table
from spendrisk.llm.vectors import all_finite, as_rows
from spendrisk.session import checkpoint_dir

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
# A share of all variance below which an eigenvalue is a rounding error.
NO_VARIANCE = 1e-12
GROUPS = 64
SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def add_up(rows: DataFrame, measure: Callable[[np.ndarray], list], size: int, kind: str) -> list:
    """What ``measure`` finds in blocks of the vectors ``x``, summed place by place.

    Each task adds up its own blocks, ``GROUPS`` tasks the results, and the driver theirs.
    """
    schema = pa.schema([("part", pa.int32()), ("sums", pa.list_(pa.decimal128(38, 0) if "decimal" in kind else pa.float64()))])

    def total(found: Iterator[list], part: int) -> pa.Table:
        sums = reduce(np.add, (np.array(f, object) for f in found), 0)
        return pa.table([[part], [np.atleast_1d(sums).tolist()]], schema=schema) if np.ndim(sums) else schema.empty_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (measure(as_rows(batch.column("x"), size)) for batch in batches if len(batch))
        yield from total(found, TaskContext.get().partitionId() % GROUPS).to_batches()

    def join(table: pa.Table) -> pa.Table:
        return total((sums.as_py() for sums in table.column("sums")), table.column("part")[0].as_py())

    names = f"part int, sums array<{kind}>"
    joined = rows.select("x").mapInArrow(run, names).groupBy("part").applyInArrow(join, names)
    return reduce(np.add, (np.array(r.sums, object) for r in joined.collect())).tolist()


def _whole(values: np.ndarray, factor: int) -> np.ndarray:
    """``values``, as Python's integers if sums of their squares times ``factor`` may leave 64 bits."""
    largest = int(np.abs(values).max(initial=0))
    return values.astype(object) if factor * largest**2 >= 2**63 else values


def pair_squares(centred: np.ndarray) -> list[Decimal]:
    """Squares of each dimension, then of the sum of it and each later one, added up over the rows."""
    rows = _whole(centred, 4 * len(centred))
    found = [(rows**2).sum(axis=0)]
    found += [((rows[:, [i]] + rows[:, i + 1 :]) ** 2).sum(axis=0) for i in range(rows.shape[1] - 1)]
    return [Decimal(int(v)) for v in np.concatenate(found)]


def polarise(n: int, shift: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from the sums of ``pair_squares``, where ``shift`` is what the values add up to."""
    size = len(shift)
    spread = [n * squares[i] - shift[i] ** 2 for i in range(size)]
    covariance, place = np.empty((size, size)), size
    for i in range(size):
        covariance[i, i] = spread[i] / n**2
        for j in range(i + 1, size):
            both = n * squares[place] - (shift[i] + shift[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
            place += 1
    return covariance


@dataclass
class Whitening:
    """A fit: values are centred by whole numbers, then by the rest of the mean, and turned."""

    n: int
    centre: np.ndarray
    shift: list[int]
    turn: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre - np.array([s / self.n for s in self.shift])) @ self.turn

    def deviation(self, vectors: np.ndarray) -> list[Decimal]:
        """Squared distance from the mean, times the square of ``n``."""
        centred = _whole(vectors - self.centre, 4 * self.n**2 * len(self.shift))
        return [Decimal(int(v)) for v in ((self.n * centred - np.array(self.shift, centred.dtype)) ** 2).sum(axis=1)]


def fit_whitening(distinct: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fits vectors ``x`` of whole numbers, each of ``size``."""
    n, *sums = (int(v) for v in add_up(distinct, lambda x: [Decimal(int(v)) for v in (len(x), *x.astype(object).sum(axis=0))], size, "decimal(38,0)"))
    centre = np.array([round(s / n) for s in sums])
    shift = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    squares = [int(v) for v in add_up(distinct, lambda x: pair_squares(x - centre), size, "decimal(38,0)")]
    covariance = polarise(n, shift, squares)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(covariance)
    real = values > NO_VARIANCE * total
    turn = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), np.nan)
    return Whitening(n, centre, shift, turn, np.where(real, values, 0) / (total or 1))


def identity_error(distinct: DataFrame, size: int, fit: Whitening) -> float | None:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    real = int((fit.explained > 0).sum())
    if not real:
        return None
    products = lambda x: (lambda w: (w.T @ w).ravel().tolist())(fit.apply(x)[:, :real])
    found = np.array(add_up(distinct, products, size, "double"), np.float64).reshape(real, real)
    return float(np.abs(found / fit.n - np.eye(real)).max())


def _whiten(rows: DataFrame, size: int, components: int) -> DataFrame:
    """Whitens rows ``vec_id, x`` with vectors of one length."""
    distinct = rows.select("x").distinct().checkpoint()
    fit = fit_whitening(distinct, size, components)
    error = identity_error(distinct, size, fit)
    kept = fit.turn.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, n = as_rows(batch.column("x"), size), len(batch)
            each = np.repeat(np.arange(n), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), n)),
                pa.array(np.full(n * kept, fit.n)), pa.array(fit.deviation(vectors), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(fit.apply(vectors).ravel(), from_pandas=True), pa.array(np.tile(fit.explained, n)),
                pa.array(np.full(n * kept, error, np.float64), from_pandas=True),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, SCHEMA)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened values of each of ``vectors`` (``vec_id, embedding``), one a row."""
    checkpoint_dir(vectors.sparkSession)
    whole = F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double")) + OFFSET)
    rows = vectors.where(all_finite(F.col("embedding"))).select(F.col("vec_id").cast("long"), whole.alias("x"))
    sizes = [r[0] for r in rows.select(F.size("x")).distinct().collect() if r[0]]
    parts = [_whiten(rows.where(F.size("x") == size), size, components) for size in sorted(sizes)]
    return reduce(DataFrame.union, parts, vectors.sparkSession.createDataFrame([], SCHEMA))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, whitened."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
