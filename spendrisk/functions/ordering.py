"""Order-dependent statistics without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These helpers keep ordered work distributed:

* ``running_sums`` cuts the order key into value ranges (bounds from one
  ``percentile_approx`` aggregate), totals each range, turns those totals into
  offsets on a table of at most ``buckets`` rows per group, and only then runs
  a window inside each (group, range).
* ``exact_quantiles`` uses those running counts over distinct values to find
  order statistics exactly, with memory bounded per range instead of per group.
* ``global_positions`` numbers rows in a total order of any sortable columns
  (strings included) through range partitioning, with a reliable checkpoint so
  that the counts and the numbering see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.session import checkpoint_dir, shuffle_partitions, stored

DEFAULT_BUCKETS = 256
# Small sides joined to large ones are broadcast up to this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``.

    The table is persisted before counting so the count and the join read the
    same rows; beyond the limit it stays a normal (shuffle) join side.
    """
    staged = df.persist()
    return F.broadcast(staged) if staged.count() <= max_rows else staged


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (null is a group of its own)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def value_bounds(df: DataFrame, key: str, buckets: int) -> list[float]:
    """Up to ``buckets - 1`` increasing cut points that split ``key`` evenly."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10000).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted({float(v) for v in values})


def add_bucket(df: DataFrame, key: str, bounds: list[float], out: str = "_bkt") -> DataFrame:
    """Range number of ``key`` (0-based, ascending); equal keys share a range."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}__key"
    splits = [float("-inf")] + bounds + [float("inf")]
    staged = df.withColumn(tmp, F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(
        staged
    )
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_col`` order within ``by`` groups.

    ``order_col`` must be numeric and distinct within a group (aggregate to
    distinct values first). Adds ``<c>_cum`` (running sum including the row)
    and ``<c>_total`` (group total) for every ``c`` in ``sum_cols``.
    """
    by = list(by)
    key = "__order_key"
    staged = df.withColumn(key, (-F.col(order_col) if descending else F.col(order_col)).cast("double"))
    # The input is read three times (bounds, range totals, final pass): write it
    # once to the checkpoint folder instead of recomputing its lineage each time.
    staged = stored(staged, "running_sums")
    bounds = value_bounds(staged, key, buckets)
    bucketed = add_bucket(staged, key, bounds)

    totals = bucketed.groupBy(*by, "_bkt").agg(*[F.sum(c).alias(f"__bt_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_bkt",
        *[F.coalesce(F.sum(f"__bt_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
        *[F.sum(f"__bt_{c}").over(whole).alias(f"{c}_total") for c in sum_cols],
    )
    # Without groups the offsets table has at most ``buckets`` rows: broadcast it
    # outright. With groups its size is checked first.
    if by:
        joined = _null_safe_join(bucketed, small_side(offsets), [*by, "_bkt"])
    else:
        joined = bucketed.join(F.broadcast(offsets), "_bkt")
    inside = (
        Window.partitionBy(*by, "_bkt").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    for c in sum_cols:
        out = out.withColumn(f"{c}_cum", F.col(f"__off_{c}") + F.sum(c).over(inside))
    return out.drop(key, "_bkt", *[f"__off_{c}" for c in sum_cols])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    midpoint_median: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics.

    Position ``(n - 1) * q`` counted from 0, as numpy's and DuckDB's default.
    Nulls and NaN must be removed by the caller. Returns one row per group and
    probability: ``by...``, ``q``, ``value``, ``n``. With ``midpoint_median``
    a 0.5 quantile falling between two values is their plain mean.
    """
    by = list(by)
    counts = df.groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("__n"))
    ranked = running_sums(counts, value_col, ["__n"], by=by, buckets=buckets)
    start = F.col("__n_cum") - F.col("__n")  # 0-based rank of the first copy
    end = F.col("__n_cum") - 1
    q_array = F.array(*[F.lit(float(q)) for q in probs])
    exploded = ranked.select(*by, value_col, start.alias("__s"), end.alias("__e"),
                             F.col("__n_total").alias("n"), F.explode(q_array).alias("q"))
    pos = (F.col("n") - 1).cast("double") * F.col("q")
    staged = exploded.withColumn("__pos", pos).withColumn("__lo", F.floor("__pos")).withColumn(
        "__hi", F.ceil("__pos")
    )
    in_lo = (F.col("__lo") >= F.col("__s")) & (F.col("__lo") <= F.col("__e"))
    in_hi = (F.col("__hi") >= F.col("__s")) & (F.col("__hi") <= F.col("__e"))
    picked = staged.filter(in_lo | in_hi).groupBy(*by, "q").agg(
        F.max(F.when(in_lo, F.col(value_col))).alias("__vlo"),
        F.max(F.when(in_hi, F.col(value_col))).alias("__vhi"),
        F.first("__pos").alias("__pos"),
        F.first("n").alias("n"),
    )
    frac = F.col("__pos") - F.floor("__pos")
    lerp = F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * frac
    if midpoint_median:
        lerp = F.when(
            (F.col("q") == 0.5) & (frac == 0.5), (F.col("__vlo") + F.col("__vhi")) / 2
        ).otherwise(lerp)
    return picked.select(*by, "q", F.when(frac == 0, F.col("__vlo")).otherwise(lerp).alias("value"), "n")


def global_positions(
    df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Number rows 1..n in the total order ``order``; returns the rows and n.

    Rows are range-partitioned on the order, checkpointed to the shared
    checkpoint folder (so counting and numbering see identical partitions even
    after a lost executor), counted per partition, and numbered inside each
    partition plus the count of all earlier partitions.
    """
    checkpoint_dir(df.sparkSession)
    parts = partitions or shuffle_partitions(df.sparkSession)
    tagged = (
        df.repartitionByRange(parts, *order)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = {r["__part"]: r["c"] for r in tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset_col = F.element_at(F.array(*[F.lit(int(o)) for o in offsets] or [F.lit(0)]), F.col("__part") + 1)
    inside = Window.partitionBy("__part").orderBy(*order)
    numbered = tagged.withColumn(out, (offset_col + F.row_number().over(inside)).cast("long")).drop("__part")
    return numbered, running
