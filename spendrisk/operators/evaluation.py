"""Evaluation of a failure score ``p`` against a binary outcome ``y``.

Curve-based measures need the rows in score order. They are computed from one
table of distinct scores per group (map-side partial aggregation first) and
the distributed running sums of ``spendrisk.functions.ordering``, so no task
ever holds a whole group in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.functions.columns import nan_to_null
from spendrisk.functions.ordering import (
    _null_safe_join,
    add_bucket,
    exact_quantiles,
    running_sums,
    small_side,
    value_bounds,
)


def valid_scores(df: DataFrame, p: str = "p", y: str = "y") -> DataFrame:
    """Rows with a usable score and a 0/1 outcome, as columns ``p`` (double) and ``y`` (int)."""
    keep = [c for c in df.columns if c not in ("p", "y")]
    staged = df.select(*keep, nan_to_null(F.col(p).cast("double")).alias("p"), F.col(y).cast("int").alias("y"))
    return staged.filter(F.col("p").isNotNull() & F.col("y").isin(0, 1))


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add per-group statistics to rows; with no groups the single statistics row
    is read once and added as constants (no cross join)."""
    if by:
        return _null_safe_join(df, stats, list(by))
    row = stats.first()
    out = df
    for c in stats.columns:
        out = out.withColumn(c, F.lit(row[c] if row is not None else None).cast(stats.schema[c].dataType))
    return out


def score_steps(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct scores per group, highest first, with running class counts.

    Columns: by..., p, pos, neg, pos_cum, neg_cum, step (1-based), pos_all, neg_all.
    """
    by = list(by)
    per_score = valid.groupBy(*by, "p").agg(
        F.sum("y").cast("long").alias("pos"),
        F.sum(1 - F.col("y")).cast("long").alias("neg"),
        F.lit(1).cast("long").alias("one"),
    )
    run = running_sums(per_score, "p", ["pos", "neg", "one"], by=by, descending=True)
    return run.select(
        *by,
        "p",
        "pos",
        "neg",
        "pos_cum",
        "neg_cum",
        F.col("one_cum").alias("step"),
        F.col("pos_total").alias("pos_all"),
        F.col("neg_total").alias("neg_all"),
    )


def roc_curve(valid: DataFrame) -> DataFrame:
    """(0, 0) then one point per distinct score, highest first."""
    steps = score_steps(valid).filter((F.col("pos_all") > 0) & (F.col("neg_all") > 0))
    points = steps.select(
        F.col("step").cast("int").alias("step"),
        F.col("p").alias("threshold"),
        (F.col("neg_cum") / F.col("neg_all")).alias("fpr"),
        (F.col("pos_cum") / F.col("pos_all")).alias("tpr"),
    )
    start = (
        valid.agg(F.sum("y").alias("pos_all"), F.sum(1 - F.col("y")).alias("neg_all"))
        .filter((F.col("pos_all") > 0) & (F.col("neg_all") > 0))
        .select(F.lit(0).alias("step"), F.lit(None).cast("double").alias("threshold"),
                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    )
    return start.unionByName(points)


def _pr_terms(steps: DataFrame) -> DataFrame:
    precision = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    recall = F.col("pos_cum") / F.col("pos_all")
    prev_tp = F.col("pos_cum") - F.col("pos")
    prev_fp = F.col("neg_cum") - F.col("neg")
    prev_precision = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    prev_recall = prev_tp / F.col("pos_all")
    return steps.withColumn("precision", precision).withColumn("recall", recall).withColumn(
        "trapezoid", (recall - prev_recall) * (precision + prev_precision) / 2
    ).withColumn("ap_term", (F.col("pos") / F.col("pos_all")) * precision).withColumn(
        "auc_term", F.col("pos") * ((F.col("neg_all") - F.col("neg_cum")) + 0.5 * F.col("neg"))
    )


def pr_curve(valid: DataFrame) -> DataFrame:
    """Precision and recall per distinct score (highest first), then the end
    point (recall 0, precision 1); ``pr_area`` is the trapezoid area."""
    terms = _pr_terms(score_steps(valid).filter(F.col("pos_all") > 0))
    area = terms.agg(F.sum("trapezoid").alias("pr_area"), F.max("step").alias("last_step"))
    points = terms.select(
        (F.col("step") - 1).cast("int").alias("step"),
        F.col("p").alias("threshold"),
        "precision",
        "recall",
    )
    end = area.filter(F.col("last_step").isNotNull()).select(
        F.col("last_step").cast("int").alias("step"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return attach(points.unionByName(end), area.select("pr_area"), [])


def ranking_summary(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: positives, negatives, roc_auc (ties count half) and the step-wise
    average precision, from one pass over the distinct scores."""
    by = list(by)
    terms = _pr_terms(score_steps(valid, by))
    per_group = terms.groupBy(*by).agg(
        F.first("pos_all").alias("positives"),
        F.first("neg_all").alias("negatives"),
        F.sum("auc_term").alias("__auc"),
        F.sum("ap_term").alias("__ap"),
    )
    return per_group.select(
        *by,
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__auc") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("__ap")).alias("average_precision"),
    )


def roc_auc(valid: DataFrame) -> DataFrame:
    """One row: positives, negatives, roc_auc (null when a class is empty)."""
    counts = valid.agg(
        F.coalesce(F.sum("y"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum(1 - F.col("y")), F.lit(0)).cast("long").alias("negatives"),
    )
    summary = ranking_summary(valid).select("roc_auc")
    return attach(counts, summary, [])


def average_precision(valid: DataFrame) -> DataFrame:
    """One row: the step-wise average precision (null without positives)."""
    return ranking_summary(valid).select("average_precision")


def brier_score(valid: DataFrame) -> DataFrame:
    return valid.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"),
    )


def threshold_counts(valid: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """Per group: tn, fp, fn, tp at ``p >= threshold``."""
    pred = (F.col("p") >= threshold).cast("int")
    y = F.col("y")
    return valid.groupBy(*by).agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )


def confusion_matrix(valid: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Exactly four rows: (actual, predicted, count)."""
    counts = threshold_counts(valid, threshold)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(c).alias("count"))
                    for a, b, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
                ]
            )
        )
    )


def _ratio0(a, b):
    """a / b with 0 / 0 read as 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def classification_report(valid: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    c = threshold_counts(valid, threshold)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, s0)
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, s1)
    staged = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), total.alias("total"), _ratio0(tp + tn, total).alias("acc"),
    )

    def f(p, r):
        return _ratio0(2 * F.col(p) * F.col(r), F.col(p) + F.col(r))

    def w(a, b):
        return _ratio0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    def row(label, p, r, f1, s):
        return F.struct(
            F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
            s.cast("long").alias("support"),
        )

    staged = staged.withColumn("f0", f("p0", "r0")).withColumn("f1", f("p1", "r1"))
    null = F.lit(None).cast("double")
    return staged.select(
        F.inline(
            F.array(
                row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
                row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
                row("accuracy", null, null, F.col("acc"), F.col("total")),
                row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                    (F.col("f0") + F.col("f1")) / 2, F.col("total")),
                row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("total")),
            )
        )
    )


def calibration(valid: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """Decile buckets of the score (duplicate edges dropped): mean score,
    failure rate and rows per non-empty bucket. ``scored`` (rows with a usable
    score, any outcome) is checked for a non-binary outcome, which gives no rows."""
    probs = [i / 10 for i in range(11)]
    if scored is not None:
        other = scored.filter(F.col("y").isNotNull() & ~F.col("y").isin(0, 1)).limit(1).count()
        if other:
            return valid.limit(0).select(F.lit(0).alias("bucket"), F.lit(0.0).alias("mean_p"),
                                         F.lit(0.0).alias("failure_rate"), F.lit(0).cast("long").alias("rows"))
    edges = sorted({r["value"] for r in exact_quantiles(valid, "p", probs).collect() if r["value"] is not None})
    inner = edges[1:-1]
    bucket = F.lit(1)
    for e in inner:
        bucket = bucket + (F.col("p") > F.lit(float(e))).cast("int")
    out = valid.withColumn("bucket", bucket.cast("int")).groupBy("bucket").agg(
        F.avg("p").alias("mean_p"), F.avg("y").alias("failure_rate"), F.count(F.lit(1)).alias("rows")
    )
    if len(edges) < 2:
        out = out.limit(0)
    return out


def histogram(scores: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of ``p`` in equal-width bins over [min, max], split by ``y`` (null kept)."""
    stats = scores.agg(F.min("p").alias("lo"), F.max("p").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return scores.limit(0).select(F.lit(0).alias("bin"), F.col("y").cast("int").alias("y"),
                                      F.lit(0.0).alias("bin_low"), F.lit(0.0).alias("bin_high"),
                                      F.lit(0).cast("long").alias("count"))
    if hi == lo:
        b = F.lit(1)
        low, high = F.lit(float(lo)), F.lit(float(hi))
    else:
        width = (float(hi) - float(lo)) / bins
        b = F.least(F.floor((F.col("p") - F.lit(float(lo))) / F.lit(width)) + 1, F.lit(bins)).cast("int")
        low = F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)
        high = F.lit(float(lo)) + F.col("bin") * F.lit(width)
    counted = scores.withColumn("bin", b).groupBy("bin", "y").agg(F.count(F.lit(1)).alias("count"))
    return counted.select("bin", F.col("y").cast("int").alias("y"), low.alias("bin_low"),
                          high.alias("bin_high"), "count")


def histograms(rows: DataFrame, measures: dict[str, str | None], bins: int = 30) -> DataFrame:
    """``measure, bin, y, bin_low, bin_high, count`` of several columns, counted in one scan.

    ``measures`` names the columns, each with the column by whose values its counts are split, or
    none. Every column has ``bins`` bins of equal width between its smallest and largest value, numbered
    from 1; a column with a single value has one. Bins without rows are left out, and so are null and NaN.
    """
    names = list(measures)
    value = {m: nan_to_null(F.col(m).cast("double")) for m in names}
    ends = rows.agg(*[f(value[m]) for m in names for f in (F.min, F.max)]).first()
    entries, ranges = [], []
    for i, (m, by) in enumerate(measures.items()):
        low, high = ends[2 * i], ends[2 * i + 1]
        if low is None:
            continue
        width = (high - low) / bins
        place = F.when(value[m].isNotNull(), F.least(F.floor((value[m] - low) / width) + 1, F.lit(bins)) if width else F.lit(1))
        entries.append(F.struct(F.lit(m).alias("measure"), place.cast("int").alias("bin"), (F.col(by) if by else F.lit(None)).cast("double").alias("y")))
        last = bins if width else 1
        ranges += [(m, b, low + (b - 1) * width, high if b == last else low + b * width) for b in range(1, last + 1)]
    schema = "measure string, bin int, bin_low double, bin_high double"
    bounds = rows.sparkSession.createDataFrame(ranges, schema)
    if not entries:
        return bounds.select("measure", "bin", F.lit(None).cast("double").alias("y"), "bin_low", "bin_high", F.lit(0).cast("long").alias("count"))
    counts = rows.select(F.inline(F.array(*entries))).where("bin is not null").groupBy("measure", "bin", "y").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(F.broadcast(bounds), ["measure", "bin"]).select("measure", "bin", "y", "bin_low", "bin_high", "count")


def box_summary(scores: DataFrame) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count of ``p`` per outcome value."""
    rows = scores.filter(F.col("y").isNotNull())
    q = exact_quantiles(rows, "p", [0.25, 0.5, 0.75], by=["y"])
    wide = q.groupBy("y").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # The whiskers are the most extreme scores inside the fences, so a score lies
    # outside the whiskers exactly when it lies outside the fences: one pass.
    joined = rows.join(small_side(wide), "y")
    out = joined.groupBy("y").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("p") >= lo_fence, F.col("p"))).alias("lower_whisker"),
        F.max(F.when(F.col("p") <= hi_fence, F.col("p"))).alias("upper_whisker"),
        F.count_if((F.col("p") < lo_fence) | (F.col("p") > hi_fence)).alias("outliers"),
    )
    return out.select(
        F.col("y").cast("int").alias("y"), "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def approx_box_summary(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded-memory sketch (rank error at most rows / accuracy)."""
    rows = scores.filter(F.col("y").isNotNull())
    return rows.groupBy("y").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("p", [0.25, 0.5, 0.75], accuracy).alias("qs"),
    ).select(F.col("y").cast("int").alias("y"), "rows", F.col("qs")[0].alias("q1"),
             F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))


def approx_roc_auc(valid: DataFrame, bins: int = 4096, max_error: float = 0.005) -> DataFrame:
    """ROC AUC over score ranges from one sketch: scores sharing a range count as
    ties. Only pairs inside one range can be misjudged, by at most one half
    each, so ``sum(pos_b * neg_b) / (2 * P * N)`` bounds the error; when that
    bound exceeds ``max_error`` (one range holding much of both classes) the
    exact distributed AUC is returned instead, so the stated error always holds."""
    bounds = value_bounds(valid, "p", bins)
    per_bin = add_bucket(valid, "p", bounds, "bin").groupBy("bin").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg"),
        F.max("p").alias("p"),
    )
    steps = running_sums(per_bin, "p", ["pos", "neg"], descending=True, buckets=1)
    term = F.col("pos") * ((F.col("neg_total") - F.col("neg_cum")) + 0.5 * F.col("neg"))
    summary = steps.agg(
        F.sum(term).alias("__t"), F.sum(F.col("pos") * F.col("neg")).alias("__pairs"),
        F.first("pos_total").alias("pos_all"), F.first("neg_total").alias("neg_all"),
    ).first()
    counts = valid.agg(
        F.coalesce(F.sum("y"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum(1 - F.col("y")), F.lit(0)).cast("long").alias("negatives"),
    )
    npos, nneg = summary["pos_all"] or 0, summary["neg_all"] or 0
    if npos == 0 or nneg == 0:
        return counts.withColumn("roc_auc_approx", F.lit(None).cast("double"))
    if summary["__pairs"] / (2.0 * npos * nneg) > max_error:
        exact = ranking_summary(valid).select(F.col("roc_auc").alias("roc_auc_approx"))
        return attach(counts, exact, [])
    return counts.withColumn("roc_auc_approx", F.lit(summary["__t"] / (float(npos) * float(nneg))))


def evaluation_by_scope(valid: DataFrame, threshold: float = 0.5, by: str = "programme_id") -> DataFrame:
    """Ranking, calibration error and threshold metrics per ``by`` value and overall."""

    def block(keys: list[str]) -> DataFrame:
        ranking = ranking_summary(valid, keys)
        base = valid.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("y").cast("long").alias("positives_"),
            F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"),
        )
        counts = threshold_counts(valid, threshold, keys)
        tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
        metrics = counts.select(
            *keys,
            _ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
            _ratio0(tp, tp + fp).alias("precision_1"),
            _ratio0(tp, tp + fn).alias("recall_1"),
        ).withColumn(
            "f1_1", _ratio0(2 * F.col("precision_1") * F.col("recall_1"), F.col("precision_1") + F.col("recall_1"))
        )
        if keys:
            out = _null_safe_join(_null_safe_join(base, ranking.drop("positives", "negatives"), keys), metrics, keys)
        else:
            out = attach(attach(base, ranking.drop("positives", "negatives"), []), metrics, [])
        return out

    per = block([by]).select(
        F.lit("PROGRAMME").alias("scope"), F.col(by).alias("programme_id"), "rows",
        F.col("positives_").alias("positives"), "roc_auc", "average_precision", "brier",
        "accuracy", "precision_1", "recall_1", "f1_1",
    )
    overall = block([]).select(
        F.lit("ALL").alias("scope"), F.lit(None).cast("string").alias("programme_id"), "rows",
        F.col("positives_").alias("positives"), "roc_auc", "average_precision", "brier",
        "accuracy", "precision_1", "recall_1", "f1_1",
    )
    return per.unionByName(overall)
