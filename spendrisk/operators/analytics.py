"""Risk analytics over scored forecast rows.

Every function takes a scored view (see ``scored_view``): the input columns
with NaN read as null, plus ``p`` (the failure score) and ``y`` (the outcome).
Group-wise work is a grouped aggregate with map-side partial aggregation;
top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k merged at the end, never a full sort into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendrisk.functions.columns import (
    clip01,
    nan_to_null,
    numeric_text,
    parse_day,
    period_start,
    risk_band,
    valid_period,
)

SCORE = "predicted_failure_probability"
LABEL = "forecast_failed_flag"

DIMENSIONS = ["contract_type", "supplier_profile", "commodity", "region", "confidence_band"]
DIMENSION_TOP = {"confidence_band": 10}
DEFAULT_DIMENSION_TOP = 8
LEVERS = ["contract_type", "supplier_profile", "commodity", "region"]
GROUP_COLUMNS = ["supplier_id", "programme_id", "commodity"]
FILTER_COLUMNS = ["programme_id", "region", "contract_type", "supplier_profile"]


def scored_view(df: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """NaN read as null in every floating column; ``p`` and ``y`` added."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    p = nan_to_null(F.col(score).cast("double")) if score in df.columns else F.lit(None).cast("double")
    if score in df.columns and isinstance(df.schema[score].dataType, (T.DoubleType, T.FloatType)):
        p = F.col(score).cast("double")
    y = F.col(label).cast("int") if label in df.columns else F.lit(None).cast("int")
    return out.withColumn("p", p).withColumn("y", y)


def usable(view: DataFrame) -> DataFrame:
    """Rows with a usable score. The plain null test on the stored score column
    is stated too, so the Parquet reader can skip row groups without scores."""
    cond = F.col("p").isNotNull()
    if SCORE in view.columns:
        cond = F.col(SCORE).isNotNull() & cond
    return view.filter(cond)


def _rank_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a distributed top-k; the
    numbering window only ever sees ``k`` rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def portfolio_mean(rows: DataFrame) -> float | None:
    return rows.agg(F.avg("p").alias("m")).first()["m"]


# --- filters and points ---------------------------------------------------

def threshold_scored(view: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with a usable score, flagged at ``p >= threshold``; error when none."""
    rows = usable(view)
    if rows.isEmpty():
        raise ValueError("no row has a usable predicted_failure_probability")
    return rows.select(
        "programme_id", "supplier_id", "commodity", "forecast_period", "revision_number", "forecast_spend",
        F.col("p"), F.col("y"), (F.col("p") >= threshold).cast("int").alias("predicted_failure_flag"),
        *[c for c in ("region", "contract_type", "supplier_profile") if c in rows.columns],
    )


def scope_filter(
    flagged: DataFrame,
    programme: str | None = None,
    region: str | None = None,
    contract_type: str | None = None,
    supplier_profile: str | None = None,
    min_risk: float = 0.0,
) -> DataFrame:
    """Exact-match scope filters plus a minimum risk; all rows when nothing matches."""
    cond = F.lit(True)
    for column, value in (("programme_id", programme), ("region", region),
                          ("contract_type", contract_type), ("supplier_profile", supplier_profile)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value)) & F.col(column).isNotNull()
    if min_risk and min_risk > 0:
        cond = cond & (F.col("p") >= F.lit(float(min_risk)))
    narrowed = flagged.filter(cond)
    if narrowed.isEmpty():
        return flagged.withColumn("fell_back", F.lit(True))
    return narrowed.withColumn("fell_back", F.lit(False))


def risk_points(view: DataFrame, x: str = "forecast_spend", y: str = SCORE) -> DataFrame:
    """Complete (x, y) pairs with their context columns."""
    xs = nan_to_null(F.col(x).cast("double"))
    ys = nan_to_null(F.col(y).cast("double"))
    return view.select(xs.alias("x"), ys.alias("y"), "programme_id", "supplier_id", "commodity",
                       "forecast_period").filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def distinct_values(view: DataFrame, columns: Sequence[str] = FILTER_COLUMNS) -> DataFrame:
    """Sorted distinct non-null values of the filter columns (one pass, one shuffle)."""
    present = [c for c in columns if c in view.columns]
    pairs = view.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in present
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return pairs.withColumn("position", F.row_number().over(w).cast("int"))


# --- category risk -----------------------------------------------------------

def dimension_summary(rows: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Per dimension and category (null read as 'Unknown'): mean p, distinct
    suppliers, rows. One scan: the dimensions are unpivoted into one grouping."""
    present = [d for d in dimensions if d in rows.columns]
    long = rows.select(
        "p", "supplier_id",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit("Unknown")).alias("category"))
            for d in present
        ])).alias("kv"),
    ).select("kv.dimension", "kv.category", "p", "supplier_id")
    return long.groupBy("dimension", "category").agg(
        F.avg("p").alias("mean_p"),
        F.count_distinct("supplier_id").alias("supplier_count"),
        F.count(F.lit(1)).alias("record_count"),
    )


def dimension_risk(rows: DataFrame, dimensions: Sequence[str] = DIMENSIONS, top: dict | None = None) -> DataFrame:
    """Top categories per dimension by mean risk, against the portfolio mean."""
    top = {**DIMENSION_TOP, **(top or {})}
    mean_all = portfolio_mean(rows)
    summary = dimension_summary(rows, dimensions)
    order = [F.col("mean_p").desc(), F.col("category").asc()]
    ranked = summary.withColumn("rank", F.row_number().over(Window.partitionBy("dimension").orderBy(*order)))
    keep = F.lit(False)
    for d in dimensions:
        keep = keep | ((F.col("dimension") == d) & (F.col("rank") <= top.get(d, DEFAULT_DIMENSION_TOP)))
    m = F.lit(mean_all).cast("double")
    return ranked.filter(keep).select(
        "dimension", "category", F.col("rank").cast("int").alias("rank"), "mean_p",
        (F.col("mean_p") * 100).alias("risk_pct"), "supplier_count", "record_count",
        ((F.col("mean_p") - m) * 100).alias("points_vs_portfolio"),
    )


def group_risk(rows: DataFrame, columns: Sequence[str] = GROUP_COLUMNS, top_n: int = 20) -> DataFrame:
    """Top groups by mean risk for each group column (null is a group)."""
    long = rows.select("p", F.explode(F.array(*[
        F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value")) for c in columns
    ])).alias("kv")).select("kv.group_column", "kv.group_value", "p")
    summary = long.groupBy("group_column", "group_value").agg(
        F.avg("p").alias("mean_p"), F.count(F.lit(1)).alias("rows")
    )
    order = [F.col("mean_p").desc(), F.col("group_value").asc_nulls_last()]
    parts = [
        _rank_top(summary.filter(F.col("group_column") == c), order, top_n)
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("group_column", "rank", "group_value", "mean_p", "rows")


def risk_matrix(rows: DataFrame) -> DataFrame:
    """Region x contract type mean risk; axes ordered by their mean cell risk."""
    cells = rows.filter(F.col("region").isNotNull() & F.col("contract_type").isNotNull()).groupBy(
        "region", "contract_type").agg((F.avg("p") * 100).alias("risk_pct"))
    region_mean = F.avg("risk_pct").over(Window.partitionBy("region"))
    contract_mean = F.avg("risk_pct").over(Window.partitionBy("contract_type"))
    staged = cells.withColumn("__rm", region_mean).withColumn("__cm", contract_mean)
    regions = staged.select("region", "__rm").distinct().withColumn(
        "region_order", F.row_number().over(Window.orderBy(F.col("__rm").desc(), F.col("region").asc())).cast("int"))
    contracts = staged.select("contract_type", "__cm").distinct().withColumn(
        "contract_order",
        F.row_number().over(Window.orderBy(F.col("__cm").desc(), F.col("contract_type").asc())).cast("int"))
    return cells.join(regions.drop("__rm"), "region").join(contracts.drop("__cm"), "contract_type").select(
        "region", "contract_type", "risk_pct", "region_order", "contract_order"
    )


def revision_fade(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("revision_number").isNotNull()).groupBy("revision_number").agg(
        F.avg("p").alias("mean_p"), F.count(F.lit(1)).alias("rows")
    ).select("revision_number", "mean_p", (F.col("mean_p") * 100).alias("risk_pct"), "rows")


LEAD_TIME_BUCKETS = [(1, "<=30d", None, 30), (2, "31-60d", 30, 60), (3, "61-90d", 60, 90),
                     (4, "91-120d", 90, 120), (5, ">120d", 120, None)]


def lead_time_risk(rows: DataFrame) -> DataFrame:
    """Mean risk in five right-closed lead-time buckets; empty buckets kept."""
    d = nan_to_null(F.col("days_before_period").cast("double"))
    valid = rows.filter(d.isNotNull())
    aggs = []
    for order, _label, lo, hi in LEAD_TIME_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d > lo)
        if hi is not None:
            cond = cond & (d <= hi)
        aggs += [F.avg(F.when(cond, F.col("p"))).alias(f"m{order}"), F.count_if(cond).alias(f"n{order}")]
    wide = valid.agg(*aggs)
    structs = [
        F.struct(F.lit(o).alias("bucket_order"), F.lit(label).alias("bucket"),
                 F.col(f"m{o}").alias("mean_p"), (F.col(f"m{o}") * 100).alias("risk_pct"),
                 F.col(f"n{o}").cast("long").alias("rows"))
        for o, label, _lo, _hi in LEAD_TIME_BUCKETS
    ]
    return wide.select(F.inline(F.array(*structs)))


def month_of(view: DataFrame) -> Column:
    """Month start from the first column present of period, period end, version date."""
    if "forecast_period" in view.columns:
        return period_start("forecast_period")
    for c in ("forecast_period_end_date", "forecast_version_date"):
        if c in view.columns:
            return F.trunc(parse_day(F.col(c).cast("string")), "month")
    return F.lit(None).cast("date")


def monthly_risk(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    months = rows.withColumn("month", month_of(rows)).filter(F.col("month").isNotNull())
    return months.groupBy(*by, "month").agg(F.avg("p").alias("mean_p"), F.count(F.lit(1)).alias("rows")).select(
        *by, "month", "mean_p", (F.col("mean_p") * 100).alias("risk_pct"), "rows"
    )


def latest_outlook(rows: DataFrame) -> DataFrame:
    """Latest readable period: total forecast (nulls as 0), mean risk, band."""
    periods = rows.withColumn("period", valid_period("forecast_period")).filter(F.col("period").isNotNull())
    per = periods.groupBy("period").agg(
        F.coalesce(F.sum("forecast_spend"), F.lit(0.0)).alias("forecast_total"), F.avg("p").alias("mean_p")
    )
    latest = per.agg(F.max_by(F.struct("period", "forecast_total", "mean_p"), F.col("period")).alias("w"))
    return latest.select(
        F.col("w.period").alias("latest_period"), F.col("w.forecast_total").alias("forecast_total"),
        F.col("w.mean_p").alias("mean_p"), risk_band(F.col("w.mean_p")).alias("band"),
    )


def programme_exposure(rows: DataFrame, top_n: int = 10) -> DataFrame:
    per = rows.groupBy("programme_id").agg(
        F.avg("p").alias("mean_p"),
        F.coalesce(F.sum("forecast_spend"), F.lit(0.0)).alias("forecast_total"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("expected_at_risk_spend", F.col("forecast_total") * F.col("mean_p"))
    order = [F.col("expected_at_risk_spend").desc(), F.col("programme_id").asc_nulls_last()]
    return _rank_top(per, order, top_n).select(
        "rank", "programme_id", "mean_p", (F.col("mean_p") * 100).alias("risk_pct"), "forecast_total", "rows",
        "expected_at_risk_spend",
    )


def at_risk_spend(view: DataFrame, top_n: int = 3) -> DataFrame:
    """Risk-weighted spend, its share of all forecast spend, and the programmes
    holding most of it."""
    complete = F.col("forecast_spend").isNotNull() & F.col("p").isNotNull()
    weighted = F.when(complete, F.col("forecast_spend") * F.col("p"))
    per = view.groupBy("programme_id").agg(
        F.sum(weighted).alias("ar"), F.sum("forecast_spend").alias("spend"), F.count_if(complete).alias("n")
    )
    totals = per.agg(F.sum("ar").alias("at_risk_spend"), F.sum("spend").alias("forecast_total"))
    top = per.filter(F.col("n") > 0).orderBy(F.col("ar").desc(), F.col("programme_id").asc_nulls_last()).limit(top_n)
    names = [r["programme_id"] for r in top.collect()]
    return totals.select(
        "at_risk_spend", "forecast_total",
        F.when(F.col("forecast_total") > 0, F.col("at_risk_spend") / F.col("forecast_total")).alias("at_risk_share"),
        F.array(*[F.lit(n).cast("string") for n in names]).cast("array<string>").alias("top_programmes"),
    )


def spend_trend(view: DataFrame) -> DataFrame:
    """Least-squares line of risk on log(1 + spend), one fitted value per distinct spend."""
    rows = view.filter(F.col("forecast_spend").isNotNull() & F.col("p").isNotNull() & (F.col("forecast_spend") > -1))
    x = F.log1p("forecast_spend")
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("forecast_spend").alias("d"),
        F.regr_slope(F.col("p"), x).alias("slope"), F.regr_intercept(F.col("p"), x).alias("intercept"),
        F.covar_pop(x, F.col("p")).alias("cov"), F.stddev_pop(x).alias("sx"), F.stddev_pop("p").alias("sp"),
    ).first()
    if stats["n"] < 2 or stats["d"] < 2:
        return rows.limit(0).select(
            F.col("forecast_spend"), F.lit(0.0).alias("trend_probability"), F.lit(0.0).alias("slope"),
            F.lit(0.0).alias("intercept"), F.lit(None).cast("double").alias("correlation"),
            F.lit("undefined").alias("relation"))
    denom = (stats["sx"] or 0.0) * (stats["sp"] or 0.0)
    corr = stats["cov"] / denom if denom > 0 else None
    slope, intercept = float(stats["slope"]), float(stats["intercept"])
    relation = ("undefined" if corr is None else "positive" if corr >= 0.2 else "negative" if corr <= -0.2
                else "weak")
    spends = rows.select("forecast_spend").distinct()
    return spends.select(
        "forecast_spend",
        clip01(F.lit(intercept) + F.lit(slope) * F.log1p("forecast_spend")).alias("trend_probability"),
        F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"),
        F.lit(corr).cast("double").alias("correlation"), F.lit(relation).alias("relation"),
    )


def _kpi_aggs(rows: DataFrame) -> list[Column]:
    def avg_or_null(c, alias):
        return (F.avg(F.col(c).cast("double")) if c in rows.columns else F.lit(None).cast("double")).alias(alias)

    def sum_or_null(c, alias):
        return (F.sum(F.col(c).cast("double")) if c in rows.columns else F.lit(None).cast("double")).alias(alias)

    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("supplier_id").alias("suppliers"),
        F.avg((F.col("p") >= 0.5).cast("double")).alias("high_risk_share"),
        F.avg("p").alias("mean_p"),
        avg_or_null("forecast_failed_flag", "mean_failed"),
        avg_or_null("forecast_stability_score", "mean_stability"),
        avg_or_null("commitment_ratio", "mean_commitment_ratio"),
        avg_or_null("variance", "mean_variance"),
        avg_or_null("revision_number", "mean_revision"),
        avg_or_null("days_before_period", "mean_days_before"),
        sum_or_null("forecast_spend", "forecast_total"),
        sum_or_null("actual_spend", "actual_total"),
        sum_or_null("committed_spend", "committed_total"),
    ]


def portfolio_kpis(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline figures, overall or per ``by`` group, in one aggregate."""
    return rows.groupBy(*by).agg(*_kpi_aggs(rows))


def supplier_summary(rows: DataFrame) -> DataFrame:
    """Per supplier: mean risk, rows and one non-null value of each attribute
    (null when the attribute column is absent)."""
    attributes = [
        (F.min(c) if c in rows.columns else F.lit(None).cast("string")).alias(c)
        for c in ("commodity", "contract_type", "supplier_profile", "region")
    ]
    return rows.groupBy("supplier_id").agg(F.avg("p").alias("mean_p"), F.count(F.lit(1)).alias("rows"), *attributes)


def supplier_watchlist(rows: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` highest- and lowest-risk suppliers."""
    mean_all = F.lit(portfolio_mean(rows)).cast("double")
    per = supplier_summary(rows)
    high = _rank_top(per, [F.col("mean_p").desc(), F.col("supplier_id").asc_nulls_last()], top_n, "position")
    low = _rank_top(per, [F.col("mean_p").asc(), F.col("supplier_id").desc_nulls_first()], top_n, "position")
    both = high.withColumn("watch_group", F.lit("highest")).unionByName(low.withColumn("watch_group", F.lit("lowest")))
    return both.select(
        "watch_group", "position", "supplier_id", "mean_p", (F.col("mean_p") * 100).alias("risk_pct"), "rows",
        ((F.col("mean_p") - mean_all) * 100).alias("points_vs_portfolio"),
        "commodity", "contract_type", "supplier_profile", "region",
    )


def lower_risk_options(dim_risk: DataFrame, mean_all: float | None, levers: Sequence[str] = LEVERS) -> DataFrame:
    """Per lever, the lowest-risk category with at least 3 rows (any if none has 3)."""
    rows = dim_risk.filter(F.col("dimension").isin(*levers))
    has_enough = F.max((F.col("record_count") >= 3).cast("int")).over(Window.partitionBy("dimension"))
    eligible = rows.withColumn("__any3", has_enough).filter((F.col("__any3") == 0) | (F.col("record_count") >= 3))
    w = Window.partitionBy("dimension").orderBy(F.col("mean_p").asc(), F.col("category").asc())
    best = eligible.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1)
    return best.select(
        F.col("dimension").alias("lever"), "category", "mean_p", "record_count",
        ((F.lit(mean_all).cast("double") - F.col("mean_p")) * 100).alias("points_saved"),
    )


def commercial_extremes(dim_risk: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Best and worst contract type; riskiest profile, commodity and supplier."""
    def pick(dimension: str, item: str, lowest: bool) -> DataFrame:
        order = [F.col("mean_p").asc() if lowest else F.col("mean_p").desc(), F.col("category").asc()]
        src = dim_risk.filter(F.col("dimension") == dimension)
        return src.orderBy(*order).limit(1).select(F.lit(item).alias("item"), F.col("category").alias("value"),
                                                   "mean_p")

    supplier = watchlist.filter((F.col("watch_group") == "highest") & (F.col("position") == 1)).select(
        F.lit("riskiest_supplier").alias("item"), F.col("supplier_id").alias("value"), "mean_p")
    out = pick("contract_type", "best_contract", True)
    for part in (pick("contract_type", "worst_contract", False), pick("supplier_profile", "riskiest_profile", False),
                 pick("commodity", "riskiest_commodity", False), supplier):
        out = out.unionByName(part)
    return out


def riskiest_programmes(rows: DataFrame, top_n: int = 3) -> DataFrame:
    per = rows.filter(F.col("programme_id").isNotNull()).groupBy("programme_id").agg(
        F.avg("p").alias("mean_p"), F.count(F.lit(1)).alias("rows"))
    return _rank_top(per, [F.col("mean_p").desc(), F.col("programme_id").asc()], top_n).select(
        "rank", "programme_id", "mean_p", "rows")


def top_risk_rows(rows: DataFrame, top_n: int = 20) -> DataFrame:
    order = [F.col("p").desc()] + [F.col(c).asc_nulls_last() for c in
                                   ("programme_id", "supplier_id", "forecast_period", "commodity", "revision_number")]
    label = F.concat_ws(" / ", *[F.coalesce(F.col(c), F.lit("NA")) for c in
                                 ("programme_id", "supplier_id", "forecast_period")])
    return _rank_top(rows, order, top_n).select(
        "rank", label.alias("label"), "programme_id", "supplier_id", "commodity", "forecast_period",
        "revision_number", "p",
    )


def numeric_columns(df: DataFrame, preferred_target: str = LABEL) -> DataFrame:
    """Columns holding at least one number, with the default target marked."""
    counts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            hit = c.isNotNull() & ~F.isnan(c)
        elif isinstance(f.dataType, T.NumericType):
            hit = c.isNotNull()
        elif isinstance(f.dataType, T.StringType):
            hit = numeric_text(c)
        else:
            hit = F.lit(False)
        counts.append(F.count_if(hit).alias(f.name))
    wide = df.agg(*counts)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                        F.col(f"`{f.name}`").alias("numeric_values"))
               for i, f in enumerate(df.schema.fields, start=1)]
    long = wide.select(F.inline(F.array(*structs))).filter(F.col("numeric_values") > 0)
    pref = F.max((F.col("column_name") == preferred_target).cast("int")).over(Window.partitionBy())
    first = F.min("position").over(Window.partitionBy())
    return long.withColumn(
        "is_default_target",
        F.when(pref == 1, F.col("column_name") == preferred_target).otherwise(F.col("position") == first),
    )
