"""Improvement actions from raw text-model replies, with fixed fallbacks.

Replies are parsed batch by batch with Python's JSON parser, which keeps numbers as
they are written (Spark's functions turn 12.50 into 12.5). Fences are stripped, a
bare object counts as a one-item list, the first three list items are kept and
non-objects among them skipped. A reply that yields no object gets three stock
actions built from its first two driver names. There is no join: model rows and
fallback rows are two branches of the same projection.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode-aware edge white space, as a plain text strip would remove.
EDGE = r"(?U)^\s+|\s+$"
FIELDS = ["improvement", "effort", "expected_improvement", "implementation_steps"]
DEFAULT_EFFORT = "Medium"
MISSING_DRIVER = "key cost drivers"

# The three stock actions for an unusable reply: (improvement prefix, effort,
# expected improvement, implementation steps). The first two name a driver.
FALLBACK_ACTIONS = [
    ("Stabilize planning around ", "Medium", "Forecasts that depend on it change less between versions",
     "List the open forecasts it touches, agree one amount for each with the budget holder, and log later changes."),
    ("Tighten control for ", "Low", "Deviations are seen before the period closes",
     "Compare its latest figures with the forecast at each month end, and correct the forecast at once."),
    ("Introduce early-warning escalation", "Low", "More time to act on forecasts likely to miss",
     "Send the forecasts with the highest predicted risk to their owners when a new version lands."),
]


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, EDGE, "")


def cleaned_reply(text: Column) -> Column:
    """Trimmed reply; a fenced reply loses its backticks and a leading 'json' tag."""
    t = _trim(text)
    unfenced = _trim(F.regexp_replace(F.regexp_replace(t, r"^`+|`+$", ""), r"(?i)^json", ""))
    return F.when(t.startswith("```"), unfenced).otherwise(t)


class _NumberText(str):
    """A number as it is written in the reply."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(value: object) -> str:
    if value is None or isinstance(value, str):
        return str(value or "")
    return json.dumps(value, ensure_ascii=False)


def parse_reply(text: str | None) -> list[dict[str, str]]:
    """The fields of each JSON object among the first three items; empty when unusable."""
    try:
        value = json.loads(text or "", parse_int=_NumberText, parse_float=_NumberText, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    items = value[:3] if isinstance(value, list) else [value]
    return [{f: _text(item.get(f)) for f in FIELDS} for item in items if isinstance(item, dict)]


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])))
def reply_objects(text: pd.Series) -> pd.Series:
    return text.map(parse_reply, na_action=None)


def _field(obj: Column, name: str) -> Column:
    return _trim(obj[name])


def recommendations(replies: DataFrame) -> DataFrame:
    """Up to three actions per reply (source 'model'), else three fallbacks."""
    staged = replies.select("reply_id", "top_drivers", reply_objects(cleaned_reply(F.col("reply_text"))).alias("objs"))
    model = staged.filter(F.size("objs") > 0).select("reply_id", F.posexplode("objs").alias("pos", "obj"))
    effort = _field(F.col("obj"), "effort")
    model_rows = model.select(
        "reply_id", (F.col("pos") + 1).cast("int").alias("item"), F.lit("model").alias("source"),
        _field(F.col("obj"), "improvement").alias("improvement"),
        F.when(effort == "", F.lit(DEFAULT_EFFORT)).otherwise(effort).alias("effort"),
        _field(F.col("obj"), "expected_improvement").alias("expected_improvement"),
        _field(F.col("obj"), "implementation_steps").alias("implementation_steps"),
    )
    drivers = F.col("top_drivers")
    d1 = F.coalesce(F.get(drivers, 0), F.lit(MISSING_DRIVER))
    d2 = F.coalesce(F.get(drivers, 1), F.lit(MISSING_DRIVER))
    names = [F.concat(F.lit(FALLBACK_ACTIONS[0][0]), d1), F.concat(F.lit(FALLBACK_ACTIONS[1][0]), d2),
             F.lit(FALLBACK_ACTIONS[2][0])]
    stock = F.array(*[
        F.struct(F.lit(i + 1).alias("item"), names[i].alias("improvement"), F.lit(effort_).alias("effort"),
                 F.lit(expected).alias("expected_improvement"), F.lit(steps).alias("implementation_steps"))
        for i, (_prefix, effort_, expected, steps) in enumerate(FALLBACK_ACTIONS)
    ])
    fallback = staged.filter(F.coalesce(F.size("objs"), F.lit(0)) <= 0).select("reply_id", F.inline(stock))
    fallback_rows = fallback.select("reply_id", F.col("item").cast("int").alias("item"),
                                    F.lit("fallback").alias("source"), *FIELDS)
    return model_rows.unionByName(fallback_rows)
