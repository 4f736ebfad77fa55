"""Saving and reloading a PCA-plus-linear run as a folder of tables."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RUN_TABLES = ["variance", "loadings", "scores", "selected_factor", "metrics", "predictions"]
DEFAULT_TARGET = "forecast_failed_flag"


@dataclass
class SavedRun:
    target: str
    tables: dict[str, DataFrame]
    metadata: dict

    @property
    def metrics(self) -> DataFrame:
        return self.tables["metrics"]


def save_run(spark: SparkSession, path: str, tables: dict[str, DataFrame], metadata: dict) -> None:
    """Write each table as Parquet and the run parameters as one JSON document."""
    for name, df in tables.items():
        df.write.parquet(os.path.join(path, name))
    document = spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "metadata string")
    document.coalesce(1).write.text(os.path.join(path, "metadata"))


def load_run(spark: SparkSession, path: str) -> SavedRun:
    """Reload every table of a saved run; a missing table is an error naming it.

    The target comes from the selected-factor table, else the metadata, else
    the default label.
    """
    tables = {}
    for name in RUN_TABLES:
        try:
            tables[name] = spark.read.parquet(os.path.join(path, name))
        except AnalysisException as exc:
            raise FileNotFoundError(f"saved run at {path} has no '{name}' table") from exc
    metadata = {}
    try:
        text = spark.read.text(os.path.join(path, "metadata")).first()
        metadata = json.loads(text["value"]) if text else {}
    except AnalysisException:
        metadata = {}
    target = None
    if "target" in tables["selected_factor"].columns:
        row = tables["selected_factor"].select(F.col("target")).first()
        target = row["target"] if row else None
    target = target or metadata.get("target") or DEFAULT_TARGET
    return SavedRun(target, tables, metadata)
