"""Readers for the landed tables in a folder of Parquet files (or CSV exports)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendrisk.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and a file name pattern if the table is one file in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return table_path(tables_dir, name), None
    return tables_dir, f"{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_revisions", schemas.FORECAST_REVISIONS)


def read_supplier_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "supplier_attributes", schemas.SUPPLIER_ATTRIBUTES)


def read_scored_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_forecasts", schemas.SCORED_FORECASTS)


def read_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies", schemas.MODEL_REPLIES)


MISSING_MARKERS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]


def write_csv(df: DataFrame, path: str) -> None:
    """``df`` as CSV with a header, with text as it is: quotes doubled and spaces at its ends kept."""
    df.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header, every column as text, so that periods
    such as ``2025-01`` and markers such as ``NA`` are not guessed at. Column names
    come in lower case; fields may hold commas, doubled quotes and line breaks."""
    rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return rows.toDF(*[c.strip().lower() for c in rows.columns])


def coerce_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns to the declared types: numbers and timestamps that do not
    parse, and missing-value markers, become null; NaN becomes null; columns
    the schema does not name pass through; absent ones are left out."""
    out = []
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            out.append(c.alias(field.name))
            continue
        text = F.when(~F.trim(c.cast("string")).isin(*MISSING_MARKERS), F.trim(c.cast("string")))
        typed = text.try_cast(field.dataType)
        if isinstance(field.dataType, T.IntegralType):
            # Tools that know no missing integers write them as 3.0.
            number = text.try_cast("double")
            typed = F.coalesce(typed, F.when(number == F.floor(number), number.try_cast(field.dataType)))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            typed = F.when(~F.isnan(typed), typed)
        out.append(typed.alias(field.name))
    known = set(schema.fieldNames())
    return df.select(*out, *[c for c in df.columns if c not in known])


def read_upload_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An uploaded CSV in the columns and types of ``schema``, in any order and case.
    Missing-value markers are null in text columns too, and absent columns are null."""
    typed = coerce_types(read_csv_text(spark, path), schema)
    columns = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in typed.columns else F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(*MISSING_MARKERS), c)
        columns.append(c.alias(field.name))
    return typed.select(*columns)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """A scored CSV upload, typed like the scored export."""
    return coerce_types(read_csv_text(spark, path), schemas.SCORED_FORECASTS)
