"""From raw documents to training pieces, in five stages.

Each stage reads what the one before it wrote, so a run that breaks off loses one stage
at most. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm import mixing, near_copies, pieces, quality, suffixes
from spendrisk.llm.tables import read_table
from spendrisk.session import output_dir


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out bad lines, and documents that do not pass the quality rules."""
    return quality.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out long strings that an earlier document, or the same one, already has."""
    return suffixes.remove_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents as often as the weight of their source asks for."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts each text into pieces of the vocabulary: ``doc_id, source, lang, n_pieces, pieces``."""
    encoded = pieces.encode_documents(docs, pieces.read_model(), keep=("doc_id", "source", "lang"))
    return encoded.select("doc.*", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("clean", clean),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeats", cut_repeats),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; their outputs stay in a new folder of the run."""
    path = output_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
