"""Mixing sources to target weights.

Each source gets a share of the total words by its weight. A source smaller than
its share is repeated, but at most ``max_repeats`` times; what it cannot give is
shared out again among the others. The repetition rate of a source is its target
over its size: every document is taken ``floor(rate)`` times, and once more with
a probability equal to the rest, drawn from a hash of its id, so that a rerun
takes the same documents.

Defined cases: a null text has no words; null sources form one source, ordered
last; repeated rows are drawn alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.functions.ordering import global_positions
from spendrisk.llm.tables import read_table
from spendrisk.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17
# The table of sources is broadcast up to this many bytes, and joined by shuffle beyond.
BROADCAST_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order take the
    weights in turn. The targets add up to the size of all sources.
    """
    checkpoint_dir(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed, _ = global_positions(totals, [F.asc_nulls_last("source")], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = placed.select(
        "source",
        "source_size",
        F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"),
    ).checkpoint()
    # Words per unit of weight: raised until the sources held at their most stay the same.
    level, held = 0.0, -1
    while True:
        full = F.col("most") < F.col("weight") * level
        now = weighted.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(full, 1)).alias("held"),
        ).first()
        if now["held"] == held or not now["open"]:
            break
        held, level = now["held"], (now["all"] - now["given"]) / now["open"]
    return weighted.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def add_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``doc`` (all columns of the document), ``size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; its other columns may have any names.
    """
    sized = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    targets = source_targets(sized.select("doc.source", "size"), weights, max_repeats)
    width = targets.agg(F.sum(F.coalesce(F.length("source"), F.lit(0)) * 4 + 40)).first()[0] or 0
    targets = F.broadcast(targets) if width <= BROADCAST_BYTES else targets
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc.doc_id")), 11) * F.lit(2.0**-53)
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return sized.join(targets, sized["doc.source"].eqNullSafe(targets["source"])).select(
        "doc", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns."""
    repeated = add_copies(docs, **options).where("copies > 0")
    return repeated.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return add_copies(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
