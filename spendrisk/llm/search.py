"""Exact search for the vectors with the largest inner products.

Components are scaled to whole numbers, so scores are exact and ties are real. The table is
dealt into shards and the queries into blocks, and each shard answers each block by
MaxScore. A term is a dimension of the query; its postings are that dimension's
components in the shard, and the largest product they allow bounds what it can add. Terms
stand in order of their bounds. The last ones, whose bounds together stay below the query's
``k``-th best score so far, are not essential: only the others are traversed for all vectors,
and those left are probed for a vector just as long as it can still reach that score. The best of
all shards are merged.

Defined cases: null vectors and those with null or non-finite components neither ask nor
answer; vectors of different lengths do not meet; rows with the id of the query count as its
own and are no answers to it; equal rows are separate answers, but ask once; an empty
table gives no rows. Scores have to fit into 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendrisk.llm.tables import read_table
from spendrisk.llm.vectors import all_finite, as_rows
from spendrisk.session import checkpoint_dir

SCALE = 256
ANSWERS = 5
# Every so many ids ask for their neighbours.
QUERY_STEP = 50
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
# Vectors scored between two looks at the best score so far, and terms between two looks at what is left.
STRIDE, PROBES = 2048, 8


def whole_numbers(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.floor(SCALE * as_rows(column, size).astype(np.float64))


class Shard:
    """Some vectors by dimension, with the range of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``, the best first, ties by id."""
        bound = np.maximum(0, np.maximum(query * self.low, query * self.high))
        terms = np.argsort(-bound, kind="stable")
        weight = query[terms]
        # What the terms from each place on can add at most.
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
        ids, scores, least = self.ids[:0], query[:0], -np.inf
        for start in range(0, len(self.ids), STRIDE):
            essential = max(1, int((rest[:-1] >= least).sum()))
            stride = slice(start, start + STRIDE)
            found = weight[:essential] @ self.postings[terms[:essential], stride]
            left = np.flatnonzero((found + rest[essential] >= least) & (self.ids[stride] != own))
            found = found[left]
            for a in range(essential, len(terms), PROBES):
                b = min(a + PROBES, len(terms))
                found = found + weight[a:b] @ self.postings[terms[a:b, None], start + left]
                able = found + rest[b] >= least
                left, found = left[able], found[able]
            ids, scores = np.append(ids, self.ids[start + left]), np.append(scores, found)
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            least = scores[-1] if len(best) == k else -np.inf
        return ids, scores


def _answer(k: int):
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)] * 4]
        for size in np.unique(queries.column("size").to_numpy()).tolist():
            asked, there = (t.filter(pa.array(t.column("size").to_numpy() == size)) for t in (queries, shard))
            if not len(there):
                continue
            ask, vectors = whole_numbers(asked.column("embedding"), size), whole_numbers(there.column("embedding"), size)
            if size * np.abs(ask).max(initial=1) * np.abs(vectors).max(initial=1) >= 2**53:
                ask, vectors = (np.vectorize(int, otypes=[object])(x) for x in (ask, vectors))
            found = Shard(there.column("vec_id").to_numpy(), vectors)
            for own, version, query in zip(asked.column("vec_id").to_pylist(), asked.column("version").to_pylist(), ask, strict=True):
                ids, scores = found.search(own, query, k)
                out.append([np.full(len(ids), own), np.full(len(ids), version), ids, scores.astype(np.int64)])
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], ["query_id", "version", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = ANSWERS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``vectors`` for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.
    """
    able = lambda df: df.select("vec_id", "embedding", F.size("embedding").alias("size")).where(all_finite(F.col("embedding")) & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
    checkpoint_dir(vectors.sparkSession)
    there, asked = able(vectors), able(queries).distinct().withColumn("version", F.xxhash64("embedding"))
    deal = lambda n, rows: max(1, -(-n // rows))
    shards, blocks = deal(there.count(), SHARD_ROWS), deal(asked.count(), BLOCK_QUERIES)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = F.xxhash64("vec_id", "embedding")
    there = there.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int")).withColumn("block", spread(blocks))
    asked = asked.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("shard", spread(shards))
    found = there.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        _answer(k), "query_id long, version long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors closest to every fiftieth id, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
