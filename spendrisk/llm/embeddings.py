"""Near copies among embeddings: vectors with a cosine of 0.95 or more.

Filters are caps of the unit sphere around random directions. A direction is put
together from one short code for each block of coordinates, so a few codes make as
many filters as there are vectors, and those a vector falls into are listed from
sorted scores of the blocks without trying them all. Two close vectors nearly
always share one of their caps. Only vectors that do are compared, in double precision.

A cap that very many vectors fall into, as around a large group of copies, is cut
into tiles of bounded size. A tile returns one label for each vector, not its pairs;
the labels join up to components. The links of each vector are then counted inside its
component, again in tiles.

Defined cases: null, empty and zero vectors and those with null or non-finite
components link with nothing; vectors of different lengths do not link; equal vectors
are compared once for all; rows with the same id count as one vector with all its links.
"""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.components import connected_components
from spendrisk.llm.tables import read_table
from spendrisk.session import checkpoint_dir

COSINE = 0.95
# Caps that a vector falls into: on average, and at least.
CAPS, LEAST_CAPS = 24, 12
# Vectors without close ones that share a cap on average.
VECTORS_PER_CAP = 12
BLOCKS = 4
TILE = 1024
TASK_ROWS = 20_000
SEED = 41


class Caps:
    """The filters for about ``n`` vectors of ``size`` numbers."""

    def __init__(self, size: int, n: int):
        random = np.random.Generator(np.random.PCG64(SEED))
        blocks = min(BLOCKS, size)
        share = min(0.25, VECTORS_PER_CAP / max(n, 1))
        codes = max(4, round((CAPS / share) ** (1 / blocks)))
        self.rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        self.codes = []
        for part in np.array_split(np.arange(size), blocks):
            code = random.normal(size=(codes, len(part)))
            self.codes.append((part, code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(blocks)))
        self.height = NormalDist().inv_cdf(1 - share) / np.sqrt(size)

    def _half(self, vectors: np.ndarray, codes: list) -> np.ndarray:
        """Scores of all ways to put together the codes of some blocks."""
        scores = np.zeros((len(vectors), 1))
        for part, code in codes:
            scores = (scores[:, :, None] + (vectors[:, part] @ code.T)[:, None, :]).reshape(len(vectors), -1)
        return scores

    def find(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all caps that each unit vector falls into."""
        turned = vectors @ self.rotation
        middle = (len(self.codes) + 1) // 2
        left, right = self._half(turned, self.codes[:middle]), self._half(turned, self.codes[middle:])
        out = []
        for a, b in zip(left, right, strict=True):
            order = np.argsort(-b)
            rising, height = -b[order], self.height
            while True:
                count = np.searchsorted(rising, a - height, "right")
                if count.sum() >= min(LEAST_CAPS, len(a) * len(b)):
                    break
                height -= 0.02
            first = np.flatnonzero(count)
            out.append(np.concatenate([i * len(b) + order[: count[i]] for i in first]))
        return out


@lru_cache(maxsize=4)
def _caps(size: int, n: int) -> Caps:
    return Caps(size, n)


def _unit(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    flat = np.concatenate([c.flatten().to_numpy() for c in getattr(column, "chunks", [column])])
    rows = flat.reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _tiles(rows: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with ``tile`` and ``part``: any two rows of a group meet in one tile.

    Groups over ``TILE`` rows are cut into parts, with a tile for every two of them. Each
    ``task`` has tiles of about ``TASK_ROWS`` rows, counting a row once for every tile it is in.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"), F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    tasks = max(1, (sizes.agg(F.sum(F.col("parts") * F.col("members"))).first()[0] or 0) // TASK_ROWS)
    parted = rows.join(sizes.drop("members"), group).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    other = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return other.withColumn("tile", F.xxhash64(*group, F.least("part", "other"), F.greatest("part", "other"))).withColumn(
        "task", F.pmod("tile", F.lit(tasks))
    ).drop("parts")


def _by_tile(rows: DataFrame, compare, schema: str) -> DataFrame:
    """``compare`` each tile; a task's call gets many tiles."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tile = table.column("tile").to_numpy()
        edge = np.flatnonzero(np.diff(tile, prepend=tile[0] - 1, append=tile[-1] + 1))
        found = [compare(table.slice(a, b - a)) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True)]
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], names)

    return rows.groupBy("task").applyInArrow(run, schema)


def _labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Each vector of a tile that has links in it, and the smallest it is joined with."""
    node = table.column("node").to_numpy()
    rows = _unit(table.column("vector"), table.column("size")[0].as_py())
    near = rows @ rows.T >= COSINE
    label = node.copy()
    a, b = np.nonzero(near)
    if len(a) == len(node):
        return node[:0], node[:0]
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    while True:
        lower = np.minimum.reduceat(label[b], starts)
        if (lower == label).all():
            return node[label != node], label[label != node]
        label = lower


def _counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """How many other vectors each vector of a tile is linked with, copies counted."""
    node, part, other = (table.column(c).to_numpy() for c in ("node", "part", "other"))
    rows = _unit(table.column("vector"), table.column("size")[0].as_py())
    near = rows @ rows.T >= COSINE
    np.fill_diagonal(near, False)
    # A tile of two parts counts between them only; each part has a tile of its own.
    if part[0] != other[0]:
        near &= part[:, None] != part[None, :]
    return node, near @ table.column("copies").to_numpy()


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each row of ``vectors`` (``vec_id, embedding``)."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", F.when(_usable(F.col("embedding")), F.col("embedding")).alias("vector"))
    nodes = (
        rows.where("vector is not null").groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("vector")).checkpoint()
    )
    n = nodes.count()

    def list_caps(batches):
        for batch in batches:
            size = batch.column("size").to_numpy()
            for one in np.unique(size).tolist():
                part = batch.filter(pa.array(size == one))
                found = _caps(one, n).find(_unit(part.column("vector"), one))
                ends = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                caps = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("vector"), part.column("size"), caps], ["node", "vector", "size", "caps"])

    kind = nodes.schema["vector"].dataType.simpleString()
    listed = nodes.select("node", "vector", "size").mapInArrow(list_caps, f"node long, vector {kind}, size int, caps array<long>")
    placed = listed.select("node", "vector", "size", F.explode("caps").alias("cap"))
    labels = _by_tile(_tiles(placed, ["size", "cap"]), _labels, "a long, b long")
    components = connected_components(labels.distinct()).checkpoint()
    together = nodes.join(components, "node")
    counted = _by_tile(_tiles(together, ["size", "component"]), _counts, "node long, links long")
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = (
        nodes.select("vector", "node", "copies").join(components, "node", "left").join(links, "node", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(of_node, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of near copies of every vector."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
