"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

No link is lost, and no two documents are compared without need:

1. Documents where over a quarter of the shingles occur nowhere else cannot be
   similar to any other. They are set aside.
2. Of documents with equal sets one stands for all.
3. Shingles are put in one order for all: those of a single set first, those of over
   ``FREQUENT`` sets last. Two similar sets share one among the first quarter of each,
   so only documents that share one there can be linked. Passages that many documents
   have in common come last and bring hardly any of them together.
4. Of those that share one, each is compared with a common hub. That joins large
   groups of near copies with one comparison for each document.
5. What is not joined yet meets in tiles, by shingle and band of sizes. Sizes, the
   place of the shingle and the bits of two hashed bitmaps bound the overlap from
   above. Pairs that could be similar are held to longer bitmaps, as long sets fill
   short ones, and what remains is compared in full.

Defined cases: fewer than five words are one shingle; texts without words, or null,
link with nothing; rows with the same id count as one document with all their links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.components import connected_components
from spendrisk.llm.shared import find_shared
from spendrisk.llm.tables import map_texts, read_table, small_side, write_once
from spendrisk.llm.tokens import Texts, shingle_sets
from spendrisk.session import checkpoint_dir

PERCENT = 75
# 64-bit words of a signature.
SIGNATURE_WORDS = 16
# Bits of a set's own bitmap for each of its shingles.
BITS_PER_SHINGLE = 4
# Shingles of more sets than this are compared last.
FREQUENT = 64
SET_FIELDS = "digest binary, signature array<long>, slack long, bitmap binary, shingles array<long>"


def _sets(texts: Texts) -> dict:
    """Of each text: sorted shingles, a digest that only equal sets share, and two hashed bitmaps.

    ``signature`` has the same length for all, ``bitmap`` grows with the set. ``slack``
    is how many shingles fell on a bit of the signature that was set already.
    """
    hashes, bounds = shingle_sets(texts)
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    bit = hashes % np.uint64(64 * SIGNATURE_WORDS)
    maps = np.zeros((n, SIGNATURE_WORDS), np.uint64)
    np.bitwise_or.at(maps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    parts = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    lists = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))
    return {
        "digest": pa.array([hashlib.blake2b(p.tobytes(), digest_size=16).digest() for p in parts], pa.binary()),
        "signature": lists(maps.ravel(), np.arange(n + 1) * SIGNATURE_WORDS),
        "slack": pa.array(np.diff(bounds) - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)),
        "bitmap": pa.array([_bitmap(p) for p in parts], pa.binary()),
        "shingles": lists(hashes, bounds),
    }


def _bitmap(hashes: np.ndarray) -> bytes:
    """About ``BITS_PER_SHINGLE`` bits for each shingle; their number is a power of two."""
    bits = max(64, 1 << (BITS_PER_SHINGLE * len(hashes) - 1).bit_length())
    flags = np.zeros(bits, bool)
    flags[hashes & np.uint64(bits - 1)] = True
    return np.packbits(flags).tobytes()


def _bitmaps_allow(x: np.ndarray, y: np.ndarray, size_x: int, size_y: int) -> bool:
    """Whether two sets can be similar by their bitmaps; a bit that one lacks is a shingle not shared."""
    width = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(m.reshape(-1, width), axis=0) for m in (x, y))
    common = int(np.bitwise_count(x & y).sum())
    spare = min(size_x - int(np.bitwise_count(x).sum()), size_y - int(np.bitwise_count(y).sum()))
    return (100 + PERCENT) * (common + spare) >= PERCENT * (size_x + size_y)


def _shingles_agree(x: np.ndarray, y: np.ndarray, size_x: int, size_y: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= PERCENT * (size_x + size_y - common)


def _compare(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[..., bool]) -> DataFrame:
    """The pairs ``a, b`` of nodes that pass ``test`` on ``column``. Only nodes in pairs are shuffled."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col(column).alias(f"set_{name}"), F.col("size").alias(f"size_{name}"))
    second = side("b").join(small_side(pairs.select("b").distinct(), 16), "b", "left_semi")
    both = side("a").join(small_side(pairs, 24), "a").join(second, "b").select("a", "b", "set_a", "set_b", "size_a", "size_b")
    values = (lambda v: np.frombuffer(v.as_buffer(), np.uint8)) if column == "bitmap" else (lambda v: v.values.to_numpy())

    def compare(batches):
        for batch in batches:
            columns = [batch.column(c) for c in ("set_a", "set_b", "size_a", "size_b")]
            keep = [test(values(x), values(y), m.as_py(), n.as_py()) for x, y, m, n in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sets are similar: bitmaps first, then exact intersection."""
    return _compare(_compare(pairs, sets, "bitmap", _bitmaps_allow).checkpoint(), sets, "shingles", _shingles_agree)


def _postings(sets: DataFrame, ranks: DataFrame) -> DataFrame:
    """The shingles of each set that a similar set must share one of, with their places in the common order.

    ``ranks`` lists the shingles that other sets have too, those of many sets as negative numbers.
    """
    first = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1
    alone = F.col("n_parts") - F.col("n_shared")
    often = F.transform(F.reverse(F.filter("places", lambda k: k < 0)), lambda k: -1 - k)
    ordered = F.concat(F.filter("places", lambda k: k >= 0), often)
    needed = F.transform(F.slice(ordered, F.lit(1), F.greatest(first - alone, F.lit(0)).cast("int")), lambda k: F.get("shingles", k))
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / PERCENT)) + 1e-9)
    found = sets.join(ranks, "row").select("node", "size", band.alias("band"), alone.alias("alone"), F.posexplode(needed).alias("place", "shingle"))
    return found.withColumn("place", F.col("place") + F.col("alone")).drop("alone")


def _tile_pairs(postings: DataFrame) -> DataFrame:
    """Pairs of different components that may be similar by all bounds."""
    # In each tile a set meets those of its own band of sizes and of the next larger one.
    own = postings.alias("x")
    reach = postings.select("*", F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("tile")).alias("y")
    needed = PERCENT * (F.col("x.size") + F.col("y.size"))
    enough = lambda overlap: (100 + PERCENT) * overlap >= needed
    common_bits = sum((F.bit_count(F.col("x.signature")[i].bitwiseAND(F.col("y.signature")[i])) for i in range(SIGNATURE_WORDS)), F.lit(0))
    may_be = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.band") == F.col("y.tile"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("x.band") < F.col("y.band")) | (F.col("x.node") < F.col("y.node")))
        & enough(F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")))
        & enough(common_bits + F.least("x.slack", "y.slack"))
    )
    return own.join(reach, may_be).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``docs`` (``doc_id, text``)."""
    checkpoint_dir(docs.sparkSession)
    numbered = write_once(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-texts")
    counts = find_shared(numbered, shingle_sets).checkpoint()
    candidates = counts.where(100 * F.col("n_shared") >= PERCENT * F.col("n_parts")).select("row")
    found = map_texts(
        numbered.join(small_side(candidates, 16), "row"), _sets, SET_FIELDS, keep=["row", "doc_id"]
    ).select("doc.*", "digest", "signature", "slack", "bitmap", "shingles").checkpoint()

    nodes = found.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("digest", F.col("first.doc_id").alias("node"), "first.row").checkpoint()
    copies = found.select("doc_id", "digest").join(nodes, "digest").where("doc_id != node").select("doc_id", "node")
    sets = found.join(small_side(nodes.select("row", "node"), 24), "row").select(
        "row", "node", "signature", "slack", "bitmap", "shingles", F.size("shingles").alias("size")
    )

    ranks = find_shared(numbered.join(small_side(nodes.select("row"), 16), "row"), shingle_sets, places=True, frequent=FREQUENT)
    postings = _postings(sets, ranks).checkpoint()
    hubs = postings.groupBy("shingle", "band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    votes = postings.join(hubs, ["shingle", "band"]).where("node != hub").groupBy("node", "hub").count()
    to_hub = votes.groupBy("node").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("b")).select(F.col("node").alias("a"), "b")
    links = _similar(to_hub.checkpoint(), sets).union(copies).checkpoint()

    joined = connected_components(links).checkpoint()
    placed = postings.join(small_side(joined, 24), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    signatures = small_side(sets.select("node", "signature", "slack"), 8 * SIGNATURE_WORDS + 48)
    open_postings = placed.join(mixed.select("shingle"), "shingle").join(signatures, "node")
    more = _similar(_tile_pairs(open_postings).checkpoint(), sets)
    joined = connected_components(links.union(more))

    return (
        numbered.select("row", "doc_id")
        .join(counts.select("row", "n_parts"), "row", "left")
        .join(joined, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.coalesce("n_parts", F.lit(0)).alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_near_copies(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.

    Of several rows with that id the first in the order of their columns stays.
    """
    copies = link_near_copies(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    kept = docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("again")).checkpoint()
    if repeated.isEmpty():
        return kept
    several = kept.join(repeated, F.col("doc_id") == F.col("again"), "left_semi")
    first = several.groupBy("doc_id").agg(F.min(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("first")).select("first.*")
    return kept.join(repeated, F.col("doc_id") == F.col("again"), "left_anti").union(first)
