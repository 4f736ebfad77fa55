"""Repeated 100-byte strings of a whole collection, found by sorting suffixes.

A string that is removed occurs earlier too, in a document with a smaller id or at an
earlier place of the same one. Suffixes are compared by their first 100 bytes and are
sorted one bucket at a time:

1. A suffix belongs to the bucket of its anchor, the 32-byte string with the lowest
   hash in its first 100 bytes. Equal suffixes have equal anchors. Neighbours mostly
   share one, so a run of them is sent as one piece of text. Runs whose anchor occurs
   nowhere else have no equal and stay where they are.
2. An anchor that occurs very often would overfill its bucket. Its equal runs are merged
   on the way, and what is left is dealt out by the suffixes' own bytes.
3. A bucket is sorted by the first bytes of its suffixes. Long ties are resolved by a
   difference cover: a few places in every 31 have their ranks computed first, and
   for any two suffixes some small step leads both to such a place. One comparison
   of ranks then replaces that of the bytes.

Defined cases: a null text is empty; texts under 100 bytes lose nothing; of rows with
the same id the one read first counts as earlier.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.shared import find_shared
from spendrisk.llm.tables import read_table, write_once
from spendrisk.llm.tokens import Texts, prefix_hash, span_hash, spread, text_slices
from spendrisk.session import checkpoint_dir, shuffle_partitions

LENGTH = 100
ANCHOR = 32
# A difference cover: every difference of two numbers modulo the period is one of two members.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
# Bytes that a rank compares, so that a step of up to PERIOD - 1 stays inside the suffix.
RANKED = LENGTH - PERIOD + 1
# Runs that a bucket gets on average.
BUCKET_RUNS = 20_000
# Occurrences of an anchor above which its suffixes are dealt out by their own bytes.
BUSY_RUNS = BUCKET_RUNS // 4
_CHUNK = 1 << 22

_residue = np.arange(PERIOD)
_in_cover = np.isin(_residue, COVER)
# The step that leads both residues into the cover.
STEP = np.array([[np.flatnonzero(_in_cover[(a + _residue) % PERIOD] & _in_cover[(b + _residue) % PERIOD])[0] for b in _residue] for a in _residue])


def anchor_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with one anchor: its hash, first and last start plus one, and each text's bounds."""
    data, offsets = texts
    n = max(0, len(data) - LENGTH + 1)
    valid = np.zeros(n + 1, np.int8)
    long = np.diff(offsets) >= LENGTH
    valid[offsets[:-1][long]] += 1
    valid[offsets[1:][long] - LENGTH + 1] -= 1
    valid = np.cumsum(valid[:n], dtype=np.int8) > 0
    prefix = prefix_hash(data)
    hashes, starts, ends = [], [], []
    for begin in range(0, n, _CHUNK):
        end = min(begin + _CHUNK, n)
        at = np.arange(begin, end + LENGTH - ANCHOR)
        whole = span_hash(prefix, at, at + ANCHOR)
        # The lowest hash, the first of several; its place stands in the low bits.
        low = (whole & ~np.uint64(2 * _CHUNK - 1)) | (at - begin).astype(np.uint64)
        width = 1
        while 2 * width <= LENGTH - ANCHOR + 1:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        rest = LENGTH - ANCHOR + 1 - width
        low = np.minimum(low[: end - begin], low[rest : rest + end - begin])
        ok = valid[begin:end]
        change = np.ones(len(low) + 1, bool)
        change[1:-1] = (low[1:] != low[:-1]) | (ok[1:] != ok[:-1])
        edge = np.flatnonzero(change)
        first = edge[:-1][ok[edge[:-1]]]
        hashes.append(whole[(low[first] & np.uint64(2 * _CHUNK - 1)).astype(np.int64)])
        starts.append(first + begin)
        ends.append(edge[1:][ok[edge[:-1]]] + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    return np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets)


def _anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, bounds = anchor_runs(texts)
    return hashes, bounds


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def first_of_equal(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of some pieces of text, and which of them have no equal before them.

    ``ends`` are the ends of the pieces in ``data``; suffixes start where 100 bytes
    of their piece are left.
    """
    begins = np.append(0, ends[:-1])
    eight = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        eight = (eight[:-step] << np.uint64(8 * step)) | eight[step:]
    suffix = spread(begins, np.maximum(ends - begins - LENGTH + 1, 0))

    sample = spread(begins, np.maximum(ends - begins - RANKED + 1, 0))
    sample = sample[_in_cover[sample % PERIOD]]
    keys = [eight[sample + at] for at in [*range(0, RANKED - 8, 8), RANKED - 8]]
    order = np.lexsort(keys[::-1])
    rank = np.zeros(len(data), np.int64)
    rank[sample[order]] = np.cumsum(_group_starts(*[k[order] for k in keys]))

    keys = [eight[suffix + at] for at in (0, 8, 16, PERIOD - 8)]
    order = np.lexsort(keys[::-1])
    group = np.cumsum(_group_starts(*[k[order] for k in keys]))
    first = np.ones(len(suffix), bool)
    tied, group = suffix[order], group
    place = order
    while True:
        # Groups of one are settled; each other one is parted by the suffix in its middle.
        start = np.flatnonzero(_group_starts(group))
        size = np.diff(start, append=len(group))
        stays = np.repeat(size > 1, size)
        tied, place, group = tied[stays], place[stays], group[stays]
        if not len(tied):
            return suffix, first
        start = np.flatnonzero(_group_starts(group))
        size = np.diff(start, append=len(group))
        pivot = np.repeat(tied[start + size // 2], size)
        step = STEP[tied % PERIOD, pivot % PERIOD]
        side = np.sign(rank[tied + step] - rank[pivot + step])
        for at in (RANKED, RANKED + 8, RANKED + 16, LENGTH - 8):
            a, b = eight[tied + at], eight[pivot + at]
            side = np.where(side == 0, (a > b).astype(np.int64) - (a < b), side)
        equal = side == 0
        # Sorting is stable and suffixes came in order, so the first of each class leads it.
        lowest = np.minimum.reduceat(np.where(equal, place, len(suffix)), start)
        first[place[equal]] = False
        first[lowest] = True
        order = np.lexsort((side[~equal], group[~equal]))
        tied, place = tied[~equal][order], place[~equal][order]
        group = np.cumsum(_group_starts(group[~equal][order], side[~equal][order]))


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and length of each run of set flags that have one owner."""
    at = np.flatnonzero(flags)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]])
    first = np.flatnonzero(new)
    return at[first], np.diff(first, append=len(at))


def _numbers(places: np.ndarray) -> np.ndarray:
    """The number of each run, whether its anchor is a frequent one or not."""
    return np.where(places < 0, -1 - places, places)


def _send_runs(both: DataFrame) -> DataFrame:
    """``anchor, busy, piece, doc_id, row, start`` of each run whose anchor occurs again."""
    def run(batches):
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                n = len(texts.offsets) - 1
                places = batch.column("places").slice(row, n)
                hashes, start, end, bounds = anchor_runs(texts)
                owner = np.repeat(np.arange(n), places.value_lengths().fill_null(0).to_numpy())
                place = places.flatten().to_numpy()
                picked = bounds[owner] + _numbers(place)
                start, size = start[picked], end[picked] - start[picked] + LENGTH - 1
                ends = np.append(0, np.cumsum(size)).astype(np.int32)
                pieces = pa.BinaryArray.from_buffers(
                    pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(texts.data[spread(start, size)])]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[picked].view(np.int64)), pa.array(place < 0), pieces, batch.column("doc_id").slice(row, n).take(pa.array(owner)),
                     batch.column("row").slice(row, n).take(pa.array(owner)), pa.array(start - texts.offsets[owner])],
                    ["anchor", "busy", "piece", "doc_id", "row", "start"],
                )

    return both.mapInArrow(run, "anchor long, busy boolean, piece binary, doc_id long, row long, start long")


def _sort_bucket(table: pa.Table) -> pa.Table:
    """The suffixes of a bucket that have no equal before them, as runs in their documents."""
    table = table.sort_by([("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")])
    # Of equal runs only the first can hold a first suffix.
    code = table.column("piece").combine_chunks().dictionary_encode().indices.to_numpy()
    table = table.take(pa.array(np.unique(code, return_index=True)[1]))
    pieces = table.column("piece").combine_chunks()
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(pieces).to_numpy())
    suffix, first = first_of_equal(data, ends)
    owner = np.searchsorted(ends, suffix, "right")
    at, size = _runs(first, owner)
    piece = owner[at]
    start = table.column("start").to_numpy()[piece] + suffix[at] - np.append(0, ends)[piece]
    return pa.table({"row": pa.array(table.column("row").to_numpy()[piece]), "start": pa.array(start), "size": pa.array(size)})


def find_firsts(both: DataFrame, n_runs: int) -> DataFrame:
    """``row, start, size``: suffixes in shared runs that have no equal before them.

    ``both`` has ``row, doc_id, text`` and the ``places`` of the text's shared runs.
    """
    sent = _send_runs(both)
    buckets = max(shuffle_partitions(both.sparkSession), n_runs // BUCKET_RUNS)
    sorted_runs = (
        sent.where("not busy").drop("busy")
        .groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
        .applyInArrow(_sort_bucket, "row long, start long, size long")
    )
    first = F.min(F.struct("doc_id", "row", "start")).alias("first")
    merged = sent.where("busy").groupBy("piece").agg(first).select("piece", "first.*")
    each = merged.select("piece", "doc_id", "row", "start", F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH)).alias("at"))
    dealt = (
        each.select("doc_id", "row", (F.col("start") + F.col("at")).alias("start"), F.substring("piece", F.col("at") + 1, F.lit(LENGTH)).alias("suffix"))
        .groupBy("suffix").agg(first).select("first.row", "first.start", F.lit(1).cast("long").alias("size"))
    )
    return sorted_runs.union(dealt)


def _covered(texts: Texts, places: pa.Array, firsts: pa.Array) -> np.ndarray:
    """Which bytes lie in a string that occurs earlier."""
    n = len(texts.offsets) - 1
    _, start, end, bounds = anchor_runs(texts)
    owner = np.repeat(np.arange(n), places.value_lengths().fill_null(0).to_numpy())
    picked = bounds[owner] + _numbers(places.flatten().to_numpy())
    again = np.zeros(len(texts.data), bool)
    again[spread(start[picked], end[picked] - start[picked])] = True
    owner = np.repeat(np.arange(n), firsts.value_lengths().fill_null(0).to_numpy())
    spans = firsts.flatten()
    again[spread(texts.offsets[owner] + spans.field("start").to_numpy(), spans.field("size").to_numpy())] = False
    count = np.append(np.zeros(LENGTH, np.int64), np.cumsum(again))
    return count[LENGTH:] > count[:-LENGTH]


def _digests(texts: Texts, covered: np.ndarray) -> dict:
    offsets = texts.offsets
    starts = covered.copy()
    starts[1:] &= ~covered[:-1]
    edge = offsets[:-1][np.diff(offsets) > 0]
    starts[edge] = covered[edge]
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    left = texts.data[~covered].tobytes()
    ends = np.append(0, np.cumsum(~covered))[offsets].tolist()
    return {
        "n_bytes": np.diff(offsets), "n_removed": total(covered), "n_spans": total(starts),
        "kept_sha256": [hashlib.sha256(left[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)],
    }


def _remaining(texts: Texts, covered: np.ndarray) -> dict:
    """What is left as text; a character that lost some of its bytes goes as a whole."""
    left = texts.data[~covered].tobytes()
    ends = np.append(0, np.cumsum(~covered))[texts.offsets].tolist()
    return {"remaining": [left[a:b].decode(errors="ignore") for a, b in zip(ends[:-1], ends[1:], strict=True)]}


def _apply(docs: DataFrame, measure, fields: str, keep: tuple) -> DataFrame:
    """What ``measure`` finds in each text with its repeated bytes."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.struct(*keep).alias("doc"))
    numbered = write_once(rows, "numbered-texts")
    shared = find_shared(numbered, _anchors, places=True, frequent=BUSY_RUNS).where("n_shared > 0").checkpoint()
    n_runs = shared.agg(F.sum("n_shared")).first()[0] or 0
    # Joined once: both uses have the same columns, so Spark shuffles the texts once for both.
    both = numbered.join(shared.select("row", "places"), "row", "left")
    firsts = find_firsts(both, n_runs).groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("firsts"))
    packed = both.join(firsts, "row", "left")
    return packed.mapInArrow(_measured(measure), f"doc {packed.schema['doc'].dataType.simpleString()}, {fields}")


def _measured(measure):
    def run(batches):
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                part = batch.slice(row, len(texts.offsets) - 1)
                found = measure(texts, _covered(texts, part.column("places"), part.column("firsts")))
                yield pa.RecordBatch.from_arrays([part.column("doc"), *[pa.array(x) for x in found.values()]], ["doc", *found])

    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated string taken out of all texts but the first."""
    cut = _apply(docs, _remaining, "remaining string", tuple(f"`{c}`" for c in docs.columns if c != "text"))
    new = {"text": F.col("remaining"), "n_chars": F.length("remaining").cast("long")}
    return cut.select(*[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs earlier, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _apply(docs, _digests, fields, ("doc_id",)).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
