"""Token ids on disk in the order of training.

Every text is encoded and cut into sequences of one length. All sequences are
numbered, and a keyed permutation gives each number its place in the training
order: a Feistel network over the next larger even number of bits, walked again
while the result lies outside the range. Nothing is sorted at random or stored
for it, and another key gives another epoch's order.

Shards hold consecutive places as records of one size, written by Spark's own
writer to any file system it knows. Place ``p`` is record ``p % shard_size`` of
shard ``p // shard_size``, so a reader can go on from any place. A record is the
document's id and the number of its part, both 8 bytes, then the ids with 2 bytes
each, all little-endian, and a line feed.

Defined cases: null and empty texts give no sequence; a last part is filled up
with the id after the vocabulary's last.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.tables import read_table, write_once
from spendrisk.llm.tokens import SLICE_BYTES, Remembered, Texts, find_units, mix, spread, text_slices
from spendrisk.session import output_dir, shuffle_partitions

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 8192
KEY = 20240229
ROUNDS = 4


def read_ranks(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class Encoder:
    """Byte-pair ids of texts; each distinct word is encoded once."""

    def __init__(self, ranks: bytes):
        import tiktoken

        parts = [line.split() for line in ranks.splitlines()]
        table = {base64.b64decode(token): int(rank) for token, rank in parts}
        self.filler = len(table)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.remembered = Remembered(self.build, self.forget, lambda: self.ids.nbytes + self.bounds.nbytes)
        self.forget()

    def forget(self) -> None:
        self.ids, self.bounds = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def build(self, words: list[bytes]) -> np.ndarray:
        encode = self.encoding.encode_ordinary
        ids = [encode(word.decode()) for word in words]
        first = len(self.bounds) - 1
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(i) for i in ids])])
        self.ids = np.concatenate([self.ids, np.fromiter((i for word in ids for i in word), np.uint16)])
        return np.arange(first, first + len(words))

    def words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word's ids, and the number of tokens in each text."""
        start, first = find_units(texts)
        if len(start) < 2:
            return np.zeros(0, np.int64), np.zeros(len(texts.offsets) - 1, np.int64)
        word = self.remembered.look_up(texts.data, start[:-1], start[1:])
        size = np.append(0, np.cumsum(self.bounds[word + 1] - self.bounds[word]))
        return word, np.diff(size[first])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and their number in each text."""
        word, tokens = self.words(texts)
        return self.ids[spread(self.bounds[word], self.bounds[word + 1] - self.bounds[word])], tokens


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def permute(number: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """The place of each number from 0 to ``total - 1``; no two numbers share one."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    place, outside = number.astype(np.uint64), np.ones(len(number), bool)
    while outside.any():
        left, right = place[outside] >> half, place[outside] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.full(1, key + turn, np.uint64))) & mask)
        place[outside] = (left << half) | right
        outside = place >= total
    return place.astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, codec="zstd", asbytes=True)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Whole rows in groups of about ``SLICE_BYTES`` of ids."""
    group = np.cumsum(pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64)) // SLICE_BYTES
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(start, end - start)


def write_shards(docs: DataFrame, ranks: bytes, path: str, length: int = SEQUENCE_TOKENS, shard_size: int = SHARD_SEQUENCES, key: int = KEY) -> int:
    """Write all sequences of ``doc_id, text`` below ``path``; returns their number.

    Numbers need the counts of all earlier tasks, so the ids are written first, each
    text's with the number of sequences before it in its task. Records of one shard
    travel packed together.
    """
    filler, stride = _encoder(ranks).filler, 16 + 2 * length
    split = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("task"))

    def encode(batches):
        given = 0
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                found, tokens = _encoder(ranks).encode(texts)
                parts = -(-tokens // length)
                ends = np.append(0, 2 * np.cumsum(tokens)).astype(np.int32)
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends), pa.py_buffer(found.astype("<u2"))])
                own = batch.slice(row, len(tokens))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("task"), pa.array(given + np.cumsum(parts) - parts), pa.array(parts), ids],
                    ["doc_id", "task", "earlier", "parts", "ids"],
                )
                given += int(parts.sum())

    encoded = write_once(split.mapInArrow(encode, "doc_id long, task int, earlier long, parts long, ids binary"), "token-ids").where("parts > 0")
    # One number for each task that wrote ids.
    counts = dict(encoded.groupBy("task").agg(F.sum("parts")).collect())
    before, total = {}, 0
    for task in sorted(counts):
        before[task], total = total, total + counts[task]

    def deal(batches):
        for batch in batches:
            for some in _slices(batch):
                parts = some.column("parts").to_numpy()
                tokens = pc.binary_length(some.column("ids")).to_numpy() // 2
                ids = np.full(int(parts.sum()) * length, filler, "<u2")
                ids[spread((np.cumsum(parts) - parts) * length, tokens)] = np.frombuffer(b"".join(some.column("ids").to_pylist()), "<u2")
                doc_ids = pc.fill_null(some.column("doc_id"), -1).to_numpy().astype("<i8")
                records = np.zeros((int(parts.sum()), stride), np.uint8)
                records[:, :8] = np.repeat(doc_ids, parts)[:, None].view(np.uint8)
                records[:, 8:16] = spread(np.zeros(len(parts), np.int64), parts).astype("<i8")[:, None].view(np.uint8)
                records[:, 16:] = ids.reshape(-1, length).view(np.uint8)
                first = np.array([before[task] for task in some.column("task").to_pylist()]) + some.column("earlier").to_numpy()
                place = permute(spread(first, parts), total, key)
                order = np.argsort(place)
                shards, first = np.unique(place[order] // shard_size, return_index=True)
                groups = np.split(order, first[1:])[: len(shards)]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(shards, pa.int64()),
                    "places": pa.array([place[g].tobytes() for g in groups], pa.binary()),
                    "records": pa.array([_pack(records[g]) for g in groups], pa.binary()),
                })

    def open_records(batches):
        for shard in (row for batch in batches for row in batch.to_pylist()):
            place = np.frombuffer(shard["places"], np.int64)
            size = np.arange(len(place) + 1, dtype=np.int32) * stride
            data = pa.py_buffer(_unpack(shard["records"], len(place) * stride))
            record = pa.BinaryArray.from_buffers(pa.binary(), len(place), [None, pa.py_buffer(size), data])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), shard["shard"])), pa.array(place), record], ["shard", "place", "record"])

    partitions = max(1, min(-(-total // shard_size), 4 * shuffle_partitions(docs.sparkSession)))
    (
        encoded.mapInArrow(deal, "shard long, places binary, records binary")
        .repartition(partitions, "shard")
        .mapInArrow(open_records, "shard long, place long, record binary")
        .sortWithinPartitions("shard", "place")
        .select("shard", F.col("record").cast("string").alias("value"))
        .write.partitionBy("shard")
        .text(path)
    )
    return total


def read_shards(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS, shard_size: int = SHARD_SEQUENCES) -> DataFrame:
    """``place, doc_id, part, n_tokens, ids`` of all records, found by their position alone."""
    stride = 17 + 2 * length
    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_extract("path", r"shard=(\d+)", 1).cast("long").alias("shard"), "content"
    )

    def records(batches):
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                rows = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)
                head = np.ascontiguousarray(rows[:, :16]).view("<i8")
                ids = np.ascontiguousarray(rows[:, 16:-1]).view("<u2").astype(np.int32)
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard * shard_size + np.arange(len(rows))), pa.array(head[:, 0]), pa.array(head[:, 1]),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.ravel()))],
                    ["place", "doc_id", "part", "ids"],
                )

    return files.mapInArrow(records, "place long, doc_id long, part long, ids array<int>")


def training_order(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Writes all documents in training order and reads back where each sequence stands."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = output_dir(spark, "training-order")
    write_shards(docs, read_ranks(ranks_path), path)
    return read_shards(spark, path).select("place", "doc_id", "part", F.xxhash64("ids").alias("ids_hash"))
