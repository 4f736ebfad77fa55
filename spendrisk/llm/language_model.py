"""Scoring texts with an n-gram language model kept as a weighted backoff automaton.

The states of the automaton are the words of the training texts and the start of
a text. An arc leads from a state to the next word for every pair seen; where none
fits, the failure arc leads to the state without history, which has an arc for
every word. Weights are log10 probabilities of smoothed counts::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + M * P(w)) / (c(h) + M)

so a failure arc weighs ``M / (c(h) + M)``, and the words that may follow a state,
an unknown one included, have probabilities that add up to 1.

The model grows with the training texts, so no task holds all of it. Texts are dealt
into blocks. Each block sends its distinct words and pairs, as packed hashes with
counts, to the tasks that add them up, gets back the totals in the same order, and
with them builds the part of the automaton that its own texts walk through.

Defined cases: a null text is empty and has one token, its end; repeated rows are
scored alike; without training texts every word is unknown.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.tables import read_table
from spendrisk.llm.tokens import LOWER, Texts, find_words, mix, spread, text_slices, word_hashes
from spendrisk.session import shuffle_partitions

BLOCK_BYTES = 6 << 20
# M above: how many counts the shorter history is worth.
BACKOFF_MASS = 5.0
FOLDS, HELD_OUT_FOLD = 7, 2

_START, _END = np.uint64(0x5BD1E995), np.uint64(0xC2B2AE35)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by its id."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % FOLDS == HELD_OUT_FOLD


def pack_numbers(values: np.ndarray, size: int = 8) -> bytes:
    """The lowest ``size`` bytes of each value, first bytes first, as small numbers then compress well."""
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpack_numbers(packed: bytes, size: int = 8) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :size] = planes.T
    return out.view("<u8").ravel()


class Block:
    """Tokens of a block's texts as places in its sorted words and pairs."""

    def __init__(self, text: pa.ChunkedArray):
        tokens, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for chunk in text.chunks:
            for _, texts in text_slices(chunk):
                texts = Texts(LOWER[texts.data], texts.offsets)
                words = find_words(texts)
                count = np.diff(words.first)
                # Each text's words, then its end.
                here = np.full(int(count.sum()) + len(count), _END)
                here[spread(words.first[:-1] + np.arange(len(count)), count)] = word_hashes(texts, words)
                tokens.append(here)
                counts.append(count + 1)
        tokens, self.count = np.concatenate(tokens), np.concatenate(counts)
        self.last = np.cumsum(self.count) - 1
        self.first = self.last - self.count + 1
        history = np.roll(tokens, 1)
        history[self.first] = _START
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(mix(history) + tokens), return_inverse=True)
        self.opens = np.zeros(len(tokens), bool)
        self.opens[self.first] = True


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Rising with the hash, so that sorted hashes are in order of buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def count_requests(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket, its words and pairs with their training counts.

    A pair is told by 5 bytes besides the bucket, which takes different bits.
    """
    schema = "bucket long, block long, words binary, word_counts binary, pairs binary, pair_counts binary"

    def run(table: pa.Table) -> pa.Table:
        block = Block(table.column("text"))
        trained = np.repeat(~table.column("held_out").to_numpy(), block.count)
        columns = []
        for hashes, place in ((block.words, block.word), (block.pairs, block.pair)):
            counts = np.bincount(place[trained], minlength=len(hashes))
            columns.append((hashes, counts, np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))))
        rows = []
        for b in range(buckets):
            (words, word_counts, w), (pairs, pair_counts, p) = columns
            rows.append({
                "bucket": b, "block": table.column("block")[0].as_py(),
                "words": pack_numbers(words[w[b] : w[b + 1]]), "word_counts": pack_numbers(word_counts[w[b] : w[b + 1]]),
                "pairs": pack_numbers(pairs[p[b] : p[b + 1]], 5), "pair_counts": pack_numbers(pair_counts[p[b] : p[b + 1]]),
            })
        kinds = [pa.int64()] * 2 + [pa.binary()] * 4
        return pa.Table.from_pylist(rows, pa.schema(list(zip(rows[0], kinds, strict=True))))

    return blocks.groupBy("block").applyInArrow(run, schema)


def add_counts(requests: DataFrame) -> DataFrame:
    """The same rows with totals over all blocks, and the bucket's share of N and V."""
    schema = "bucket long, block long, word_totals binary, pair_totals binary, tokens long, distinct long"

    def run(table: pa.Table) -> pa.Table:
        out = {"bucket": table.column("bucket"), "block": table.column("block")}
        for kind, size in (("word", 8), ("pair", 5)):
            keys = [unpack_numbers(x, size) for x in table.column(f"{kind}s").to_pylist()]
            counts = [unpack_numbers(x) for x in table.column(f"{kind}_counts").to_pylist()]
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(place, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)
            ends = np.cumsum([len(k) for k in keys])[:-1]
            out[f"{kind}_totals"] = pa.array([pack_numbers(t) for t in np.split(totals[place], ends)], pa.binary())
            if kind == "word":
                tokens, distinct = int(totals.sum()), int((totals > 0).sum())
        out |= {"tokens": pa.array([tokens] * len(table)), "distinct": pa.array([distinct] * len(table))}
        return pa.table(out)

    return requests.groupBy("bucket").applyInArrow(run, schema)


class Automaton:
    """The states and arcs that a block's texts use, with their weights."""

    def __init__(self, word_totals: np.ndarray, pair_totals: np.ndarray, tokens: int, distinct: int, texts: int):
        self.known = word_totals > 0
        self.pair_totals = pair_totals
        self.chance = (word_totals + 1) / (tokens + distinct + 1)
        self.state_total = np.append(word_totals, texts)  # the last state is the start of a text

    def walk(self, block: Block) -> np.ndarray:
        """Log10 probability of each text.

        After each word the automaton is in the state of that word, so the states
        along all texts are their words moved on by one, and each step's arc is
        looked up from the state it starts in.
        """
        state = np.roll(block.word, 1)
        state[block.opens] = len(self.state_total) - 1
        fail = BACKOFF_MASS / (self.state_total[state] + BACKOFF_MASS)
        arc = self.pair_totals[block.pair] / (self.state_total[state] + BACKOFF_MASS)
        step = np.log10(arc + fail * self.chance[block.word])
        return np.add.reduceat(step, block.first)


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each text.

    ``base_score`` comes from word counts alone, ``score`` from the automaton.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = shuffle_partitions(spark)
    n_blocks = max(-(-size // BLOCK_BYTES), buckets)
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"),
        "doc_id", "text", held_out(F.col("doc_id")).alias("held_out"),
    ).repartition("block")
    totals = add_counts(count_requests(blocks, buckets))
    # One row: N, V and the number of training texts.
    whole = (
        totals.groupBy("bucket").agg(F.first("tokens").alias("tokens"), F.first("distinct").alias("distinct"))
        .agg(F.struct(F.sum("tokens").alias("train_tokens"), F.sum("distinct").alias("train_words")).alias("whole"))
    )
    replies = totals.drop("tokens", "distinct").withColumn("whole", whole.scalar()).select("*", "whole.*").drop("whole")
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

    def score(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(texts.column("text"))
        found = found.sort_by("bucket")
        word_totals, pair_totals = (
            np.concatenate([unpack_numbers(x) for x in found.column(f"{kind}_totals").to_pylist()]).astype(np.int64)
            for kind in ("word", "pair")
        )
        tokens, distinct = found.column("train_tokens")[0].as_py(), found.column("train_words")[0].as_py()
        ends = int(word_totals[np.searchsorted(block.words, _END)])
        automaton = Automaton(word_totals, pair_totals, tokens, distinct, ends)
        n = len(texts)
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": pa.array(block.count),
            "n_known": pa.array(np.add.reduceat(automaton.known[block.word].astype(np.int64), block.first)),
            "train_tokens": pa.array(np.full(n, tokens)),
            "base_score": pa.array(np.add.reduceat(np.log10(automaton.chance)[block.word], block.first)),
            "score": pa.array(automaton.walk(block)),
        })

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model learnt from those that are not held out."""
    return score_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
