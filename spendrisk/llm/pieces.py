"""SentencePiece encoding with sampled segmentations, and lossless decoding.

All ways to cut a text into pieces of the model's vocabulary form a lattice. A
forward pass sums the probability of reaching each position; a backward pass then
draws pieces from the end to the start, each in proportion to the paths through
it. The draws come from a hash of the row's key and the place in the text, so a
row gets the same segmentation in every run.

Every text comes back exactly: white space is kept as it stands, nothing is
normalised, and characters without a piece are written as their bytes. Pieces do
not cross from one word into the next, so the lattice of each distinct word is
built once and used for all places where it stands.

Defined cases: null and empty texts have no pieces and decode to an empty text;
repeated rows are cut alike.
"""

from __future__ import annotations

import os
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.tables import map_texts, read_table
from spendrisk.llm.tokens import Remembered, Texts, find_units, mix, prefix_hash, span_hash, spread

MODEL_FILE = "piece_bpe_32k.model"
# Below 1 the draws are more even, above 1 closer to the most likely segmentation.
SHARPNESS = 1.0
SEED = 29
# Bytes of words whose lattices are built together.
BUILD_BYTES = 1 << 18


def read_model(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Vocabulary:
    """Pieces as bytes of text, with the probability of each."""

    def __init__(self, model: bytes, sharpness: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        scores = np.array([model.get_score(i) for i in range(size)])
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(size)]
        # Merge models score pieces by rank; ranks are turned into probabilities by Zipf's law.
        if (scores == np.round(scores)).all():
            chance = 1 / ((2 - scores) * log(1.78 * size))
        else:
            chance = np.exp(scores)
        # No piece is impossible, however low its score.
        chance = np.maximum(chance**sharpness, 1e-250)
        self.text = [b""] * size
        self.pieces: dict[bytes, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        for i, name in enumerate(names):
            if plain[i]:
                self.text[i] = name.replace("▁", " ").encode()
                self.pieces[self.text[i]] = (i, float(chance[i]))
            elif model.is_byte(i):
                self.text[i] = bytes([int(name[3:-1], 16)])
                self.byte_ids[self.text[i][0]] = i
        # Some models give runs of spaces a score far below all ranks, which says nothing about bytes.
        self.byte_chance = float(chance[np.array(plain) & (scores > -size)].min())
        self.lowest = log(min(self.byte_chance, *(c for _, c in self.pieces.values())))
        self.longest = max(map(len, self.pieces))
        lengths = np.array([len(t) for t in self.text])
        self.flat, self.length, self.first = np.frombuffer(b"".join(self.text), np.uint8), lengths, np.cumsum(lengths) - lengths
        # The same pieces by their hashes, and a quick test for most strings that are none.
        ids = np.array([i for i, _ in self.pieces.values()])
        hashes = span_hash(prefix_hash(self.flat), self.first[ids], self.first[ids] + lengths[ids])
        order = np.argsort(hashes)
        self.hashes, self.ids, self.chances = hashes[order], ids[order], chance[ids[order]]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes & np.uint64(len(self.maybe) - 1)] = True

    def find_pieces(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, length, id and chance of every piece in ``data`` that fits into the ``room`` from its start on."""
        prefix, start, found = prefix_hash(data), np.arange(len(data)), []
        for length in range(1, min(self.longest, int(room.max(initial=0))) + 1):
            start = start[room[start] >= length]
            hashes = span_hash(prefix, start, start + length)
            able = self.maybe[hashes & np.uint64(len(self.maybe) - 1)]
            at, hashes = start[able], hashes[able]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[place] == hashes
            found.append((at[same], np.full(int(same.sum()), length), place[same]))
        at, length, place = (np.concatenate(c) for c in zip(*found, strict=True))
        return at, length, self.ids[place], self.chances[place]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.flat[spread(self.first[ids], self.length[ids])]


class Lattices:
    """Lattices of distinct words. Nodes are byte positions.

    The edges into node ``n`` have the numbers ``reach`` from ``n`` to ``n + 1``,
    so that one search of ``n`` plus a draw finds the edge to go back by.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.remembered = Remembered(self.build, self.forget, lambda: self.reach.nbytes + self.back.nbytes + self.piece.nbytes)
        self.forget()

    def forget(self) -> None:
        self.reach, self.back, self.piece = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.nodes = 0

    def find_paths(self, word: bytes) -> tuple[list[float], list[list]]:
        """The edges into each position as weight, start and piece, and the sum of their weights.

        Weights are probabilities of all paths by an edge. Where those of a long word could
        become too small for a number, each position has a scale of its own.
        """
        pieces, byte_ids = self.vocabulary.pieces, self.vocabulary.byte_ids
        byte_chance, longest, size = self.vocabulary.byte_chance, self.vocabulary.longest, len(word)
        scaled = size * self.vocabulary.lowest < -600
        total = [1.0] + [0.0] * size
        scale = [0.0] * (size + 1) if scaled else []
        into: list[list] = [[] for _ in range(size + 1)]
        for i in range(size + 1):
            if scaled and into[i]:
                # Until here the edges hold logarithms.
                scale[i] = max(into[i])[0]
                into[i] = [(exp(weight - scale[i]), start, found) for weight, start, found in into[i]]
                total[i] = 0.0
                for weight, _, _ in into[i]:
                    total[i] += weight
            here = total[i]
            if not here or i == size:
                continue
            edges = []
            for j in range(i + 1, min(size, i + longest) + 1):
                found = pieces.get(word[i:j])
                if found:
                    edges.append((j, found[1], found[0]))
            # The bytes of a character that is no piece lead from one to the next.
            if word[i] & 0xC0 == 0x80 or word[i : i + 1 + (word[i] >= 0xC0) + (word[i] >= 0xE0) + (word[i] >= 0xF0)] not in pieces:
                edges.append((i + 1, byte_chance, byte_ids[word[i]]))
            for j, chance, found in edges:
                weight = scale[i] + log(here) + log(chance) if scaled else here * chance
                total[j] += 0.0 if scaled else weight
                into[j].append((weight, i, found))
        return total, into

    def connect(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``reach``, ``back`` and ``piece`` of the edges of many short words at once, with nodes from 0 on."""
        vocabulary, data = self.vocabulary, np.frombuffer(b"".join(words), np.uint8)
        size = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), size)
        first = np.cumsum(size) - size
        start, length, piece, chance = vocabulary.find_pieces(data, (first + size)[word] - np.arange(len(data)))
        # The bytes of a character that is no piece lead from one to the next.
        whole = np.zeros(len(data), bool)
        whole[start[length == 1 + (data >= 0xC0).astype(int)[start] + (data >= 0xE0)[start] + (data >= 0xF0)[start]]] = True
        single = np.flatnonzero(~whole | (data & 0xC0 == 0x80))
        start, length = np.append(start, single), np.append(length, np.ones(len(single), np.int64))
        piece = np.append(piece, np.array(vocabulary.byte_ids)[data[single]])
        chance = np.append(chance, np.full(len(single), vocabulary.byte_chance))
        # Every word has a node more than bytes. Sums grow from left to right in all words alike.
        step = start - first[word[start]] + length
        back, node = start + word[start], start + word[start] + length
        order = np.lexsort((start, node, step))
        step, back, node, piece, chance = (x[order] for x in (step, back, node, piece, chance))
        total, weight = np.zeros(len(data) + len(words)), np.zeros(len(node))
        total[first + np.arange(len(words))] = 1
        opens = np.flatnonzero(np.diff(node, prepend=-1))
        edges = np.searchsorted(step, np.arange(1, int(size.max()) + 2))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            weight[a:b] = total[back[a:b]] * chance[a:b]
            inside = opens[np.searchsorted(opens, a) : np.searchsorted(opens, b)]
            if len(inside):
                total[node[inside]] = np.add.reduceat(weight[a:b], inside - a)
        real = weight > 0
        back, node, piece, weight = back[real], node[real], piece[real], weight[real]
        share = weight / total[node]
        opens = np.flatnonzero(np.diff(node, prepend=-1))
        count = np.diff(opens, append=len(node))
        for k in range(1, int(count.max(initial=0))):
            at = opens[count > k] + k
            share[at] += share[at - 1]
        share[opens + count - 1] = 1
        begins = first + np.arange(len(words))
        nowhere = np.full(len(words), -1)
        return np.append(node + share, begins + 1.0), np.append(back, nowhere), np.append(piece, nowhere)

    def connect_long(self, word: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for a word whose probabilities may need logarithms."""
        reach, back, piece = [1.0], [-1], [-1]
        total, into = self.find_paths(word)
        for j in range(1, len(word) + 1):
            part = 0.0
            for weight, i, found in into[j]:
                part += weight
                reach.append(j + part / total[j])
                back.append(i)
                piece.append(found)
        return np.array(reach), np.array(back), np.array(piece)

    def build(self, words: list[bytes]) -> np.ndarray:
        """Adds the lattices of ``words``; returns their last nodes."""
        size = np.array([len(w) for w in words])
        long = size * self.vocabulary.lowest < -600
        groups = [[i] for i in np.flatnonzero(long).tolist()]
        short = np.flatnonzero(~long)
        cut = np.cumsum(size[short]) // BUILD_BYTES
        groups += [g.tolist() for g in np.split(short, np.flatnonzero(np.diff(cut)) + 1) if len(g)]
        ends, parts = np.zeros(len(words), np.int64), [(self.reach, self.back, self.piece)]
        for group in groups:
            reach, back, piece = self.connect_long(words[group[0]]) if long[group[0]] else self.connect([words[i] for i in group])
            order = np.argsort(reach, kind="stable")
            back = np.where(back < 0, -1, back + self.nodes)
            parts.append((reach[order] + self.nodes, back[order].astype(np.int32), piece[order].astype(np.int32)))
            after = np.cumsum(size[group] + 1)
            ends[group] = self.nodes + after - 1
            self.nodes += int(after[-1])
        self.reach, self.back, self.piece = (np.concatenate(c) for c in zip(*parts, strict=True))
        return ends

    def sample(self, texts: Texts, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts in one array, and the bounds of each text's part."""
        start, first = find_units(texts)
        if len(start) < 2:
            return np.zeros(0, np.int64), np.zeros(len(keys) + 1, np.int64)
        node = self.remembered.look_up(texts.data, start[:-1], start[1:])
        count = np.diff(first)
        place = spread(np.zeros(len(count), np.int64), count).astype(np.uint64)
        state = mix(np.repeat(keys, count) + mix(place))
        alive, drawn = np.arange(len(node)), []
        while len(alive):
            state = mix(state + np.uint64(1))
            edge = np.searchsorted(self.reach, node + (state >> np.uint64(12)) * 2.0**-52, "right")
            drawn.append((alive, self.piece[edge]))
            node = self.back[edge]
            goes_on = self.back[np.searchsorted(self.reach, node + 0.5, "right")] >= 0
            node, state, alive = node[goes_on], state[goes_on], alive[goes_on]
        pieces = np.zeros(len(place), np.int64)
        for at, _ in drawn:
            pieces[at] += 1
        last = np.cumsum(pieces)
        out = np.zeros(int(last[-1]), np.int64)
        for step, (at, ids) in enumerate(drawn):
            out[last[at] - 1 - step] = ids
        return out, np.append(0, last)[first]


@lru_cache(maxsize=1)
def _lattices(model: bytes, sharpness: float) -> Lattices:
    """One for each worker process, as it fills with the words of many batches."""
    return Lattices(Vocabulary(model, sharpness))


def encode_documents(docs: DataFrame, model: bytes, sharpness: float = SHARPNESS, seed: int = SEED, keep: tuple = ("*",)) -> DataFrame:
    """``doc``, ``pieces`` (ids) and ``restored``: whether decoding gives the same bytes.

    ``docs`` needs ``doc_id``, which seeds the draws, and ``text``.
    """
    keyed = docs.select(F.struct(*keep).alias("doc"), F.xxhash64(F.lit(seed), F.col("doc_id")).alias("key"), F.col("text"))

    def measure(texts: Texts, keys: np.ndarray) -> dict:
        lattices = _lattices(model, sharpness)
        ids, bounds = lattices.sample(texts, keys.view(np.uint64))
        restored = np.ones(len(keys), bool)
        if not np.array_equal(lattices.vocabulary.decode(ids), texts.data):
            for i in range(len(keys)):
                text = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                restored[i] = np.array_equal(lattices.vocabulary.decode(ids[bounds[i] : bounds[i + 1]]), text)
        return {
            "pieces": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
            "restored": restored,
        }

    return map_texts(keyed, measure, "pieces array<int>, restored boolean", keep=["doc"], column="key").select(
        F.col("doc.doc").alias("doc"), "pieces", "restored"
    )


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc`` and the ``text`` that its ``pieces`` spell."""
    vocabulary = Vocabulary(model, 1.0)
    schema = encoded.select("doc", F.lit("").alias("text")).schema

    def run(batches):
        for batch in batches:
            pieces = batch.column("pieces").to_pylist()
            texts = [vocabulary.decode(np.array(ids or [], np.int64)).tobytes().decode() for ids in pieces]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])

    return encoded.select("doc", "pieces").mapInArrow(run, schema)


def sampled_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), read_model(model_path), keep=("doc_id",))
    return encoded.select("doc.doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
