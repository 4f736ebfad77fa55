"""Operators on whole texts against plain versions of what they compute."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendrisk.llm import language_model, mixing, near_copies, pieces, quality, suffixes, training_order
from spendrisk.llm.tables import map_texts
from spendrisk.llm.tokens import Texts

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words(text, lower=False):
    raw = (text or "").encode()
    return WORD.findall(raw.translate(LOWER) if lower else raw)


def test_quality_measures(docs, texts):
    got = {r.doc.doc_id: r for r in map_texts(docs, quality.judge, quality.MEASURES).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = words(text)
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        row = got[i]
        assert row.n_words == len(found)
        assert row.word_chars == sum(len(w.decode()) for w in found)
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (row.base_failed and row.kept)


def test_quality_takes_out_bad_lines(spark):
    good = "This line has some plain words and ends as it should."
    other = "Here is one more line of quite ordinary text for a reader, who may want to know what comes after it."
    rows = [(1, f"{good}\nHome | News | About | Contact\n{other}\nSubscribe to our newsletter"), (2, "Buy### now&&& all*** of%%% it### here&&& and*** there%%% too### yes&&&")]
    kept = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, f"{good}\n{other}\n")]


def test_mix_targets_and_copies(docs, texts):
    rows = mixing.add_copies(docs).collect()
    total = sum(r.size for r in rows)
    targets = {r.doc.source: (r.source_size, r.target) for r in rows}
    order = sorted(targets, key=lambda s: (s is None, s))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    free = {t / weight[s] for s, (size, t) in targets.items() if t < 3 * size}
    assert max(free) == pytest.approx(min(free))
    assert all(t <= 3 * size for size, t in targets.values())
    assert all(r.size == len(words(texts[r.doc.doc_id])) for r in rows)
    assert all(abs(r.copies - r.target / r.source_size) < 1 for r in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc.doc_id: r.copies for r in rows if r.copies})


@pytest.mark.parametrize("frequent", [near_copies.FREQUENT, 2])
def test_near_copies_match_all_pairs(docs, texts, frequent, monkeypatch):
    monkeypatch.setattr(near_copies, "FREQUENT", frequent)
    got = {r.doc_id: r for r in near_copies.link_near_copies(docs).collect()}
    sets = []
    for text in texts:
        w = words(text, lower=True)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_one_row_stays_of_a_repeated_id(spark):
    rows = [(1, "b", "one two three four five six"), (1, "a", "one two three four five six"), (2, "a", "one two three four five six"), (3, "a", "another text")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[3]]


@pytest.mark.parametrize("frequent", [5000, 2])
def test_repeated_strings_match_a_set(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(suffixes, "BUSY_RUNS", frequent)
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    got = {r.doc.doc_id: r for r in suffixes._apply(docs, suffixes._digests, fields, ("doc_id",)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(raw[k : k + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        assert tuple(got[i])[1:] == (len(raw), sum(gone), spans, hashlib.sha256(left).hexdigest())
    cut = suffixes.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts)


@pytest.fixture
def cores_change(spark, docs, monkeypatch):
    """Each action splits files in another way, as it does when executors come and go."""
    key, turn = "spark.sql.files.minPartitionNum", itertools.count()
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")

    def changed(action):
        def run(*args, **named):
            spark.conf.set(key, (2, 7, 3, 12)[next(turn) % 4])
            return action(*args, **named)

        return run

    for name in ("checkpoint", "collect", "count", "first"):
        monkeypatch.setattr(type(docs), name, changed(getattr(type(docs), name)))
    yield
    spark.conf.unset(key)
    spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_results_do_not_depend_on_splits(spark, docs, texts, tmp_path, cores_change):
    docs.repartition(12).write.parquet(f"{tmp_path}/docs")
    files = spark.read.parquet(f"{tmp_path}/docs")
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    for operator in (near_copies.link_near_copies, lambda d: suffixes._apply(d, suffixes._digests, fields, ("doc_id",))):
        assert sorted(operator(files).collect()) == sorted(operator(docs).collect())
    total = training_order.write_shards(files, training_order.read_ranks(), f"{tmp_path}/shards", length=16, shard_size=50)
    rows = training_order.read_shards(spark, f"{tmp_path}/shards", 16, 50).collect()
    assert len({(r.doc_id, r.part) for r in rows}) == len(rows) == total


def test_difference_cover_meets_every_pair():
    differences = {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER}
    assert differences == set(range(suffixes.PERIOD))


def test_language_model_scores(docs, texts):
    tokens = [[*words(t, lower=True), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    train = [t for t, h in zip(tokens, held, strict=True) if not h]
    count = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([0, *t[:-1]], t, strict=True))
    total, mass = sum(count.values()) + len(count) + 1, language_model.BACKOFF_MASS
    chance = lambda w: (count[w] + 1) / total
    for row in language_model.score_documents(docs).collect():
        text = tokens[row.doc_id]
        score = 0.0
        for before, word in zip([0, *text[:-1]], text, strict=True):
            seen = len(train) if before == 0 else count[before]
            score += math.log10((pairs[before, word] + mass * chance(word)) / (seen + mass))
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(text), sum(count.values()))
        assert row.n_known == sum(count[w] > 0 for w in text)
        assert row.base_score == pytest.approx(sum(math.log10(chance(w)) for w in text))
        assert row.score == pytest.approx(score)


def test_pieces_decode_to_the_text(docs, texts):
    model = pieces.read_model()
    encoded = pieces.encode_documents(docs, model).checkpoint()
    assert encoded.where("not restored").count() == 0
    assert {r.doc.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    again = {r.doc.doc_id: r.pieces for r in pieces.encode_documents(docs.repartition(5), model).collect()}
    assert again == {r.doc.doc_id: r.pieces for r in encoded.collect()}


def test_draws_follow_the_chances_of_all_segmentations():
    vocabulary = pieces.Vocabulary(pieces.read_model(), 1.0)
    lattices, draws = pieces.Lattices(vocabulary), 20_000

    def cuts(word, at=0):
        """Every way to write the rest of a word in pieces, with its chance."""
        if at == len(word):
            yield (), 1.0
        for end in range(at + 1, len(word) + 1):
            found = vocabulary.pieces.get(word[at:end])
            if found:
                yield from (((found[0], *rest), found[1] * chance) for rest, chance in cuts(word, end))

    for word in (b"then", b" inner", b"theth"):
        ways = dict(cuts(word))
        texts = Texts(np.tile(np.frombuffer(word, np.uint8), draws), np.arange(draws + 1) * len(word))
        ids, bounds = lattices.sample(texts, np.arange(draws, dtype=np.uint64))
        seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        assert seen.keys() <= ways.keys() and len(ways) > 3
        whole = sum(ways.values())
        for way, chance in ways.items():
            expected = draws * chance / whole
            assert abs(seen[way] - expected) <= 5 * expected**0.5 + 1


def test_pieces_of_very_long_words():
    lattices = pieces.Lattices(pieces.Vocabulary(pieces.read_model(), 1.0))
    # Made up: long runs of digits, of characters outside the vocabulary, and a word that goes on past 96 bytes.
    for word in ("7" * 2000, "\U0001f995" * 300, "\u1230\u120b\u121d" * 200, "x" * 92 + "information"):
        raw = np.frombuffer(word.encode(), np.uint8)
        texts = Texts(np.tile(raw, 400), np.arange(401) * len(raw))
        ids, bounds = lattices.sample(texts, np.arange(400, dtype=np.uint64))
        assert np.array_equal(lattices.vocabulary.decode(ids), texts.data)
    ends = [set(np.cumsum(lattices.vocabulary.length[ids[a:b]]).tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert any(96 not in e for e in ends)


def test_shards_hold_all_sequences_in_another_order(spark, docs, texts, tmp_path):
    ranks = training_order.read_ranks()
    total = training_order.write_shards(docs, ranks, f"{tmp_path}/shards", length=16, shard_size=50)
    rows = sorted(training_order.read_shards(spark, f"{tmp_path}/shards", 16, 50).collect(), key=lambda r: r.place)
    assert [r.place for r in rows] == list(range(total))
    assert [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)
    encoder, ids = training_order.Encoder(ranks), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.part)):
        ids[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert [x for x in ids[i] if x != encoder.filler] == encoder.encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("operator", [quality.clean_documents, mixing.mix_documents, near_copies.keep_one_of_each, suffixes.remove_repeats, language_model.score_documents])
def test_empty_table(docs, operator):
    assert operator(docs.where("false")).count() == 0
