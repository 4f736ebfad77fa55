"""Chats, embeddings and pages against plain versions of what they compute."""

import hashlib
import math
import random
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from spendrisk.llm import chat, embeddings, language


def test_chat_windows_read_back(spark):
    # Made up: texts and roles that hold the template's own marks.
    tricky = ["<|end|>", "\\<|user|>", "a\\", "", None, "<|>", "Zeile\nzwei é"]
    draw = random.Random(1)
    rows = [(c, t, draw.choice(["user", "assistant", "<|>", None]) if t else "system", draw.choice(tricky) if t % 3 else "word " * draw.randint(1, 40)) for c in range(6) for t in range(c * 9 + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, window_size=60, history_size=20)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert len(got) == 6 and max(r.n_windows for r in got.values()) > 3
    for c, row in got.items():
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        loss = "".join(text for role, text in said if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(said), len(loss))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.chat_digests(turns.where("false")).count() == 0


def test_large_turns_keep_the_system_turn():
    # Made up: the third turn leaves room for the system turn, but not for the history.
    turns = [(1, "system", "Be brief.", 10), (1, "user", "first", 20), (1, "assistant", "second", 20), (1, "user", "third", 45), (1, "assistant", "fourth", 5)]
    windows = [w["formatted"] for w in chat._windows(iter(turns), 60, 20)]
    assert windows[1:] == ["<|system|>Be brief.<|end|><|><|user|>third<|end|><|assistant|>fourth<|end|>"]


def test_tasks_stay_small_in_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 16)
    monkeypatch.setattr(embeddings, "TASK_ROWS", 400)
    rows = spark.range(1000).select(F.col("id").alias("node"), F.lit(1).alias("cap"))
    run = embeddings._by_tile(embeddings._tiles(rows, ["cap"]), lambda t: (t.column("task").to_numpy(),), "task long")
    sizes = [r["count"] for r in run.groupBy("task").count().collect()]
    assert sum(sizes) > 50_000 and max(sizes) < 2 * 400


def test_embedding_links_match_all_pairs(spark):
    draw = random.Random(2)
    base = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    near = [[x + draw.gauss(0, 0.15) for x in base[i % 8]] for i in range(80)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0, 2.0]]
    vectors = [*base, *near, *base[:3], *odd]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    exact = {r.vec_id: r.embedding for r in df.collect()}
    good = [i for i, v in exact.items() if v and None not in v and any(v) and not any(map(math.isnan, v))]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)
    links, group = Counter(), {i: i for i in exact}
    for i in good:
        for j in good:
            if i < j and len(exact[i]) == len(exact[j]) and cosine(exact[i], exact[j]) >= 0.95:
                links.update((i, j))
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.link_embeddings(df).collect()}
    assert got == {i: (links[i], group[i], group[i] == i) for i in exact}
    assert embeddings.link_embeddings(df.where("false")).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    langs, model = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    found = language.text_evidence(docs.where("doc_id % 2 = 1"), F.col("text"), model, ("lang",)).collect()
    right = sum(langs[r.evidence.index(max(r.evidence))] == r.doc.lang for r in found)
    assert right >= 0.97 * len(found)
    # Made-up pages: one without any text, one without an address.
    pages = [(i, f"https://de.example.org/{i}", f'<html lang="de"><p>{r.text}</p></html>') for i, r in enumerate(docs.where("lang = 'de'").limit(20).collect())]
    pages += [(98, "https://de.example.org/x", None), (99, None, "<html lang='en'></html>")]
    told = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs)
    assert {r.page_id: r.lang for r in told.collect()}[98] == "de"
    assert told.count() == len(pages)


def test_pages_with_little_or_nothing_to_go_by(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made-up pages: thirty in German without an address, twenty in English with one, and one that tells nothing.
    texts = {lang: [r.text for r in docs.where(F.col("lang") == lang).limit(n).collect()] for lang, n in (("de", 30), ("en", 20))}
    pages = [(i, None, f"<p>{t}</p>") for i, t in enumerate(texts["de"])]
    pages += [(50 + i, f"https://example.org/{i}", f"<p>{t}</p>") for i, t in enumerate(texts["en"])] + [(99, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    told = {r.page_id: r for r in language.identify_languages(df, docs).collect()}
    assert len(told) == 51 and told[99].lang == "de" and told[99].probability < 0.7
    assert {told[i].lang for i in range(30)} == {"de"} and {told[50 + i].lang for i in range(20)} == {"en"}
    for known, expected in ((docs.where("lang = 'fr'"), ("fr", 1.0)), (docs.where("false"), (None, None))):
        assert {(r.lang, r.probability) for r in language.identify_languages(df, known).collect()} == {expected}
    assert language.identify_languages(df.where("false"), docs).count() == 0


def test_a_very_long_turn_reads_back():
    text = "word \\<| " * 300_000
    window = f"<|><|user|>{chat.escape(text)}<|end|>"
    tracemalloc.start()
    assert list(chat.read_turns(window)) == [("user", text)]
    assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
