import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, doc string, target double"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: near copies, shared passages, repeated lines, and odd ones."""
    draw = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdkl" for b in ("a", "é", "o") for c in ("n", "st", "ß", "re")]
    sentence = lambda n: " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."
    passage, out = sentence(60), []
    for i in range(60):
        text = "\n".join(sentence(draw.randint(4, 30)) for _ in range(draw.randint(1, 6)))
        out.append(text + (" " + passage if i % 7 == 0 else ""))
    for i in range(12):
        parts = out[i].split(" ")
        parts[len(parts) // 2] = "changed"
        out.append(" ".join(parts))
    out += [out[3]] * 5
    return [*out, None, "", "one", "A b", " \t\n", "a" * 1500, "né  x  y\n\n z ▁ \\ <", "日本語" * 60, out[0] * 12]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns named as those that operators add."""
    sources = ["a", "b", None, "é"]
    rows = [(i, t, "en", sources[i % 4], len(t or ""), "x", 1, "y", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()
