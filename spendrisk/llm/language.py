"""The language of web pages, from all evidence a page gives.

By Bayes' rule the log probabilities of these are added up for each language:

* the visible text, by the frequencies of its three-byte strings in documents of
  a known language (fitted on at most ``FIT_DOCUMENTS`` of them);
* the language declared in the markup, and the suffix of the address, by how often
  each goes with a language among all pages, as their texts tell;
* the host: the languages of its other pages, smoothed with those of its domain,
  these with those of all pages.

The last two need no table of countries or codes; a declaration that a site puts
on every page, whatever its language, counts for little.

Defined cases: a null page has no text and a null address no host, so the rest of
the evidence decides, in the end how common each language is; ties go to the language first in
the alphabet; if the documents know one language alone, all pages have it, and if they know none,
language and probability are null.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.tables import map_texts, read_table
from spendrisk.llm.tokens import LOWER, Texts, text_slices
from spendrisk.session import checkpoint_dir

FIT_DOCUMENTS = 5000
BINS = 1 << 15
# Neighbouring strings overlap in two of three bytes, so each tells a third of what it seems to.
TEXT_WEIGHT = 1 / 3
# How many pages the prior of the level above is worth.
PRIOR_PAGES = 4.0

HIDDEN = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;"
DECLARED = r"""(?i)<html[^>]*?\blang\s*=\s*["']?([a-z]+)"""


def _bins(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each three-byte string, and the text it is in."""
    data = LOWER[texts.data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    inside = owner[:-2] == owner[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(17))[inside].astype(np.int64), owner[:-2][inside]


def fit_text_model(docs: DataFrame, limit: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log frequency of each bin in each of them.

    ``docs`` has ``doc_id, text, lang``. About ``limit`` documents are used, chosen by
    a hash of their ids; the result has one row of ``BINS`` numbers for each language.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    total = max(1, labelled.select("lang").count())
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < limit).select("lang", "text").repartition(8)

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                bins, owner = _bins(texts)
                langs = np.array(batch.column("lang").slice(row, len(texts.offsets) - 1).to_pylist())
                for lang in np.unique(langs):
                    found[lang] = found.get(lang, 0) + np.bincount(bins[langs[owner] == lang], minlength=BINS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([c.tobytes() for c in found.values()], pa.binary())], ["lang", "counts"]
        )

    counts: dict[str, np.ndarray] = {}
    for lang, part in sample.mapInArrow(count, "lang string, counts binary").collect():
        counts[lang] = counts.get(lang, 0) + np.frombuffer(part, np.int64)
    table = np.array([counts[lang] + 0.5 for lang in sorted(counts)]).reshape(-1, BINS)
    return sorted(counts), np.log(table / table.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, text: Column, model: np.ndarray, keep: tuple) -> DataFrame:
    """``doc`` (the columns in ``keep``) and ``evidence``: a log likelihood for each language, 0 the highest."""
    def measure(texts: Texts) -> dict:
        bins, owner = _bins(texts)
        n = len(texts.offsets) - 1
        found = np.array([np.bincount(owner, weights=row[bins], minlength=n) for row in model]).T * TEXT_WEIGHT
        found -= found.max(axis=1, keepdims=True)
        bounds = np.arange(n + 1, dtype=np.int32) * len(model)
        return {"evidence": pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))}

    return map_texts(pages.withColumn("text", text), measure, "evidence array<double>", keep=keep)


def _chances(evidence: list[Column]) -> list[Column]:
    """Log likelihoods as probabilities that add up to 1."""
    top = F.greatest(*evidence)
    parts = [F.exp(e - top) for e in evidence]
    whole = reduce(lambda a, b: a + b, parts)
    return [p / whole for p in parts]


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared, host`` of each page.

    ``pages`` has ``page_id, url, html``; ``docs`` are documents of known languages.
    """
    checkpoint_dir(pages.sparkSession)
    langs, model = fit_text_model(docs)
    each = range(len(langs))
    names = F.array(*[F.lit(x) for x in langs])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/:?#]*)", 1))
    facts = pages.select(
        "page_id",
        "html",
        host.alias("host"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared"),
    )
    if len(langs) < 2:
        only = F.lit(langs[0] if langs else None).cast("string")
        return facts.select("page_id", only.alias("lang"), F.lit(1.0 if langs else None).cast("double").alias("probability"), only.alias("text_lang"), "declared", "host")
    read = text_evidence(facts, F.regexp_replace("html", HIDDEN, " "), model, ("page_id", "host", "declared"))
    told = read.select("doc.*", *[F.col("evidence")[i].alias(f"e{i}") for i in each])
    told = told.select("*", *[c.alias(f"p{i}") for i, c in enumerate(_chances([F.col(f"e{i}") for i in each]))])
    told = told.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2))
    told = told.checkpoint()

    def sums(rows: DataFrame, *keys: str, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(f"p{i}").alias(f"{name}{i}") for i in each], F.count(F.lit(1)).alias(f"{name}_pages"))

    whole = sums(told, name="all").first()
    share = [((whole[f"all{i}"] or 0) + 1) / (whole["all_pages"] + len(langs)) for i in each]

    def given(name: str, i: int) -> Column:
        """Log of how much more often a value goes with language ``i`` than values do on the whole."""
        smoothed = (F.col(f"{name}{i}") + PRIOR_PAGES * share[i]) / (F.col(f"{name}_pages") + PRIOR_PAGES)
        return F.log(smoothed / share[i])

    suffixes = sums(told, "suffix", name="suffix")
    domains = sums(told, "domain", name="domain")
    hosts = sums(told, "host", "domain", "suffix", name="host").join(domains, "domain").join(suffixes, "suffix").drop("domain", "suffix")
    fused = told.join(hosts, "host").join(sums(told, "declared", name="declared"), "declared")
    evidence = []
    for i in each:
        above = (F.col(f"domain{i}") - F.col(f"p{i}") + PRIOR_PAGES * share[i]) / (F.col("domain_pages") - 1 + PRIOR_PAGES)
        prior = (F.col(f"host{i}") - F.col(f"p{i}") + PRIOR_PAGES * above) / (F.col("host_pages") - 1 + PRIOR_PAGES)
        declared = F.when(F.col("declared") == "", 0.0).otherwise(given("declared", i))
        # Pages without an address have nothing in common but that.
        address = F.when(F.col("host") == "", float(np.log(share[i]))).otherwise(F.log(F.greatest(prior, F.lit(1e-9))) + given("suffix", i))
        evidence.append(F.col(f"e{i}") + declared + address)
    fused = fused.withColumn("chances", F.array(*_chances(evidence))).withColumn("texts", F.array(*[F.col(f"p{i}") for i in each]))
    best = lambda column: F.element_at(names, F.array_position(column, F.array_max(column)).cast("int"))
    return fused.select(
        "page_id", best("chances").alias("lang"), F.array_max("chances").alias("probability"),
        best("texts").alias("text_lang"), "declared", "host",
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page."""
    return identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
