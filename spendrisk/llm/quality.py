"""Quality rules that clean documents line by line before judging them.

Every line is tested by itself. A line fails when it holds many symbols or
shouts, when it is a row of menu entries, when it is a known phrase of site
furniture, or when the document already had the same line. Failed lines are
taken out; a document that loses too much of its text that way is rejected, and
so is one with very few words or with long passages that repeat in it.

Defined cases: a null text has no words and is rejected; blank lines never fail.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.tables import map_texts, read_table
from spendrisk.llm.tokens import BLANK, SHINGLE_WORDS, Texts, find_words, mix, prefix_hash, span_hash, window_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document is rejected when failed lines held more than this share of its words.
MAX_LOST_SHARE = 0.3
# Symbols or exclamation marks for each word of a line from which on it fails.
MAX_MARKS_PER_WORD = 0.5
# Menu rows: separators for each word, in a line that does not end like a sentence.
MIN_SEPARATORS_PER_WORD = 0.3
FURNITURE = re.compile(
    rb"(?i)cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|enable javascript"
    rb"|subscribe to our newsletter|click here|skip to (?:main )?content|share on (?:facebook|twitter)"
)
# Furniture is a short line; a sentence in running text may hold such a phrase.
MAX_FURNITURE_WORDS = 15

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines_removed long, n_words_removed long, base_failed boolean, kept boolean"
)


def _running(flags: np.ndarray) -> np.ndarray:
    """Counts before each position, so that any span is a difference of two."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _seen_before(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur earlier in the same text, and which occur there more than once."""
    key = mix(value ^ mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    earlier, several = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return earlier, several


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (with its line feed) of each line, and the text it is in."""
    data, offsets = texts
    filled = offsets[:-1][np.diff(offsets) > 0]
    start = np.union1d(filled, np.flatnonzero(data == 10) + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def judge(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text, with ``line_bytes``: which bytes stay."""
    data, offsets = texts
    n = len(offsets) - 1
    words = find_words(texts)
    prefix = prefix_hash(data)
    n_words = np.diff(words.first)
    points = _running(((data & 0xC0) != 0x80) & ~BLANK[data])
    symbols = _running(SYMBOLS[data])

    hashes = span_hash(prefix, words.start, words.end)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    owner = np.repeat(np.arange(n), n_words)
    inside = np.flatnonzero(owner[: len(windows)] == owner[SHINGLE_WORDS - 1 :]) if len(windows) else np.zeros(0, int)
    _, several = _seen_before(owner[inside], windows[inside])
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, inside[several], 1)
    np.add.at(cover, inside[several] + SHINGLE_WORDS, -1)
    repeated = _running(np.cumsum(cover[:-1]) > 0)

    start, end, line_owner = _lines(texts)
    bare_end = end - (data[end - 1] == 10)
    first_word, last_word = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    line_words = last_word - first_word
    filled = line_words > 0
    repeats = np.zeros(len(start), bool)
    repeats[filled], _ = _seen_before(line_owner[filled], span_hash(prefix, start[filled], bare_end[filled]))

    shouts, separators = _running(data == ord("!")), _running((data == ord("|")) | (data == ord(">")))
    per_line = lambda counts: counts[end] - counts[start]
    closes = np.zeros(len(start), bool)
    closes[filled] = np.isin(data[words.end[last_word[filled] - 1] - 1], list(b".!?\"')"))
    furniture = np.zeros(len(start), bool)
    found = [m.start() for m in FURNITURE.finditer(data.tobytes())]
    furniture[np.searchsorted(start, found, "right") - 1] = True
    fails = filled & (
        repeats
        | (per_line(symbols) >= MAX_MARKS_PER_WORD * line_words)
        | (per_line(shouts) >= np.maximum(3, MAX_MARKS_PER_WORD * line_words))
        | (~closes & (per_line(separators) >= np.maximum(2, MIN_SEPARATORS_PER_WORD * line_words)))
        | (furniture & (line_words <= MAX_FURNITURE_WORDS))
    )
    per_text = lambda values: np.bincount(line_owner, weights=values, minlength=n).astype(np.int64)
    lost = per_text(line_words * fails)
    n_repeated = repeated[words.first[1:]] - repeated[words.first[:-1]]
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": points[offsets[1:]] - points[offsets[:-1]],
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": per_text(repeats),
        "n_repeat_words": n_repeated,
        "n_lines_removed": per_text(fails),
        "n_words_removed": lost,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= MAX_LOST_SHARE * n_words),
        "line_bytes": np.repeat(~fails, end - start),
    }


def judge_and_clean(texts: Texts) -> dict:
    """The measures and the text without its failed lines."""
    found = judge(texts)
    stays = found.pop("line_bytes")
    ends = _running(stays)[texts.offsets]
    cleaned = texts.data[stays]
    found["cleaned"] = pa.LargeStringArray.from_buffers(
        len(ends) - 1, pa.py_buffer(np.ascontiguousarray(ends)), pa.py_buffer(cleaned)
    ).cast(pa.string())
    return found


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; ``n_chars`` follows the text."""
    judged = map_texts(docs, judge_and_clean, f"{MEASURES}, cleaned string").where("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return judged.select(*[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return map_texts(docs, judge, MEASURES, keep=["doc_id"]).select("doc.doc_id", *[f.split()[0] for f in MEASURES.split(", ")])
