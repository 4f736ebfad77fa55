r"""Chat turns as training text, in windows of a bounded size.

A conversation is cut between turns. Each window opens with the system turn and
a limited part of the history, both only for context, and goes on with new turns
as long as the prefix sums of turn sizes stay in the budget. Loss is taken on new
assistant turns alone, so each is trained on once, however often it is repeated.

The text of a window is made of turns ``<|role|>text<|end|>``; ``<|>`` stands between
repeated and new turns. Inside roles and texts ``\`` and ``<`` are written ``\\`` and
``\<``, in roles also ``|`` and ``>``, so a text that holds such a mark can never be
taken for one, and reading back gives every turn as it was.

Defined cases: null roles and texts are empty; turns are ordered by number, then
role and text, nulls first; history gives way to a large turn before the system turn
does; a turn that does not fit beside the system turn opens a window without context;
repeated rows are turns like any other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.mixing import word_count
from spendrisk.llm.tables import read_table

WINDOW_SIZE = 2048
HISTORY_SIZE = 512
# What the marks around a turn count for, in the unit of the turn sizes.
MARKS_SIZE = 3

# Nothing that matched is tried again (``*+``), so very long turns need no memory for each character.
TURN = re.compile(r"<\|>|<\|([^\\<|>]*+(?:\\.[^\\<|>]*+)*+)\|>([^\\<]*+(?:\\.[^\\<]*+)*+)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<")


def head(role: str) -> str:
    return "<|" + re.sub(r"([\\<|>])", r"\\\1", role) + "|>"


def unescape(text: str) -> str:
    # Two backslashes in a row are always one that was escaped, as no other escape ends in one.
    return "\\".join(part.replace("\\", "") for part in text.split("\\\\"))


class _Window:
    """The text of one window as it grows."""

    def __init__(self, conversation: int, number: int, context: list[tuple[str, str, int]]):
        self.conversation, self.number = conversation, number
        self.parts = [f"{head(role)}{escape(text)}<|end|>" for role, text, _ in context] + ["<|>"]
        self.size = sum(size for *_, size in context)
        self.length = sum(map(len, self.parts))
        self.loss: list[dict[str, int]] = []

    def add(self, role: str, text: str, size: int) -> None:
        opening, body = head(role), escape(text)
        if role == "assistant":
            self.loss.append({"start": self.length + len(opening), "length": len(body)})
        self.parts += [opening, body, "<|end|>"]
        self.length += len(opening) + len(body) + len("<|end|>")
        self.size += size

    def row(self) -> dict:
        return {"conv_id": self.conversation, "window": self.number, "formatted": "".join(self.parts), "loss": self.loss}


def _context(system: tuple | None, turns: list[tuple], history_size: int) -> list[tuple]:
    """The system turn and as many of the last turns as fit the history."""
    kept: list[tuple] = []
    for turn in reversed(turns):
        history_size -= turn[2]
        if history_size < 0 or turn is system:
            break
        kept.append(turn)
    return [system] * (system is not None) + kept[::-1]


def _windows(rows: Iterator[tuple], window_size: int, history_size: int) -> Iterator[dict]:
    """Windows of ordered turns; holds one window and a limited history at a time."""
    window, system, recent = None, None, []
    for conversation, role, text, size in rows:
        turn = (role or "", text or "", size)
        if window is None or conversation != window.conversation:
            if window:
                yield window.row()
            window, recent = _Window(conversation, 0, []), []
            system = turn if turn[0] == "system" else None
            filled = False
        elif filled and window.size + size > window_size:
            yield window.row()
            room = window_size - size - (system[2] if system else 0)
            context = _context(system, recent, min(history_size, room)) if room >= 0 else []
            window = _Window(conversation, window.number + 1, context)
        window.add(*turn)
        filled = True
        recent.append(turn)
        while len(recent) > 1 and sum(t[2] for t in recent[1:]) > history_size:
            recent.pop(0)
    if window:
        yield window.row()


def format_conversations(turns: DataFrame, window_size: int = WINDOW_SIZE, history_size: int = HISTORY_SIZE) -> DataFrame:
    """``conv_id, window, formatted, loss``: loss lists spans of ``formatted`` in code points.

    Rows come out with each conversation's windows in order. A task streams over
    its ordered turns, so a conversation of any length needs no more memory.
    """
    ordered = (
        turns.select("conv_id", "turn", "role", "text", (word_count(F.col("text")) + MARKS_SIZE).alias("size"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text", "size")
    )
    schema = "conv_id long, window long, formatted string, loss array<struct<start: long, length: long>>"
    arrow = pa.schema([
        ("conv_id", pa.int64()), ("window", pa.int64()), ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        held, length = [], 0
        for window in _windows(rows, window_size, history_size):
            held.append(window)
            length += len(window["formatted"])
            if length > 1 << 22:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, length = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    return ordered.mapInArrow(run, schema)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The new turns of a window."""
    new = False
    for mark in TURN.finditer(formatted):
        if mark[0] == "<|>":
            new = True
        elif new:
            yield unescape(mark[1]), unescape(mark[2])


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from its windows as ``format_conversations`` gives them."""
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_windows long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, loss, out = None, None, None, []

        def close() -> None:
            now.update(turns_sha256=turns.hexdigest(), loss_sha256=loss.hexdigest())
            out.append(now)

        for batch in batches:
            for window in batch.to_pylist():
                if now is None or window["window"] == 0:
                    if now:
                        close()
                    now = {"conv_id": window["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_windows": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                text = window["formatted"]
                now["formatted_chars"] += len(text)
                now["n_windows"] += 1
                for role, said in read_turns(text):
                    now["n_turns"] += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in window["loss"]:
                    said = unescape(text[span["start"] : span["start"] + span["length"]])
                    now["loss_chars"] += len(said)
                    loss.update(said.encode())
        if now:
            close()
        names = [f.split()[0] for f in schema.split(", ")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in out], pa.string() if "sha" in n else pa.int64()) for n in names], names
        )

    return windows.mapInArrow(run, schema)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back."""
    return read_back(format_conversations(turns))


def chat_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat_digests(read_table(spark, tables_dir, "conversations"))
