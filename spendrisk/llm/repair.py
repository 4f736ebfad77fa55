"""Repair of conversations that have lost their structure, by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. Blank and repeated turns have to go; a turn that breaks off may stay at a
price. Edits are Delete, Insert, Keep and Rerole. Iterative-deepening A* tries them in the order
of their letters, depth first, under a cost bound that rises until a path reaches a sound end.
States that have failed are remembered with the budget that they failed with, and each fault left
costs at least a deletion, which ends hopeless paths early. So the first path found is
the cheapest, and of equally cheap ones the first in the alphabet.

Long conversations are searched in blocks, once for each role before and after; the
costs are chained from the end, and the edits then chosen from the start. A conversation
comes to one task, since its turns follow on each other, but only as a stream: first all turns
without their texts, to choose the edits, then again with them.

Defined cases: null roles and texts are one space; turns go by number, nulls first, then by
role and text (the first 64 characters, then a hash); repeated rows are repeated turns; a role of
another kind can only be changed or deleted; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendrisk.llm.tables import read_table

DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5
# The role that has to follow, by the initial of the one before; a system turn may come first.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_ENDS = ("", "a")
BLOCK = 24
SPACES = " \t\n\x0b\x0c\r"

Turn = tuple[str, str]


def cheapest_edits(turns: list[Turn], before: str, ends: tuple[str, ...], last: bool = True) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from role ``before`` to one of ``ends``.

    ``turns`` are pairs of role initial and fault. Only the ``last`` block may insert behind its turns.
    """
    n = len(turns)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if turns[i][1] else 0)
    failed: dict[tuple[int, str], int] = {}

    def walk(i: int, role: str, budget: int) -> str | None:
        if budget < least[i] or failed.get((i, role), -1) >= budget:
            return None
        if i == n and role in ends:
            return ""
        follows, found = FOLLOWS[role], None
        if i < n:
            initial, fault = turns[i]
            if (found := walk(i + 1, role, budget - DELETE)) is not None:
                return "D" + found
        if (i < n or last) and (found := walk(i, follows, budget - INSERT)) is not None:
            return "I" + found
        if i < n and fault in ("", "truncated"):
            left = budget - (BROKEN_OFF if fault else 0)
            if (initial == follows or (role == "" and initial == "s")) and (found := walk(i + 1, initial, left)) is not None:
                return "K" + found
            if (found := walk(i + 1, follows, left - REROLE)) is not None:
                return "R" + found
        failed[i, role] = budget
        return None

    # Deleting all turns and inserting two leads to any role that can be reached without a system turn.
    for bound in range(least[0], DELETE * n + 2 * INSERT + BROKEN_OFF + 1):
        if (found := walk(0, before, bound)) is not None:
            return bound, found
    return None


def plan_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the best edits of a whole conversation."""
    *early, end = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)] or [[]]
    if not early:
        return cheapest_edits(end, "", SOUND_ENDS)
    rest = {role: cheapest_edits(end, role, SOUND_ENDS)[0] for role in FOLLOWS}
    onward = [rest]
    for block in reversed(early):
        rest = {a: min(cost + rest[b] for b, (cost, _) in _ways(block, a)) for a in FOLLOWS}
        onward.append(rest)
    cost, role, edits = onward.pop()[""], "", ""
    left = cost
    for block in early:
        rest = onward.pop()
        # Letters of two ways differ before one of them ends, as each deals with all turns of the block and stops there.
        chosen, role, left = min((letters, b, rest[b]) for b, (cost_there, letters) in _ways(block, role) if cost_there + rest[b] == left)
        edits += chosen
    return cost, edits + cheapest_edits(end, role, SOUND_ENDS)[1]


def _ways(block: list[Turn], before: str) -> Iterator[tuple[str, tuple[int, str]]]:
    """The best edits of a block that others follow, by the role that it ends with."""
    opens = before == "" and any(initial == "s" and fault in ("", "truncated") for initial, fault in block)
    for after in FOLLOWS:
        if after in ROLES or after == before or (after == "s" and opens):
            yield after, cheapest_edits(block, before, (after,), last=False)


def _conversation(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edited turns of one conversation, which comes without texts first."""
    turns, edits, role, place = [], None, "", 0
    for conversation, whole, turn, was, fault, text in rows:
        if not whole:
            turns.append((was[:1], fault))
            continue
        if edits is None:
            edits = iter(plan_edits(turns)[1])
        while (edit := next(edits)) == "I":
            role = FOLLOWS[role]
            yield conversation, None, None, "", edit, ROLES[role], ""
        now = None if edit == "D" else was if edit == "K" else ROLES[FOLLOWS[role]]
        yield conversation, turn, was, turns[place][1], edit, now, text
        role, place = now[:1] if now else role, place + 1
    for edit in edits:
        role = FOLLOWS[role]
        yield conversation, None, None, "", edit, ROLES[role], ""


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(*[c.to_pylist() for c in batch.slice(start, 256).columns], strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows packed into batches of some megabytes; the last value of a row is its text."""
    held, length = [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
    for row in rows:
        held.append(row)
        length += len(row[-1])
        if length > 1 << 22 or len(held) == 10_000:
            yield pack()
            held, length = [], 0
    if held:
        yield pack()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, was, fault, edit, role, text``: every turn with what was done to it.

    ``was`` is the role before and ``role`` that after, null for deleted turns. Inserted turns have
    neither ``turn`` nor ``was``. Rows come out with each conversation's turns in order.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    said = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text"))
    said = said.withColumn("start", F.substring("text", 1, 64)).withColumn("hash", F.unhex(F.md5("text")))
    end, order = F.rtrim("text", F.lit(SPACES)), ["turn", "role", "start", "hash"]
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy("turn")) > 1
    heads = said.select("conv_id", *order, fault.alias("fault")).withColumn("again", again).withColumn(
        "fault", F.when((F.col("fault") != "blank") & F.col("again"), "duplicate").otherwise(F.col("fault"))
    )
    both = heads.withColumn("whole", F.lit(False)).unionByName(said.withColumn("whole", F.lit(True)), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "whole", *order, "again")
    fields = ["conv_id", "turn", "was", "fault", "edit", "role", "text"]
    schema = pa.schema([(f, pa.int64() if f in ("conv_id", "turn") else pa.string()) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_stream(batches), key=lambda row: row[0])
        yield from _batches((row for _, rows in conversations for row in _conversation(rows)), schema)

    return ordered.select("conv_id", "whole", "turn", "role", "fault", "text").mapInArrow(
        run, "conv_id long, turn long, was string, fault string, edit string, role string, text string"
    )


def _audit(conversation: int | None, rows: Iterator[tuple]) -> tuple:
    """What was found and done in one conversation."""
    faults, edits, repaired, illegal = Counter(), [], hashlib.sha256(), 0
    first = last = initial = None
    numbers, cost, opened = 0, 0, False
    for _, turn, was, fault, edit, role, text in rows:
        edits.append(edit)
        cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
        if was is not None:
            faults[fault] += 1
            illegal += initial is not None and initial + was[:1] not in ("su", "ua", "au")
            initial = was[:1]
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        if role is not None:
            cost += BROKEN_OFF * (fault == "truncated")
            repaired.update(f"{chr(10) * opened}{role}:{text}".encode())
            opened = True
    gaps = last - first + 1 - numbers if numbers else 0
    return conversation, gaps, *(faults[f] for f in ("blank", "duplicate", "truncated")), illegal, cost, repaired.hexdigest(), "".join(edits)


def audit_repairs(repairs: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, and the cost, edits and digest of its repair."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([*[(c, pa.int64()) for c in ("conv_id", *counts)], ("repaired_sha256", pa.string()), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_audit(c, rows) for c, rows in groupby(_stream(batches), key=lambda row: row[0])), schema)

    types = ", ".join(f"{c} long" for c in ("conv_id", *counts))
    return repairs.mapInArrow(run, f"{types}, repaired_sha256 string, audit string").select("conv_id", *counts, "audit", "repaired_sha256")


def conversation_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults and repair of all conversations."""
    return audit_repairs(repair_conversations(read_table(spark, tables_dir, "conversations")))
