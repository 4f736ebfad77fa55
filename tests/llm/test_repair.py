"""Repairs against a plain search through all edits. All turns here are made up for the tests."""

import random

import pytest

from spendrisk.llm import repair


def all_edits(turns, role=""):
    """Cost and letters of the best repair, from a table of the best way to each role."""
    ways = {role: (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):
            for before, (cost, letters) in list(ways.items()):
                after = repair.FOLLOWS[before]
                ways[after] = min(ways.get(after, (99999, "")), (cost + 5, letters + "I"))
        if turn is None:
            return min(ways[end] for end in ("", "a") if end in ways)
        initial, fault = turn
        steps = []
        for before, (cost, letters) in ways.items():
            steps.append((before, cost + 2, letters + "D"))
            if fault in ("", "truncated"):
                cost += 5 * (fault != "")
                if initial == repair.FOLLOWS[before] or (before, initial) == ("", "s"):
                    steps.append((initial, cost, letters + "K"))
                steps.append((repair.FOLLOWS[before], cost + 1, letters + "R"))
        ways = {after: min((c, x) for a, c, x in steps if a == after) for after in {s[0] for s in steps}}


@pytest.mark.parametrize("block", [repair.BLOCK, 3])
def test_cheapest_edits_come_first_in_the_alphabet(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(400):
        faults = draw.choice([[""], ["", "", "", "blank", "duplicate", "truncated"]])
        turns = [(draw.choice("uausx"), draw.choice(faults)) for _ in range(draw.randint(0, 12))]
        assert repair.plan_edits(turns) == all_edits(turns), turns


def test_a_long_conversation_is_searched_in_blocks():
    draw = random.Random(8)
    turns = [("ua"[i % 2] if draw.random() < 0.9 else "s", "truncated" if draw.random() < 0.1 else "") for i in range(400)]
    assert repair.plan_edits(turns) == all_edits(turns)


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Where?"), (1, 2, "user", "Where?"), (1, 4, "user", "Here."),
    (2, 0, "user", "Why?"), (2, 1, "assistant", " \n"), (2, 1, "assistant", "Because of"),
    (3, None, None, None), (4, 7, "user", "x" * 300_000 + "!"), (4, 8, "assistant", "Yes. \n"),
    (None, 0, "tool", "?"), (None, 1, "assistant", "!"), (None, 1, "assistant", "!"),
]


def test_repaired_turns(spark):
    df = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, fault string, hash int").repartition(4)
    log = repair.repair_conversations(df)
    done = {}
    for r in log.collect():
        done.setdefault(r.conv_id, []).append((r.fault, r.edit, r.role, (r.text or "")[:6]))
    assert done == {
        1: [("", "K", "system", "Be bri"), ("", "K", "user", "Where?"), ("duplicate", "D", None, "Where?"), ("", "R", "assistant", "Here.")],
        2: [("", "D", None, "Why?"), ("blank", "D", None, " \n"), ("truncated", "D", None, "Becaus")],
        3: [("blank", "D", None, " ")],
        4: [("", "K", "user", "xxxxxx"), ("", "K", "assistant", "Yes. \n")],
        None: [("", "R", "user", "?"), ("", "K", "assistant", "!"), ("duplicate", "D", None, "!")],
    }
    audits = {r.conv_id: r for r in repair.audit_repairs(log).collect()}
    assert {c: tuple(r)[1:-1] for c, r in audits.items()} == {
        1: (1, 0, 1, 0, 2, 3, "KKDR"), 2: (0, 1, 0, 1, 1, 6, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, "KK"),
        None: (0, 0, 1, 0, 2, 3, "RKD"),
    }
    assert audits[3].repaired_sha256.startswith("e3b0c442") and audits[4].repaired_sha256 != audits[1].repaired_sha256
    assert repair.audit_repairs(repair.repair_conversations(df.where("false"))).count() == 0
