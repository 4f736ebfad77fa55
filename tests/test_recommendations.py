"""Reply parsing: model actions, defaults and stock fallbacks.

The replies below are made up for the test; they imitate the shapes a text
model returns (fenced, bare objects, mixed lists, prose, truncated JSON).
"""

from spendrisk.operators.recommendations import recommendations

SCHEMA = "reply_id bigint, top_drivers array<string>, reply_text string"


def run(spark, rows):
    out = recommendations(spark.createDataFrame(rows, SCHEMA)).collect()
    by_reply = {}
    for r in out:
        by_reply.setdefault(r["reply_id"], []).append(r)
    return {k: sorted(v, key=lambda r: r["item"]) for k, v in by_reply.items()}


def test_fenced_object_without_effort(spark):
    text = '```json\n{"improvement": "  Hold a weekly review ", "expected_improvement": "fewer misses"}\n```'
    got = run(spark, [(1, ["a", "b"], text)])[1]
    assert len(got) == 1
    assert got[0]["source"] == "model" and got[0]["improvement"] == "Hold a weekly review"
    assert got[0]["effort"] == "Medium" and got[0]["implementation_steps"] == ""


def test_prose_and_empty_give_stock_actions(spark):
    got = run(spark, [(2, ["forecast_spend", "po_count"], "Sure, here are some ideas."), (3, [], ""),
                      (4, None, None), (5, ["x"], "[]"), (6, ["x"], '[{"improvement": "cut')])
    assert [r["improvement"] for r in got[2]] == [
        "Stabilize planning around forecast_spend", "Tighten control for po_count", "Introduce early-warning escalation"]
    assert [r["effort"] for r in got[2]] == ["Medium", "Low", "Low"]
    assert got[3][0]["improvement"] == "Stabilize planning around key cost drivers"
    assert got[3][1]["improvement"] == "Tighten control for key cost drivers"
    for k in (4, 5, 6):
        assert [r["source"] for r in got[k]] == ["fallback"] * 3


def test_mixed_list_takes_objects_among_first_three(spark):
    text = '[{"improvement": "A", "effort": " "}, "note", 5, {"improvement": "D"}, {"improvement": "E"}]'
    got = run(spark, [(7, ["x"], text)])[7]
    assert [r["improvement"] for r in got] == ["A"]
    assert got[0]["effort"] == "Medium"
    text = '[{"improvement": 12.5, "effort": "High", "extra": 1}, null, {"improvement": "B", "effort": "Low"}]'
    got = run(spark, [(8, ["x"], text)])[8]
    assert [(r["item"], r["improvement"], r["effort"]) for r in got] == [(1, "12.5", "High"), (2, "B", "Low")]
