"""Jobs that judge every programme or period by its own rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendrisk.operators import analytics, assessments
from spendrisk.operators.bridge import forecast_change_bridge
from spendrisk.plans import model_jobs
from spendrisk.sources.tables import read_scored_forecasts


@pytest.fixture(scope="module")
def scored(spark, odd):
    return read_scored_forecasts(spark, odd).cache()


def test_programme_rows_equal_the_portfolio_view_of_each_programme(spark, scored):
    view = analytics.scored_view(scored)
    found = {r.programme_id: r.asDict() for r in assessments.scope_assessments(view).collect()}
    assert set(found) == {r[0] for r in view.select("programme_id").distinct().collect()}
    by_size = view.groupBy("programme_id").count().orderBy(F.desc("count"), "programme_id")
    for name in [None, by_size.first().programme_id]:
        own = view.filter(F.col("programme_id").eqNullSafe(F.lit(name)))
        rows = analytics.usable(own)
        commercial = assessments.commercial_assessment(rows, analytics.dimension_risk(rows), analytics.supplier_watchlist(rows))
        expected = {}
        for state, table in (("commercial_state", commercial), ("cfo_state", assessments.cfo_assessment(own)),
                             ("control_state", assessments.controls_assessment(rows))):
            row = table.first().asDict()
            expected |= {state: row.pop("state")} | row
        for column, value in expected.items():
            if column in found.get(name, {}):
                got = found[name][column]
                same = math.isclose(got, value, rel_tol=1e-9) if isinstance(value, float) and got is not None else got == value
                assert same, (name, column, got, value)


def test_programme_without_scores_has_no_data(spark, scored):
    view = analytics.scored_view(scored.withColumn(analytics.SCORE, F.lit(None).cast("double")))
    row = assessments.scope_assessments(view).first().asDict()
    assert {row.pop(c) for c in ("commercial_state", "cfo_state", "control_state")} == {"no_data"}
    assert {v for c, v in row.items() if c != "programme_id"} == {None}


def month_ends(rows):
    """Opening and closing totals of every month by looking at all revisions anew each time."""
    events = defaultdict(lambda: defaultdict(list))
    for r in rows:
        events[r.programme_id, r.forecast_period][r.event_id].append((r.forecast_version_date, r.forecast_spend))
    for scope, of_event in events.items():
        for month in {d.replace(day=1) for revisions in of_event.values() for d, _ in revisions}:
            following = (month + dt.timedelta(days=32)).replace(day=1)
            at = lambda end: {e: max(x for x in r if x[0] < end)[1] for e, r in of_event.items() if min(r)[0] < end}
            yield (*scope, month), at(month), at(following)


def test_bridge_explains_every_month(spark, odd):
    clean = model_jobs.clean_revisions(spark, odd)
    found = {(r.programme_id, r.forecast_period, r.month): r for r in forecast_change_bridge(clean).collect()}
    expected = list(month_ends(clean.filter("forecast_spend is not null").collect()))
    assert len(found) == len(expected) > 10
    for key, before, after in expected:
        row, moves = found[key], [after[e] - before[e] for e in before]
        new = [after[e] for e in after if e not in before]
        got = (row.opening, row.new_forecasts, row.increases, row.decreases, row.closing, row.new_events, row.changed_events)
        assert got == pytest.approx((sum(before.values()), sum(new), sum(m for m in moves if m > 0), sum(m for m in moves if m < 0),
                                     sum(after.values()), len(new), sum(m != 0 for m in moves)), rel=1e-9, abs=1e-6)
