"""Drift of open forecasts against plain NumPy on made-up rows."""

import numpy as np
import pytest

from spendrisk.operators.drift import open_forecast_drift


def test_drift_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i % 2) if i < 200 else None, float(rng.integers(0, 40) + (i >= 200) * 9), "ABC"[i % 3] if i < 200 else "ABD"[i % 3], None if i % 4 else 1) for i in range(300)]
    rows += [(None, float("nan"), None, None), (0, None, None, None)]
    got = {r.feature: r for r in open_forecast_drift(spark.createDataFrame(rows, "forecast_failed_flag int, forecast_spend double, region string, po_count int")).collect()}
    past = np.array([r[1] for r in rows[:200]])
    now = np.array([r[1] for r in rows[200:300]])
    inner = np.unique(np.quantile(past, np.arange(11) / 10))[1:-1]
    share = lambda v: np.maximum(np.bincount(np.searchsorted(inner, v), minlength=len(inner) + 1) / len(v), 0.0001)
    h, o = share(past), share(now)
    spend = got["forecast_spend"]
    assert spend.drift == pytest.approx(((o - h) * np.log(o / h)).sum())
    assert spend.unseen_share == pytest.approx(np.mean((now < past.min()) | (now > past.max())))
    assert (spend.null_history, spend.null_open) == pytest.approx((1 / 201, 1 / 101))
    assert got["region"].unseen_share == pytest.approx(sum(r[2] == "D" for r in rows[200:300]) / 100)
    assert got["po_count"].drift == 0 and got["po_count"].unseen_share == 0


def test_drift_without_open_rows(spark):
    row = open_forecast_drift(spark.createDataFrame([(1, 2.0)], "forecast_failed_flag int, forecast_spend double")).first()
    assert (row.null_history, row.null_open, row.unseen_share, row.drift) == (0, None, None, None)
