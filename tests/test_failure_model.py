"""The failure model: its optimum, its blocks, its reasons and its record over time."""

import math

import numpy as np
import pyarrow as pa
import pytest
from spendrisk.plans import model_jobs


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up revisions over seven quarters, with one very frequent supplier, ties and missing values."""
    rng = np.random.default_rng(3)
    out = []
    for i in range(1400):
        supplier = "S1" if i % 3 == 0 else f"S{rng.integers(2, 90)}"
        quarter, x = i % 7, float(rng.normal())
        risk = 1 / (1 + math.exp(-(x + (supplier == "S1") - 0.5)))
        period = f"{2024 + quarter // 4}-{quarter % 4 * 3 + 1:02d}"
        out.append((period, None if i % 11 == 0 else x, i % 5, None if i % 13 == 0 else supplier, "ab"[i % 2], int(rng.random() < risk)))
    schema = "forecast_period string, x double, k long, supplier string, band string, forecast_failed_flag int"
    return spark.createDataFrame(out, schema).repartition(4).checkpoint()


def test_categories_come_from_the_training_rows(spark, odd):
    """Where the latest events have no outcome, the two splits differ and so do their periods."""
    train = model_jobs.logistic_rows(spark, odd).where("split = 'train'")
    periods = {f"cat__forecast_period_{r[0]}" for r in train.select("forecast_period").distinct().collect() if r[0] is not None}
    model = model_jobs.logistic_model(spark, odd)
    assert {r.feature for r in model.coefficients().where("feature like 'cat__forecast_period_%'").collect()} == periods
