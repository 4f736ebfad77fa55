"""Every job that has reference SQL matches DuckDB over the same tables."""

import importlib

import pytest

from compare import assert_same, duck, rows_of_duck, rows_of_spark
from data import tables
from spendrisk.operators import reference_sql, reference_sql_names

JOB_MODULES = ["spendrisk.plans.scored_jobs", "spendrisk.plans.model_jobs", "spendrisk.plans.assessment_jobs",
               "spendrisk.plans.runs"]


def job(name):
    for module in JOB_MODULES:
        mod = importlib.import_module(module)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, scale):
    tables_dir = tables(scale)
    df = job(name)(spark, tables_dir)
    con = duck(tables_dir)
    expected = rows_of_duck(con, reference_sql(name))
    got = rows_of_spark(df)
    duck_cols = [d[0] for d in con.execute(reference_sql(name)).description]
    assert df.columns == duck_cols
    assert_same(got, expected, df.columns)
