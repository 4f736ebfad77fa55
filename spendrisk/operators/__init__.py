"""DataFrame operators: features, split, preprocessing, models, evaluation and analytics.

Reference SQL (DuckDB dialect) for the queries whose results can be stated in
plain SQL lives in ``sql/<query>.sql`` beside these modules; the tests compare
each job with it over the same tables.
"""

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
