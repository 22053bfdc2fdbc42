"""Reference SQL defining the expected output of the queries and jobs.

The statements live in ``plans/sql`` and ``jobs/sql``. They target DuckDB and are not optimized for scale.
Each is a short, independent specification that the tests compare Spark's results against.
"""

from importlib.resources import files


def with_shared_views(statement: str) -> str:
    """Wrap ``statement`` so that the views in ``plans/sql/shared_views.sql`` are in scope."""
    views_sql = (files("tierwise.plans") / "sql" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}\nSELECT * FROM (\n{statement}\n)"


def load(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from a package, ready to run against views of the input tables."""
    return with_shared_views(
        (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
