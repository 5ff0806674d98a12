"""Reference SQL implementations of the queries, used to independently verify the Spark code.

Each query's SQL is in `sql/<query name>.sql` in its package. Statements use the DuckDB dialect,
reference tables by name, and may use the CTEs in `sources/sql/feed_rows.sql`.
"""

from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the full SQL for a `queries` module function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return with_feed_ctes(sql_file.read_text(encoding="utf-8"))


def with_feed_ctes(statement: str) -> str:
    """Prepend the shared feed CTEs to a SQL statement."""
    ctes = (files("hirelake.sources") / "sql" / "feed_rows.sql").read_text(
        encoding="utf-8"
    )
    return f"{ctes}\nSELECT * FROM (\n{statement}\n)"
