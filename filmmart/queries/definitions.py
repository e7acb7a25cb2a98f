"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_NAME = "shared_terms"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def get_query_sql(name: str) -> str:
    """Return the query as a single SQL statement that references the input tables by name."""
    shared_sql, query_sql = (
        _SQL_DIR.joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in (_SHARED_SQL_NAME, name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
