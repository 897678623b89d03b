"""Load the DuckDB reference queries used to validate job results on a second engine.

The queries are stored in the ``sql`` folders next to the jobs and reference a data folder's tables
by name. They prioritise obvious correctness over performance.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = ("plans/sql", "plans/sql/shared", "streaming/sql")


def has_sql(name: str) -> bool:
    """Return whether a reference query with the given name exists."""
    return bool(_read_sql_files(name))


def load_duckdb_sql(name: str) -> str:
    """Load the named query, recursively expanding each ``{{other}}`` placeholder as a subquery."""
    [sql] = _read_sql_files(name)
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_duckdb_sql(match[1])})", sql)


def _read_sql_files(name: str) -> list[str]:
    candidates = [
        files("tradesift").joinpath(f"{folder}/{name}.sql") for folder in _SQL_FOLDERS
    ]
    return [file.read_text(encoding="utf-8") for file in candidates if file.is_file()]
