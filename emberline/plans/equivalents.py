"""DuckDB SQL reference implementations of the queries with their default options.

The statements in `sql/` are written for clarity, not speed, and share no code with the queries.
The tests compare their results. A `{{name}}` placeholder expands to `sql/shared/name.sql`.
Rankings compare metrics to eleven digits so that floating-point error does not break ties.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def equivalent_sql(name: str) -> str:
    """Load a query's reference SQL, which expects views named after the data folder's tables."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: equivalent_sql(f"shared/{match[1]}"), template
    )


def names_with_sql() -> list[str]:
    """List the queries that have reference SQL. Approximate and model-based queries have none."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
