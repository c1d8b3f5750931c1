"""Reference DuckDB SQL queries for the jobs' expected output, written against views named after the input tables.

Each query is stored in the `sql` directory next to its job and can include another with a `${name}` placeholder. The
queries share no code with the jobs, so they can independently validate results on any dataset.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named reference query exists. Approximate and model-based jobs have none."""
    return name in _find_sql_files()


def expand(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with the SQL of the named query."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_sql(match[1])}", sql)


def load_sql(name: str) -> str:
    """Load the named query with all placeholders expanded."""
    return expand(_find_sql_files()[name].read_text(encoding="utf-8"))
