"""Reference SQL specifications for the queries, in DuckDB's dialect.

Each `.sql` file is stored next to the query it specifies and is written for clarity, not for scale.
Tests compare the Spark results against them. In a file, `${name}` expands to the SQL file of that name.
"""

import re
from functools import cache
from pathlib import Path


def list_specification_names() -> list[str]:
    """Return the sorted names of all specifications, including shared subqueries."""
    return sorted(_find_sql_files())


def load_specification(name: str) -> str:
    """Return the fully expanded SQL for `name`, which reads from views named after the input tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_specification(match[1])})", template
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
