"""Load the DuckDB SQL statements stored alongside the queries.

In a statement, ``{{name}}`` includes the contents of ``name.sql``, and ``{{name x}}`` also
substitutes ``x`` for the ``:value`` placeholder in the included SQL.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL statement and fragment, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_statement(name: str, value: str = "") -> str:
    """Load the named statement, substitute ``:value`` and expand its includes."""
    return expand_includes(
        statement_files()[name].read_text(encoding="utf-8").replace(":value", value)
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each include with the referenced SQL, wrapped in parentheses."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_statement(match[1], match[2])})", sql
    )
