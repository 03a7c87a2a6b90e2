"""Reference SQL statements that define the expected query results.

Each package stores its statements in its `sql` folder, in the DuckDB dialect. They document the results
and let the tests verify them on an independent engine. A statement can reference another as a table
with a `{name}` placeholder.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def render_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand(path.read_text(encoding="utf-8"))
    raise KeyError(f"There is no SQL statement named {name!r}.")


def expand(sql: str) -> str:
    """Replace each `{name}` placeholder in `sql` with the named statement as a subquery."""
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", sql
    )
