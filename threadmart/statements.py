"""Reference SQL implementations of the queries, in DuckDB's dialect.

They are not tuned for scale and share no code with the Spark jobs, so they serve as an independent
cross-check. Each lives in the ``sql`` folder of its query's package, reads the input tables by name and
returns timezone-naive UTC timestamps. ``{{name}}`` includes another statement as a subquery.
A ``-- name := table`` line resolves that name to one of the statement's tables instead, at any include depth.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def statement(name: str, **table_overrides: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    if name in table_overrides:
        return f"from {table_overrides[name]}"
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    table_overrides |= dict(re.findall(r"^-- (\w+) := (\w+)$", sql, re.MULTILINE))
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{statement(match[1], **table_overrides)})",
        sql,
    )
