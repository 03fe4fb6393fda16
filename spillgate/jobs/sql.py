"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

A job's query is in `<job>.sql`, next to its module. The queries share no code with the jobs and
are not designed to scale; the tests compare the results of both. In a SQL file, `{{name}}` inlines
another file as a subquery, and `{{name of rows}}` also substitutes `rows` for that file's `$source`.
"""

import re
from pathlib import Path


def equivalent_sql(name: str) -> str | None:
    """Return the fully rendered query for a job, or None if the job has no SQL equivalent."""
    sql_path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    return sql_path and re.sub(
        r"\{\{(\w+)(?: of (\w+))?\}\}",
        _render_subquery,
        sql_path.read_text(encoding="utf-8"),
    )


def _render_subquery(mention: re.Match) -> str:
    name, source = mention.groups("")
    return f"(\n{equivalent_sql(name).replace('$source', source)})"
