"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify job output.

The queries are stored in `sql/` next to the jobs and read the input tables by name. A directive such as
`-- uses: current_posts` includes other queries as CTEs named after their files.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("buzzloom.plans") / "sql", files("buzzloom.streaming") / "sql")


def has_definition(name: str) -> bool:
    return any((sql_dir / f"{name}.sql").is_file() for sql_dir in _SQL_DIRS)


def load_definition(name: str) -> str:
    """Load the named query, recursively including its dependencies as CTEs."""
    paths = (sql_dir / f"{name}.sql" for sql_dir in _SQL_DIRS)
    query = next(path for path in paths if path.is_file()).read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{load_definition(dep)})"
        for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
