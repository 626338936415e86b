"""DuckDB queries over a `documents` table that define the SQL-expressible parts of the corpus job results."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


BASE_QUALITY_RULES = _read_sql("base_quality_rules")
SHINGLE_COMPONENTS = _read_sql("shingle_components")
SOURCE_TARGETS = _read_sql("source_targets")
