"""Reference DuckDB SQL queries over the raw tables, used to validate the Spark jobs independently.

The statements assume the default settings and favour clarity over performance. A SQL file can select from
another by using its file stem as a table name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the query ``name``."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for source_table in _SOURCE_TABLE_PATTERN.findall(sql):
            if source_table in _SQL_FILES and source_table not in ctes:
                add_cte(source_table)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
