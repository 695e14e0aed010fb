"""Reference implementations of the queries in plain DuckDB SQL over an extract's tables.

The statements live in each package's `sql` directory. They favor obvious correctness over speed,
and the tests compare the Spark jobs against them. `{{name}}` includes another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def duckdb_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its `{{name}}` placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: duckdb_statement(match[1]), sql)
