"""DuckDB SQL reference implementations of the built-in queries, over views of a dataset's tables.

These statements favour clarity over scalability. The tests compare each query's result with that of
its reference statement. A file's `-- uses:` directive lists the other files that it depends on. A
`-- reads TABLE as: SELECT` directive overrides a table for the statement and all its dependencies.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READS_PATTERN = re.compile(r"^-- reads (\w+) as: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named SQL file as one self-contained statement."""
    return compose_with_ctes(_read_sql_file(name))


def compose_with_ctes(query: str) -> str:
    """Combine a SELECT with its table overrides and transitive dependencies as CTEs."""
    ctes = dict(_READS_PATTERN.findall(query))
    _collect_dependencies(query, ctes)
    ctes["result"] = query
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM result"


def _collect_dependencies(query: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            _collect_dependencies(_read_sql_file(name), ctes)
            ctes.setdefault(name, _read_sql_file(name))


def _read_sql_file(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
