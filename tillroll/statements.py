"""Reference SQL queries, in DuckDB's dialect, that define the expected output of the jobs.

They live in `sql` directories next to the jobs and give tests an independent oracle that shares no code with
the Spark plans. A `$name` placeholder expands to the statement with that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether `name` has a reference query. Estimates and models have no single correct result."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement as a self-contained query over the data directory's tables, inlining its dependencies."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()}
    )
