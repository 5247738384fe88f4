"""Reference SQL queries for validating job output with DuckDB.

Each query is stored in `<name>.sql` next to its job's module. Queries favour clear correctness
over performance, and can include another query as a subquery with a `{{name}}` placeholder.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_expected_sql(name: str) -> str:
    """Load a query and expand its placeholders. It reads from views named after the feeds."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query exists. Sketch-based and ML jobs have none."""
    return name in _files()
