"""Reference SQL queries that define the jobs' expected output, in DuckDB's dialect.

Each package keeps its queries in a ``sql`` directory next to the corresponding Spark code. They
favour clarity over speed, and the tests compare job output against them. ``{{name}}`` in a query
expands to the named query as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_sql_definitions() -> set[str]:
    """Return the names of all reference queries."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load query ``name`` with placeholders expanded, ready to run on views of the input tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    query = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", query
    )
