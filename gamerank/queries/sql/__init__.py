"""Independent reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each file is named after its query and reads the data folder's tables as views. A `${name}` placeholder
expands to the common table expressions in `parts/name.sql`.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDER = resources.files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement, recursively expanding its placeholders."""
    template = _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_statement(f"parts/{match[1]}"), template
    )
