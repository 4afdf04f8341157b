"""Reference SQL defining the expected result of each query.

Each ``.sql`` file is stored next to the code it describes and runs on DuckDB against views named
after the input tables. The SQL favours readability over performance, and the tests compare against
its results. ``{{name}}`` includes the contents of ``name.sql``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load ``name.sql`` and expand its includes."""
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no SQL definition named {name!r}")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the corresponding SQL definition."""
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match[1]), statement)
