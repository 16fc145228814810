"""Reference SQL that specifies the expected output of the built-in queries.

Each package's ``sql`` directory contains DuckDB statements that reference the input tables by name. They favor clarity
over performance, and the tests validate the Spark jobs against them. They are not installed with the package.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` into a parenthesized subquery."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])}\n)", sql)
