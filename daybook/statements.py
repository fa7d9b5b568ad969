"""Reference SQL statements for the jobs and reports, in DuckDB's dialect.

Each is stored in a ``.sql`` file next to the code it describes. They favour readability over
performance, and the tests compare Spark's results against them. A ``${name}`` placeholder in a
statement expands to the contents of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Estimates and trained models have none."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load and expand a statement. It expects each exported table as a view of the same name."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_statement(match[1])}", sql)
