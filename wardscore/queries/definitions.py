"""Reference SQL definitions of the queries, in DuckDB's dialect, that refer to the input tables by name.

They are written for clarity, share no code with the Spark plans, and provide the expected results when
testing those plans. In a definition, `$other` expands to the definition `other` as a subquery.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL statement, recursively expanding its references."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_definition(match[1])})", sql)
