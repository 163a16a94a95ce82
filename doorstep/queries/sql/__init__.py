"""Reference implementations in DuckDB SQL, one file per query, not optimised for performance.

The tests compare each query with its reference SQL. `{{name}}` includes another file's query.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load `<name>.sql` and expand its references. The SQL expects views named after the tables."""
    return expand_references(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_references(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the referenced statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
