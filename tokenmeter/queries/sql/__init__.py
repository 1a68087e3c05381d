"""DuckDB SQL reference implementations of the queries with their default arguments.

The statements favour clarity and correctness over performance, and the tests compare Spark output
against them. They omit generated row IDs, which only need to be unique.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``{other}`` with ``other.sql`` as a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda match: f"({load_sql(match[1])})", template)
