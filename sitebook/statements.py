"""Reference SQL queries that define each job's output independently of the Spark plans.

Each package has one DuckDB query per job in its ``sql`` directory, over views named after
the register's tables. ``{{name}}`` is a placeholder for a shared definition in ``sitebook/sql``.
"""

import re
from importlib.resources import files

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from ``package`` and recursively expand its placeholders."""
    template = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: load_sql("sitebook", match[1]), template
    ).strip()
