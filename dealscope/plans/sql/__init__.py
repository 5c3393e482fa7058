"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per query.

The files are independent statements of the queries' results over the
exported tables (each registered as a view under its table name), written
in the plain shape of two aggregates and a join or one cut per week.  The
tests run them in DuckDB and compare with the Spark plans.  ``@name`` in a
statement stands for the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a SQL statement."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()

    def whole(sql: str) -> str:
        return re.sub(r"@(\w+)", lambda m: f"(\n{whole(out[m[1]])}\n)", sql)

    return {name: whole(sql) for name, sql in sorted(out.items())}
