"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each ``.sql`` file sits next to the equivalent Spark code and is written to be obviously correct
rather than fast. The tests run both and compare the results.
"""

from __future__ import annotations

import re
from importlib.resources import files

# CTEs in tarmac.model available to any query; each may reference those listed before it.
SHARED_DEFINITIONS = (
    "typed_flights",
    "history_facts",
    "incoming_facts",
    "detailed_facts",
    "chosen_airlines",
    "dim_airlines",
    "chosen_airports",
    "dim_airports",
    "located_airports",
    "flown_legs",
)


def build_query(package: str, name: str) -> str:
    """Build a self-contained query over the raw tables from ``name.sql`` in ``package``."""
    query = f"SELECT * FROM (\n{_read_sql_file(package, name)})"
    ctes: list[str] = []
    for cte_name in reversed(SHARED_DEFINITIONS):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(
                0, f"{cte_name} AS (\n{_read_sql_file('tarmac.model', cte_name)})"
            )
    return "WITH " + ",\n".join(ctes) + "\n" + query if ctes else query


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / f"{name}.sql").read_text(encoding="utf-8")
