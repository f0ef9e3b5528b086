"""Expected-result SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file is named for the query whose result it states, over the raw tables registered as
views under their names, for the default run date 2025-06-16.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text: every .sql file in this folder and the chained queries."""
    from cartonwise.operators.sql.chain import CHAIN_SQL

    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    out.update(CHAIN_SQL)
    return out
