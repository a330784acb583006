"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``.sql`` file sits beside the module that computes the query and is
named after the query. The statements read the landed tables registered as
views under their own names and use the queries' default parameters.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every reference statement in the package."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.rglob("*.sql"))}
