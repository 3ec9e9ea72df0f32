"""DuckDB SQL stating what some reports return, over the input tables as views.

Each ``<report>.sql`` file computes the rows of the report of the same name;
the tests run it on DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
