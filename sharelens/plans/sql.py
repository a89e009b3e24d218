"""Expected SQL for the tables of this package, written for DuckDB.

Each ``<table>.sql`` file beside this module states in plain SQL what the
Spark code computes (a global ``row_number`` where Spark uses ranged keys,
a window per product where Spark aggregates and joins back), so comparing
the two checks the rewrites. The raw tables are expected as views named
``branches``, ``products``, ``product_updates``, ``sale_records`` and
``landing_lines``. Shared rules live in fragments (``_<name>.sql``) that a
file pulls in with ``{{name}}``. In a column ``territory_key`` the SQL gives
the territory's name, so look the keys up before comparing.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of the tables that have expected SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def expected_sql(name: str) -> str:
    """The expected SQL of table ``name`` with its fragments filled in."""
    return _render((_HERE / f"{name}.sql").read_text(encoding="utf-8"), depth=0)


def _render(text: str, depth: int) -> str:
    if depth > 5:
        raise ValueError("fragments nest too deeply")
    return _INCLUDE.sub(lambda m: _render((_HERE / f"_{m.group(1)}.sql").read_text(encoding="utf-8").strip(), depth + 1), text)
