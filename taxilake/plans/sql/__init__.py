"""Reference SQL (DuckDB dialect) stating what each report returns, for tests.

Each ``<report>.sql`` file reads the raw tables as views named ``green_tripdata``,
``yellow_tripdata``, ``yellow_tripdata_legacy`` and ``taxi_zone_lookup``. Shared row sets
(silver trips, zone trips, the zone attributes) live in ``_<name>.sql`` files and are
referenced as ``@name@``; :func:`load_sql` inlines them as sub-queries.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"@([a-z_]+)@")


@cache
def load_sql(name: str) -> str:
    """The SQL of ``<name>.sql`` with every ``@fragment@`` replaced by its sub-query."""
    text = (_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: f"({load_sql('_' + m.group(1))})", text).strip().rstrip(";")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
