"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``sql/<name>.sql`` file is one query over the feed tables registered
as views under their own names. ``{{other}}`` includes another file's query,
so the clean-table SQL is written once and reused as a CTE.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of queries with reference SQL (fragments whose names start with ``_`` excluded)."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)
