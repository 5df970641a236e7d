"""Snake-case names for raw feed headers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_UPPER_NOT_FIRST = re.compile(r"(?<!^)(?=[A-Z])")


def snake_case(name: str) -> str:
    """Clean name of one raw header.

    In order: strip surrounding blanks; ``%`` becomes ``_pct``; ``/`` and ``-``
    become ``_``; ``3PM`` and ``3PA`` become ``fg3m`` and ``fg3a``; an
    underscore goes before every upper-case letter that is not the first
    character; everything is lower-cased. ``fieldGoalsMade`` gives
    ``field_goals_made`` and ``FG%`` gives ``f_g_pct``.
    """
    s = name.strip()
    s = s.replace("%", "_pct")
    s = s.replace("/", "_").replace("-", "_")
    s = s.replace("3PM", "fg3m").replace("3PA", "fg3a")
    s = _UPPER_NOT_FIRST.sub("_", s)
    return s.lower()


def clean_names(columns: list[str], renames: dict[str, str] | None = None) -> list[str]:
    """Clean names for a list of headers; fails if two headers collide.

    ``renames`` maps raw headers to names chosen by the caller, for headers
    whose snake case is not wanted (``FG%`` would give ``f_g_pct``).
    """
    renames = renames or {}
    names = [renames.get(c, snake_case(c)) for c in columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(columns, names):
        if clean in seen:
            raise ValueError(
                f"headers {seen[clean]!r} and {raw!r} both clean to {clean!r}"
            )
        seen[clean] = raw
    return names


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to its snake-case clean name (no data is touched)."""
    return df.toDF(*clean_names(df.columns, renames))


def column_mapping(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, source_name): 1-based position and clean name.

    Only the schemas are read. Fails, like the renaming itself, when two
    columns of one table share a clean name.
    """
    rows = []
    for table_name, df in tables.items():
        for pos, (raw, clean) in enumerate(zip(df.columns, clean_names(df.columns)), 1):
            rows.append((table_name, pos, raw, clean))
    return spark.createDataFrame(
        rows, "table_name string, position int, source_name string, clean_name string"
    )
