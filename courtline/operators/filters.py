"""Row filters and fills applied while cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Non-league nicknames whose games are excluded from the clean feed.
NON_LEAGUE_NICKNAMES = ("braves", "royals", "nationals", "blackhawks", "zephyrs", "packers")

# Player counting stats treated as zero when the player did not play.
IDLE_FILL_COLUMNS = (
    "pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
)


def exclude_non_league(
    df: DataFrame,
    name_cols: Iterable[str] = ("team_name", "opponent_team_name"),
    nicknames: Iterable[str] = NON_LEAGUE_NICKNAMES,
) -> DataFrame:
    """Drop rows where a side's lower-cased (not trimmed) name is a non-league nickname.

    A null name never matches, so its row stays.
    """
    names = list(nicknames)
    keep = F.lit(True)
    for c in name_cols:
        if c in df.columns:
            keep = keep & ~F.coalesce(F.lower(F.col(c)).isin(names), F.lit(False))
    return df.where(keep)


def fill_zero_minutes(
    df: DataFrame, minutes: str = "min", columns: Iterable[str] = IDLE_FILL_COLUMNS
) -> DataFrame:
    """Where minutes are null or 0, missing counting stats become 0; other rows are untouched."""
    if minutes not in df.columns:
        return df
    idle = F.coalesce(F.col(minutes), F.lit(0.0)) == 0
    fills = {
        c: F.when(idle, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c))
        for c in columns
        if c in df.columns
    }
    return df.withColumns(fills)
