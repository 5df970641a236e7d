"""Roll clean game rows up to one row of style features per (season, team).

Every rate is a ratio of season totals, not a mean of per-game ratios. The
whole roll-up is one hash aggregation with map-side partial sums, so the
shuffle carries one small row per (task, season, team) however many games
there are, and a team present in a large share of games causes no skew.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Season totals: (total name, clean column).
TOTALS = (
    ("PTS", "team_score"),
    ("FGM", "field_goals_made"), ("FGA", "field_goals_attempted"),
    ("FG3M", "three_pointers_made"), ("FG3A", "three_pointers_attempted"),
    ("FTM", "free_throws_made"), ("FTA", "free_throws_attempted"),
    ("REB", "reb"), ("OREB", "oreb"), ("DREB", "dreb"),
    ("AST", "ast"), ("TOV", "tov"), ("STL", "stl"), ("BLK", "blk"),
)

# The twenty style features in output order.
FEATURES = (
    "PTS_per_game", "FGA_per_game", "FG3A_per_game", "pct_3PA", "FTA_per_game", "pct_FTA",
    "FG_pct", "FG3_pct", "FT_pct", "eFG_pct", "TS_pct",
    "REB_per_game", "OREB_per_game", "DREB_per_game", "AST_per_game", "TOV_per_game",
    "AST_to_TOV", "STL_per_game", "BLK_per_game", "pace_proxy",
)

# The eight metrics that trends, outliers and profiles report on.
KEY_METRICS = (
    "TS_pct", "eFG_pct", "pace_proxy", "REB_per_game", "OREB_per_game",
    "AST_to_TOV", "STL_per_game", "BLK_per_game",
)

REQUIRED = ("season", "game_id", "player_team_abbr")


def ratio_of_totals(num: Column, den: Column) -> Column:
    """num / den, or 0 when undefined (zero denominator) or not finite."""
    q = F.try_divide(num, den)
    finite = ~F.isnan(q) & (F.abs(q) != F.lit(float("inf")))
    return F.when(q.isNotNull() & finite, q).otherwise(F.lit(0.0))


def check_required(df: DataFrame, required=REQUIRED) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"clean table lacks required column(s): {', '.join(missing)}")


def team_season_features(
    clean: DataFrame,
    team_col: str = "player_team_abbr",
    games_unique: bool = False,
    measures: dict[str, str] | None = None,
) -> DataFrame:
    """One row per (season, team) with ``Games``, the twenty features and ``plus_minus_avg``.

    ``Games`` counts distinct non-null ``game_id``. When every game id occurs
    at most once per (season, team) - true after keep-first per game, or per
    game and team - pass ``games_unique=True``: a plain count then gives the
    same number without the extra shuffle that a distinct count plans.
    Measures absent from the input count as 0, as the source job did;
    ``measures`` maps a total (``PTS``, ``FGM``, ...) to the column holding
    it when a source names it differently.
    """
    if measures:
        clean = clean.withColumns({dict(TOTALS)[k]: F.col(v) for k, v in measures.items()})
    check_required(clean, ("season", "game_id", team_col))
    missing = [c for _, c in TOTALS if c not in clean.columns]
    if missing:
        log.warning("measures absent from the clean table count as 0: %s", ", ".join(missing))
    t = (
        clean.where(F.col("season").isNotNull() & F.col(team_col).isNotNull())
        .groupBy("season", F.col(team_col).alias("team"))
        .agg(*season_total_aggs(clean.columns, games_unique))
    )
    return features_from_totals(t, has_plus_minus="plus_minus" in clean.columns)


def season_total_aggs(columns: list[str], games_unique: bool = False) -> list[Column]:
    """Aggregates of one (season, team) group: Games, the fourteen totals and plus-minus sum and count.

    Totals of additive parts, so partial results (per task, per stream
    batch) combine by summing.
    """
    games = F.count("game_id") if games_unique else F.count_distinct("game_id")
    aggs = [games.alias("Games")]
    for total, col in TOTALS:
        s = F.sum(col) if col in columns else F.lit(0.0)
        aggs.append(F.coalesce(s, F.lit(0.0)).cast("double").alias(total))
    if "plus_minus" in columns:
        aggs.append(F.coalesce(F.sum("plus_minus"), F.lit(0.0)).cast("double").alias("PM_sum"))
        aggs.append(F.count("plus_minus").alias("PM_n"))
    return aggs


def features_from_totals(t: DataFrame, has_plus_minus: bool = True) -> DataFrame:
    """The twenty features (and ``plus_minus_avg``) from per-(season, team) totals."""
    c = F.col
    g = F.greatest(c("Games"), F.lit(1))

    def per_game(total: str) -> Column:
        return c(total) / g

    feats = {
        "PTS_per_game": per_game("PTS"),
        "FGA_per_game": per_game("FGA"),
        "FG3A_per_game": per_game("FG3A"),
        "pct_3PA": ratio_of_totals(c("FG3A"), c("FGA")),
        "FTA_per_game": per_game("FTA"),
        "pct_FTA": ratio_of_totals(c("FTA"), c("FGA")),
        "FG_pct": ratio_of_totals(c("FGM"), c("FGA")),
        "FG3_pct": ratio_of_totals(c("FG3M"), c("FG3A")),
        "FT_pct": ratio_of_totals(c("FTM"), c("FTA")),
        "eFG_pct": ratio_of_totals(c("FGM") + F.lit(0.5) * c("FG3M"), c("FGA")),
        "TS_pct": ratio_of_totals(c("PTS"), F.lit(2.0) * (c("FGA") + F.lit(0.44) * c("FTA"))),
        "REB_per_game": per_game("REB"),
        "OREB_per_game": per_game("OREB"),
        "DREB_per_game": per_game("DREB"),
        "AST_per_game": per_game("AST"),
        "TOV_per_game": per_game("TOV"),
        "AST_to_TOV": ratio_of_totals(c("AST"), c("TOV")),
        "STL_per_game": per_game("STL"),
        "BLK_per_game": per_game("BLK"),
        "pace_proxy": per_game("FGA"),
    }
    cols = [c("season"), c("team"), c("Games")] + [v.alias(k) for k, v in feats.items()]
    if has_plus_minus:
        cols.append(F.try_divide(c("PM_sum"), c("PM_n")).alias("plus_minus_avg"))
    return t.select(*cols)


def feature_columns(features: DataFrame) -> list[str]:
    """Every column but the keys: Games, the twenty features and plus_minus_avg."""
    return [c for c in features.columns if c not in ("season", "team")]


def present_key_metrics(df: DataFrame, metrics=KEY_METRICS) -> list[str]:
    return [m for m in metrics if m in df.columns]
