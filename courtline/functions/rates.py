"""Game-level shooting percentages and per-36-minute rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (output column, made column, attempted column) for the three plain percentages.
SHOOTING_PAIRS = (
    ("fg_pct", "field_goals_made", "field_goals_attempted"),
    ("fg3_pct", "three_pointers_made", "three_pointers_attempted"),
    ("ft_pct", "free_throws_made", "free_throws_attempted"),
)

# Columns scaled to 36 minutes, in output order.
PER36_COLUMNS = (
    "field_goals_made", "field_goals_attempted",
    "three_pointers_made", "three_pointers_attempted",
    "free_throws_made", "free_throws_attempted",
    "team_score",
)

PCT_COLUMNS = ("fg_pct", "fg3_pct", "ft_pct", "efg_pct", "ts_pct")


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den; 0 when den is null, zero or negative; null when only num is null."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def effective_fg(fgm: Column, fg3m: Column, fga: Column) -> Column:
    return guarded_ratio(fgm + F.lit(0.5) * fg3m, fga)


def true_shooting(pts: Column, fga: Column, fta: Column) -> Column:
    return guarded_ratio(pts, F.lit(2.0) * (fga + F.lit(0.44) * fta))


def shooting_exprs(
    made_attempted=SHOOTING_PAIRS, points: str = "team_score", available: set[str] | None = None
) -> dict[str, Column]:
    """The five game-level percentages by name, skipping any whose inputs are absent."""
    def ok(*cols: str) -> bool:
        return available is None or set(cols) <= available

    out: dict[str, Column] = {}
    for name, made, att in made_attempted:
        if ok(made, att):
            out[name] = guarded_ratio(F.col(made), F.col(att))
    if ok("field_goals_made", "three_pointers_made", "field_goals_attempted"):
        out["efg_pct"] = effective_fg(F.col("field_goals_made"), F.col("three_pointers_made"),
                                      F.col("field_goals_attempted"))
    if ok(points, "field_goals_attempted", "free_throws_attempted"):
        out["ts_pct"] = true_shooting(F.col(points), F.col("field_goals_attempted"),
                                      F.col("free_throws_attempted"))
    return out


def shooting_columns(available: set[str] | None = None) -> list[Column]:
    return [v.alias(k) for k, v in shooting_exprs(available=available).items()]


def per36(value: Column, minutes: Column) -> Column:
    """value * 36 / minutes; 0 when minutes is null or 0, or value is null."""
    return (
        F.when(minutes.isNull() | (minutes == 0) | value.isNull(), F.lit(0.0))
        .otherwise(value * F.lit(36.0) / minutes)
    )


def per36_exprs(minutes: str = "num_minutes", columns=PER36_COLUMNS,
                available: set[str] | None = None) -> dict[str, Column]:
    if available is not None and minutes not in available:
        return {}
    return {
        f"{c}_per36": per36(F.col(c), F.col(minutes))
        for c in columns
        if available is None or c in available
    }


def per36_columns(available: set[str] | None = None) -> list[Column]:
    return [v.alias(k) for k, v in per36_exprs(available=available).items()]
