"""Audits of the raw feeds: do players add up to their team, and what did later deliveries revise?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.dedup import keep_first
from courtline.sources.feeds import DELIVERY_ORDER, FeedTables

# Each count's column in the player feed and in the team feed.
COUNTS = {
    "pts": "teamScore", "fgm": "fieldGoalsMade", "fga": "fieldGoalsAttempted", "fg3m": "threePointersMade",
    "fg3a": "threePointersAttempted", "ftm": "freeThrowsMade", "fta": "freeThrowsAttempted",
    "reb": "reb", "ast": "ast", "tov": "tov", "stl": "stl", "blk": "blk",
}


def reconcile(team_games: DataFrame, player_games: DataFrame) -> DataFrame:
    """For every game side of either feed, the players' sum of each count less the team's.

    Only first deliveries count. A difference is null if the team's value or all
    of the players' are missing. Each side is summed in every task before the shuffle.
    """
    sides = keep_first(team_games.where("gameId is not null"), ["gameId", "home"], DELIVERY_ORDER).select(
        "gameId", "home", F.lit(True).alias("listed"), *(F.col(team).alias(f"team_{count}") for count, team in COUNTS.items()))
    rows = keep_first(player_games.where("gameId is not null"), ["personId", "gameId"], DELIVERY_ORDER)
    sums = rows.groupBy("gameId", "home").agg(F.count(F.lit(1)).alias("players"), *(F.sum(c).alias(c) for c in COUNTS))
    return sides.join(sums, ["gameId", "home"], "full_outer").select(
        F.col("gameId").alias("game_id"), "home", F.coalesce("listed", F.lit(False)).alias("has_team_row"),
        F.coalesce("players", F.lit(0)).alias("players"), *((F.col(c) - F.col(f"team_{c}")).alias(f"{c}_diff") for c in COUNTS))


def corrections(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Every number that a delivery changed against the one before it with the same ``keys``.

    Copies of a row follow it in delivery order and change nothing. Rows with a null key are left out.
    """
    measures = [f.name for f in feed.schema if isinstance(f.dataType, T.DoubleType)]
    box = Window.partitionBy(*keys).orderBy(*DELIVERY_ORDER)
    values = F.struct(*measures)
    revised = feed.dropna(subset=keys).withColumn("before", F.lag(values).over(box)).where(
        F.col("before").isNotNull() & ~F.col("before").eqNullSafe(values))
    changes = F.explode(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(f"before.{m}").alias("old_value"), F.col(m).alias("new_value")) for m in measures)))
    return revised.select("sourceFile", "sourceRow", *keys, changes.alias("c")).where(
        ~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select("sourceFile", "sourceRow", *keys, "c.*")


def reconcile_box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    return reconcile(t.team_games, t.player_games)


def correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revised counts of both feeds; ``person_id`` is null for those of teams."""
    t = FeedTables(spark, tables_dir)
    teams = corrections(t.team_games, ["gameId", "home"]).withColumn("personId", F.lit(None).cast("long"))
    players = corrections(t.player_games, ["personId", "gameId"])
    return teams.withColumn("feed", F.lit("team")).drop("home").unionByName(players.withColumn("feed", F.lit("player"))).select(
        "feed", F.col("sourceFile").alias("source_file"), F.col("sourceRow").alias("source_row"), "measure",
        F.col("gameId").alias("game_id"), F.col("personId").alias("person_id"), "old_value", "new_value")
