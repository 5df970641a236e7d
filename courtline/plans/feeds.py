"""Row-level views of the raw feeds: how each cleaning rule treats the data.

Each function takes ``(spark, tables_dir)`` and shows one rule applied to
the whole feed, so a data team can inspect a rule in isolation. They share
the cleaning code, so what they show is what the cleaning jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.ids import derived_game_id, name_key, stable_id
from courtline.functions.names import column_mapping, normalize_columns
from courtline.functions.parsing import coerce_number, parse_game_date, season_label
from courtline.functions.rates import per36_exprs, shooting_exprs
from courtline.operators.dedup import keep_first_counted
from courtline.operators.filters import IDLE_FILL_COLUMNS, exclude_non_league, fill_zero_minutes
from courtline.operators.quality import input_contract, verify_advanced_stats
from courtline.operators.teams import UNKNOWN, TeamLookup, resolve_both_sides, resolve_team
from courtline.plans.cleaning import CLEAN_ORDER, clean_team_games_job, clean_team_table, stage_team_rows
from courtline.session import new_run_dir
from courtline.sources.buckets import published_table
from courtline.sources.feeds import FeedTables


def normalize_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    return column_mapping(spark, {"team_games": t.team_games, "player_games": t.player_games})


def parse_game_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = FeedTables(spark, tables_dir).team_games.select(F.col("gameDate").alias("raw_date")).distinct()
    return raw.select("raw_date", parse_game_date(F.col("raw_date")).alias("game_date"))


def season_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = parse_game_dates(spark, tables_dir)
    return d.withColumn("season", season_label(F.col("game_date")))


def coerce_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct minute texts per feed, their numbers and how many rows hold them."""
    t = FeedTables(spark, tables_dir)
    raw = t.team_games.select(F.lit("team").alias("feed"), F.col("numMinutes").alias("raw_minutes")).unionByName(
        t.player_games.select(F.lit("player").alias("feed"), F.col("min").alias("raw_minutes")))
    counted = raw.groupBy("feed", "raw_minutes").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("feed", "raw_minutes", coerce_number(F.col("raw_minutes")).alias("minutes"), "rows")


def fill_zero_minutes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = normalize_columns(FeedTables(spark, tables_dir).player_games)
    p = fill_zero_minutes(p.withColumn("min", coerce_number(F.col("min"))))
    return p.select("source_file", "source_row", F.col("min").alias("minutes"),
                    *IDLE_FILL_COLUMNS, "plus_minus")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivered team row per game id; only one side of each game survives."""
    t = normalize_columns(FeedTables(spark, tables_dir).team_games).select(
        "game_id", "source_file", "source_row", "team_name", "opponent_team_name", "team_score",
        "loaded_at")
    return keep_first_counted(t, ["game_id"], CLEAN_ORDER, "rows_in_group").drop("loaded_at")


def dedup_player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = normalize_columns(FeedTables(spark, tables_dir).player_games).select(
        "person_id", "game_id", "source_file", "source_row", "pts", "loaded_at")
    return keep_first_counted(p, ["person_id", "game_id"], CLEAN_ORDER, "rows_in_group").drop("loaded_at")


def dedup_game_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivered team row per (game id, own team code): both sides survive."""
    t = FeedTables(spark, tables_dir)
    lookup = TeamLookup.from_table(t.team_lookup)
    staged = normalize_columns(t.team_games).select(
        "game_id", "team_name", "team_city", "source_file", "source_row", "team_score", "loaded_at")
    staged = resolve_team(staged, "team_name", "team_city", lookup, "player_team_abbr")
    kept = keep_first_counted(staged, ["game_id", "player_team_abbr"], CLEAN_ORDER, "rows_in_group")
    return kept.select("game_id", "player_team_abbr", "source_file", "source_row", "team_score",
                       "rows_in_group")


def exclude_non_league_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = normalize_columns(FeedTables(spark, tables_dir).team_games)
    return exclude_non_league(t).select("source_file", "source_row", "team_name", "opponent_team_name")


def game_shooting_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = normalize_columns(FeedTables(spark, tables_dir).team_games)
    ex = shooting_exprs(available=set(t.columns))
    return t.select("source_file", "source_row", *[v.alias(k) for k, v in ex.items()])


def per36_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = stage_team_rows(FeedTables(spark, tables_dir).team_games)
    ex = per36_exprs(available=set(t.columns))
    order = ["team_score_per36"] + [k for k in ex if k != "team_score_per36"]
    return t.select("source_file", "source_row", F.col("num_minutes").alias("minutes"),
                    *[ex[k].alias(k) for k in order])


def player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised player names with their stable ids; hashing runs once per name."""
    p = FeedTables(spark, tables_dir).player_games
    keys = p.groupBy(name_key(F.col("playerName")).alias("name_key")).agg(F.count(F.lit(1)).alias("rows"))
    return keys.select("name_key", stable_id(F.col("name_key")).alias("player_id"), "rows")


def derived_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    staged = stage_team_rows(t.team_games.select(
        "gameDate", "teamName", "teamCity", "opponentTeamName", "opponentTeamCity"))
    resolved = resolve_both_sides(staged, TeamLookup.from_table(t.team_lookup))
    g = resolved.groupBy("game_date", "player_team_abbr", "opponent_team_abbr").agg(
        F.count(F.lit(1)).alias("rows"))
    return g.select("game_date", "player_team_abbr", "opponent_team_abbr",
                    derived_game_id(F.col("game_date"), F.col("player_team_abbr"),
                                    F.col("opponent_team_abbr")).alias("derived_game_id"), "rows")


def _side_pairs(t: FeedTables, feeds=("team_games", "player_games")) -> DataFrame:
    pairs = None
    for feed in feeds:
        df = getattr(t, feed)
        for n, c in (("teamName", "teamCity"), ("opponentTeamName", "opponentTeamCity")):
            p = df.select(F.col(n).alias("raw_name"), F.col(c).alias("raw_city"))
            pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.distinct()


def resolve_team_codes(spark: SparkSession, tables_dir: str, use_full_name: bool = False) -> DataFrame:
    """Every distinct raw (name, city) side in both feeds, with its code and deciding tier."""
    t = FeedTables(spark, tables_dir)
    lookup = TeamLookup.from_table(t.team_lookup)
    feeds = ("team_games",) if use_full_name else ("team_games", "player_games")
    return resolve_team(_side_pairs(t, feeds), "raw_name", "raw_city", lookup, "team_abbr",
                        tier_col="tier_used", use_full_name=use_full_name)


def resolve_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_team_codes(spark, tables_dir, use_full_name=True)


def unknown_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sides of the clean table that resolved to UNKNOWN, by exact stored name and city."""
    clean = clean_team_table(spark, tables_dir)
    sides = clean.select(F.col("team_name").alias("raw_name"), F.col("team_city").alias("raw_city"),
                         F.col("player_team_abbr").alias("code")).unionByName(
        clean.select(F.col("opponent_team_name").alias("raw_name"),
                     F.col("opponent_team_city").alias("raw_city"),
                     F.col("opponent_team_abbr").alias("code")))
    return sides.where(F.col("code") == UNKNOWN).groupBy("raw_name", "raw_city").agg(
        F.count(F.lit(1)).alias("rows"))


def verify_advanced_stats_report(spark: SparkSession, tables_dir: str, published_dir: str | None = None) -> DataFrame:
    """Audit the clean table stored in ``published_dir``; without it, one that is built and stored first."""
    if published_dir is None:
        published_dir = new_run_dir(spark, "audited")
        clean_team_games_job(spark, tables_dir, published_dir)
    return verify_advanced_stats(published_table(spark, published_dir, "clean_team_games"))


def input_contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_contract(clean_team_table(spark, tables_dir))
