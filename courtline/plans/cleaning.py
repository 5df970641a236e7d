"""Cleaning jobs for the team and player feeds.

Each job is split into row-wise halves around the one shuffle, keep-first:

* ``stage_*``: rename headers, parse dates and minutes (and fill idle players);
* ``keep_first`` per game (or per player and game) in delivery order;
* ``finish_*``: exclude non-league games, label seasons, resolve team codes,
  derive rates and ids.

Streaming ingest and the incremental refresh reuse the same halves, so every
path produces identical rows. Exclusion runs after keep-first on purpose: a
game whose first row is a non-league side disappears rather than falling
back to a later row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.ids import derived_game_id, player_id
from courtline.functions.names import normalize_columns, snake_case
from courtline.functions.parsing import coerce_number, parse_game_date, season_label
from courtline.functions.rates import per36_columns, shooting_columns
from courtline.operators.dedup import keep_first
from courtline.operators.filters import exclude_non_league, fill_zero_minutes
from courtline.operators.teams import TeamLookup, resolve_both_sides, resolve_team
from courtline.session import new_run_dir
from courtline.sources.buckets import Build, last_build, next_build
from courtline.sources.deliveries import read_delivery
from courtline.sources.feeds import TEAM_GAMES_SCHEMA, TEAM_LOOKUP_SCHEMA, FeedTables
from courtline.sources.manifest import manifest_of
from courtline.sources.sinks import read_parquet, write_csv, write_parquet

# Delivery order after renaming; rows equal in it are copies.
CLEAN_ORDER = ("loaded_at", "source_file", "source_row")

TEAM_KEYS = ("game_id",)
TEAM_SIDE_KEYS = ("game_id", "player_team_abbr")
PLAYER_KEYS = ("person_id", "game_id")


class EmptyCleanTable(RuntimeError):
    """Raised when no row survives cleaning."""


def stage_team_rows(raw: DataFrame) -> DataFrame:
    """Rename headers to snake case, parse ``game_date`` and coerce ``num_minutes``."""
    df = normalize_columns(raw)
    fixes = {}
    if "game_date" in df.columns:
        fixes["game_date"] = parse_game_date(F.col("game_date"))
    if "num_minutes" in df.columns:
        fixes["num_minutes"] = coerce_number(F.col("num_minutes").cast("string"))
    return df.withColumns(fixes)


def finish_team_rows(kept: DataFrame, lookup: TeamLookup, resolved: bool = False) -> DataFrame:
    """Exclude, label, resolve and derive, after keep-first; one output row per input row kept."""
    df = exclude_non_league(kept)
    cols = []
    for c in df.columns:
        cols.append(c)
        if c == "game_date":
            cols.append(season_label(F.col("game_date")).alias("season"))
    df = df.select(*cols)
    if not resolved:
        df = resolve_both_sides(df, lookup)
    elif "opponent_team_abbr" not in df.columns:
        df = resolve_team(df, "opponent_team_name", "opponent_team_city", lookup,
                          "opponent_team_abbr")
    have = set(df.columns)
    name = F.col("player_name") if "player_name" in have else F.lit(None).cast("string")
    own_id = [] if "game_id" in have else [
        derived_game_id(F.col("game_date"), F.col("player_team_abbr"), F.col("opponent_team_abbr")).alias("game_id")]
    return df.select(
        *own_id,
        *[c for c in df.columns if c not in ("player_team_abbr", "opponent_team_abbr")],
        "player_team_abbr",
        "opponent_team_abbr",
        *shooting_columns(available=have),
        *per36_columns(available=have),
        player_id(name).alias("player_id"),
    )


# Raw team columns that the team-season roll-up needs; everything else can be
# pruned before keep-first, which otherwise carries whole rows through its shuffle.
FEATURE_RAW_COLUMNS = (
    "gameId", "gameDate", "teamCity", "teamName", "opponentTeamCity", "opponentTeamName",
    "win", "teamScore", "fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade",
    "threePointersAttempted", "freeThrowsMade", "freeThrowsAttempted",
    "reb", "oreb", "dreb", "ast", "tov", "stl", "blk", "plusMinus",
    "loadedAt", "sourceFile", "sourceRow",
)


def clean_team_rows(
    raw: DataFrame,
    lookup: TeamLookup,
    by_side: bool = False,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """The clean team table as a plan: one row per surviving game id.

    With ``by_side`` keep-first is per (game id, own team code), resolved
    before deduplication, so both sides of a game survive. ``columns``
    restricts the raw columns carried (for jobs that need only some).

    A feed without game ids has nothing to tell repeats by: every row stays,
    and its id is derived from the date and both team codes.
    """
    if columns is not None:
        raw = raw.select(*[c for c in raw.columns if c in columns])
    staged = stage_team_rows(raw)
    if by_side:
        staged = resolve_team(staged, "team_name", "team_city", lookup, "player_team_abbr")
    if "game_id" in staged.columns:
        staged = keep_first(staged, TEAM_SIDE_KEYS if by_side else TEAM_KEYS, CLEAN_ORDER)
    return finish_team_rows(staged, lookup, resolved=by_side)


def stage_player_rows(raw: DataFrame) -> DataFrame:
    """Rename, parse ``game_date``, coerce ``min`` and fill idle players' missing counts."""
    df = normalize_columns(raw)
    fixes = {}
    if "game_date" in df.columns:
        fixes["game_date"] = parse_game_date(F.col("game_date"))
    if "min" in df.columns:
        fixes["min"] = coerce_number(F.col("min").cast("string"))
    return fill_zero_minutes(df.withColumns(fixes))


def finish_player_rows(kept: DataFrame, lookup: TeamLookup) -> DataFrame:
    df = exclude_non_league(kept)
    df = df.withColumn("season", season_label(F.col("game_date")))
    df = resolve_both_sides(df, lookup)
    if "game_id" not in df.columns:
        own = derived_game_id(F.col("game_date"), F.col("player_team_abbr"), F.col("opponent_team_abbr"))
        df = df.select("person_id", own.alias("game_id"), *[c for c in df.columns if c != "person_id"])
    name = F.col("player_name") if "player_name" in df.columns else F.lit(None).cast("string")
    return df.withColumn("player_id", player_id(name))


# Raw player columns that season totals need (plus what exclusion and keep-first read).
TOTALS_RAW_COLUMNS = (
    "personId", "gameId", "gameDate", "teamName", "opponentTeamName", "min",
    "pts", "reb", "ast", "fga", "fta", "loadedAt", "sourceFile", "sourceRow",
)


def clean_player_rows(
    raw: DataFrame, lookup: TeamLookup, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """The clean player table as a plan: one row per surviving (person id, game id).

    ``columns`` restricts the raw columns carried through keep-first. Repeats are
    judged by the key columns that the feed has: without game ids, the first row
    of each person stays, and its id is derived from the date and both team codes.
    """
    if columns is not None:
        raw = raw.select(*[c for c in raw.columns if c in columns])
    staged = stage_player_rows(raw)
    keys = [k for k in PLAYER_KEYS if k in staged.columns]
    return finish_player_rows(keep_first(staged, keys, CLEAN_ORDER), lookup)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise EmptyCleanTable(f"no row of the {what} survived cleaning")
    return df


def clean_team_table(
    spark: SparkSession,
    tables_dir: str,
    by_side: bool = False,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Clean team rows straight from the feed folder, as a plan (nothing is written)."""
    t = FeedTables(spark, tables_dir)
    return clean_team_rows(
        t.team_games, TeamLookup.from_table(t.team_lookup), by_side=by_side, columns=columns
    )


def clean_player_table(
    spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None
) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    return clean_player_rows(t.player_games, TeamLookup.from_table(t.team_lookup), columns=columns)


def _built(spark: SparkSession, clean: DataFrame, name: str, cluster_by: list[str], out_dir: str | None, what: str) -> tuple[DataFrame, Build]:
    """Write a clean table by season into a new build of ``out_dir`` and return it with the build, which the caller publishes.

    The build in use stays as it is until then, so a run that fails or is stopped leaves it whole.
    """
    root = out_dir or new_run_dir(spark, name)
    build = next_build(spark, root, last_build(spark, root) if out_dir else None)
    folder = f"{build.folder}/{name}"
    write_parquet(clean, folder, partition_by=["season"], cluster_by=cluster_by)
    build.places[name] = {0: folder}
    return require_rows(read_parquet(spark, folder, like=clean), what), build


def clean_team_games_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the team feed and publish it.

    Writes the clean table as Parquet partitioned by season, fails if it is
    empty, writes a headered CSV copy from the Parquet table (so cleaning
    runs once) and the manifest of source files. All come into use together:
    ``published_table`` reads them. Returns the written table.
    """
    t = FeedTables(spark, tables_dir)
    clean = clean_team_rows(t.team_games, TeamLookup.from_table(t.team_lookup))
    written, build = _built(spark, clean, "clean_team_games", ["game_id"], out_dir, "team feed")
    write_csv(written, f"{build.folder}/csv/clean_team_games")
    build.write_whole("manifest", manifest_of(t.source_files.where(F.col("feed") == "team-box")))
    build.publish()
    return written


def clean_delivery(spark: SparkSession, raw: DataFrame, lookup: TeamLookup, out_dir: str | None = None) -> DataFrame:
    """Clean delivered team rows and write the table as Parquet and as headered CSV; fails if it is empty."""
    clean = clean_team_rows(raw, lookup)
    known = [snake_case(f.name) for f in TEAM_GAMES_SCHEMA]
    extra = [snake_case(c) for c in raw.columns if snake_case(c) not in known]
    clean = clean.select(*[c for c in clean.columns if c not in extra], *extra)
    written, build = _built(spark, clean, "clean_team_games", ["game_id"], out_dir, "delivery")
    write_csv(written, f"{build.folder}/csv/clean_team_games")
    build.publish()
    return written


def clean_delivered_files(spark: SparkSession, folder: str, lookup: TeamLookup, out_dir: str | None = None) -> DataFrame:
    """Clean a folder of CSV files and workbooks, whose columns may differ, with or without game ids.

    Columns that the team feed does not have follow the clean table's own.
    """
    raw = read_delivery(spark, folder, TEAM_GAMES_SCHEMA, optional=["gameId"])
    return clean_delivery(spark, raw, lookup, out_dir)


def clean_delivery_job(spark: SparkSession, tables_dir: str, lookup_path: str, out_dir: str | None = None) -> DataFrame:
    """``clean_delivered_files`` with the team lookup read from a Parquet table."""
    lookup = spark.read.schema(TEAM_LOOKUP_SCHEMA).parquet(lookup_path)
    return clean_delivered_files(spark, tables_dir, TeamLookup.from_table(lookup), out_dir)


def clean_player_delivery(spark: SparkSession, raw: DataFrame, lookup: TeamLookup, out_dir: str | None = None) -> DataFrame:
    """Clean player rows, with or without game ids; writes Parquet partitioned by season and fails if it is empty."""
    written, build = _built(spark, clean_player_rows(raw, lookup), "clean_player_games", ["game_id", "person_id"], out_dir, "player feed")
    build.publish()
    return written


def clean_player_games_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the player feed of a folder of tables and publish it."""
    t = FeedTables(spark, tables_dir)
    return clean_player_delivery(spark, t.player_games, TeamLookup.from_table(t.team_lookup), out_dir)
