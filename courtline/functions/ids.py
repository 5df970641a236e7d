"""Stable 64-bit ids for names, teams and games.

Ids are the first 60 bits of an MD5 digest, read as a non-negative long: the
same text gives the same id in every run, on any subset and in any engine
that has MD5, and collisions are negligible at the sizes involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.parsing import strip_space

_NULL_TEXT = "null"


def stable_id(text: Column) -> Column:
    """Non-negative long from the first 15 hex digits of MD5(text); text must not be null."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def name_key(name: Column) -> Column:
    """Player name trimmed and lower-cased; a null name gives the empty key."""
    return F.lower(strip_space(F.coalesce(name, F.lit(""))))


def player_id(name: Column) -> Column:
    return stable_id(name_key(name))


def team_key(team_name: Column) -> Column:
    """Key of a team name exactly as stored; a null name has an id of its own."""
    return stable_id(F.coalesce(F.concat(F.lit("name:"), team_name), F.lit(_NULL_TEXT)))


def derived_game_id(game_date: Column, own_code: Column, opponent_code: Column) -> Column:
    """Id of the ordered triple (date, own code, opponent code).

    A null date is a value of its own; the two sides of one game get
    different ids because the codes swap places.
    """
    def part(c: Column) -> Column:
        return F.coalesce(F.concat(F.lit("v:"), c.cast("string")), F.lit(_NULL_TEXT))

    return stable_id(F.concat_ws("|", part(game_date), part(own_code), part(opponent_code)))
