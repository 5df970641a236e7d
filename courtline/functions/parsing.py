"""Parsing of the feeds' textual dates and numbers, and season labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading and trailing white space; Spark's trim() removes only blanks.
_EDGE_SPACE = r"^\s+|\s+$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"
_PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"

# The season starts on the first day of this month.
SEASON_START_MONTH = 8


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_game_date(c: Column) -> Column:
    """Timestamp (no time zone) from ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DD`` or ``MM/DD/YYYY``.

    The text is trimmed first. The shape is checked with a pattern and the
    calendar with a strict cast, so ``0000-00-00``, month 13, February 30,
    words and empty text all give null.
    """
    t = strip_space(c)
    us_as_iso = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2))
    return (
        F.when(t.rlike(_ISO_DATE), t.try_cast("timestamp_ntz"))
        .when(t.rlike(_US_DATE), us_as_iso.try_cast("timestamp_ntz"))
    )


def coerce_number(c: Column) -> Column:
    """Double from text that is an optional sign, digits and an optional fraction.

    Clock-style text (``240:00``), words and empty text give null.
    """
    t = strip_space(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def from_text(c: Column, kind: T.DataType) -> Column:
    """The value that a file's text stands for, null if it has none of the type.

    Whole numbers go through an exact decimal, so ``101``, ``101.0`` and
    ``1.01E2`` are equal and long ids keep every digit.
    """
    if not isinstance(kind, T.IntegralType):
        return c.try_cast(kind)
    exact = c.try_cast(T.DecimalType(38, 18))
    return F.when(exact == F.floor(exact), exact.try_cast(kind))


# Text columns that stay text when a raw frame is coerced to numbers.
TEXT_COLUMNS = (
    "player_name", "team", "team_name", "team_city", "opponent", "opponent_team_name",
    "opponent_team_city", "game_label", "game_sublabel", "game_sub_label", "game_date",
    "num_minutes", "min", "source_file",
)


def coerce_numeric(df, keep_text=TEXT_COLUMNS):
    """Turn every text column into a double, except ``keep_text`` and ``*_id`` columns.

    Values that are not plain numbers (see ``coerce_number``) become null.
    Id columns keep their values as read, so long ids never pass through a
    double.
    """
    fixes = {
        f.name: coerce_number(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
        and f.name not in keep_text
        and not f.name.endswith("_id")
    }
    return df.withColumns(fixes)


def season_label(ts: Column, start_month: int = SEASON_START_MONTH) -> Column:
    """``'S-E'`` where S is the year from ``start_month`` onwards, else the previous year."""
    start = F.when(F.month(ts) >= start_month, F.year(ts)).otherwise(F.year(ts) - 1)
    return F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))
