"""Resolve raw team names and cities to three-letter codes.

The lookup has four tiers: ``full`` ("city nickname"), ``name`` (nickname),
``city`` and ``alias`` (a substring, tried in priority order). Name and city
are trimmed and lower-cased (null gives empty text) and the first rule that
applies wins: full name (only when asked for), nickname (even when it maps
to UNKNOWN), an unambiguous city, the first alias contained in either, and
otherwise UNKNOWN.

The exact-match tiers are joined by key, for which Spark chooses the join by
the lookup's size; a small lookup is broadcast and the feed not shuffled. The
aliases are one array in priority order, searched only for rows that no other
tier resolves.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.parsing import strip_space

UNKNOWN = "UNKNOWN"


def _key(c: Column) -> Column:
    return F.lower(strip_space(F.coalesce(c, F.lit(""))))


@dataclass
class TeamLookup:
    """The lookup split into tiers, with unique keys."""

    full: DataFrame
    name: DataFrame
    city: DataFrame
    aliases: Column  # array of (key, abbr) in priority order

    @classmethod
    def from_table(cls, lookup: DataFrame) -> "TeamLookup":
        """One entry per key, the lowest entry id winning; ambiguous cities have no code and are left out.

        Aliases are ordered by priority, those without one last, then by entry id.
        """
        def tier(rows: DataFrame) -> DataFrame:
            return rows.groupBy("lookupKey").agg(F.min_by("abbr", "entryId").alias("abbr"))

        entry = F.struct(F.col("priority").isNull(), "priority", "entryId", F.col("lookupKey").alias("key"), "abbr")
        aliases = lookup.where("tier = 'alias'").agg(F.array_sort(F.collect_list(entry)).alias("aliases"))
        return cls(full=tier(lookup.where("tier = 'full'")), name=tier(lookup.where("tier = 'name'")),
                   city=tier(lookup.where("tier = 'city' AND abbr IS NOT NULL")), aliases=aliases.scalar())


def _join_tier(df: DataFrame, key_col: str, tier: DataFrame, out: str) -> DataFrame:
    k = f"__k{uuid.uuid4().hex[:8]}"
    t = tier.select(F.col("lookupKey").alias(k), F.col("abbr").alias(out))
    return df.join(t, df[key_col] == t[k], "left").drop(k)


def _first_alias(aliases: Column, n: Column, c: Column) -> Column:
    """Code of the first alias contained in the name or the city."""
    hits = F.filter(aliases, lambda a: n.contains(a["key"]) | c.contains(a["key"]))
    return F.get(hits, F.lit(0))["abbr"]


def resolve_team(
    df: DataFrame,
    name_col: str,
    city_col: str,
    lookup: TeamLookup,
    out_col: str,
    tier_col: str | None = None,
    use_full_name: bool = False,
) -> DataFrame:
    """Add ``out_col`` (and optionally ``tier_col``) resolving one side of each row.

    The row count never changes.
    """
    tag = uuid.uuid4().hex[:8]
    n, c = f"__n{tag}", f"__c{tag}"
    name = F.col(name_col) if name_col in df.columns else F.lit(None).cast("string")
    city = F.col(city_col) if city_col in df.columns else F.lit(None).cast("string")
    out = df.withColumns({n: _key(name), c: _key(city)})
    tiers: list[tuple[str, str]] = []
    if use_full_name:
        f = f"__f{tag}"
        out = out.withColumn(f, F.concat(F.col(c), F.lit(" "), F.col(n)))
        out = _join_tier(out, f, lookup.full, f"__full{tag}").drop(f)
        tiers.append(("full", f"__full{tag}"))
    out = _join_tier(out, n, lookup.name, f"__name{tag}")
    out = _join_tier(out, c, lookup.city, f"__city{tag}")
    tiers += [("name", f"__name{tag}"), ("city", f"__city{tag}")]
    alias_col = f"__alias{tag}"
    unresolved = F.coalesce(*[F.col(t) for _, t in tiers]).isNull()
    listed = f"__aliases{tag}"
    out = out.withColumn(listed, lookup.aliases)
    out = out.withColumn(alias_col, F.when(unresolved, _first_alias(F.col(listed), F.col(n), F.col(c)))).drop(listed)
    tiers.append(("alias", alias_col))

    code = F.coalesce(*[F.col(t) for _, t in tiers], F.lit(UNKNOWN))
    adds = {out_col: code}
    if tier_col:
        which = None
        for label, t in tiers:
            cond = F.col(t).isNotNull()
            which = F.when(cond, F.lit(label)) if which is None else which.when(cond, F.lit(label))
        adds[tier_col] = which.otherwise(F.lit("none"))
    out = out.withColumns(adds)
    temps = [n, c] + [t for _, t in tiers]
    return out.drop(*temps).select(*df.columns, *adds.keys())


def resolve_both_sides(
    df: DataFrame,
    lookup: TeamLookup,
    use_full_name: bool = False,
) -> DataFrame:
    """Add ``player_team_abbr`` and ``opponent_team_abbr`` from own and opponent name and city."""
    df = resolve_team(df, "team_name", "team_city", lookup, "player_team_abbr",
                      use_full_name=use_full_name)
    return resolve_team(df, "opponent_team_name", "opponent_team_city", lookup,
                        "opponent_team_abbr", use_full_name=use_full_name)
