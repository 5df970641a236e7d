"""Keep-first and team resolution agree with brute-force Python versions on generated data."""

import pandas as pd
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from courtline.operators.dedup import keep_first_counted
from courtline.operators.teams import UNKNOWN, TeamLookup, resolve_team

FAST = settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.generate])


@st.composite
def deliveries(draw):
    """Rows (key, order, payload) where rows equal in ``order`` are exact copies."""
    n = draw(st.integers(1, 60))
    base = [(draw(st.one_of(st.none(), st.integers(0, 6))), i, draw(st.integers(0, 1000))) for i in range(n)]
    copies = draw(st.lists(st.sampled_from(base), max_size=20))
    rows = base + copies
    return draw(st.permutations(rows))


@FAST
@given(deliveries())
def test_keep_first_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "k long, ord long, v long")
    got = sorted(((r["k"], r["ord"], r["v"], r["n"]) for r in keep_first_counted(df, ["k"], ["ord"], "n").collect()),
                 key=repr)
    pdf = pd.DataFrame(rows, columns=["k", "ord", "v"]).astype({"k": "Int64"})
    expect = []
    for k, g in pdf.groupby("k", dropna=False):
        first = g.sort_values("ord").iloc[0]
        expect.append((None if pd.isna(k) else int(k), int(first["ord"]), int(first["v"]), len(g)))
    assert got == sorted(expect, key=repr)


_words = st.sampled_from(["comets", "ash", "bay", "kites", "night kites", "harlow bay", "royals", "old forge",
                          "anvils", "x", ""])


@st.composite
def lookups_and_sides(draw):
    entries = []
    eid = 0
    for tier in ("name", "city", "alias"):
        for key in draw(st.lists(_words.filter(bool), max_size=5)):
            eid += 1
            abbr = draw(st.one_of(st.none(), st.sampled_from(["AAA", "BBB", "CCC", UNKNOWN])))
            if tier != "city" and abbr is None:
                abbr = "DDD"
            entries.append((eid, tier, key, abbr, draw(st.integers(1, 3)) if tier == "alias" else 0))
    cased = st.tuples(_words, st.sampled_from(["", " ", "  "]), st.booleans()).map(
        lambda t: (t[1] + (t[0].upper() if t[2] else t[0]) + t[1]))
    sides = draw(st.lists(st.tuples(st.one_of(st.none(), cased), st.one_of(st.none(), cased)),
                          min_size=1, max_size=30))
    return entries, sides


def python_code(entries, name, city):
    n = (name or "").strip().lower()
    c = (city or "").strip().lower()

    def first(tier, key, need_abbr=False):
        hits = sorted((e for e in entries if e[1] == tier and e[2] == key and (e[3] is not None or not need_abbr)))
        return hits[0][3] if hits else None

    code = first("name", n)
    if code is not None:
        return code
    code = first("city", c, need_abbr=True)
    if code is not None:
        return code
    aliases = sorted((e[4], e[0], e[2], e[3]) for e in entries if e[1] == "alias")
    for _, _, key, abbr in aliases:
        if key in n or key in c:
            return abbr
    return UNKNOWN


@FAST
@given(lookups_and_sides())
def test_resolution_matches_python(spark, data):
    entries, sides = data
    lookup = spark.createDataFrame(entries or [(0, "full", "zzz", "ZZZ", 0)],
                                   "entryId long, tier string, lookupKey string, abbr string, priority int")
    df = spark.createDataFrame(sides, "n string, c string")
    got = [(r["n"], r["c"], r["code"]) for r in resolve_team(df, "n", "c", TeamLookup.from_table(lookup), "code").collect()]
    assert sorted(got, key=repr) == sorted(((n, c, python_code(entries, n, c)) for n, c in sides), key=repr)


@st.composite
def schedules(draw):
    """Made-up games of one or two teams: several per day, some at the same tip-off, some without an id."""
    from datetime import datetime, timedelta

    rows = []
    gid = 0
    for team in draw(st.sampled_from([["T"], ["T", "U"]])):
        for _ in range(draw(st.integers(1, 40))):
            gid += 1
            day = draw(st.integers(0, 6))
            hour = draw(st.sampled_from([12, 12, 18, 20]))
            game_id = None if draw(st.integers(0, 15)) == 0 else gid
            rows.append(("s", team, game_id, datetime(2020, 1, 1) + timedelta(days=day, hours=hour),
                         draw(st.sampled_from([0, 1, 1, None]))))
    return rows


def python_streaks(rows):
    out = {}
    for team in {r[1] for r in rows}:
        games = sorted((r for r in rows if r[1] == team and r[4] is not None),
                       key=lambda r: (r[3], r[2] is None, r[2] or 0))
        best = {0: 0, 1: 0}
        run, prev = 0, None
        for r in games:
            run = run + 1 if r[4] == prev else 1
            prev = r[4]
            best[r[4]] = max(best[r[4]], run)
        if games:
            out[team] = (len(games), best[1], best[0])
    return out
