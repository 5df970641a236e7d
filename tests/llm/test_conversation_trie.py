"""Invented conversations, compared with a trie that is built turn by turn in a dictionary."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from courtline.llm import conversation_trie

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, node string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    below = defaultdict(set)
    for node in members:
        if node:
            below[node[:-1]].add(node)

    def totals(node):
        words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        parts = [totals(c) for c in below[node]]
        return sum(p[0] for p in parts) or 1, (len(members[node]) - 1) * words + sum(p[1] for p in parts)

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below[node]), *totals(node),
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()}


def rows_of(spark, conversations, batches):
    df = spark.createDataFrame([(c, t, "x", 7) for c, t in conversations], TURNS)
    out = conversation_trie.shared_openings(df, batches)
    assert out.columns == COLUMNS
    return [tuple(r) for r in out.collect()]


@pytest.mark.parametrize("batches, seed", [(1, 1), (3, 2)])
def test_openings_equal_brute_force(spark, batches, seed):
    rng = random.Random(seed)
    texts = ["yes", "no", "tell me  more", "", None]
    made = [(k, [(rng.choice(["user", "bot", None]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]) for k in range(150)]
    common = [("user", "hello there"), ("bot", "hi"), ("user", "a b c")]
    made += [(k, common) for k in range(200, 260)] + [(k, common + made[k - 300][1]) for k in range(300, 420)]
    made += [(500, None), (501, common * 40), (502, common * 40 + [("bot", "end")]), (503, common * 25)]
    made += [(70_000 * k, common) for k in range(10, 15)]
    got = rows_of(spark, made, batches)
    assert len(got) == len(set(got))
    assert set(got) == brute_force(made)


def test_no_conversations_and_no_turns(spark):
    assert rows_of(spark, [], 2) == []
    assert set(rows_of(spark, [(4, []), (3, None)], 2)) == brute_force([(4, []), (3, [])])
    assert rows_of(spark, [(None, [("user", "hi")])], 2) == []


def test_depths_searched_first(spark):
    from pyspark.sql import functions as F
    got = spark.range(1).select(*[conversation_trie.fattest(F.lit(a), F.lit(b)).alias(f"{a}_{b}") for a in range(20) for b in range(a + 1, 21)]).first()
    for name, value in got.asDict().items():
        a, b = map(int, name.split("_"))
        assert value == max(range(a + 1, b + 1), key=lambda x: x & -x)
