"""Marked stretches of a text: (kind, start, end) in code points, the end exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def in_order(spans: Iterable[tuple[str, int, int]], kinds: Sequence[str]) -> list[tuple[str, int, int]]:
    """By start, then by the kinds' listed order."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def joined(spans: str) -> Column:
    """A column of spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
