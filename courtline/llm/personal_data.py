"""Find personal data: by pattern, then consistently over each document.

Patterns find e-mail and IP addresses, card and phone numbers. A document often
repeats such a value in another form (a phone number without its country code,
the name part of an address), which no pattern can tell from harmless text. A
skip-chain conditional random field labels these: its nodes are the strings
with digits or an at sign, known numbers in any grouping and the name parts of
known addresses. A chain links neighbours, and strings that repeat or resemble
each other, however far apart, are tied to one shared node. Loopy
message passing then carries a label along the ties.

The field is trained on the whole corpus, with the pattern matches as labels:
node potentials are the labels' frequencies for each shape of string, the
chain's and the ties' are how often two linked strings have equal labels.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.rows import map_rows, read, type_of
from courtline.llm.spans import SPANS, count_of, in_order, joined
from courtline.session import stored

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
MENTION = re.compile(r"[0-9@][A-Za-z0-9._%+@-]*")
# Digits that gaps of up to three signs group, and what must not stand before and after a known number.
GROUPED_DIGITS = re.compile(r"[0-9](?:[\x20().-]{0,3}[0-9]){6,}")
BEFORE_NUMBER = LOCAL_PART | {"@"}
AFTER_NUMBER = re.compile(r"[A-Za-z0-9_@%]|[.-][A-Za-z0-9]")
WORD = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]*[A-Za-z0-9])?")
# Name parts that stand for an office and are common words in a text.
OFFICES = frozenset("""abuse accounts admin administrator billing careers contact customer editor enquiries feedback hello
    helpdesk inquiries marketing media membership newsletter noreply office orders postmaster press privacy reception
    sales security service services subscribe support webmaster""".split())

TIE_DIGITS = 7
MAX_DIGITS = 19
TIE_LETTERS = 5
MESSAGE_ROUNDS = 8
MIN_PROBABILITY = 0.5
MENTIONS = "array<struct<start:int,end:int,label:int,shape:int,ties:array<string>>>"


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                end = domain.end()
                yield "email", start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each pattern that do not overlap others of their kind."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return found


def _ties(value: str) -> list[str]:
    """What a string shares with others that name the same thing."""
    name = value.partition("@")[0].lower().strip(".-_+%")
    digits = "".join(DIGITS.findall(value))
    return ([f"t{name}"] if len(name) >= TIE_LETTERS else []) + ([f"d{digits[-TIE_DIGITS:]}"] if len(digits) >= TIE_DIGITS else [])


def _shape(value: str) -> int:
    """One of 64 classes: how many digits, whether letters, an at sign or separators occur."""
    digits = min(7, sum(map(len, DIGITS.findall(value))) // 2)
    return digits * 8 + 4 * any(c.isalpha() for c in value) + 2 * ("@" in value) + any(c in "-. ()" for c in value)


def _numbers_again(text: str, numbers: set[str]) -> Iterator[tuple[int, int]]:
    """Where known numbers stand by their last digits, with any more of them that stands before, however they are grouped.

    The text is read once, however many numbers there are.
    """
    by_end: dict[str, list[str]] = defaultdict(list)
    for number in sorted(numbers):
        by_end[number[-TIE_DIGITS:]].append(number)
    for m in GROUPED_DIGITS.finditer(text) if numbers else ():
        places = [m.start() + i for i, c in enumerate(m[0]) if c.isdecimal()]
        digits = "".join(text[i] for i in places)
        for k in range(len(digits) - TIE_DIGITS + 1):
            last = places[k + TIE_DIGITS - 1] + 1
            for number in by_end.get(digits[k:k + TIE_DIGITS], ()):
                if AFTER_NUMBER.match(text, last):
                    break
                more = len(os.path.commonprefix([digits[max(0, k - MAX_DIGITS):k][::-1], number[:-TIE_DIGITS][::-1]]))
                starts = (places[j] for j in range(k - more, k + 1))
                start = next((s - signs for s in starts for signs in (2, 1, 0)
                              if s >= signs and not text[s - signs:s].strip("+(") and (s == signs or text[s - signs - 1] not in BEFORE_NUMBER)), None)
                if start is not None:
                    yield start, last


def repeats(text: str, base: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Where numbers and name parts of addresses that a pattern found stand again, outside the matches and each other."""
    numbers = {"".join(DIGITS.findall(text[s:e])) for kind, s, e in base if kind in ("card", "phone")}
    names = {text[s:e].partition("@")[0].lower().strip(".-_+%") for kind, s, e in base if kind == "email"} - OFFICES
    found = [(s + (text[s] == "(" and ")" not in text[s:e]), e) for s, e in _numbers_again(text, numbers)]
    if names := {name for name in names if len(name) >= TIE_LETTERS}:
        found += [m.span() for m in WORD.finditer(text) if m[0].lower() in names]
    own, end, taken, k = [], 0, sorted((s, e) for _, s, e in base), 0
    for s, e in sorted(found, key=lambda span: (span[0], -span[1])):
        while k < len(taken) and taken[k][1] <= s:
            k += 1
        if s >= end and not any(a < e and s < b for a, b in taken[k:k + len(KINDS)]):
            own.append((s, e))
            end = e
    return own


def mentions(text: str, base: list[tuple[str, int, int]]) -> list[tuple[int, int, int, int, list[str]]]:
    """Pattern matches, their repeats, and all other strings with a digit or an at sign, in the order of the text."""
    found, end = [], 0
    taken = sorted([(s, e, kind) for kind, s, e in base] + [(s, e, "none") for s, e in repeats(text, base)])
    nodes = [(s, e, LABELS.index(kind)) for s, e, kind in taken]
    k = 0
    for m in MENTION.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        end = m.end()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if not any(s < end and start < e for s, e, _ in taken[k:k + len(KINDS)]):
            nodes.append((start, end, 0))
    for start, end, label in sorted(nodes):
        value = text[start:end]
        found.append((start, end, label, _shape(value), _ties(value)))
    return found


def _smoothed(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=-1, keepdims=True))


def train(marked: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log potentials of shapes (64 x labels), of chain neighbours and of ties (labels x labels each).

    Counted over all documents; the tables that reach the driver have a fixed size.
    """
    n = len(LABELS)
    shapes, chain, ties = np.zeros((64, n)), np.zeros((n, n)), np.zeros((n, n))
    node = marked.select(F.explode("mentions").alias("m"))
    for r in node.groupBy("m.shape", "m.label").count().collect():
        shapes[r["shape"], r["label"]] = r["count"]
    # No pattern matches a word without digits and at sign, so its shape says nothing: ties and neighbours decide.
    shapes[[shape for shape in range(8) if not shape & 2]] = 0
    pairs = F.expr("transform(slice(mentions, 2, size(mentions)), (m, i) -> struct(mentions[i].label AS a, m.label AS b))")
    for r in marked.where(F.size("mentions") > 1).select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").count().collect():
        chain[r["a"], r["b"]] = r["count"]
    tied = marked.select("row", F.explode("mentions").alias("m")).select("row", "m.label", F.explode("m.ties").alias("tie"))
    per_tie = tied.groupBy("row", "tie").agg(*(F.sum((F.col("label") == i).cast("long")).alias(f"n{i}") for i in range(n)))
    sums = per_tie.where("+".join(f"n{i}" for i in range(n)) + " > 1").agg(
        *(F.sum(F.col(f"n{a}") * (F.col(f"n{b}") - int(a == b))).alias(f"s{a}_{b}") for a in range(1, n) for b in range(1, n))).first()
    for a in range(1, n):
        for b in range(1, n):
            ties[a, b] = sums[f"s{a}_{b}"] or 0
    # Unlabelled repeats are what the field has to decide, so they say nothing about ties: none is tied to none.
    ties[0, 0] = max(1.0, ties.sum())
    return _smoothed(shapes), _smoothed(chain + chain.T), _smoothed(ties + ties.T)


def label_probabilities(nodes: list[dict], shapes: np.ndarray, chain: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Marginals by loopy belief propagation; a tie is a node of its own, so repeats cost linear time."""
    n, fixed = len(nodes), np.array([m["label"] for m in nodes])
    own = shapes[[m["shape"] for m in nodes]].copy()
    known = fixed > 0
    own[known] = -50.0
    own[known, fixed[known]] = 0.0
    groups: dict[str, list[int]] = defaultdict(list)
    for i, m in enumerate(nodes):
        for tie in m["ties"]:
            groups[tie].append(i)
    hubs = [g for g in groups.values() if len(g) > 1]
    node = np.array([i for g in hubs for i in g], dtype=int)
    hub = np.repeat(np.arange(len(hubs)), [len(g) for g in hubs]) if hubs else np.zeros(0, int)
    to_node, right, left = np.zeros((len(node), len(LABELS))), np.zeros_like(own), np.zeros_like(own)

    def passed(message: np.ndarray, potential: np.ndarray) -> np.ndarray:
        out = np.logaddexp.reduce(message[:, :, None] + potential[None], axis=1)
        return out - np.logaddexp.reduce(out, axis=1)[:, None]

    for _ in range(MESSAGE_ROUNDS):
        belief = own + right + left
        np.add.at(belief, node, to_node)
        to_hub = passed(belief[node] - to_node, ties)
        at_hub = np.zeros((len(hubs), len(LABELS)))
        np.add.at(at_hub, hub, to_hub)
        to_node = passed(at_hub[hub] - to_hub, ties) if len(node) else to_node
        right[1:], left[:-1] = passed((belief - left)[:-1], chain), passed((belief - right)[1:], chain)
    belief = own + right + left
    np.add.at(belief, node, to_node)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``base`` (pattern spans) and ``spans`` (those and the field's own) for every row.

    A null text counts as empty and has no spans. Repeated rows are scanned and
    returned each on their own; other columns are not read.
    """
    fields = ("start", "end", "label", "shape", "ties")

    def mark(doc, value):
        base = in_order(pattern_spans(value or ""), KINDS)
        return [(doc, [dict(zip(("kind", "start", "end"), s)) for s in base],
                 [dict(zip(fields, m)) for m in mentions(value or "", base)])]

    marked = map_rows(docs.select(key, text), lambda: mark, f"`{key}` {type_of(docs, key)}, base {SPANS}, mentions {MENTIONS}")
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    weights = train(marked)

    def extend(doc, base, nodes):
        spans = [(s["kind"], s["start"], s["end"]) for s in base]
        if spans and len(nodes) > len(spans):  # without a known label there is nothing to carry along the ties
            chances = label_probabilities(nodes, *weights)
            for m, chance in zip(nodes, chances):
                if m["label"] == 0 and chance[0] < 1 - MIN_PROBABILITY:
                    spans.append((LABELS[1 + int(chance[1:].argmax())], m["start"], m["end"]))
        return [(doc, base, [dict(zip(("kind", "start", "end"), s)) for s in in_order(spans, KINDS)])]

    return map_rows(marked.select(key, "base", "mentions"), lambda: extend, f"`{key}` {type_of(docs, key)}, base {SPANS}, spans {SPANS}")


def personal_data_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document, to mask before training."""
    return scan(read(spark, tables_dir, "documents")).select(
        "doc_id",
        *(count_of("base", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
