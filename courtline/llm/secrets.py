"""Find credentials in texts: by pattern, and by how badly they compress.

Patterns catch assignments, access keys and long hexadecimal strings. What
they miss is judged by novelty: a string that stands near a sensitive word is
compressed with zstandard, primed with common identifiers and with the text
around it. Words, and names that repeat, cost a few bytes then; a random key costs
nearly its full length, as copies of itself are left out, and is reported as ``novel``.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.rows import map_rows, read, type_of
from courtline.llm.spans import SPANS, count_of, in_order, joined

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_MIN_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Words joined as identifiers are, with digits only at the end.
NAME = re.compile(r"(?:[A-Z]?[a-z]|[_-])++[0-9]*")
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|auth|credential|private|bearer|login|signature", re.IGNORECASE)
SENSITIVE_CHARS = 64
SURROUNDING_CHARS = 1024
MIN_BYTES_PER_CHAR = 0.75

# Common identifiers and words of configuration files and source code.
IDENTIFIERS = """
access account address admin algorithm api application args array async auth authorization aws base64 basic bearer
bool bucket buffer build bytes cache callback certificate char class client cloud code config connection const
container content context cookie copy count create credentials data database date debug default define delete
description dev development digest dict directory docker domain else email enabled encoding endpoint environment
error example export false field file filename float format from function github hash header headers host hostname
http https identifier import index input instance int integer interface internal issuer item json key length level
license limit list local localhost location logger login main map master message metadata method model module name
namespace new node none null number object offset online option order origin output package parameter params parent
parse password path pattern port prefix private process production profile project property protocol provider proxy
public query random read region release remote request required resource response result return root schema script
secret security self server service session settings signature size source start state static status storage string
struct system table target test text time timeout timestamp title token true type undefined update url user username
uuid value variable version void window write xml yaml
"""


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each pattern that do not overlap others of their kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN_CHARS]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def marginal_bytes(candidate: str, before: str, after: str) -> int:
    """Compressed bytes that a string adds to identifiers and the text around it."""
    if not NAME.fullmatch(candidate):
        before, after = before.replace(candidate, ""), after.replace(candidate, "")
    primer = " ".join(IDENTIFIERS.split()) + after + before
    known = zstandard.ZstdCompressionDict(primer.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches covered by spans, in order, without overlaps."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def novel_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Incompressible strings near a sensitive word, outside the spans found already."""
    found, taken = [], deque(merged((s, e) for _, s, e in known))
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while taken and taken[0][1] <= start:
            taken.popleft()
        if taken and taken[0][0] < end:
            continue
        if not (SENSITIVE.search(text, max(0, start - SENSITIVE_CHARS), start) or SENSITIVE.search(text, end, end + SENSITIVE_CHARS)):
            continue
        before, after = text[max(0, start - SURROUNDING_CHARS):start], text[end:end + SURROUNDING_CHARS]
        if marginal_bytes(m[0], before, after) >= MIN_BYTES_PER_CHAR * (end - start):
            found.append(("novel", start, end))
    return found


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``base`` (pattern spans) and ``spans`` (those and the novel ones) for every row.

    A null text counts as empty and has no spans. Repeated rows are scanned and
    returned each on their own; other columns are not read.
    """
    def call(doc, value):
        base = pattern_spans(value or "")
        return [(doc, *([dict(zip(("kind", "start", "end"), s)) for s in in_order(spans, KINDS)]
                        for spans in (base, base + novel_spans(value or "", base))))]

    return map_rows(docs.select(key, text), lambda: call, f"`{key}` {type_of(docs, key)}, base {SPANS}, spans {SPANS}")


def secrets_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of credentials in every document, to redact or drop before training."""
    return scan(read(spark, tables_dir, "documents")).select(
        "doc_id",
        *(count_of("base", kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        count_of("spans", "novel").alias("n_novel"),
    )
