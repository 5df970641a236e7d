"""Byte-level BPE: token ids of whole texts, and the texts of token ids.

Long texts are cut into overlapping chunks that are pre-tokenised at the same
time, each from its own start. Two neighbours are stitched at the first
boundary that both found in their overlap: from there on they agree, because
pre-tokenisation only looks ahead. The pieces between stitches are then
encoded one by one. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.rows import map_rows, read, type_of

# The split pattern the rank files were made for: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
CHUNK_THREADS = 2
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_splitter = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _boundaries(text: str, start: int, end: int) -> list[int]:
    """Ends of pre-tokens from ``start``; the last two may be artefacts of the cut at ``end`` and are left out."""
    found = [m.end() for m in _splitter.finditer(text, start, end, concurrent=True)]
    return found if end >= len(text) else found[:-2]


def pieces(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[str]:
    """Cut a text where pre-tokenising the parts gives the same pre-tokens as the whole.

    A stitch must not follow white space, whose pre-tokens depend on the next
    character. Chunks without a common boundary (one endless word) stay joined;
    the joined part is read again after one, two, four ... such chunks, which
    keeps the work linear.
    """
    if len(text) <= chunk:
        yield text
        return
    starts = range(0, len(text), chunk)
    with ThreadPoolExecutor(CHUNK_THREADS) as pool:
        chunks = pool.map(lambda s: _boundaries(text, s, min(len(text), s + chunk + overlap)), starts)
        cut, known, misses = 0, next(chunks), 0
        for start, own in zip(starts[1:], chunks):
            shared = set(own).intersection(b for b in known if b > start)
            stitch = min((b for b in shared if not text[b - 1].isspace() and b < len(text)), default=None)
            if stitch is None:
                misses += 1
                due = misses & (misses - 1) == 0
                known = _boundaries(text, cut, min(len(text), start + chunk + overlap)) if due else []
                continue
            yield text[cut:stitch]
            cut, known, misses = stitch, own, 0
    yield text[cut:]


def encode(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, the token ids of the whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def make():
        bpe = encoding(shared.value)
        return lambda doc, value: [(doc, np.concatenate([bpe.encode_to_numpy(p, disallowed_special=()) for p in pieces(value or "")]))]

    return map_rows(docs.select(F.col(key), F.col(text)), make, f"`{key}` {type_of(docs, key)}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``bytes``, the UTF-8 text that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def make():
        raw = {rank: token for token, rank in shared.value.items()}
        return lambda doc, ids: [(doc, ids, b"".join(map(raw.__getitem__, ids.tolist())))]

    return map_rows(encoded.select(key, "ids"), make, f"`{key}` {type_of(encoded, key)}, ids array<int>, bytes binary")


def tokenised_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document.

    Equal digests over two runs or releases show that tokenisation is unchanged;
    the digest of the decoded bytes equals that of the text.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = read(spark, tables_dir, "documents")
    return decode(encode(docs, rank_file), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
