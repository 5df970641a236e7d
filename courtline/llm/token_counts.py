"""Token counts of whole texts, remembered by content and tokenizer.

Counts are kept in a Parquet folder under two digests: that of the text and
that of the tokenizer (its definition and the library's version). A run joins
its texts to the stored counts, encodes each distinct text that has none, and
appends the new counts. Byte-level tokenizers keep every character, so the only
normal form that never changes a count is the text itself, a null being empty.

Texts are encoded without begin or end tokens and without truncation; a special
token's string inside a text counts as that token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from courtline.llm.byte_bpe import pieces
from courtline.llm.rows import map_rows, read
from courtline.session import new_run_dir, stored

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 64
COUNTS = "digest binary, n_tokens long, tokenizer string"

# The split pattern of byte-level tokenizers within the first 256 code points: contractions, letters, numbers, signs, white space.
LETTERS, NUMBERS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+"
                         f"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+").findall


def version_of(definition: str) -> str:
    """Digest under which the counts of a tokenizer are kept; a new library version counts anew."""
    return hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()


class WordCounts(dict):
    """Token counts of Latin words, each encoded when first met; a full memory keeps the words it has."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.alphabet = {k: ByteLevel(False, use_regex=False).pre_tokenize_str(chr(k))[0][0] for k in range(1, 256)} | {0: "\u0100"}

    def __missing__(self, word: str) -> int:
        count = len(self.model.tokenize(word.translate(self.alphabet)))
        if len(self) < REMEMBERED and len(word) <= REMEMBERED_CHARS:
            self[word] = count
        return count


def counter(definition: str) -> Callable[[str], int]:
    """Function that counts the tokens of a text.

    Plain byte-level tokenizers never join characters across the words of their
    split pattern. For them a text is read in pieces that split like the whole,
    which bounds memory, and each distinct word of Latin text is encoded once
    while it is remembered. Other tokenizers and scripts take the texts as they are.
    """
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(definition)
    split, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
    special = re.compile("(" + "|".join(re.escape(t["content"]) for t in added) + ")") if added else None
    words = WordCounts(tokenizer)

    def whole(text: str) -> int:
        return len(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])

    def by_words(piece: str) -> int:
        try:
            piece.encode("latin-1")
        except UnicodeEncodeError:
            return whole(piece)
        return sum(map(words.__getitem__, LATIN_WORDS(piece)))

    def by_pieces(text: str) -> int:
        parts = special.split(text) if special else [text]
        return len(parts) // 2 + sum(by_words(piece) for part in parts[::2] for piece in pieces(part))

    plain = (spec["normalizer"] is None and spec["model"]["type"] == "BPE" and not spec["model"]["dropout"]
             and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
             and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added))
    return by_pieces if plain else whole


def known_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer; runs that appended the same text at the same time count once."""
    spark.createDataFrame([], COUNTS).write.partitionBy("tokenizer").mode("append").parquet(cache_dir)  # makes the folder if it is new
    rows = spark.read.schema(COUNTS).parquet(cache_dir).where(F.col("tokenizer") == version)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def with_token_counts(docs: DataFrame, tokenizer_file: str, cache_dir: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """The rows of ``docs`` with the token count of their text in the column ``count``, replaced if there is one.

    Null and empty texts have no tokens; repeated rows stay. Texts travel between
    tasks only if they have no stored count, and copies are reduced to one in
    each task before that.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = version_of(definition)
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    texts = docs.select(digest.alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    missing = stored(texts.select("digest").distinct().join(known_counts(spark, cache_dir, version), "digest", "left_anti"), "texts-to-count")
    new = texts.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")

    def make():
        tokens = counter(definition)
        return lambda key, value: [(key, tokens(value))]

    counted = map_rows(new.select("digest", "text"), make, "digest binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.partitionBy("tokenizer").mode("append").parquet(cache_dir)
    counts = known_counts(spark, cache_dir, version).select(F.col("digest").alias("_counted"), F.col("n_tokens").alias("_tokens"))
    kept = docs.select(F.struct(*[docs[c] for c in docs.columns if c != count]).alias("row"), digest.alias("digest"))
    return kept.join(counts, F.col("digest") == F.col("_counted"), "left").select("row.*", F.col("_tokens").alias(count))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    Without ``cache_dir`` the counts are kept in a fresh folder of this run alone.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = with_token_counts(sized, tokenizer_file, cache_dir or new_run_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
