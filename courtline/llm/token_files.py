"""Token ids of a corpus as compressed binary files with random access.

Documents are tokenised in ascending order of their key and written in shards.
Each shard is compressed as a grammar (Re-Pair): pairs of ids that occur often
are replaced by new symbols, round after round, and the shard keeps the rules
and how many ids each symbol stands for. No pair crosses the end of a document,
so a document is decoded from its own symbols alone.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from courtline.llm.files import new_file, open_file, spread
from courtline.llm.rows import read
from courtline.session import new_run_dir, stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARD_TOKENS = 1 << 22
PAIR_ROUNDS = 4
PAIRS_PER_ROUND = 4000
MIN_PAIR_COUNT = 16
MAX_SYMBOLS = 1 << 16
HASH_BITS = 20
REMEMBERED = 400_000
REMEMBERED_CHARS = 64
MAGIC = b"TOKGRAM1"

# Words whose normal form is their lower case, and how they fall apart: contractions, letters, single digits, signs.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
PLAIN_PART = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+")


class Remembered(dict):
    """Ids of strings, each encoded when first asked for; long strings are not kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, value: str) -> bytes:
        ids = self.encode(value)
        if len(value) <= REMEMBERED_CHARS:
            self[value] = ids
        return ids


class WordTokenizer:
    """Encodes whole texts, each distinct word once while it is remembered.

    The tokenizer drops white space and never joins characters across it, so
    the ids of a text are those of its words in turn. Words of plain Latin
    letters, digits and signs are split here the way its pre-tokeniser does, and
    its model encodes each distinct part; all other words go through it whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words, self.parts = Remembered(self._word), Remembered(self._part)
        latin = [c for c in map(chr, range(0x21, 0x180)) if PLAIN_WORD.fullmatch(c)]
        self.alphabet = {ord(c): ByteLevel(False, use_regex=False).pre_tokenize_str(c)[0][0] for c in latin}

    def _part(self, part: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(part.translate(self.alphabet))]).tobytes()

    def _word(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word) and "<|" not in word:
            if word.isalpha():
                return self.parts[word.lower()]
            return b"".join(map(self.parts.__getitem__, PLAIN_PART.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of the text as unsigned 32-bit integers."""
        for known in (self.words, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, whose remembered words serve all its tasks."""
    return WordTokenizer(definition)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (left, right) of a grammar for ``ids``; rule k defines symbol ``first_symbol + k``.

    Each round counts all adjacent pairs by a hash, takes the most frequent ones
    and replaces their occurrences from left to right.
    """
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    for _ in range(PAIR_ROUNDS):
        room = min(PAIRS_PER_ROUND, MAX_SYMBOLS - first_symbol - len(rules))
        if len(symbols) < 2 or room <= 0:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slots = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        ends = np.flatnonzero(symbols == END_ID)
        slots[ends[ends < len(slots)]] = slots[ends[ends > 0] - 1] = 1 << HASH_BITS
        counts = np.bincount(slots, minlength=(1 << HASH_BITS) + 1)[:-1]
        top = np.argpartition(-counts, min(room, len(counts) - 1))[:room]
        top = top[counts[top] >= MIN_PAIR_COUNT]
        if not len(top):
            break
        rule_of = np.full((1 << HASH_BITS) + 1, -1, np.int32)
        rule_of[top] = np.arange(len(top))
        rule = rule_of[slots]
        at = np.flatnonzero(rule >= 0)
        # A slot may mix several pairs: its rule is the pair seen last, and only that pair is replaced.
        chosen = np.zeros(len(top), np.uint64)
        chosen[rule[at]] = pairs[at]
        at = at[pairs[at] == chosen[rule[at]]]
        # Of overlapping occurrences, every other one is replaced.
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - run_start) % 2 == 0]
        symbols[at] = first_symbol + len(rules) + rule[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)])
    return symbols, rules


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule's symbol stands for; rules only name earlier symbols."""
    lengths = np.ones(len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist()):
        lengths[k] = sum(1 if s < first_symbol else lengths[s - first_symbol] for s in (left, right))
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    symbols = symbols.astype(np.uint32)
    while (compound := symbols >= first_symbol).any():
        widths = 1 + compound
        starts = np.cumsum(widths) - widths
        wider = np.repeat(symbols, widths)
        pairs = rules[symbols[compound] - first_symbol]
        wider[starts[compound]], wider[starts[compound] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def write_shard(out, keys: list[int | None], lengths: list[int], ids: np.ndarray, first_symbol: int) -> None:
    """Header, keys, token starts, symbol starts, rules, expansion lengths, then the symbols."""
    symbols, rules = compress(ids, first_symbol)
    expansions, final = expansion_lengths(rules, first_symbol), np.cumsum(lengths)
    widths = np.concatenate([np.ones(first_symbol, np.int64), expansions])
    ends = np.searchsorted(np.cumsum(widths[symbols]), final) + 1
    parts = {"keys": np.array([k or 0 for k in keys], "<i8"), "null_keys": np.array([k is None for k in keys], "u1"),
             "token_starts": np.concatenate([[0], final]).astype("<i8"), "symbol_starts": np.concatenate([[0], ends]).astype("<i8"),
             "rules": rules.astype("<u4"), "expansions": expansions.astype("<u4"),
             "symbols": symbols.astype("<u2" if first_symbol + len(rules) <= MAX_SYMBOLS else "<u4")}
    head = json.dumps({"first_symbol": first_symbol, "parts": [[n, p.dtype.str, list(p.shape)] for n, p in parts.items()]}).encode()
    out.write(MAGIC + len(head).to_bytes(4, "little") + head)
    for part in parts.values():
        out.write(part.tobytes())


class Shard:
    """An open token file; ``document(k)`` reads and decodes only the k-th document."""

    def __init__(self, path: str):
        self.file = open_file(path)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        head = json.loads(self.file.read(int.from_bytes(self.file.read(4), "little")))
        self.first_symbol = head["first_symbol"]
        for name, kind, shape in head["parts"][:-1]:
            size = int(np.prod(shape)) * np.dtype(kind).itemsize
            setattr(self, name, np.frombuffer(self.file.read(size), kind).reshape(shape))
        self.kind, self.start = np.dtype(head["parts"][-1][1]), self.file.tell()

    def __len__(self) -> int:
        return len(self.keys)

    def documents(self, first: int, end: int) -> list[np.ndarray]:
        """Ids of the documents from ``first`` to before ``end``, decoded in one go."""
        begin, stop = int(self.symbol_starts[first]), int(self.symbol_starts[end])
        self.file.seek(self.start + begin * self.kind.itemsize)
        symbols = np.frombuffer(self.file.read((stop - begin) * self.kind.itemsize), self.kind)
        ids = expand(symbols, self.rules, self.first_symbol)
        return np.split(ids, self.token_starts[first + 1:end] - self.token_starts[first])

    def document(self, k: int) -> np.ndarray:
        return self.documents(k, k + 1)[0]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Write all documents' ids in ascending ``doc_id`` order; returns the list of finished files.

    The list has ``part`` and ``number`` (the files' order), ``file`` and
    ``tokens``. A null text gives only the end id; rows with a null key come
    first and repeated rows are all written. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = docs.sparkSession.sparkContext.broadcast(lines.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(definition.value)
        first_symbol = tokenizer.tokenizer.get_vocab_size()
        end = array("I", [END_ID]).tobytes()
        part, written = TaskContext.get().partitionId(), []
        keys, lengths, ids = [], [], bytearray()

        def flush():
            path, out = new_file(folder, ".tok")
            with out:
                write_shard(out, keys, lengths, np.frombuffer(bytes(ids), np.uint32), first_symbol)
            written.append((part, len(written), path, len(ids) // 4))
            keys.clear(), lengths.clear(), ids.clear()

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = tokenizer.ids(text.as_py() or "") + end
                keys.append(key), lengths.append(len(own) // 4)
                ids += own
                if len(ids) >= 4 * SHARD_TOKENS:
                    flush()
        if keys:
            flush()
        names, types = ("part", "number", "file", "tokens"), (pa.int32(), pa.int32(), pa.string(), pa.int64())
        columns = zip(*written) if written else [[] for _ in names]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, "part int, number int, file string, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in the whole corpus) and ``ids`` of every document in the files."""
    # Totals of parts are summed first, so that the one ordered pass over everything sees a row per part.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    own = F.sum("tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("tokens")
    placed = files.select("part", "file", own.alias("own")).join(before, "part").select("file", (F.col("before") + F.col("own")).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(path)
                for first in range(0, len(shard), 256):
                    some = range(first, min(len(shard), first + 256))
                    keys = pa.array(shard.keys[some.start:some.stop], pa.int64(), mask=shard.null_keys[some.start:some.stop].astype(bool))
                    yield pa.record_batch([keys, pa.array(shard.token_starts[some.start:some.stop] + at, pa.int64()),
                                           pa.array([ids.astype("<u4").tobytes() for ids in shard.documents(some.start, some.stop)], pa.binary())],
                                          names=["doc_id", "start", "ids"])

    return spread(placed, "file").mapInArrow(run, "doc_id long, start long, ids binary")


def tokenised_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token files for training, then list from the files where each document lies.

    ``ids_crc32`` is the checksum of a document's ids as little-endian unsigned
    32-bit integers, its end id included.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(read(spark, tables_dir, "documents"), out_dir or new_run_dir(spark, "tokens"), tokenizer_file)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
