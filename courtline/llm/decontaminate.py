"""Find documents that contain items of a test set, allowing for small edits.

A test item may occur with up to ``k`` edits. Cut into ``k + 1`` pieces, at least
one piece is then untouched, so an exact search for all pieces (one automaton
for the whole block of items) misses nothing. Around each hit, the edit distance
of the item to the best matching stretch of the document is computed with
Myers' bit-parallel method, one machine operation per text character and word
of bits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from courtline.llm.rows import keep_rows, map_rows, read, type_of

EDIT_SHARE = 0.05
MIN_ITEM_CHARS = 30
# Items are matched in blocks, one pass over the documents each; this bounds what is broadcast.
BLOCK_CHARS = 4_000_000


def normalised(text: str | None) -> str:
    """Lower case, with single blanks between words."""
    return " ".join((text or "").lower().split())


def best_distance(pattern: str, text: str) -> int:
    """Smallest edit distance of ``pattern`` to any stretch of ``text``."""
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = defaultdict(int)
    for k, char in enumerate(pattern):
        where[char] |= 1 << k
    up, down, distance, best = full, 0, size, size
    for char in text:
        equal = where.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(horizontal | up)), up & horizontal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up, down = full & (fall | ~(vertical | rise)), full & rise & vertical
        best = min(best, distance)
    return best


class ItemFinder:
    """Searches texts for all items of one block at once."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, text) in enumerate(items):
            pieces = int(len(text) * EDIT_SHARE) + 1
            cuts = [len(text) * i // pieces for i in range(pieces + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places[text[start:end]].append((k, end))
        self.pieces = ahocorasick.Automaton()
        for piece, at in places.items():
            self.pieces.add_word(piece, at)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Item ids found in a normalised text, each with its smallest number of edits."""
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for last, places in self.pieces.iter(text):
            for k, end in places:
                size = len(self.items[k][1])
                edits = int(size * EDIT_SHARE)
                start = max(0, last + 1 - end - edits)
                windows[k].append([start, start + size + 2 * edits])
        for k, own in windows.items():
            merged: list[list[int]] = []
            for start, end in sorted(own):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            item, pattern = self.items[k]
            edits = min(best_distance(pattern, text[start:end]) for start, end in merged)
            if edits <= len(pattern) * EDIT_SHARE:
                yield item, edits


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """Distinct normalised items in blocks of bounded size, streamed through the driver."""
    block, size = [], 0
    for item, value in items.select(key, text).distinct().toLocalIterator():
        if len(value := normalised(value)) >= MIN_ITEM_CHARS:
            block.append((item, value))
            size += len(value)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """``key``, ``item_id`` and ``edits`` for each document that contains an item with at most 5% of its characters edited.

    Letter case and the amount of white space do not count. Items under 30
    characters are not searched for, as they occur by chance. Null texts contain
    nothing; repeated documents are all reported; other columns are not read.
    """
    schema = f"`{key}` {type_of(docs, key)}, item_id {type_of(items, item_key)}, edits int"
    found = []
    for block in item_blocks(items, item_key, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared):
            finder = ItemFinder(shared.value)
            return lambda doc, value: [(doc, *hit) for hit in finder.find(normalised(value))]

        found.append(map_rows(docs.select(key, text), make, schema))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def clean_documents(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The rows whose text contains none of the items, with all their columns."""
    for block in item_blocks(items, item_key, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared):
            finder = ItemFinder(shared.value)
            return lambda texts: [next(finder.find(normalised(t)), None) is None for t in texts]

        docs = keep_rows(docs, text, make)
    return docs


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items: training on them would spoil the benchmark."""
    return leaked_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
