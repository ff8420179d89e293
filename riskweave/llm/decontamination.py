"""Finds benchmark items that were copied into documents, also with edits.

A copy keeps most words of its item, so it has at least one of the item's rarest
words: with a similarity of 0.8, one of its rarest fifth and one more. Passages
of the documents meet items only on these seeds. Longer seeds would miss copies
with a word added here and there, which breaks every sequence. Meetings with too
few words in common to be a copy are left at once; the others are scored by a
Smith-Waterman alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import add_columns, free_name
from riskweave.session import cut_lineage

MIN_SIMILARITY = 0.8

# Items are handled in blocks of at most this many items and characters, each broadcast on its own, so the benchmark
# may have any size. A longer item is a block of its own.
BLOCK_ITEMS, BLOCK_CHARS = 200_000, 32_000_000

# Long documents are searched in passages of this many words, which overlap by the widest copy.
PASSAGE_WORDS = 1000

# Costs of a changed, added or missing word; an equal word earns 1.
_CHANGED, _GAP = 0.25, 0.25

SCHEMA = "leaks array<struct<item_id:bigint,similarity:double,first_word:bigint>>"

# ASCII marks and control characters separate words.
_MARKS_TO_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_MARKS_TO_SPACES).split()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for each start and size, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class BenchmarkIndex:
    """Words of benchmark items by number, and for each word the items that have it as a seed."""

    items: list[tuple[int, str]]
    min_similarity: float = MIN_SIMILARITY
    words: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self):
        texts = [[self.words.setdefault(w, len(self.words) + 1) for w in _words(text)] for _, text in self.items]
        self.items = [item_id for item_id, _ in self.items]
        self.sizes = np.array([*map(len, texts)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.numbers = np.fromiter((w for text in texts for w in text), np.int32, int(self.sizes.sum()))
        # So many words of an item are equal in any copy; one more than the others always meets one of them.
        self.needed = np.ceil(self.min_similarity * self.sizes - 1e-9).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), self.sizes)
        by_rarity = np.lexsort((self.numbers, np.bincount(self.numbers, minlength=1)[self.numbers], owner))
        n_seeds = np.minimum(self.sizes - self.needed + 1, self.sizes)
        seeds = by_rarity[_ranges(self.starts, n_seeds)]
        pairs = np.unique(np.stack([self.numbers[seeds], owner[seeds]]), axis=1)
        self.seed_items = pairs[1]
        self.seed_starts = np.searchsorted(pairs[0], np.arange(len(self.words) + 2))
        # Added words cost least, so the widest copy is an item with as many of them as its similarity allows.
        self.reach = int(self.sizes.max(initial=0) * (1 + (1 - self.min_similarity) / _GAP)) + 1

    def text(self, item: int) -> np.ndarray:
        return self.numbers[self.starts[item] : self.starts[item] + self.sizes[item]]

    def candidates(self, passage: np.ndarray) -> np.ndarray:
        """Items with a seed in ``passage`` that have enough of their words there for a copy."""
        present = np.zeros(len(self.words) + 1, bool)
        present[passage] = True
        present[0] = False
        seen = np.flatnonzero(present)
        first = self.seed_starts[seen]
        items = np.unique(self.seed_items[_ranges(first, self.seed_starts[seen + 1] - first)])
        if not len(items):
            return items
        sizes = self.sizes[items]
        found = np.add.reduceat(present[self.numbers[_ranges(self.starts[items], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
        return items[found >= self.needed[items]]

    def leaks(self, text: str | None) -> list[dict]:
        """Items of which ``text`` holds a copy, with the best copy of each."""
        numbers = np.array([*map(self.words.get, _words(text), repeat(0))], np.int64)
        best = {}
        step = max(PASSAGE_WORDS, self.reach)
        for begin in range(0, len(numbers), step):
            passage = numbers[begin : begin + step + self.reach]
            for item in self.candidates(passage).tolist():
                words = self.text(item)
                score, end = aligned(words, passage)
                if score >= self.min_similarity and score > best.get(item, (0, 0))[0]:
                    # Read backwards from its end, the same copy ends where it starts.
                    best[item] = score, begin + end - aligned(words[::-1], passage[:end][::-1])[1]
        return [{"item_id": self.items[i], "similarity": score, "first_word": first} for i, (score, first) in sorted(best.items())]


def aligned(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of the best local alignment, divided by the length of ``item``, and its end in ``passage``.

    The best score in a row after gaps in it is a running maximum, so each row is computed at once.
    """
    slope = _GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1.0, -_CHANGED)
        row = np.maximum(row - _GAP, 0)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / len(item), end


def item_blocks(items: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """``items`` in blocks that are small enough to broadcast."""
    block, chars = [], 0
    for item in items:
        if block and (len(block) == BLOCK_ITEMS or chars + len(item[1]) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(item)
        chars += len(item[1])
    if block:
        yield block


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, column: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (item_id, text) that each whole text contains a copy of.

    Case and punctuation are ignored. The similarity is 1 for an exact copy, and
    ``first_word`` is the position of its first word. Items of any length are
    found, so an item of one word is found wherever that word stands. NULL texts
    and texts without a word never match, on either side. Repeated rows are each
    examined; without items, every list is empty.

    A benchmark of several blocks takes one pass over the documents for each, so
    that a task never holds more than one block.
    """
    items = ((row[0], row[1]) for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator())
    earlier = free_name(docs, "earlier_leaks")
    out = None
    for block in item_blocks(items):
        rows = docs if out is None else cut_lineage(out).withColumnRenamed("leaks", earlier)
        found = add_columns(rows, _leak_finder(docs, BenchmarkIndex(sorted(block), min_similarity)), SCHEMA, column)
        out = found if out is None else found.withColumn("leaks", F.concat(earlier, "leaks")).drop(earlier)
    return docs.withColumn("leaks", F.from_json(F.lit("[]"), SCHEMA.removeprefix("leaks "))) if out is None else out


def _leak_finder(docs: DataFrame, index: BenchmarkIndex):
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            leaks = [shared.value.leaks(text.as_py()) for text in batch]
            yield pa.StructArray.from_arrays([pa.array(leaks, kind)], ["leaks"])

    return run
