"""Near-duplicate groups by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits are linked, and linked documents form groups.

Pairs are found by the pigeonhole principle. The fingerprint is cut into
``max_distance + 2`` blocks, so two fingerprints within the distance agree on at
least two blocks. Fingerprints are therefore gathered by every pair of blocks
and compared only with those that share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import add_columns, free_name, map_batches
from riskweave.operators.graph import smallest_in_component
from riskweave.session import cut_lineage

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# A gathering with more fingerprints than this is compared in parts, every part with every other.
PART_SIZE = 10_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``; zero if it has no words.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    shorter than one shingle counts as a single shingle. A bit is set if more
    than half of the shingles' XXH64 hashes have it set.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8)
        counts += np.unpackbits(part.reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with their fingerprint as a signed 64-bit integer column ``simhash``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words) for text in batch], np.uint64)
            yield pa.StructArray.from_arrays([pa.array(values.view(np.int64))], ["simhash"])

    return add_columns(docs, run, "simhash bigint", column)


def _block_keys(value: Column, max_distance: int) -> Column:
    """One key for every pair of blocks: the number of the pair and the bits of the other blocks cleared."""
    n = max_distance + 2
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    keys = [
        F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(signed(masks[a] | masks[b]))).alias("bits"))
        for i, (a, b) in enumerate(combinations(range(n), 2))
    ]
    return F.array(*keys)


def _near(a: np.ndarray, b: np.ndarray | np.int64, max_distance: int) -> np.ndarray:
    """Whether 64-bit values differ in at most ``max_distance`` bits; counted unsigned, since signed counts drop the sign."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance


def _links_within(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect ``values`` just as all pairs within the distance do: one per value reached.

    The search goes from value to value and leaves out those already reached.
    """
    links, left = [], values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = _near(left, value, max_distance)
            if near.any():
                links += [(int(value), int(other)) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (u, v) of the distinct values in ``simhash`` that connect all values within ``max_distance`` bits.

    The values that share two blocks are gathered. Larger gatherings are split
    into parts and every two parts meet in a task of their own, so no task
    holds more than two parts.
    """
    keyed = distinct.select("simhash", F.explode(_block_keys(F.col("simhash"), max_distance)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    shared = keyed.join(sizes, "key")
    n_parts = F.ceil(F.col("n") / PART_SIZE).cast("int")
    own = F.pmod(F.xxhash64("simhash"), n_parts).cast("int")
    shared = shared.select("simhash", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other"))
    cell = F.struct("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    cells = shared.select(F.xxhash64(cell).alias("cell"), "simhash").repartition("cell").sortWithinPartitions("cell")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0
            yield _as_batch(_links_by_cell(cells[:whole], values[:whole], max_distance))
            cells, values = cells[whole:], values[whole:]
        yield _as_batch(_links_by_cell(cells, values, max_distance))

    return map_batches(cells, link, "u bigint, v bigint").distinct()


def _links_by_cell(cells: np.ndarray, values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    links: list[tuple[int, int]] = []
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.array([], np.int64)
    sizes = np.diff(np.r_[starts, len(cells)])
    pairs = starts[sizes == 2]
    near = pairs[_near(values[pairs], values[pairs + 1], max_distance)]
    links += zip(values[near].tolist(), values[near + 1].tolist())
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        links += _links_within(np.unique(values[start : start + size]), max_distance)
    return links


def _as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    u, v = np.array(links, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per row of ``docs``: its key, its fingerprint ``simhash`` and the group's smallest key, ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; a group holds all documents that links connect. NULL
    texts and texts without a word have the fingerprint zero and are linked
    like any other. Rows with a NULL key belong to groups too, but never name
    one; a group without any key has a NULL ``component_id``. Repeated rows stay.
    """
    return _grouped(docs.select(key, column), key, column, shingle_words, max_distance).select(key, "simhash", "component_id")


def _grouped(
    docs: DataFrame, key: str, column: str, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` without ``column``, with ``simhash`` and ``component_id``."""
    marked = cut_lineage(fingerprints(docs, column, shingle_words).drop(column))
    groups = cut_lineage(marked.groupBy("simhash").agg(F.min(key).alias("first_key")))
    roots = smallest_in_component(fingerprint_links(groups.select("simhash"), max_distance))
    rooted = groups.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left")
    rooted = rooted.select("simhash", "first_key", F.coalesce("root", "simhash").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return marked.join(rooted.join(names, "root").select("simhash", "component_id"), "simhash")


def one_per_group(docs: DataFrame, key: str = "doc_id", column: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest key.

    Rows without a key cannot stand for a group; they stay unless another row
    has the same text. Of repeated rows, one stays. Different texts may share a
    key; each is judged in its own group.
    """
    text_hash = free_name(docs, "text_hash")
    marked = docs.withColumn(text_hash, F.xxhash64(column))
    groups = _grouped(marked.select(key, column, text_hash), key, column, **settings)
    others = groups.filter(F.col(key) != F.col("component_id")).select(key, text_hash).distinct()
    # The hash among the columns lets the texts stay where the join has put them.
    return marked.join(others, [key, text_hash], "left_anti").dropDuplicates([key, text_hash, column]).select(docs.columns)
