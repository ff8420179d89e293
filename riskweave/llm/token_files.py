"""Token ids in compressed files: canonical Huffman codes from the counts of the whole corpus.

Frequent ids take few bits, and no code is longer than ``MAX_BITS``, so a table
with one entry per bit pattern decodes an id in one step. A file is a Parquet
table of blocks in ascending order of the documents. Each block is decoded on its
own: it holds the keys and lengths of its documents, the packed
bits, and the bit offset of every ``CHECKPOINT_IDS``-th id. From these
offsets, all parts of a block are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import map_batches, remove_written, written
from riskweave.llm.word_ids import shared_encoder

MAX_BITS = 16
CHECKPOINT_IDS = 128
BLOCK_IDS = 250_000

# Each document ends with this id.
END_ID = 1

# Parts are in order; ids_before counts the ids of earlier blocks in the same part.
_BLOCKS = "part int, ids_before bigint, n_ids bigint, keys binary, lengths binary, offsets binary, bits binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that never occur; the shortest total with no code over ``max_bits``.

    Package-merge: pairs of the cheapest packages of one length join the single
    ids of the next shorter length; each time an id is in a package that is taken,
    its code grows by one bit.
    """
    ids = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) > 1 << max_bits:
        raise ValueError(f"{len(ids)} different ids do not fit codes of {max_bits} bits")
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    ids = ids[np.argsort(counts[ids], kind="stable")]
    single = counts[ids].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([single, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(single))
        weights = weights[order]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(single) - 2
    for is_single in reversed(levels):
        n_single = int(is_single[:taken].sum())
        lengths[ids[:n_single]] += 1
        taken = 2 * (taken - n_single)
    return lengths


class HuffmanCode:
    """Canonical code: codes of one length are consecutive in order of the id, and longer codes follow shorter ones."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.int64(1) << (MAX_BITS - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (MAX_BITS - self.lengths[order])
        self.table = np.zeros(1 << MAX_BITS, np.uint32)
        self.table[: int(spans.sum())] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed bits of ``ids`` and the bit offset of every ``CHECKPOINT_IDS``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word, room = starts >> 6, 64 - (starts & 63) - sizes
        codes = self.codes[ids]
        out = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        if len(ids):
            inside = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            out[word[first]] = np.bitwise_or.reduceat(inside, first)
            over = np.flatnonzero(room < 0)  # at most one code runs over the end of each 64-bit word
            out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        n_bytes = (int(ends[-1]) + 7) // 8 if len(ids) else 0
        return out.astype(">u8").tobytes()[:n_bytes], starts[::CHECKPOINT_IDS]

    def decode(self, bits: bytes, offsets: np.ndarray, n_ids: int) -> np.ndarray:
        """The ``n_ids`` ids in ``bits``; the parts between two offsets are decoded side by side."""
        data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
        windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = offsets.astype(np.int64)
        out = np.zeros((len(at), CHECKPOINT_IDS), np.uint32)
        for i in range(CHECKPOINT_IDS):
            if i == n_ids - (len(at) - 1) * CHECKPOINT_IDS:
                at = at[:-1]  # the last part is shorter
            found = self.table[(windows[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)]
            out[: len(at), i] = found
            at = at + self.lengths[found]
        return out.ravel()[:n_ids]


def encode_ids(docs: DataFrame, tokenizer: str, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``key`` and the token ids of each whole text, ended by ``END_ID``, as little-endian 16-bit or 32-bit integers."""
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_narrow(encoder.value.encode(text.as_py()) + end) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col(column).cast("string"))
    return map_batches(texts, run, "key bigint, ids binary")


def _narrow(ids: bytes) -> bytes:
    """16-bit ids after a zero byte if all fit, else the 32-bit ids after a one."""
    wide = np.frombuffer(ids, "<u4")
    return b"\0" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\1" + ids


def _wide(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if ids[0] else "<u2", offset=1)


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all rows of ``encoded``; its size is that of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(_wide(ids.as_py()))
                if len(found) > len(totals):
                    totals = np.pad(totals, (0, len(found) - len(totals)))
                totals[: len(found)] += found
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["id", "n"])

    counted = map_batches(encoded.select("ids"), count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    out = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    out[found["id"]] = found["n"]
    return out


def write_token_files(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", column: str = "text") -> None:
    """Write the token ids of all ``docs`` to ``path`` in ascending order of ``key``, which comes first if NULL.

    ``path`` gets the folders ``blocks`` and ``codes``. NULL and empty texts
    consist of the end id only. Rows with the same key follow each other; an empty
    table gives files without blocks.
    """
    spark = docs.sparkSession
    encoded, work = written(encode_ids(docs, tokenizer, key, column), "token-ids")
    lengths = code_lengths(id_counts(encoded))
    code = spark.sparkContext.broadcast(HuffmanCode(lengths))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(
        pa.table({"id": pa.array(used, pa.int64()), "bits": pa.array(lengths[used], pa.int32())})
    ).coalesce(1).write.parquet(f"{path}/codes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, ids in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(_wide(ids.as_py()))
                size += len(texts[-1])
                if size >= BLOCK_IDS:
                    yield _block(code.value, part, before, keys, texts)
                    keys, texts, size, before = [], [], 0, before + size
        if keys:
            yield _block(code.value, part, before, keys, texts)

    ordered = encoded.repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first())
    map_batches(ordered, pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    remove_written(encoded, work)


# Stands for a NULL key inside a block.
_NO_KEY = np.iinfo(np.int64).min


def _block(code: HuffmanCode, part: int, before: int, keys: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
    keys = np.array([_NO_KEY if k is None else k for k in keys], "<i8")
    lengths = np.array([len(t) for t in texts], "<i8")
    bits, offsets = code.encode(np.concatenate(texts))
    values = [part, before, int(lengths.sum()), keys.tobytes(), lengths.tobytes(), offsets.astype("<u8").tobytes(), bits]
    kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
    names = [column.split()[0] for column in _BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], names)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document in the files at ``path``: ``key``, ``start`` and ``ids``.

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.uint8)
    lengths[codes["id"]] = codes["bits"]
    code = spark.sparkContext.broadcast(HuffmanCode(lengths))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, sizes, offsets, bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                keys, sizes = np.frombuffer(keys, "<i8"), np.frombuffer(sizes, "<i8")
                ids = code.value.decode(bits, np.frombuffer(offsets, "<u8"), int(sizes.sum())).astype("<u4")
                ends = np.r_[0, np.cumsum(sizes)]
                raw = pa.Array.from_buffers(
                    pa.large_binary(), len(keys), [None, pa.py_buffer((4 * ends).tobytes()), pa.py_buffer(ids)]
                )
                columns = [pa.array(keys, mask=keys == _NO_KEY), pa.array(start + ends[:-1]), raw.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    before = F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")
    parts = F.broadcast(sizes.select("part", before.alias("_before")))  # a row for each task that wrote the files
    start = (F.col("_before") + F.col("ids_before")).alias("start")
    placed = blocks.join(parts, "part").select(start, "keys", "lengths", "offsets", "bits")
    return map_batches(placed, unpack, f"{key} bigint, start bigint, ids binary")
