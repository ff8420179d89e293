"""Web pages in WARC archives, found again by URL through a two-level index.

An archive is a file of compressed records. Of pages with the same content, one
is stored and the others refer to it. The index lists all records in the order of
their URL key, which starts with the host in reverse, so that the pages of a site and
its subdomains lie together. It is cut into compressed blocks; a sparse directory
holds the first key of each block. Finding a record takes a binary search in the
directory, one in a block, and the reading of the record's range in its archive.

Archives and index are written by the tasks themselves, to any file system that
pyarrow can open. Every attempt writes files of its own, and only those of finished
tasks are listed, so a lost executor leaves at most files that nothing refers to.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.frames import map_batches

# An archive that has reached this size is closed, and the task goes on with another.
ARCHIVE_BYTES = 1 << 30

# Records and characters of URL keys in a block of the index.
BLOCK_RECORDS, BLOCK_CHARS = 3000, 1 << 20

# Records that follow each other in an archive are read together, up to this size.
READ_BYTES = 4 << 20

_PLACES = "archive string, offset bigint, length bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(column: str) -> Column:
    """The URL with its host in reverse, ``com,example,www)/path?query``; a text without ``://`` stays as it is, NULL is empty."""
    url = F.coalesce(F.col(column).cast("string"), F.lit(""))
    start = "^[^:/?#]*://([^/?#:]*)"
    labels = F.split(F.lower(F.regexp_extract(url, start, 1)), r"\.")
    return F.when(url.rlike(start), F.concat(F.array_join(F.reverse(labels), ","), F.lit(")"), F.regexp_replace(url, start, ""))).otherwise(url)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


# Archives


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages that need not be stored: page_id, digest, and ``refers_to``, the largest page_id with the same content.

    ``pages`` has page_id and the binary ``payload``. Payloads under ``min_bytes``
    are always stored.
    """
    digests = pages.filter(F.octet_length("payload") >= min_bytes).select("page_id", F.sha1("payload").alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    is_other = F.coalesce(F.col("page_id") < F.col("refers_to"), F.col("refers_to").isNotNull())
    return digests.join(shared, "digest").filter(is_other).select("page_id", "digest", "refers_to").distinct()


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit with its headers only if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, refers_to) to archives in ``folder``; return page_id, url and place of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        out, name, at = None, None, 0
        try:
            for batch in batches:
                places = []
                for page_id, url, payload, refers_to in zip(*batch.columns):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(wbits=31)
                    whole = record(page_id.as_py(), url.as_py() or "", payload.as_py(), refers_to.as_py(), date)
                    packed = packer.compress(whole) + packer.flush()
                    out.write(packed)
                    places.append((name, at, len(packed)))
                    at += len(packed)
                found = [pa.array(c, kind) for c, kind in zip(zip(*places), (pa.string(), pa.int64(), pa.int64()))]
                if places:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], *found], ["page_id", "url", "archive", "offset", "length"])
        finally:
            if out:
                out.close()

    return map_batches(pages, write, f"page_id bigint, url string, {_PLACES}")


# Index. Keys are pairs of a URL key in UTF-8 and a page_id; NULL comes first.

_NO_ID = -(1 << 64)
_Key = tuple[bytes, int]


def _key(url: bytes, page_id: int | None) -> _Key:
    return url, _NO_ID if page_id is None else page_id


def _in_order(df: DataFrame) -> DataFrame:
    """``df`` spread over tasks and sorted by its columns url_key and page_id."""
    order = [F.col("url_key").asc(), F.col("page_id").asc_nulls_first()]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _pack(rows: list) -> bytes:
    return zlib.compress(json.dumps(rows).encode())


def _write_index(places: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``places``, one file a task; return each file's first key, name, and where its directory starts.

    A file holds its blocks, then its directory: the first key, offset and length of each block.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, out, at, directory, block, chars = f"{uuid.uuid4().hex}.idx", None, 0, [], [], 0

        def end_block() -> None:
            nonlocal at, block, chars
            packed = _pack(block)
            out.write(packed)
            directory.append([*block[0][:2], at, len(packed)])
            at, block, chars = at + len(packed), [], 0

        for batch in batches:
            for key, *others in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                block.append([key.decode("latin-1"), *others])
                chars += len(key)
                if len(block) == BLOCK_RECORDS or chars >= BLOCK_CHARS:
                    end_block()
        if out:
            if block:
                end_block()
            packed = _pack(directory)
            out.write(packed)
            out.close()
            first = directory[0]
            values = [first[0].encode("latin-1")], [first[1]], [name], [at], [len(packed)]
            kinds = pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["url_key", "page_id", "file", "offset", "length"])

    keyed = places.select(url_key("url").alias("url_key"), "page_id", "archive", "offset", "length")
    ordered = _in_order(keyed).withColumn("url_key", F.col("url_key").cast("binary"))
    return map_batches(ordered, write, "url_key binary, page_id bigint, file string, offset bigint, length bigint")


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) to archives in the new folder ``path`` and index them.

    Of pages with equal html of at least ``min_revisit_bytes``, the one with the
    largest page_id is stored, and the others refer to it. Rows that repeat this
    page are stored too. A NULL html is empty; a NULL page_id counts as the
    smallest. An empty table gives an archive without records.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    others = revisits(pages, min_revisit_bytes).select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to")
    is_other = pages["page_id"].eqNullSafe(others["_id"]) & (F.sha1("payload") == others["_digest"])
    system, root = _open(path)
    for folder in ("archives", "index"):
        system.create_dir(f"{root}/{folder}")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    placed = _write_archives(pages.join(others, is_other, "left").select("page_id", "url", "payload", "refers_to"), f"{path}/archives", date)
    placed.write.parquet(f"{path}/places")
    _write_index(spark.read.parquet(f"{path}/places"), f"{path}/index").write.parquet(f"{path}/directory")


class _Index:
    """Looks up keys in the index; holds one directory and one block, so keys in order read each of them once."""

    def __init__(self, folder: str, files: list[tuple]):
        self.folder, self.files = folder, sorted(files)
        self.firsts = [key for key, *_ in self.files]

    def __getstate__(self):
        return {name: value for name, value in self.__dict__.items() if name != "read"}

    def __setstate__(self, state):
        self.__dict__ |= state
        self.read = lru_cache(2)(self._read)

    def _read(self, name: str, offset: int, length: int) -> tuple[list[_Key], list]:
        system, root = _open(self.folder)
        with system.open_input_file(f"{root}/{name}") as file:
            rows = json.loads(zlib.decompress(file.read_at(length, offset)))
        return [_key(row[0].encode("latin-1"), row[1]) for row in rows], rows

    def find(self, key: _Key) -> Iterator[list]:
        """Archive, offset and length of every record with the key, which may go on in the next blocks and files."""
        for f in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            _, name, *directory = self.files[f]
            firsts, blocks = self.read(name, *directory)
            for b in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                keys, rows = self.read(name, *blocks[b][2:])
                for row in rows[bisect_left(keys, key) : bisect_right(keys, key)]:
                    yield row[2:]


def find_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Places in the archives of ``path`` of the records for each url and page_id in ``wanted``; unknown ones give no row."""
    listed = spark.read.parquet(f"{path}/directory").toLocalIterator()  # a row for each task that wrote the index
    files = [(_key(bytes(row[0]), row[1]), *row[2:]) for row in listed]
    shared = spark.sparkContext.broadcast(_Index(f"{path}/index", files))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(_key, *(column.to_pylist() for column in batch.columns))
            kinds = pa.string(), pa.int64(), pa.int64()
            for found in batched((place for key in keys for place in shared.value.find(key)), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["archive", "offset", "length"])

    keys = wanted.select(url_key("url").alias("url_key"), F.col("page_id").cast("bigint").alias("page_id")).distinct()
    return map_batches(_in_order(keys).withColumn("url_key", F.col("url_key").cast("binary")), find, _PLACES)


def _ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """``places`` in groups that follow each other in an archive without a gap."""
    group: list[tuple[str, int, int]] = []
    for place in places:
        if group and (place[0] != group[-1][0] or place[1] != sum(group[-1][1:]) or place[1] - group[0][1] > READ_BYTES):
            yield group
            group = []
        group.append(place)
    if group:
        yield group


def parse_record(whole: bytes) -> dict:
    """Fields of one record. The digest is computed from the payload where it is stored, and read from the header elsewhere."""
    head, _, block = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda uri: int(digits) if (digits := uri.removeprefix("<urn:page:").removesuffix(">")) else None
    is_stored = fields["WARC-Type"] == "response"
    n_bytes = int(http.rpartition(b"Content-Length: ")[2])
    if is_stored and (len(payload) != n_bytes or f"sha1:{_digest(payload)}" != fields["WARC-Payload-Digest"]):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_stored else number(fields["WARC-Refers-To"]),
        "payload_bytes": n_bytes,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_stored else None,
    }


def read_records(spark: SparkSession, path: str, wanted: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the archives in ``path`` for each url and page_id in ``wanted``.

    Columns: page_id, record_type (response or revisit), refers_to (the page that
    holds a revisit's payload), payload_bytes, payload_digest (base32 SHA-1) and,
    if wanted, the payload of responses. Pages that were archived several times
    give several rows; repeated rows of ``wanted`` and pages that are in no archive
    give none.
    """
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    schema = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
    if with_payload:
        kinds, schema = kinds | {"payload": pa.binary()}, f"{schema}, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(f"{path}/archives")
        name, file = None, None
        for batch in batches:
            for group in _ranges(list(zip(*(column.to_pylist() for column in batch.columns)))):
                if group[0][0] != name:
                    name, file = group[0][0], system.open_input_file(f"{root}/{group[0][0]}")
                begin = group[0][1]
                data = file.read_at(sum(group[-1][1:]) - begin, begin)
                found = [parse_record(zlib.decompress(data[at - begin : at - begin + n], wbits=31)) for _, at, n in group]
                yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in found], kind) for c, kind in kinds.items()], [*kinds])

    places = find_records(spark, path, wanted).repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return map_batches(places, read, schema)
