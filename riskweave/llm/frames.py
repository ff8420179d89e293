"""Helpers shared by the text operators: adding computed columns, bounded samples, work tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.session import scratch_path

ArrowFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Hash values are cut to this range when a share of the rows is taken.
_HASH_RANGE = 1 << 20


def on_workers(spark: SparkSession) -> SparkSession:
    """Let Python workers on this machine import the package from where this process did; return the session.

    On other machines the package must be installed or shipped.
    """
    root, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return spark


def map_batches(df: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """``df`` sent through ``function`` as Arrow record batches."""
    on_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def add_columns(df: DataFrame, function: ArrowFunction, schema: str, column: str = "text") -> DataFrame:
    """``df`` with the fields that ``function`` computes from ``column`` as further columns.

    Only ``column`` is sent to Python. Rows keep their number, repeats included.
    A column of ``df`` that is named like a new one, in any case, is replaced.
    """
    on_workers(df.sparkSession)
    fields = T.StructType.fromDDL(schema)
    new = {f.name.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    # Called non-deterministic, the function runs once even if a later filter uses its result.
    result = F.arrow_udf(function, fields).asNondeterministic()(F.col(f"`{column}`").cast("string"))
    name = free_name(df, "result")
    return df.select(*kept, result.alias(name)).select(*kept, *[F.col(f"{name}.{f.name}") for f in fields])


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores before it, so many that no column of ``df`` is called like it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_where(df: DataFrame, judge: Callable[[DataFrame], DataFrame], accepted: Column, column: str = "text") -> DataFrame:
    """Rows of ``df`` for which ``accepted`` holds after ``judge`` has added its columns to ``column``; all columns stay as they are.

    The columns of ``df`` are kept aside in one column, so those of ``judge`` can't replace any.
    """
    row = "kept_row"
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(row), F.col(f"`{column}`").alias(column))
    return judge(rows).filter(accepted).select(f"{row}.*")


def struct_array(schema: str, columns: list) -> pa.StructArray:
    """Arrow form of one batch of results; ``columns`` are arrays or lists in the order of ``schema``."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [f.strip().split(" ") for f in schema.split(",")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, kinds.get(kind)) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.StructArray.from_arrays(arrays, [name for name, _ in fields])


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of ``key`` as text leaves ``fold`` when divided by ``folds``; a NULL key is in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def share_of(key: str, share: Column | float) -> Column:
    """True for about ``share`` of the distinct keys, always the same ones."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_HASH_RANGE)) < share * F.lit(_HASH_RANGE)


def written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a table of its own in the shared checkpoint folder; return it reread, and its path."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_written(df: DataFrame, path: str) -> None:
    """Delete a table that ``written`` made in this run."""
    with suppress(Exception):
        jvm = df.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
