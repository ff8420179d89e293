"""Session helpers shared by the jobs: time zone, checkpoint folder, sized broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# All date-time text read and written by the jobs is UTC.
SESSION_TIME_ZONE = "UTC"

# Dictionaries above this many rows are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 200_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone every date-time text is in."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by whoever starts the session, since it
    has to be shared storage every executor can reach. Only a local session that
    has none gets a fresh temporary folder, set as the context's checkpoint
    folder so that later calls reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="riskweave-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded copy.

    Used between iterations of iterative jobs so that a lost executor recomputes
    from the checkpoint rather than from the start of a long lineage.
    """
    checkpoint_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return it read back.

    For rows that one job reads several times: they take less room than with
    ``cut_lineage``, and only the columns in use are read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most ``max_rows`` rows.

    Dictionaries are small by design, but their size is checked rather than
    assumed; a larger table is returned unmarked and joined with a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
