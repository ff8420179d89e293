"""How often each neighbour was linked to a key up to given times, for keys of any size.

Links are steps (key, neighbour, second, n). Time is cut into buckets. The count of
a neighbour at a time is its count at the start of the bucket plus its steps since
then, so times meet only the steps of their own bucket, never all steps of their key.

``counts_at`` returns every neighbour at every time. ``top_at`` returns the most
linked ones only, and needs fewer rows for it: a neighbour that is at the top now was
at the top when the bucket started, or has had a step since. The top at the start of a
bucket follows in the same way from a larger bucket. How small the buckets of a key
get, its level, depends on the number of its times and is a column of the data: the
first level is a single bucket for all time, which is all that most keys need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.times import SECONDS_PER_DAY

# Seconds in a bucket of each level. Each bucket lies inside one of the level before.
LEVEL_SECONDS = (1 << 40, 1 << 22, 1 << 17, 1 << 12)

# Buckets are counted from this many seconds before 1970, so that the first level holds earlier times too.
_ORIGIN = 1 << 39

# A key moves to the next level when it has this many times as many times.
TIMES_PER_LEVEL = 16


def _start(second: str, size: Column | int) -> Column:
    """Start of the bucket that holds a second."""
    return (F.floor((F.col(second) + _ORIGIN) / size) * size - _ORIGIN).cast("bigint")


def _added(times: DataFrame, steps: DataFrame, base: DataFrame | None, bucket: list[str], tasks: int | None) -> DataFrame:
    """Count of each neighbour before each time ``at``, from the steps in its bucket and the counts at the bucket's start.

    Nearly every row has a count of its own, so a task that counts holds all its rows.
    ``tasks`` sets how many tasks share them; without it, Spark goes by their compressed size.
    """
    since = times.join(steps, bucket).filter(F.col("event_s") < F.col("at")).select(bucket[0], "at", "neighbour", "n")
    if base is not None:
        since = since.unionByName(times.join(base, bucket).select(bucket[0], "at", "neighbour", "n"))
    if tasks is not None:
        since = since.repartition(tasks, bucket[0], "at", "neighbour")
    return since.groupBy(bucket[0], "at", "neighbour").agg(F.sum("n").cast("bigint").alias("n"))


def _before_buckets(steps: DataFrame, key: str) -> DataFrame:
    """For each bucket in which a neighbour has a step: its count before, its count after, and its next such bucket."""
    totals = steps.groupBy(key, "neighbour", "bucket").agg(F.sum("n").alias("_n"))
    in_order = Window.partitionBy(key, "neighbour").orderBy("bucket")
    upto = F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select(
        key, "neighbour", "bucket", (upto - F.col("_n")).alias("before"), upto.alias("after"), F.lead("bucket").over(in_order).alias("next")
    )


def counts_at(
    times: DataFrame, steps: DataFrame, key: str, bucket_seconds: int = SECONDS_PER_DAY, tasks: int | None = None
) -> DataFrame:
    """Every neighbour with a positive count at each time: key, apply_s, neighbour, link_count.

    ``times`` has distinct (key, apply_s); ``steps`` has key, neighbour, event_s
    and n, which may be negative. A step counts from its own second on. The count
    at the start of a bucket is looked up only for buckets that hold a time, so the
    work grows with the result. ``tasks`` is the number of tasks that count, if given.
    """
    times = times.select(key, (F.col("apply_s") + 1).alias("at"), _start("apply_s", bucket_seconds).alias("bucket"))
    steps = steps.withColumn("bucket", _start("event_s", bucket_seconds))
    wanted = times.groupBy(key).agg(F.collect_set("bucket").alias("_wanted"))  # at most one for each bucket in the data's time span
    spans = _before_buckets(steps, key).filter(F.col("after") != 0).join(wanted, key)
    holds = F.filter("_wanted", lambda b: (b > F.col("bucket")) & (F.col("next").isNull() | (b <= F.col("next"))))
    base = spans.select(key, "neighbour", F.col("after").alias("n"), F.explode(holds).alias("bucket"))
    counts = _added(times, steps, base, [key, "bucket"], tasks).filter(F.col("n") > 0)
    return counts.select(key, (F.col("at") - 1).alias("apply_s"), "neighbour", F.col("n").alias("link_count"))


def top_rows(counts: DataFrame, partition: list[str], most: int, count: str = "link_count") -> DataFrame:
    """The ``most`` first rows per partition by count and then neighbour, with ``link_rank``.

    Spark plans the filter as a group limit, so a task passes on only its own first rows.
    """
    order = Window.partitionBy(*partition).orderBy(F.col(count).desc(), F.col("neighbour").asc())
    return counts.withColumn("link_rank", F.row_number().over(order).cast("int")).filter(F.col("link_rank") <= most)


def _tops(starts: DataFrame, active: DataFrame, tops: DataFrame | None, bucket: list[str], parent: int, most: int) -> DataFrame:
    """The most linked neighbours at each start ``at``: key, bucket (that start), neighbour, n.

    ``active`` has the counts after each bucket for its neighbours, ``tops`` the most
    linked at the start of each larger bucket. Counts only grow, so a neighbour that
    was not among the first of the bucket of its last step is not among them later:
    the first of each bucket are enough, however many links there are.
    """
    key = bucket[0]
    first = top_rows(active.select(key, F.col("bucket").alias("_of"), "neighbour", F.col("after").alias("n")), [key, "_of"], most, "n")
    since = starts.join(first.withColumn("bucket", _start("_of", parent)), bucket).filter(F.col("_of") < F.col("at"))
    since = since.select(key, "at", "neighbour", "n")
    if tops is not None:
        since = since.unionByName(starts.join(tops, bucket).select(key, "at", "neighbour", "n"))
    counts = since.groupBy(key, "at", "neighbour").agg(F.max("n").alias("n"))
    return top_rows(counts, [key, "at"], most, "n").select(key, F.col("at").alias("bucket"), "neighbour", "n")


def top_at(
    times: DataFrame,
    steps: DataFrame,
    key: str,
    most: int,
    level_seconds: tuple[int, ...] = LEVEL_SECONDS,
    times_per_level: int = TIMES_PER_LEVEL,
    tasks: int | None = None,
) -> DataFrame:
    """The ``most`` linked neighbours at each time: key, apply_s, neighbour, link_count, link_rank.

    ``times``, ``steps`` and ``tasks`` are those of ``counts_at``, but all steps must be
    positive: a neighbour that is overtaken returns to the top only by a step.
    """
    n_levels = len(level_seconds) - 1
    level = F.least(F.floor(F.log(float(times_per_level), F.count("*"))), F.lit(n_levels)).cast("int")
    levels = times.groupBy(key).agg(level.alias("level")).filter(F.col("level") > 0)
    own_size = F.element_at(F.array(*[F.lit(size) for size in level_seconds]), F.coalesce("level", F.lit(0)) + 1)
    times, steps = times.join(levels, key, "left"), steps.join(levels, key, "left")

    tops = known = None
    for i in range(1, n_levels + 1):
        parent, size = level_seconds[i - 1], level_seconds[i]
        inside = steps.filter(F.col("level") >= i).withColumn("bucket", _start("event_s", size))
        starts = times.filter(F.col("level") >= i).select(key, _start("apply_s", size).alias("at")).distinct()
        active = _before_buckets(inside, key)
        tops = _tops(starts.withColumn("bucket", _start("at", parent)), active, tops, [key, "bucket"], parent, most)
        base = tops.unionByName(active.select(key, "bucket", "neighbour", F.col("before").alias("n"))).distinct()
        of_level = base.join(levels.filter(F.col("level") == i).select(key), key, "left_semi")
        known = of_level if known is None else known.unionByName(of_level)

    points = times.select(key, (F.col("apply_s") + 1).alias("at"), _start("apply_s", own_size).alias("bucket"))
    counts = _added(points, steps.withColumn("bucket", _start("event_s", own_size)), known, [key, "bucket"], tasks)
    ranked = top_rows(counts, [key, "at"], most, "n").filter(F.col("n") > 0)
    return ranked.select(key, (F.col("at") - 1).alias("apply_s"), "neighbour", F.col("n").alias("link_count"), "link_rank")
