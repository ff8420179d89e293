"""Application-level operators: time normalisation, rejects and declared-phone sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import non_empty
from riskweave.functions.times import apply_timestamp, full_datetime_seconds, seconds_to_text
from riskweave.sources.tables import APPLY_TS_SQL


def normalize_apply_time(applications: DataFrame) -> DataFrame:
    """Each application's date read as a UTC instant (bare date = midnight), NULL when unreadable."""
    ts = apply_timestamp(F.col("test_date"))
    return applications.select(
        "value",
        "test_date",
        ts.alias("apply_ts"),
        seconds_to_text(F.unix_seconds(ts)).alias("apply_text"),
    )


def text_to_epoch(applications: DataFrame) -> DataFrame:
    """Epoch second of each application date in exactly the full date-time form, else NULL."""
    return applications.select("value", "test_date", full_datetime_seconds(F.col("test_date")).alias("apply_s"))


def application_rejects(applications: DataFrame) -> DataFrame:
    """Applications that can match no history: ``no_identity`` (NULL value) or ``bad_date``."""
    readable = apply_timestamp(F.col("test_date")).isNotNull()
    reason = F.when(F.col("value").isNull(), F.lit("no_identity")).when(~readable, F.lit("bad_date"))
    return applications.select("value", "mobile", "test_date", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def declared_phone_sharing(applications: DataFrame) -> DataFrame:
    """Per declared phone (exact text): distinct applicants and distinct (value, date) applications.

    NULL values and dates count as values for applications; repeated rows count
    once. Spark plans the distinct counts with partial aggregation, so a phone
    typed into many applications is not gathered in one task before reduction.
    """
    declared = applications.filter(non_empty(F.col("mobile")))
    return declared.groupBy("mobile").agg(
        F.count_distinct("value").cast("bigint").alias("n_applicants"),
        F.count_distinct(F.struct("value", "test_date")).cast("bigint").alias("n_applications"),
    )


def declared_phone_growth(applications: DataFrame) -> DataFrame:
    """Per declared phone and month: applicants declaring it for the first time, and the running total.

    A phone typed into applications by more and more new applicants month after
    month is an agent or shared phone in the making. An applicant counts in the
    month of its first readable application declaring the phone (exact text).
    Both aggregations combine map-side, so a phone on many applications is not
    gathered in one task before reduction.
    """
    declared = applications.filter(non_empty(F.col("mobile")) & F.col("value").isNotNull())
    first = declared.groupBy("mobile", "value").agg(F.min(apply_timestamp(F.col("test_date"))).alias("_first"))
    monthly = (
        first.filter(F.col("_first").isNotNull())
        .groupBy("mobile", F.date_format("_first", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_applicants"))
    )
    running = Window.partitionBy("mobile").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("total_applicants", F.sum("new_applicants").over(running).cast("bigint"))


# Reference SQL (DuckDB).
NORMALIZE_APPLY_TIME_SQL = (
    "SELECT value, test_date, apply_ts, strftime(apply_ts, '%Y-%m-%d %H:%M:%S') AS apply_text"
    " FROM (SELECT *, " + APPLY_TS_SQL.format(x="test_date") + " AS apply_ts FROM loan_applications)"
)

TEXT_TO_EPOCH_SQL = (
    "SELECT value, test_date, CAST(epoch(CASE WHEN regexp_full_match(test_date,"
    " '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(test_date, '%Y-%m-%d %H:%M:%S') END)"
    " AS BIGINT) AS apply_s FROM loan_applications"
)

APPLICATION_REJECTS_SQL = (
    "SELECT value, mobile, test_date, CASE WHEN value IS NULL THEN 'no_identity' ELSE 'bad_date' END AS reason"
    " FROM loan_applications WHERE value IS NULL OR " + APPLY_TS_SQL.format(x="test_date") + " IS NULL"
)

DECLARED_PHONE_SHARING_SQL = (
    "SELECT mobile, count(DISTINCT value) AS n_applicants,"
    " count(DISTINCT (coalesce(value, chr(0)) || chr(1) || coalesce(test_date, chr(0)))) AS n_applications"
    " FROM loan_applications WHERE mobile <> '' GROUP BY mobile"
)

DECLARED_PHONE_GROWTH_SQL = (
    "SELECT mobile, month, new_applicants, CAST(sum(new_applicants) OVER (PARTITION BY mobile ORDER BY month"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_applicants FROM ("
    " SELECT mobile, strftime(first_ts, '%Y-%m') AS month, count(*) AS new_applicants FROM ("
    " SELECT mobile, value, min(" + APPLY_TS_SQL.format(x="test_date") + ") AS first_ts FROM loan_applications"
    " WHERE mobile <> '' AND value IS NOT NULL GROUP BY mobile, value) WHERE first_ts IS NOT NULL GROUP BY 1, 2)"
)
