"""Point-in-time joins of applications to the valid events of the applicant's history.

Applications are the distinct (value, test_date) pairs with a non-NULL value. The
time condition sits inside the join condition, so an application with no
matching event keeps one row with NULL event columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.times import apply_seconds, whole_days
from riskweave.operators.events import valid_events
from riskweave.operators.signatures import LOOKBACK_SECONDS
from riskweave.sources.tables import APPLY_TS_SQL, VALID_ID_EVENTS_SQL


def _apps(applications: DataFrame) -> DataFrame:
    apps = (
        applications.filter(F.col("value").isNotNull())
        .select(F.col("value").alias("id"), F.col("test_date").alias("apply_dt"))
        .distinct()
    )
    return apps.withColumn("apply_s", apply_seconds(F.col("apply_dt")))


def _attach(applications: DataFrame, events: DataFrame, key: str, window: Column | None, how: str) -> DataFrame:
    apps = _apps(applications)
    ev = valid_events(events).select(F.col(key).alias("_k"), "event_s", "eventtype", "accountmobile")
    cond = apps["id"] == ev["_k"]
    if window is not None:
        cond = cond & window
    return apps.join(ev, cond, how)


def events_up_to_application(applications: DataFrame, events: DataFrame, key: str = "id") -> DataFrame:
    """Each application with its valid events at or before the application time (no lower bound)."""
    joined = _attach(applications, events, key, F.col("event_s") <= F.col("apply_s"), "left")
    return joined.select("id", "apply_dt", "event_s", "eventtype", "accountmobile")


def events_in_lookback(
    applications: DataFrame, events: DataFrame, key: str = "id", lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Each application with its valid events strictly before it and fewer than 721 whole days old."""
    age = F.col("apply_s") - F.col("event_s")
    joined = _attach(applications, events, key, (age > 0) & (age < F.lit(lookback_seconds)), "left")
    return joined.select("id", "apply_dt", "event_s", "eventtype", "accountmobile")


def whole_days_between(applications: DataFrame, events: DataFrame, key: str = "id") -> DataFrame:
    """Per (application with a readable time, valid event): whole days from event to application."""
    joined = _attach(applications, events, key, None, "inner").filter(F.col("apply_s").isNotNull())
    return joined.select(
        "id", "apply_dt", "event_s", whole_days(F.col("apply_s"), F.col("event_s")).alias("day_diff")
    )


# Reference SQL (DuckDB).
_APPS_SQL = (
    "SELECT id, apply_dt, CAST(epoch(" + APPLY_TS_SQL.format(x="apply_dt") + ") AS BIGINT) AS apply_s"
    " FROM (SELECT DISTINCT value AS id, test_date AS apply_dt FROM loan_applications WHERE value IS NOT NULL)"
)

EVENTS_UP_TO_APPLICATION_SQL = (
    f"SELECT a.id, a.apply_dt, e.event_s, e.eventtype, e.accountmobile FROM ({_APPS_SQL}) a"
    f" LEFT JOIN ({VALID_ID_EVENTS_SQL}) e ON a.id = e.id AND e.event_s <= a.apply_s"
)

EVENTS_IN_LOOKBACK_SQL = (
    f"SELECT a.id, a.apply_dt, e.event_s, e.eventtype, e.accountmobile FROM ({_APPS_SQL}) a"
    f" LEFT JOIN ({VALID_ID_EVENTS_SQL}) e ON a.id = e.id AND a.apply_s - e.event_s > 0"
    " AND a.apply_s - e.event_s < 62294400"
)

WHOLE_DAYS_BETWEEN_SQL = (
    "SELECT a.id, a.apply_dt, e.event_s, CAST(floor((a.apply_s - e.event_s) / 86400) AS BIGINT) AS day_diff"
    f" FROM ({_APPS_SQL}) a JOIN ({VALID_ID_EVENTS_SQL}) e ON a.id = e.id WHERE a.apply_s IS NOT NULL"
)
