"""Reconciles the identity and the phone histories, which gather the same events twice.

An event that one gathering has lost makes signatures and links of that side too
low, so the missing events are listed for a new request to the data provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.sources.tables import ID_HISTORY, MOBILE_HISTORY


def phone_events(id_histories: DataFrame, mobile_histories: DataFrame) -> DataFrame:
    """Each distinct event of each phone once: mobile, entries, and whether either history has it (on_id, on_mobile).

    In identity histories an event belongs to its ``accountmobile``, in phone
    histories to the phone that it is stored under. Events are equal if their maps
    are; NULL and empty phones are left out. Events are merged before the shuffle
    and spread by their content, so a phone with very many of them is no hot key.
    """
    by_id = id_histories.select(F.explode(ID_HISTORY.events).alias("event")).select(
        F.try_element_at("event", F.lit("accountmobile")).alias("mobile"), "event", F.lit(True).alias("on_id")
    )
    by_mobile = mobile_histories.select("mobile", F.explode(MOBILE_HISTORY.events).alias("event"), F.lit(False).alias("on_id"))
    events = by_id.unionByName(by_mobile).filter((F.col("mobile") != "") & F.col("event").isNotNull())
    # Maps cannot be grouped in Spark; their entries in order of the key can.
    entries = F.array_sort(F.map_entries("event")).alias("entries")
    return events.groupBy("mobile", entries).agg(F.max("on_id").alias("on_id"), F.max(~F.col("on_id")).alias("on_mobile"))


def one_sided_events(events: DataFrame) -> DataFrame:
    """The ``phone_events`` that only one history has: mobile, side (id or mobile) that has it, event."""
    side = F.when(F.col("on_id"), F.lit("id")).otherwise(F.lit("mobile")).alias("side")
    return events.filter(F.col("on_id") != F.col("on_mobile")).select("mobile", side, F.map_from_entries("entries").alias("event"))


def reconciled_phones(events: DataFrame) -> DataFrame:
    """Per phone, how many of its ``phone_events`` both histories have, and how many only one of them."""
    return events.groupBy("mobile").agg(
        F.count_if(F.col("on_id") & F.col("on_mobile")).alias("n_both"),
        F.count_if(~F.col("on_mobile")).alias("n_only_id"),
        F.count_if(~F.col("on_id")).alias("n_only_mobile"),
    )


# Reference SQL (DuckDB).
HISTORY_RECONCILIATION_SQL = (
    "WITH sides AS ("
    " SELECT e['accountmobile'] AS mobile, e, true AS on_id FROM (SELECT unnest(id_value) AS e FROM id_histories)"
    " UNION ALL SELECT mobile, e, false FROM (SELECT mobile, unnest(mobile_value) AS e FROM mobile_histories)),"
    " merged AS (SELECT mobile, list_sort(map_entries(e)) AS entries, bool_or(on_id) AS on_id, bool_or(NOT on_id) AS on_mobile"
    " FROM sides WHERE mobile <> '' AND e IS NOT NULL GROUP BY 1, 2)"
    " SELECT mobile, count(*) FILTER (on_id AND on_mobile) AS n_both, count(*) FILTER (NOT on_mobile) AS n_only_id,"
    " count(*) FILTER (NOT on_id) AS n_only_mobile FROM merged GROUP BY mobile"
)
