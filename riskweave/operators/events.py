"""Event-level operators over flattened histories.

An event is valid when the first ten characters of ``eventoccurtime`` are ASCII
digits; its second ``event_s`` is their integer value, so millisecond times are
cut. Bursts are repeats of one action, an action being the partner, UTC day,
phone, identity number and event type of an event (missing fields are empty).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import non_empty
from riskweave.functions.times import event_seconds, utc_day, valid_event_time
from riskweave.sources.tables import (
    CONTACTS_SQL,
    ID_HISTORY_SCAN_SQL,
    VALID_ID_EVENTS_SQL,
    VALID_MOBILE_EVENTS_SQL,
    MOBILE_HISTORY_SCAN_SQL,
    HistorySpec,
    flatten_history,
)

# Gap, in seconds, within which a repeat of an action is a burst duplicate.
BURST_GAP_SECONDS = 5 * 60 * 60

SECONDS_PER_HOUR = 60 * 60

# Fields of the action key besides the UTC day; the device is deliberately left out.
ACTION_FIELDS = ("partnercode", "accountmobile", "idnumber", "eventtype")

KEPT_EVENT_COLUMNS = (
    "event_s",
    "eventoccurtime",
    "partnercode",
    "eventtype",
    "accountmobile",
    "idnumber",
    "deviceid",
    "accountemail",
    "qqnumber",
)


def valid_events(events: DataFrame) -> DataFrame:
    """Flat events with a readable time, plus their second ``event_s``."""
    return events.filter(valid_event_time(F.col("eventoccurtime"))).withColumn(
        "event_s", event_seconds(F.col("eventoccurtime"))
    )


def action_key_columns() -> list[Column]:
    """Action key parts as separate columns: missing text is empty, the day is the UTC day."""
    return [
        F.coalesce(F.col("partnercode"), F.lit("")).alias("_pc"),
        utc_day(F.col("event_s")).alias("_day"),
        F.coalesce(F.col("accountmobile"), F.lit("")).alias("_mob"),
        F.coalesce(F.col("idnumber"), F.lit("")).alias("_idn"),
        F.coalesce(F.col("eventtype"), F.lit("")).alias("_type"),
    ]


def action_key_text() -> Column:
    """Action key written out as ``pc:P,et:D,mob:M,id:I,did:,type:T`` (device slot always empty)."""
    def c(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    return F.format_string(
        "pc:%s,et:%s,mob:%s,id:%s,did:,type:%s",
        c("partnercode"),
        utc_day(F.col("event_s")).cast("string"),
        c("accountmobile"),
        c("idnumber"),
        c("eventtype"),
    )


def burst_dedup(events: DataFrame, key: str, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Keep an event if it is the first of its action or more than ``gap_seconds`` after the previous one.

    The previous event is the one before it, kept or not, in the order of the raw
    time text and then list position, among the valid events of the same
    history (``key``) and action. A gap of exactly ``gap_seconds`` is a burst, and
    the UTC day in the action key restarts bursts at midnight. Because the last
    seen time moves on every event, a single ``lag`` is exact.

    The ``lag`` runs within each hour of an action, and the first event of an hour
    takes the last time of the nearest earlier hour. So one action that repeats
    without end is spread over tasks too. The events are dealt by action and hour,
    even if those of a busy history lie in one partition. The last time of an hour is
    found by sorting: nearly every event is the only one of its action and hour, so a
    ``groupBy`` would keep all of them in memory, and twice.
    """
    action = [key, "_pc", "_day", "_mob", "_idn", "_type"]
    keyed = events.select("*", *action_key_columns(), F.floor(F.col("event_s") / SECONDS_PER_HOUR).alias("_hour"))
    keyed = keyed.repartition(*action, "_hour")
    in_hour = Window.partitionBy(*action, "_hour").orderBy(
        "eventoccurtime", "seq", "deviceid", "accountemail", "qqnumber", "contact_mobile"
    )
    following = F.lead("event_s").over(Window.partitionBy("_hour", *action).orderBy("event_s"))
    last = keyed.select(*action, "_hour", "event_s", following.alias("_next")).filter(F.col("_next").isNull())
    last = last.select(*action, "_hour", F.col("event_s").alias("_last"))
    earlier = last.withColumn("_earlier", F.lag("_last").over(Window.partitionBy(*action).orderBy("_hour")))
    earlier = earlier.filter(F.col("_earlier").isNotNull()).drop("_last").withColumnsRenamed({c: f"_e{c}" for c in [*action, "_hour"]})
    same_hour = [F.col(f"_e{key}").eqNullSafe(F.col(key)), *[F.col(f"_e{c}") == F.col(c) for c in [*action[1:], "_hour"]]]
    found = keyed.withColumn("_lag", F.lag("event_s").over(in_hour)).join(earlier, same_hour, "left")
    prev = F.coalesce("_lag", "_earlier")
    return found.filter(prev.isNull() | (F.col("event_s") - prev > F.lit(gap_seconds))).select(events.columns)


def kept_history_events(history: DataFrame, spec: HistorySpec, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Burst-free valid events of a history table, as stored (NULL when absent)."""
    flat = valid_events(flatten_history(history, spec))
    kept = burst_dedup(flat, spec.key, gap_seconds)
    return kept.select(spec.key, *KEPT_EVENT_COLUMNS)


def event_rejects(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Events whose time cannot be read: ``missing`` when absent or NULL, else ``unreadable``."""
    flat = flatten_history(history, spec)
    bad = flat.filter(~valid_event_time(F.col("eventoccurtime")))
    return bad.select(
        F.lit(spec.table).alias("source"),
        F.col(spec.key).alias("entity"),
        "eventoccurtime",
        F.when(F.col("eventoccurtime").isNull(), F.lit("missing"))
        .otherwise(F.lit("unreadable"))
        .alias("reason"),
    )


def burst_statistics(history: DataFrame, spec: HistorySpec, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Per history key: all events, events with a readable time, and events left after burst removal."""
    keys = history.select(spec.key).distinct()
    flat = flatten_history(history, spec)
    counts = flat.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(valid_event_time(F.col("eventoccurtime"))).alias("n_valid"),
    )
    kept = burst_dedup(valid_events(flat), spec.key, gap_seconds).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n_kept")
    )
    out = keys.join(counts, spec.key, "left").join(kept, spec.key, "left")
    return out.select(
        spec.key,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_events", "n_valid", "n_kept")],
    )


# Signature fields: output name and event column, in signature digit order.
SIGNATURE_FIELDS = (
    ("n_mobile", "accountmobile"),
    ("n_idnumber", "idnumber"),
    ("n_device", "deviceid"),
    ("n_email", "accountemail"),
    ("n_qq", "qqnumber"),
)


def capped_distinct_counts(history: DataFrame, spec: HistorySpec, cap: int = 9) -> DataFrame:
    """Per history key, distinct non-empty values of the five signature fields over all events, capped.

    All events count whatever their time, without burst removal; a key with no
    event gives zeros. Counting distinct values is planned by Spark with partial
    aggregation, so a very large history does not gather in one task.
    """
    keys = history.select(spec.key).distinct()
    flat = flatten_history(history, spec)
    counts = flat.groupBy(spec.key).agg(
        *[
            F.count_distinct(F.when(non_empty(F.col(col)), F.col(col))).alias(name)
            for name, col in SIGNATURE_FIELDS
        ]
    )
    out = keys.join(counts, spec.key, "left")
    return out.select(
        spec.key,
        *[
            F.least(F.coalesce(F.col(name), F.lit(0)), F.lit(cap)).cast("int").alias(name)
            for name, _ in SIGNATURE_FIELDS
        ],
    )


def consolidate_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per key holding each distinct event once, whatever load it came in.

    Maps cannot be compared in Spark, so each event is compared through its
    entries sorted by key. Keys with only NULL or empty lists get an empty list.
    The merged lists are not joined or sorted afterwards, which would copy the
    list of a busy phone several times within one task.
    """
    event = F.explode_outer(spec.events).alias("_event")
    entries = history.select(spec.key, event).select(spec.key, F.array_sort(F.map_entries("_event")).alias("_entries"))
    return entries.distinct().groupBy(spec.key).agg(F.collect_list(F.map_from_entries("_entries")).alias(spec.events))


# Reference SQL (DuckDB); see riskweave.sources.tables for the shared fragments.

# Burst-free events of a valid-event query {valid} keyed by {key}.
BURST_DEDUP_SQL = (
    "SELECT {key}, event_s, eventoccurtime, partnercode, eventtype, accountmobile, idnumber, deviceid,"
    " accountemail, qqnumber FROM (SELECT *, lag(event_s) OVER (PARTITION BY {key}, coalesce(partnercode, ''),"
    " event_s // 86400, coalesce(accountmobile, ''), coalesce(idnumber, ''), coalesce(eventtype, '')"
    " ORDER BY eventoccurtime, seq, deviceid NULLS FIRST, accountemail NULLS FIRST, qqnumber NULLS FIRST,"
    " contact_mobile NULLS FIRST) AS prev FROM ({valid}))"
    " WHERE prev IS NULL OR event_s - prev > 18000"
)


BURST_DEDUP_IDS_SQL = BURST_DEDUP_SQL.format(key="id", valid=VALID_ID_EVENTS_SQL)
BURST_DEDUP_MOBILES_SQL = BURST_DEDUP_SQL.format(key="mobile", valid=VALID_MOBILE_EVENTS_SQL)

CLEAN_EVENT_TIME_SQL = f"SELECT id, eventoccurtime, event_s FROM ({VALID_ID_EVENTS_SQL})"

EPOCH_TO_TEXT_SQL = (
    "SELECT id, event_s, strftime(make_timestamp(event_s * 1000000), '%Y-%m-%d %H:%M:%S') AS event_text"
    f" FROM ({VALID_ID_EVENTS_SQL})"
)

ACTION_KEY_SQL = (
    "SELECT id, event_s, 'pc:' || coalesce(partnercode, '') || ',et:' || CAST(event_s // 86400 AS VARCHAR)"
    " || ',mob:' || coalesce(accountmobile, '') || ',id:' || coalesce(idnumber, '') || ',did:,type:'"
    f" || coalesce(eventtype, '') AS action_key FROM ({VALID_ID_EVENTS_SQL})"
)

CONTACT_NUMBERS_SQL = (
    "SELECT id, contact_mobile, " + CONTACTS_SQL.format(x="contact_mobile") + f" AS contacts FROM ({ID_HISTORY_SCAN_SQL})"
)

CAPPED_DISTINCT_COUNTS_SQL = (
    "SELECT k.id, "
    + ", ".join(
        f"CAST(least(count(DISTINCT CASE WHEN e.{c} <> '' THEN e.{c} END), 9) AS INTEGER) AS {n}"
        for n, c in SIGNATURE_FIELDS
    )
    + f" FROM (SELECT DISTINCT id FROM id_histories) k LEFT JOIN ({ID_HISTORY_SCAN_SQL}) e ON k.id = e.id GROUP BY k.id"
)

BURST_STATISTICS_SQL = (
    "SELECT k.id, coalesce(a.n_events, 0) AS n_events, coalesce(a.n_valid, 0) AS n_valid,"
    " coalesce(b.n_kept, 0) AS n_kept FROM (SELECT DISTINCT id FROM id_histories) k"
    f" LEFT JOIN (SELECT id, count(*) AS n_events, count(*) FILTER (WHERE regexp_matches(eventoccurtime, '^[0-9]{{10}}'))"
    f" AS n_valid FROM ({ID_HISTORY_SCAN_SQL}) GROUP BY id) a ON k.id = a.id"
    f" LEFT JOIN (SELECT id, count(*) AS n_kept FROM ({BURST_DEDUP_IDS_SQL}) GROUP BY id) b ON k.id = b.id"
)

EVENT_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source, {key} AS entity, eventoccurtime,"
    " CASE WHEN eventoccurtime IS NULL THEN 'missing' ELSE 'unreadable' END AS reason"
    f" FROM ({scan}) WHERE NOT coalesce(regexp_matches(eventoccurtime, '^[0-9]{{10}}'), false)"
    for table, key, scan in (
        ("id_histories", "id", ID_HISTORY_SCAN_SQL),
        ("mobile_histories", "mobile", MOBILE_HISTORY_SCAN_SQL),
    )
)
