"""Links: the neighbours most often tied to an applicant in the events up to application time.

Per event, each distinct contact number (a quoted all-digit item of
``contact_mobile``) scores 1 and the event's own link field (by default
``accountmobile``) scores 1 when non-empty, so one number can score 2 per event.
Counts are summed over the events of the applicant's history at or before the
application time; no burst removal is applied. Neighbours are ranked by count
descending, then text ascending, and the first ``max_links`` are kept per
application.

Events are pre-aggregated to (key, neighbour, second) before they meet the
applications, and these meet only the events of their own time bucket (see
``riskweave.operators.running_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import contact_numbers, non_empty
from riskweave.functions.times import SECONDS_PER_DAY, apply_seconds
from riskweave.operators.events import valid_events
from riskweave.operators.running_counts import counts_at, top_at, top_rows
from riskweave.session import stored
from riskweave.sources.tables import APPLY_TS_SQL, CONTACTS_SQL, VALID_ID_EVENTS_SQL, VALID_MOBILE_EVENTS_SQL

DEFAULT_LINK_FIELD = "accountmobile"
MAX_LINKS = 50
# Look-back used by the windowed variant: events at most 720 whole days old.
LINK_LOOKBACK_SECONDS = 721 * SECONDS_PER_DAY
# Stored links are counted by one task for each so many of them, which takes about 250 MB.
LINKS_PER_TASK = 1_000_000


def link_increments(events: DataFrame, key: str, link_field: str = DEFAULT_LINK_FIELD) -> DataFrame:
    """Per (key, neighbour, second): how much the valid events at that second add to the link count.

    The links are dealt by all three columns, so that the links of one busy key are
    counted by many tasks even if its events lie in one partition. They are numbered in
    sort order and the last one of a second holds the count: hardly any links repeat, so
    a ``groupBy`` would keep nearly all of them in memory, and twice.
    """
    valid = valid_events(events)
    own = F.when(non_empty(F.col(link_field)), F.array(F.col(link_field))).otherwise(
        F.array().cast("array<string>")
    )
    scored = valid.select(
        key,
        "event_s",
        F.explode(F.concat(contact_numbers(F.col("contact_mobile")), own)).alias("neighbour"),
    )
    dealt = scored.repartition(key, "neighbour", "event_s")
    same = Window.partitionBy(key, "neighbour", "event_s").orderBy("event_s")
    numbered = dealt.select("*", F.row_number().over(same).cast("bigint").alias("n"), F.lead("event_s").over(same).alias("_next"))
    return numbered.filter(F.col("_next").isNull()).drop("_next")


def link_applications(applications: DataFrame, key_column: str, key: str) -> DataFrame:
    """Distinct (key, apply_dt) with a non-NULL key, and the application second (NULL if unreadable)."""
    apps = (
        applications.filter(F.col(key_column).isNotNull())
        .select(F.col(key_column).alias(key), F.col("test_date").alias("apply_dt"))
        .distinct()
    )
    return apps.withColumn("apply_s", apply_seconds(F.col("apply_dt")))


def _application_times(apps: DataFrame, key: str) -> DataFrame:
    return apps.filter(F.col("apply_s").isNotNull()).select(key, "apply_s").distinct()


def _steps(events: DataFrame, key: str, link_field: str, lookback_seconds: int | None, store: bool) -> DataFrame:
    """Link increments; with a look-back, each is taken back when it leaves the look-back."""
    inc = link_increments(events, key, link_field)
    if store:
        inc = stored(inc, "link-increments")
    if lookback_seconds is None:
        return inc
    leaving = F.struct((F.col("event_s") + lookback_seconds).alias("event_s"), (-F.col("n")).alias("n"))
    return inc.select(key, "neighbour", F.explode(F.array(F.struct("event_s", "n"), leaving)).alias("_s")).select(key, "neighbour", "_s.*")


def _counting_tasks(steps: DataFrame) -> int:
    """Tasks among which to share the counting of stored links, so that more links take more tasks, not larger ones."""
    return steps.count() // LINKS_PER_TASK + 1


def link_counts(
    applications: DataFrame,
    events: DataFrame,
    key_column: str,
    key: str,
    link_field: str = DEFAULT_LINK_FIELD,
    lookback_seconds: int | None = None,
    store: bool = False,
) -> DataFrame:
    """Per (application, neighbour) with a positive count: key, apply_dt, neighbour, link_count.

    Events at or before the application count; with ``lookback_seconds`` only
    those with ``0 <= A - s < lookback_seconds``. ``store`` is that of ``top_links``.
    """
    apps = link_applications(applications, key_column, key)
    steps = _steps(events, key, link_field, lookback_seconds, store)
    counts = counts_at(_application_times(apps, key), steps, key, tasks=_counting_tasks(steps) if store else None)
    return apps.join(counts, [key, "apply_s"], "inner").select(key, "apply_dt", "neighbour", "link_count")


def top_links(
    applications: DataFrame,
    events: DataFrame,
    key_column: str,
    key: str,
    link_field: str = DEFAULT_LINK_FIELD,
    max_links: int = MAX_LINKS,
    lookback_seconds: int | None = None,
    keep_empty: bool = False,
    store: bool = False,
) -> DataFrame:
    """Ranked neighbours: key, apply_dt, neighbour, link_count, link_rank.

    Neighbours are ranked by count descending, then text ascending. With a
    look-back, counts can fall, so all neighbours of an application are counted
    before they are ranked. With ``keep_empty`` an application without any
    neighbour keeps one row with NULL neighbour, count and rank. Ranking reads the
    links several times; with ``store`` they are gathered from the events only once,
    by a job that runs at once, and their number sets that of the tasks that count them.
    """
    apps = link_applications(applications, key_column, key)
    times, steps = _application_times(apps, key), _steps(events, key, link_field, lookback_seconds, store)
    tasks = _counting_tasks(steps) if store else None
    if lookback_seconds is None:
        ranked = top_at(times, steps, key, max_links, tasks=tasks)
    else:
        ranked = top_rows(counts_at(times, steps, key, tasks=tasks), [key, "apply_s"], max_links)
    out = apps.join(ranked, [key, "apply_s"], "left" if keep_empty else "inner")
    return out.select(key, "apply_dt", "neighbour", "link_count", "link_rank")


def pack_links(applications: DataFrame, ranked: DataFrame, key_column: str, key: str) -> DataFrame:
    """Links packed as ``key:n1;key:n2`` in rank order, ``key:`` when none, with their number."""
    apps = link_applications(applications, key_column, key).select(key, "apply_dt")
    lists = ranked.filter(F.col("link_rank").isNotNull()).groupBy(key, "apply_dt").agg(
        F.sort_array(F.collect_list(F.struct("link_rank", "neighbour"))).alias("_l")
    )
    joined = apps.join(lists, [key, "apply_dt"], "left")
    items = F.transform(F.col("_l"), lambda x: F.concat(F.col(key), F.lit(":"), x["neighbour"]))
    packed = F.when(F.size(F.col("_l")) > 0, F.array_join(items, ";")).otherwise(
        F.concat(F.col(key), F.lit(":"))
    )
    return joined.select(
        key,
        "apply_dt",
        packed.alias("links"),
        F.coalesce(F.size(F.col("_l")), F.lit(0)).cast("int").alias("n_links"),
    )


def unpack_links(packed: DataFrame, column: str = "links") -> DataFrame:
    """Split packed links back into (id, mobile) rows; ``key:`` gives (key, NULL)."""
    items = packed.select(F.explode(F.split(F.col(column), ";")).alias("_item"))
    parts = F.split(F.col("_item"), ":", 2)
    mobile = F.get(parts, 1)
    return items.select(
        F.get(parts, 0).alias("id"), F.when(mobile != F.lit(""), mobile).alias("mobile")
    )


def unpack_ranked_links(packed: DataFrame) -> DataFrame:
    """Packed links (id, apply_dt, links) as one row per linked neighbour with its rank.

    An application without links gives one row with a NULL neighbour and rank.
    """
    items = packed.select("id", "apply_dt", F.posexplode(F.split("links", ";")).alias("_at", "_item"))
    neighbour = F.nullif(F.get(F.split("_item", ":", 2), 1), F.lit(""))
    rank = F.when(neighbour.isNotNull(), F.col("_at") + 1).cast("int")
    return items.select("id", "apply_dt", neighbour.alias("neighbour"), rank.alias("link_rank"))


def link_edges(applications: DataFrame, events: DataFrame, max_links: int = MAX_LINKS, store: bool = False) -> DataFrame:
    """Distinct identity-phone edges from every application's top links; (id, NULL) for none.

    The cut at ``max_links`` is per application, so an identity that applies more
    than once can have more edges. ``store`` is that of ``top_links``.
    """
    return edges_of(top_links(applications, events, "value", "id", max_links=max_links, keep_empty=True, store=store))


def edges_of(ranked: DataFrame) -> DataFrame:
    """Distinct identity-phone edges of ranked links that keep applications without any."""
    return ranked.select("id", F.col("neighbour").alias("mobile")).distinct()


def declared_edges(edges: DataFrame, applications: DataFrame) -> DataFrame:
    """Edges followed by every application's own (identity, declared phone), duplicates kept."""
    own = applications.select(F.col("value").alias("id"), "mobile")
    return edges.select("id", "mobile").unionByName(own)


def history_subset(history: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """History rows whose key equals a node, as stored; a semi join, so no row is invented.

    The keys are hashed and the histories stream past them: sorting both would hold
    whole event lists in memory.
    """
    wanted = nodes.filter(F.col(key).isNotNull()).select(key).distinct()
    return history.join(wanted.hint("shuffle_hash"), key, "left_semi")


# Reference SQL (DuckDB) for the link queries. The template takes the application
# key column {app_key}, the history key {key}, the valid-event query {valid}, the
# link field {field} and an extra event condition {window}.
_APPLY_S_TEMPLATE = APPLY_TS_SQL.format(x="apply_dt").replace("{", "{{").replace("}", "}}")
_LINK_APPS_TEMPLATE = (
    "SELECT {key}, apply_dt, CAST(epoch(" + _APPLY_S_TEMPLATE + ") AS BIGINT) AS apply_s"
    " FROM (SELECT DISTINCT {app_key} AS {key}, test_date AS apply_dt FROM loan_applications"
    " WHERE {app_key} IS NOT NULL)"
)
_CONTACTS_TEMPLATE = CONTACTS_SQL.format(x="contact_mobile").replace("{", "{{").replace("}", "}}")
_LINK_INC_TEMPLATE = (
    "SELECT {key}, event_s, unnest(list_concat(" + _CONTACTS_TEMPLATE
    + ", CASE WHEN {field} <> '' THEN [{field}] ELSE [] END)) AS neighbour FROM ({valid})"
)
_LINK_COUNTS_TEMPLATE = (
    "SELECT a.{key}, a.apply_dt, i.neighbour, count(*) AS link_count FROM (" + _LINK_APPS_TEMPLATE + ") a"
    " JOIN (" + _LINK_INC_TEMPLATE + ") i ON a.{key} = i.{key} AND i.event_s <= a.apply_s {window}"
    " GROUP BY a.{key}, a.apply_dt, i.neighbour"
)
_TOP_LINKS_TEMPLATE = (
    "SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY {key}, apply_dt"
    " ORDER BY link_count DESC, neighbour) AS INTEGER) AS link_rank FROM (" + _LINK_COUNTS_TEMPLATE + "))"
    " WHERE link_rank <= 50"
)
# Ranked links with one NULL row for an application without any.
_TOP_LINKS_KEEP_EMPTY_TEMPLATE = (
    "SELECT a.{key}, a.apply_dt, t.neighbour, t.link_count, t.link_rank FROM (" + _LINK_APPS_TEMPLATE + ") a"
    " LEFT JOIN (" + _TOP_LINKS_TEMPLATE + ") t ON a.{key} = t.{key} AND a.apply_dt = t.apply_dt"
)

_ID_SIDE = dict(app_key="value", key="id", valid=VALID_ID_EVENTS_SQL)

LINK_COUNTS_SQL = _LINK_COUNTS_TEMPLATE.format(field="accountmobile", window="", **_ID_SIDE)
TOP_LINKS_SQL = _TOP_LINKS_TEMPLATE.format(field="accountmobile", window="", **_ID_SIDE)
ENTITY_LINKS_LOOKBACK_SQL = _TOP_LINKS_KEEP_EMPTY_TEMPLATE.format(
    field="accountmobile", window="AND a.apply_s - i.event_s < 62294400", **_ID_SIDE
)
ENTITY_LINKS_BY_DEVICE_SQL = _TOP_LINKS_KEEP_EMPTY_TEMPLATE.format(field="deviceid", window="", **_ID_SIDE)
MOBILE_ID_LINKS_SQL = _TOP_LINKS_KEEP_EMPTY_TEMPLATE.format(
    app_key="mobile", key="mobile", valid=VALID_MOBILE_EVENTS_SQL, field="idnumber", window=""
)
_LINK_APPS_SQL = _LINK_APPS_TEMPLATE.format(**_ID_SIDE)

ENTITY_LINKS_SQL = (
    "SELECT a.id, a.apply_dt, CASE WHEN count(t.neighbour) > 0"
    " THEN string_agg(a.id || ':' || t.neighbour, ';' ORDER BY t.link_rank) ELSE a.id || ':' END AS links,"
    f" CAST(count(t.neighbour) AS INTEGER) AS n_links FROM ({_LINK_APPS_SQL}) a"
    f" LEFT JOIN ({TOP_LINKS_SQL}) t ON a.id = t.id AND a.apply_dt = t.apply_dt GROUP BY a.id, a.apply_dt"
)

LINK_EDGES_SQL = (
    f"SELECT DISTINCT a.id, t.neighbour AS mobile FROM ({_LINK_APPS_SQL}) a"
    f" LEFT JOIN ({TOP_LINKS_SQL}) t ON a.id = t.id AND a.apply_dt = t.apply_dt"
)

DECLARED_EDGES_SQL = f"SELECT id, mobile FROM ({LINK_EDGES_SQL}) UNION ALL SELECT value, mobile FROM loan_applications"

HISTORY_SUBSET_IDS_SQL = f"SELECT * FROM id_histories WHERE id IN (SELECT id FROM ({LINK_EDGES_SQL}))"
HISTORY_SUBSET_MOBILES_SQL = (
    f"SELECT * FROM mobile_histories WHERE mobile IN (SELECT mobile FROM ({LINK_EDGES_SQL}) WHERE mobile IS NOT NULL)"
)
