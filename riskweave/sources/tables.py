"""Input tables and their flat, typed forms.

Tables are Parquet folders or files named after the table under one data folder:
``loan_applications``, ``id_histories``, ``mobile_histories``, ``reason_lines``,
``norm_lines`` and ``label_lines``. Histories hold one list of sparse string maps
per row; they are flattened once into one typed row per event so that later
stages work on plain columns that Catalyst can prune.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Event map keys read by the jobs, in the order of the flat event columns.
EVENT_FIELDS = (
    "eventoccurtime",
    "partnercode",
    "eventtype",
    "accountmobile",
    "idnumber",
    "deviceid",
    "accountemail",
    "qqnumber",
    "contact_mobile",
)


@dataclass(frozen=True)
class HistorySpec:
    """Where one kind of history lives: table name, key column and event-list column."""

    table: str
    key: str
    events: str


ID_HISTORY = HistorySpec("id_histories", "id", "id_value")
MOBILE_HISTORY = HistorySpec("mobile_histories", "mobile", "mobile_value")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def applications_scan(applications: DataFrame) -> DataFrame:
    """Identity, declared phone and application date (renamed ``apply_dt``), one row per input row."""
    return applications.select("value", "mobile", F.col("test_date").alias("apply_dt"))


def flatten_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per event of each history row, with its 0-based list position ``seq``.

    Rows repeated in the table repeat their events; NULL or empty lists give no
    row. Each event column is the map value for that key, NULL when absent.
    """
    exploded = history.select(
        spec.key, F.posexplode(spec.events).alias("seq", "_event")
    )
    return exploded.select(
        spec.key,
        F.col("seq").cast("int").alias("seq"),
        *[F.try_element_at("_event", F.lit(f)).alias(f) for f in EVENT_FIELDS],
    )


# Reference SQL (DuckDB) over the input tables registered as views under their
# table names. The test suite runs these to check the Spark jobs row for row.

# One row per event of a history table with its 0-based list position; {table}, {key}, {events}.
FLAT_EVENTS_SQL = (
    "SELECT {key}, seq, "
    + ", ".join(f"ev['{f}'] AS {f}" for f in EVENT_FIELDS)
    + " FROM (SELECT {key}, CAST(generate_subscripts({events}, 1) - 1 AS INTEGER) AS seq,"
    " unnest({events}) AS ev FROM {table})"
)

ID_HISTORY_SCAN_SQL = FLAT_EVENTS_SQL.format(table="id_histories", key="id", events="id_value")
MOBILE_HISTORY_SCAN_SQL = FLAT_EVENTS_SQL.format(table="mobile_histories", key="mobile", events="mobile_value")

# Valid events of a flat event query {flat}: first ten characters are digits.
VALID_EVENTS_SQL = (
    "SELECT *, CAST(substr(eventoccurtime, 1, 10) AS BIGINT) AS event_s FROM ({flat})"
    " WHERE regexp_matches(eventoccurtime, '^[0-9]{{10}}')"
)

VALID_ID_EVENTS_SQL = VALID_EVENTS_SQL.format(flat=ID_HISTORY_SCAN_SQL)
VALID_MOBILE_EVENTS_SQL = VALID_EVENTS_SQL.format(flat=MOBILE_HISTORY_SCAN_SQL)

# Application time of a text column {x}: exact date (midnight) or date-time, else NULL.
APPLY_TS_SQL = (
    "(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    " THEN try_strptime({x} || ' 00:00:00', '%Y-%m-%d %H:%M:%S')"
    " WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
    " THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
)

APPLICATIONS_SCAN_SQL = "SELECT value, mobile, test_date AS apply_dt FROM loan_applications"

# Contact numbers of a contact-list text column {x}: sorted distinct quoted all-digit items.
CONTACTS_SQL = (
    "list_sort(list_distinct(list_filter(list_transform("
    "regexp_extract_all(CASE WHEN left(trim({x}), 1) || right(trim({x}), 1) IN ('[]', '()') THEN {x} ELSE '' END,"
    " $$u?'[^']*'|u?\"[^\"]*\"$$), lambda s: regexp_extract(s, '^u?.(.*).$', 1)),"
    " lambda s: regexp_full_match(s, '[0-9]+'))))"
)
