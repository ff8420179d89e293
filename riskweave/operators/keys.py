"""Canonical spellings of identity numbers and phones, so that applications meet their histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.events import consolidate_history
from riskweave.sources.tables import ID_HISTORY, MOBILE_HISTORY, HistorySpec, flatten_history

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_SPACES_AND_DASHES = "[ \\t\\n\\x0B\\f\\r-]"


def _plain(raw: Column) -> Column:
    return F.regexp_replace(F.translate(raw, _FULL_WIDTH_DIGITS, "0123456789"), _SPACES_AND_DASHES, "")


def canonical_identity(raw: Column) -> Column:
    """17 digits and a digit or X, or NULL; a lower-case x counts as X."""
    plain = F.translate(_plain(raw), "x", "X")
    return F.when(plain.rlike(r"^[0-9]{17}[0-9X]\z"), plain)


def canonical_phone(raw: Column) -> Column:
    """11 digits, or NULL; one leading +86 is dropped."""
    plain = F.regexp_replace(_plain(raw), r"^\+86", "")
    return F.when(plain.rlike(r"^[0-9]{11}\z"), plain)


def key_crosswalk(applications: DataFrame, id_histories: DataFrame, mobile_histories: DataFrame) -> DataFrame:
    """Per distinct spelling in applications, history keys and events: kind (id or mobile), raw and canonical."""
    in_events = {"idnumber": "id", "accountmobile": "mobile"}
    sources = [
        (applications, {"value": "id", "mobile": "mobile"}),
        (id_histories, {"id": "id"}),
        (mobile_histories, {"mobile": "mobile"}),
        (flatten_history(id_histories, ID_HISTORY), in_events),
        (flatten_history(mobile_histories, MOBILE_HISTORY), in_events),
    ]
    spellings = [
        frame.select(
            F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("raw")) for c, kind in columns.items()])).alias("_s")
        ).select("_s.*")
        for frame, columns in sources
    ]
    raw = reduce(DataFrame.unionByName, spellings).dropna().distinct()
    canonical = F.when(F.col("kind") == "id", canonical_identity(F.col("raw"))).otherwise(canonical_phone(F.col("raw")))
    return raw.select("kind", "raw", canonical.alias("canonical"))


def _identity(raw: Column) -> Column:
    return F.coalesce(canonical_identity(raw), raw)


def _phone(raw: Column) -> Column:
    return F.coalesce(canonical_phone(raw), raw)


def canonical_applications(applications: DataFrame) -> DataFrame:
    """``applications`` with canonical identities and phones; those without a canonical form stay."""
    return applications.withColumns({"value": _identity(F.col("value")), "mobile": _phone(F.col("mobile"))})


def canonical_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """``history`` with canonical keys, also inside its events, and one row per key with each distinct event once."""

    def canonical_field(name: Column, text: Column) -> Column:
        return F.when(name == "idnumber", _identity(text)).when(name == "accountmobile", _phone(text)).otherwise(text)

    key = _identity if spec.key == ID_HISTORY.key else _phone
    events = F.transform(spec.events, lambda event: F.transform_values(event, canonical_field))
    return consolidate_history(history.select(key(F.col(spec.key)).alias(spec.key), events.alias(spec.events)), spec)


def matched_history_sizes(applications: DataFrame, id_histories: DataFrame, mobile_histories: DataFrame) -> DataFrame:
    """Per distinct application, the number of events in the history of its identity and of its phone, 0 without one.

    The histories hold one row per key, as ``canonical_history`` gives them.
    """
    rows = applications.select("value", "mobile", "test_date").distinct()
    of_id = id_histories.select(F.col("id").alias("value"), F.size("id_value").cast("bigint").alias("n_id_events"))
    of_mobile = mobile_histories.select("mobile", F.size("mobile_value").cast("bigint").alias("n_mobile_events"))
    sized = rows.join(of_id, "value", "left").join(of_mobile, "mobile", "left")
    return sized.select("value", "mobile", "test_date", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_id_events", "n_mobile_events")])


# Reference SQL (DuckDB).
_PLAIN_SQL = f"regexp_replace(translate({{x}}, '{_FULL_WIDTH_DIGITS}', '0123456789'), '{_SPACES_AND_DASHES}', '', 'g')"
_PLAIN_IDENTITY_SQL = f"replace({_PLAIN_SQL}, 'x', 'X')"
_PLAIN_PHONE_SQL = f"regexp_replace({_PLAIN_SQL}, '^[+]86', '')"
_IDENTITY_SQL = (
    f"CASE WHEN length({_PLAIN_IDENTITY_SQL}) = 18 AND regexp_full_match({_PLAIN_IDENTITY_SQL}, '[0-9]+[0-9X]')"
    f" THEN {_PLAIN_IDENTITY_SQL} ELSE {{x}} END"
)
_PHONE_SQL = (
    f"CASE WHEN length({_PLAIN_PHONE_SQL}) = 11 AND regexp_full_match({_PLAIN_PHONE_SQL}, '[0-9]+')"
    f" THEN {_PLAIN_PHONE_SQL} ELSE {{x}} END"
)
_MERGED_SIZE_SQL = (
    "SELECT {key} AS key, count(DISTINCT list_sort(list_transform(map_entries(e), lambda f: {{'key': f.key, 'value':"
    f" CASE f.key WHEN 'idnumber' THEN {_IDENTITY_SQL.format(x='f.value')} WHEN 'accountmobile' THEN {_PHONE_SQL.format(x='f.value')}"
    " ELSE f.value END}}))) AS n FROM (SELECT {column}, unnest({events}) AS e FROM {table}) WHERE e IS NOT NULL GROUP BY 1"
)
CANONICAL_TABLES_SQL = (
    f"WITH a AS (SELECT DISTINCT {_IDENTITY_SQL.format(x='value')} AS value, {_PHONE_SQL.format(x='mobile')} AS mobile, test_date"
    " FROM loan_applications),"
    f" i AS ({_MERGED_SIZE_SQL.format(key=_IDENTITY_SQL.format(x='id'), column='id', events='id_value', table='id_histories')}),"
    f" m AS ({_MERGED_SIZE_SQL.format(key=_PHONE_SQL.format(x='mobile'), column='mobile', events='mobile_value', table='mobile_histories')})"
    " SELECT a.value, a.mobile, a.test_date, coalesce(i.n, 0) AS n_id_events, coalesce(m.n, 0) AS n_mobile_events"
    " FROM a LEFT JOIN i ON a.value = i.key LEFT JOIN m ON a.mobile = m.key"
)
