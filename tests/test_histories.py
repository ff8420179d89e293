"""Reconciliation of the two histories, and canonical tables, on small made-up rows."""

import re

from pyspark.sql import functions as F

from riskweave.operators import keys, reconciliation
from riskweave.operators.events import consolidate_history, kept_history_events
from riskweave.plans import jobs
from riskweave.sources.tables import ID_HISTORY, MOBILE_HISTORY

from .conftest import data_root

EVENTS = "array<map<string,string>>"


def test_events_that_one_history_has_lost(spark):
    event = lambda phone, **more: {"accountmobile": phone, "eventtype": "loan", **more}
    ids = [
        ("a", [event("1"), event("1"), event("1", qqnumber=None), event("2"), None]),
        ("b", [event("1"), event(""), event(None), {"eventtype": "loan"}]),
        ("c", None),
    ]
    phones = [("1", [event("1"), event("9")]), ("1", [event("1")]), ("3", [event("3")]), ("", [event("")]), ("4", []), ("5", [None])]
    events = reconciliation.phone_events(
        spark.createDataFrame(ids, f"id string, id_value {EVENTS}"), spark.createDataFrame(phones, f"mobile string, mobile_value {EVENTS}")
    )
    assert sorted(map(tuple, reconciliation.reconciled_phones(events).collect())) == [("1", 1, 1, 1), ("2", 0, 1, 0), ("3", 0, 0, 1)]
    found = [(r.mobile, r.side, r.event) for r in reconciliation.one_sided_events(events).collect()]
    expected = [("1", "id", event("1", qqnumber=None)), ("1", "mobile", event("9")), ("2", "id", event("2")), ("3", "mobile", event("3"))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_one_sided_events_are_written(spark):
    phones = jobs.history_reconciliation(spark, f"{data_root()}/odd")
    totals = phones.agg(F.sum("n_only_id"), F.sum("n_only_mobile")).first()
    sides = {r.side: r["count"] for r in spark.table(jobs.ONE_SIDED_EVENTS).groupBy("side").count().collect()}
    assert (sides.get("id", 0), sides.get("mobile", 0)) == tuple(totals)


def test_spellings_of_one_key_share_a_history(spark):
    identity, phone = "12345678901234567X", "13800000000"
    loan = lambda number, mobile: {"idnumber": number, "accountmobile": mobile, "deviceid": " x-1 "}
    ids = [(identity.lower(), [loan(identity, phone), None]), (f" {identity}", [loan(identity.lower(), f"+86{phone}")]), ("odd-id", None)]
    ids = spark.createDataFrame(ids, f"id string, id_value {EVENTS}")
    merged = keys.canonical_history(ids, ID_HISTORY)
    assert {r.id: r.id_value for r in merged.collect()} == {identity: [loan(identity, phone)], "odd-id": []}
    apps = spark.createDataFrame([(identity.lower(), "138-0000-0000", "2024-01-01"), ("odd-id", None, None), (None, "", "x")], "value string, mobile string, test_date string")
    phones = keys.canonical_history(spark.createDataFrame([(f"+86{phone}", [loan("1", "2"), loan("1", "3")])], f"mobile string, mobile_value {EVENTS}"), MOBILE_HISTORY)
    sizes = keys.matched_history_sizes(keys.canonical_applications(apps), merged, phones).collect()
    assert set(map(tuple, sizes)) == {(identity, phone, "2024-01-01", 1, 2), ("odd-id", None, None, 0, 0), (None, "", "x", 0, 0)}


def test_canonical_tables_stay_as_they_are_in_a_second_run(spark):
    jobs.canonical_tables(spark, f"{data_root()}/odd")
    for name, spec in ((jobs.CANONICAL_ID_HISTORIES, ID_HISTORY), (jobs.CANONICAL_MOBILE_HISTORIES, MOBILE_HISTORY)):
        in_order = lambda df: df.select(spec.key, F.array_sort(F.transform(spec.events, lambda e: F.array_sort(F.map_entries(e)))).alias("events"))
        once = in_order(spark.table(name))
        again = in_order(keys.canonical_history(spark.table(name), spec))
        assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    apps = spark.table(jobs.CANONICAL_APPLICATIONS)
    assert apps.exceptAll(keys.canonical_applications(apps)).isEmpty()


def test_merged_histories_are_not_joined_again(spark):
    rows = [("1", [{"a": "x"}, None]), ("1", [{"a": "x"}, {"a": "y"}]), ("2", None), ("3", [])]
    history = spark.createDataFrame(rows, "mobile string, mobile_value array<map<string,string>>")
    merged = consolidate_history(history, MOBILE_HISTORY)
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()
    found = {r.mobile: sorted(e["a"] for e in r.mobile_value) for r in merged.collect()}
    assert found == {"1": ["x", "y"], "2": [], "3": []}


def test_events_of_a_busy_phone_are_dealt_by_action(spark):
    history = spark.createDataFrame([("1", [{"eventoccurtime": "1700000000"}])], f"mobile string, mobile_value {EVENTS}").repartition("mobile")
    plan = kept_history_events(history, MOBILE_HISTORY)._jdf.queryExecution().executedPlan().toString()
    lag = plan[plan.index("Window [lag(event_s") :]
    assert re.search(r"Exchange hashpartitioning\(mobile#\d+, _pc#\d+, _day#\d+L?, _mob#\d+, _idn#\d+, _type#\d+, _hour#\d+", lag)


def test_bursts_are_found_without_a_table_of_all_events(spark):
    # Made-up times: a repeat in the same hour, one in the next hour, and one more than five hours later.
    times = [1700006400, 1700006500, 1700010500, 1700028501]
    history = spark.createDataFrame([("1", [{"eventoccurtime": str(t)} for t in times])], f"mobile string, mobile_value {EVENTS}")
    kept = kept_history_events(history, MOBILE_HISTORY)
    assert "Aggregate" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.event_s for r in kept.collect()) == [times[0], times[3]]
