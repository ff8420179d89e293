"""Hand-worked boundary cases on small made-up rows: times, windows, bursts, links, signatures."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskweave.functions.times import event_seconds
from riskweave.operators.events import burst_dedup, kept_history_events, valid_events
from riskweave.operators.links import link_edges, pack_links, top_links
from riskweave.operators.timeline import events_in_lookback, events_up_to_application, whole_days_between
from riskweave.session import use_utc
from riskweave.sources.tables import ID_HISTORY, flatten_history

HISTORY_SCHEMA = "id string, id_value array<map<string,string>>"
APPS_SCHEMA = "value string, mobile string, test_date string"

BASE = 1704067200  # 2024-01-01 00:00:00 UTC


def test_event_time_cut_and_rejects(spark):
    rows = [("1704067200",), ("1704067200123",), ("1704067200.5",), ("999999999",), ("170406720.5",), ("bad",), ("",), (None,), (" 1704067200",), ("-1704067200",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(event_seconds(F.col("t"))).collect()]
    assert got == [BASE, BASE, BASE, None, None, None, None, None, None, None]


def _history(spark, events_by_id):
    rows = [(k, [{kk: vv for kk, vv in e.items() if vv is not None} for e in evs] if evs is not None else None) for k, evs in events_by_id]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_lookback_windows(spark):
    use_utc(spark)
    apply_s = BASE + 86400  # 2024-01-02 00:00:00
    offsets = [-1, 0, 1, 62294399, 62294400]
    hist = _history(spark, [("A", [{"eventoccurtime": str(apply_s - d), "eventtype": str(d)} for d in offsets])])
    apps = spark.createDataFrame([("A", "m", "2024-01-02")], APPS_SCHEMA)
    ev = flatten_history(hist, ID_HISTORY)
    days = {r.event_s: r.day_diff for r in whole_days_between(apps, ev).collect()}
    assert [days[apply_s - d] for d in offsets] == [-1, 0, 0, 720, 721]
    upto = {r.eventtype for r in events_up_to_application(apps, ev).collect()}
    assert upto == {"0", "1", "62294399", "62294400"}
    inside = {r.eventtype for r in events_in_lookback(apps, ev).collect()}
    assert inside == {"1", "62294399"}


def test_application_without_events_keeps_a_row(spark):
    use_utc(spark)
    hist = _history(spark, [("A", [{"eventoccurtime": str(BASE + 999999)}])])
    apps = spark.createDataFrame([("A", "m", "2024-01-02"), ("B", "m", "2024-01-02"), ("A", "m", "2024/01/02")], APPS_SCHEMA)
    rows = events_up_to_application(apps, flatten_history(hist, ID_HISTORY)).collect()
    assert sorted((r.id, r.apply_dt, r.event_s) for r in rows) == [
        ("A", "2024-01-02", None), ("A", "2024/01/02", None), ("B", "2024-01-02", None)
    ]


def test_bursts(spark):
    cases = {"a": [0, 14400, 28800], "b": [0, 18000], "c": [0, 18001], "d": [86399, 86400]}
    hist = _history(
        spark,
        [(k, [{"eventoccurtime": str(BASE + o), "partnercode": "p", "eventtype": "login"} for o in offs]) for k, offs in cases.items()],
    )
    kept = kept_history_events(hist, ID_HISTORY).collect()
    got = {}
    for r in kept:
        got.setdefault(r.id, []).append(r.event_s - BASE)
    assert {k: sorted(v) for k, v in got.items()} == {"a": [0], "b": [0], "c": [0, 18001], "d": [86399, 86400]}


def test_bursts_split_by_hour_equal_a_plain_lag(spark):
    r = random.Random(6)
    rows = [(r.choice(["a", "a", "a", "b", None]), str(BASE + r.randrange(200_000)) + r.choice(["", "123"]), i, r.choice(["x", None])) for i in range(1500)]
    rows += [("a", str(BASE + 3600 * i), 2000 + i, "x") for i in range(24)]
    events = spark.createDataFrame(rows, "id string, eventoccurtime string, seq int, eventtype string")
    others = ("partnercode", "accountmobile", "idnumber", "deviceid", "accountemail", "qqnumber", "contact_mobile")
    events = valid_events(events.withColumns({c: F.lit(None).cast("string") for c in others}))
    for gap in (600, 5000, 18000):
        expected, last = [], {}
        for key, text, seq, kind in sorted(rows, key=lambda row: (row[1], row[2])):
            second = int(text[:10])
            action = (key, kind, second // 86400)
            if action not in last or second - last[action] > gap:
                expected.append(seq)
            last[action] = second
        assert sorted(row.seq for row in burst_dedup(events, "id", gap).collect()) == sorted(expected)


def test_burst_removal_is_idempotent(spark):
    offs = [0, 100, 20000, 20100, 50000, 90000]
    hist = _history(spark, [("a", [{"eventoccurtime": str(BASE + o), "eventtype": "x"} for o in offs])])
    once = burst_dedup(valid_events(flatten_history(hist, ID_HISTORY)), "id")
    twice = burst_dedup(once, "id")
    assert sorted(once.select("event_s").collect()) == sorted(twice.select("event_s").collect())


def test_links_example(spark):
    use_utc(spark)
    t = BASE
    hist = _history(
        spark,
        [
            (
                "A",
                [
                    {"eventoccurtime": str(t), "accountmobile": "111", "contact_mobile": "['111', '222', '222', 'x', '']"},
                    {"eventoccurtime": str(t + 6 * 3600)},
                    {"eventoccurtime": str(t + 86400), "accountmobile": "333", "contact_mobile": "[u'222']"},
                    {"eventoccurtime": str(t + 86401), "accountmobile": "999"},
                ],
            )
        ],
    )
    apps = spark.createDataFrame([("A", "m", "2024-01-02"), ("B", "m", "2024-01-02")], APPS_SCHEMA)
    ev = flatten_history(hist, ID_HISTORY)
    ranked = top_links(apps, ev, "value", "id")
    counts = {r.neighbour: r.link_count for r in ranked.collect()}
    assert counts == {"111": 2, "222": 2, "333": 1}
    packed = {r.id: (r.links, r.n_links) for r in pack_links(apps, ranked, "value", "id").collect()}
    assert packed == {"A": ("A:111;A:222;A:333", 3), "B": ("B:", 0)}
    edges = sorted(link_edges(apps, ev).collect(), key=lambda r: (r.id, r.mobile or ""))
    assert [(r.id, r.mobile) for r in edges] == [("A", "111"), ("A", "222"), ("A", "333"), ("B", None)]


def test_contact_lists_are_scanned_never_evaluated(spark):
    from riskweave.functions.text import contact_numbers

    # Made-up contact texts: a readable list, broken or non-list text, and edge items.
    rows = [
        ("['12', u'34', 5, '', 'a', \"56\", '12', '+86 1', '1-2', '１２']", ["12", "34", "56"]),
        ("['12'", []),
        ("n/a", []),
        (None, []),
        (" [ ] ", []),
        ("['1',]", ["1"]),
        ("[None]", []),
        ("['13800000000', None]", ["13800000000"]),
        ("('13800000000', '2')", ["13800000000", "2"]),
        ("('1']", []),
        ("[" + ", ".join(f"'{i}'" for i in range(10000, 60000)) + "]", [str(i) for i in range(10000, 60000)]),
        ("__import__('os')", []),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "c string")
    got = [r.x for r in df.select(contact_numbers(F.col("c")).alias("x")).collect()]
    assert got == [e for _, e in rows]


def test_packed_links_unpack_to_the_edges(spark):
    from riskweave.operators.links import unpack_links
    from riskweave.plans import jobs

    from .conftest import data_root

    t = jobs.Tables(spark, f"{data_root()}/sf0.01")
    apps = t.loan_applications
    packed = pack_links(apps, top_links(apps, t.id_events(), "value", "id"), "value", "id")
    unpacked = {(r.id, r.mobile) for r in unpack_links(packed).collect()}
    edges = {(r.id, r.mobile) for r in link_edges(apps, t.id_events()).collect()}
    assert unpacked == edges


def test_integer_text(spark):
    from riskweave.functions.text import is_integer_text

    rows = ["12", " -3 ", "+0", "1.0", "", "a1", None, "１２"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(is_integer_text(F.col("t"))).collect()]
    assert got == [True, True, True, False, False, False, False, False]
