"""Properties: results ignore partitioning and future events, reasons always fill four slots,
token counting and contact extraction agree with plain Python, and the headline plans stay in the JVM."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskweave.functions.text import contact_numbers
from riskweave.operators.events import kept_history_events
from riskweave.operators.links import pack_links, top_links
from riskweave.operators.reasons import token_counts
from riskweave.plans import jobs
from riskweave.sources.tables import ID_HISTORY, flatten_history

from .conftest import assert_same_rows, data_root

SF = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    return jobs.Tables(spark, f"{data_root()}/{SF}")


def test_links_ignore_events_after_the_application(spark, tables):
    apps, hist = tables.loan_applications, tables.id_histories
    events = flatten_history(hist, ID_HISTORY)
    # Add, for every identity, made-up events far in the future that link new phones.
    future = events.select(
        "id", "seq", F.lit("4102444800").alias("eventoccurtime"), "partnercode", "eventtype",
        F.lit("19999999999").alias("accountmobile"), "idnumber", "deviceid", "accountemail", "qqnumber",
        F.lit("['18888888888']").alias("contact_mobile"),
    )
    before = pack_links(apps, top_links(apps, events, "value", "id"), "value", "id").collect()
    after = pack_links(apps, top_links(apps, events.unionByName(future), "value", "id"), "value", "id").collect()
    assert_same_rows(after, before, "links with future events")


def test_every_line_gets_four_slots(spark):
    lines = jobs.reason_slots(spark, f"{data_root()}/odd")
    bad = lines.filter(F.size(F.split("reasons", r"\|", -1)) != 4).count()
    assert bad == 0
    assert lines.count() == jobs.Tables(spark, f"{data_root()}/odd").reason_lines.count()


TOKENS = st.lists(st.sampled_from(["a", "b", "B", "", ";", "null", "mon0_x_1", "id_2", "é"]), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(TOKENS, min_size=1, max_size=8))
def test_token_counts_match_counter(spark, token_lists):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(token_lists)], "i int, tokens array<string>")
    got = {r.i: [(x.token, x.tf) for x in r.c] for r in df.select("i", token_counts(F.col("tokens")).alias("c")).collect()}
    expected = {i: sorted(Counter(t).items(), key=lambda kv: kv[0].encode("utf-8")) for i, t in enumerate(token_lists)}
    assert got == expected


ITEMS = st.sampled_from(["'123'", "u'456'", '"789"', "''", "'12 3'", "'+86 1'", "'1-2'", "'１２'", "'n/a'", "7", "u''", "'000'"])


def _python_contacts(text: str) -> list[str]:
    items = re.findall(r"""u?'[^']*'|u?"[^"]*\"""", text)
    bodies = [re.sub(r"^u?.(.*).$", r"\1", x) for x in items]
    return sorted({b for b in bodies if re.fullmatch(r"[0-9]+", b)})


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(ITEMS, max_size=6), min_size=1, max_size=6))
def test_contact_numbers_match_a_plain_scanner(spark, lists):
    texts = ["[" + ", ".join(items) + "]" for items in lists]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", contact_numbers(F.col("t")).alias("c")).collect()}
    assert got == {i: _python_contacts(t) for i, t in enumerate(texts)}


HEADLINE = ["entity_links", "id_signatures", "mobile_signatures", "top_reasons", "offline_link_extraction", "neighbour_signatures"]


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_plans_have_no_python_or_cartesian_nodes(spark, name):
    df = getattr(jobs, name)(spark, f"{data_root()}/{SF}")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan has {node}"


HOUR = 3600
LOOKBACK = 72 * HOUR  # a short look-back puts many events right at the window and island edges
FIELD_VALUES = st.sampled_from(["", "a", "b", "c", None])


@st.composite
def histories(draw):
    keys = ["k1", "k2"]
    events = []
    for i in range(draw(st.integers(0, 25))):
        events.append(
            {
                "id": draw(st.sampled_from(keys)),
                "hour": draw(st.integers(0, 24 * 12)),
                "mob": draw(FIELD_VALUES),
                "dev": draw(FIELD_VALUES),
                "i": i,
            }
        )
    apps = draw(st.lists(st.tuples(st.sampled_from(keys + ["k3"]), st.integers(0, 24 * 14)), min_size=1, max_size=6))
    return events, apps


def _brute_force(events, apps):
    out = {}
    for key, hour in apps:
        a = 1704067200 + hour * HOUR
        inside = [e for e in events if e["id"] == key and 0 < a - (1704067200 + e["hour"] * HOUR) < LOOKBACK]
        if not inside:
            out[(key, hour)] = None
            continue
        mob = len({e["mob"] for e in inside if e["mob"]})
        dev = len({e["dev"] for e in inside if e["dev"]})
        out[(key, hour)] = (min(mob, 9), min(dev, 9))
    return out
