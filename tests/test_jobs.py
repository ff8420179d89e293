"""Jobs without reference SQL, checked by brute force, round trips and reruns."""

from __future__ import annotations

import pytest
from riskweave.operators.events import consolidate_history, kept_history_events
from riskweave.plans import jobs
from riskweave.sources.tables import ID_HISTORY

from .conftest import data_root

SF = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    return jobs.Tables(spark, f"{data_root()}/{SF}")


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_consolidation_holds_each_distinct_event_once(spark, folder):
    t = jobs.Tables(spark, f"{data_root()}/{folder}")
    expected = {}
    for r in t.id_histories.collect():
        events = expected.setdefault(r.id, set())
        for e in r.id_value or []:
            events.add(tuple(sorted(e.items())))
    got = {}
    for r in consolidate_history(t.id_histories, ID_HISTORY).collect():
        items = [tuple(sorted(e.items())) for e in r.id_value]
        assert len(items) == len(set(items))
        got[r.id] = set(items)
    assert got == expected


def test_feature_table_agrees_with_its_parts(spark, tables):
    features = jobs.application_feature_table(spark, f"{data_root()}/{SF}")
    apps = tables.loan_applications
    assert features.count() == apps.select("value", "mobile", "test_date").distinct().count()
    id_sig = {(r.id, r.apply_dt): r.signature for r in jobs.id_signatures(spark, f"{data_root()}/{SF}").collect()}
    mob_sig = {(r.mobile, r.apply_dt): r.signature for r in jobs.mobile_signatures(spark, f"{data_root()}/{SF}").collect()}
    packed = {(r.id, r.apply_dt): r.links for r in jobs.entity_links(spark, f"{data_root()}/{SF}").collect()}
    lists = {(r.side, r.node): r.signatures for r in jobs.neighbour_signatures(spark, f"{data_root()}/{SF}").collect()}
    for r in features.collect():
        assert r.id_hash == id_sig[(r.id, r.apply_dt)]
        assert r.mob_hash == mob_sig[(r.mobile, r.apply_dt)]
        assert r.links == (packed[(r.id, r.apply_dt)] if r.id is not None else None)
        assert r.ids_hash == lists.get(("mobile", r.mobile))
        assert r.mobs_hash == lists.get(("id", r.id))
