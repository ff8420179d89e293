"""Graph operators against brute force on the sf0.01 edges."""

from __future__ import annotations

import pytest

from riskweave.operators import graph
from riskweave.plans import jobs

from .conftest import data_root


@pytest.fixture(scope="module")
def edges(spark):
    t = jobs.Tables(spark, f"{data_root()}/sf0.01")
    return jobs._edges(t).cache()


def _components_brute_force(pairs, ids):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in ids:
        find(("i", i))
    for i, m in pairs:
        a, b = find(("i", i)), find(("m", m))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    label = {}
    for nodes in members.values():
        smallest = min(n[1] for n in nodes if n[0] == "i")
        for n in nodes:
            label[n] = smallest
    return label


def test_components_match_union_find(spark, edges):
    rows = edges.collect()
    pairs = [(r.id, r.mobile) for r in rows if r.mobile is not None]
    expected = _components_brute_force(pairs, {r.id for r in rows})
    got = {("i" if r.node_kind == "id" else "m", r.node): r.component for r in graph.connected_components(edges).collect()}
    assert got == expected


def _shared_brute_force(rows):
    ids_of = {}
    for r in rows:
        if r.mobile is not None:
            ids_of.setdefault(r.mobile, set()).add(r.id)
    out = {}
    for r in rows:
        out.setdefault(r.id, set())
        if r.mobile is not None:
            out[r.id] |= ids_of[r.mobile]
    return {i: len(s - {i}) for i, s in out.items()}


@pytest.mark.parametrize("hub_degree", [1, 2, 5, 1000])
def test_shared_identities_whatever_the_hub_threshold(spark, edges, hub_degree):
    expected = _shared_brute_force(edges.collect())
    got = {r.id: r.n_shared for r in graph.shared_phone_identities(edges, hub_degree).collect()}
    assert got == expected


def test_approx_degrees_within_five_percent(spark, edges):
    exact = {r.mobile: r.n_ids for r in graph.phone_link_degrees(edges).collect()}
    approx = {r.mobile: r.n_ids_est for r in graph.approx_phone_degrees(edges).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - n) <= 0.05 * n for m, n in exact.items())
