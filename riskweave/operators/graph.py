"""The identity-phone link graph: degrees, two-hop sharing and connected components.

Edges are distinct (id, mobile) pairs; an identity with no linked phone has the
single edge (id, NULL). A shared agent phone can link to a large share of all
identities, so none of these operators materialises all pairs of identities on
one phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.links import LINK_EDGES_SQL
from riskweave.session import cut_lineage

# Phones linked to more identities than this are treated as hubs by shared_phone_identities.
HUB_DEGREE = 1000

# Safety bound on component rounds; the method needs O(log^2 n) rounds.
MAX_COMPONENT_ROUNDS = 64


def _phone_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("mobile").isNotNull()).select("id", "mobile").distinct()


def phone_link_degrees(edges: DataFrame) -> DataFrame:
    """Per non-NULL edge phone: distinct identities linked to it (exact text comparison, no cap)."""
    return _phone_edges(edges).groupBy("mobile").agg(F.count(F.lit(1)).cast("bigint").alias("n_ids"))


def identity_link_degrees(edges: DataFrame) -> DataFrame:
    """Per edge identity: distinct non-NULL phones linked to it; 0 when its only edge is (id, NULL)."""
    return edges.groupBy("id").agg(F.count_distinct("mobile").cast("bigint").alias("n_mobiles"))


def approx_phone_degrees(edges: DataFrame, relative_sd: float = 0.01, edges_distinct: bool = True) -> DataFrame:
    """Per non-NULL edge phone: the number of distinct identities linked to it, for hub screening.

    The link edges are distinct (id, mobile) pairs by construction, and then a
    plain count per phone is exact and cheaper than any sketch (both reduce
    map-side). For an edge list that may repeat pairs, pass
    ``edges_distinct=False`` to get a HyperLogLog estimate with relative
    standard deviation ``relative_sd``; small degrees can then be off by one.
    """
    phones = edges.filter(F.col("mobile").isNotNull()).groupBy("mobile")
    if edges_distinct:
        return phones.agg(F.count(F.lit(1)).cast("double").alias("n_ids_est"))
    return phones.agg(F.approx_count_distinct("id", relative_sd).cast("double").alias("n_ids_est"))


def shared_phone_identities(edges: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Per edge identity: how many other identities share at least one of its phones.

    For identity ``i``, the answer is the size of the union of the identity sets
    of its phones, less one. Phones with at most ``hub_degree`` identities are
    joined pairwise, which costs at most ``hub_degree`` rows per edge. Hub phones
    are never expanded into pairs: identities are grouped by the set ``Q`` of
    hubs they touch, the size of the union of the hubs in ``Q`` is counted once
    per distinct ``Q``, and a pair found through a small phone is added only when
    the partner touches none of ``i``'s hubs.
    """
    e = _phone_edges(edges)
    degree = e.groupBy("mobile").agg(F.count(F.lit(1)).alias("deg"))
    e = e.join(degree, "mobile")
    small = e.filter(F.col("deg") <= hub_degree).select("id", "mobile")
    hubs = e.filter(F.col("deg") > hub_degree).select("id", F.col("mobile").alias("hub"))

    pairs = (
        small.alias("a")
        .join(small.alias("b"), "mobile")
        .filter(F.col("a.id") != F.col("b.id"))
        .select(F.col("a.id").alias("i"), F.col("b.id").alias("j"))
        .distinct()
    )
    shared_hub = (
        pairs.join(hubs.select(F.col("id").alias("j"), "hub"), "j")
        .join(hubs.select(F.col("id").alias("i"), "hub"), ["i", "hub"])
        .select("i", "j")
        .distinct()
    )
    extra = pairs.join(shared_hub, ["i", "j"], "left_anti").groupBy("i").agg(F.count(F.lit(1)).alias("extra"))

    hub_sets = hubs.groupBy("id").agg(F.array_sort(F.collect_list("hub")).alias("q"))
    set_counts = hub_sets.groupBy("q").agg(F.count(F.lit(1)).alias("cnt"))
    by_hub = set_counts.select("q", "cnt", F.explode("q").alias("hub"))
    union_sizes = (
        by_hub.select("q", "hub")
        .join(by_hub.select(F.col("q").alias("r"), "cnt", "hub"), "hub")
        .select("q", "r", "cnt")
        .distinct()
        .groupBy("q")
        .agg(F.sum("cnt").alias("u"))
    )
    via_hubs = hub_sets.join(union_sizes, "q").select(F.col("id").alias("i"), (F.col("u") - 1).alias("via_hubs"))

    ids = edges.select(F.col("id").alias("i")).distinct()
    out = ids.join(via_hubs, "i", "left").join(extra, "i", "left")
    return out.select(
        F.col("i").alias("id"),
        (F.coalesce("via_hubs", F.lit(0)) + F.coalesce("extra", F.lit(0))).cast("bigint").alias("n_shared"),
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(low, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Orient every edge from the larger node u to the smaller node v.
    down = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u")
    to_root = linked.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_root = low.select("u", F.col("m").alias("v"))
    return to_root.unionByName(self_to_root).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge (u, v), v < u, joins a node to its only parent and no parent has a parent.

    That is the fixed point of the two steps: each component is a star around
    its smallest node. One aggregation over the nodes decides it.
    """
    child = e.select(F.col("u").alias("node"), F.lit(1).alias("as_child"), F.lit(0).alias("as_parent"))
    parent = e.select(F.col("v").alias("node"), F.lit(0).alias("as_child"), F.lit(1).alias("as_parent"))
    per_node = child.unionByName(parent).groupBy("node").agg(
        F.sum("as_child").alias("parents"), F.max("as_parent").alias("is_parent")
    )
    bad = per_node.filter((F.col("parents") > 1) | ((F.col("parents") >= 1) & (F.col("is_parent") == 1)))
    return bad.limit(1).count() == 0


def smallest_in_component(edges: DataFrame, max_rounds: int = MAX_COMPONENT_ROUNDS) -> DataFrame:
    """Map every node of the undirected ``edges`` (u, v) to the smallest node it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    "Connected Components in MapReduce and Beyond", until every component is a
    star around its smallest node, the fixed point of both steps. Each round is
    checkpointed to the shared checkpoint folder to keep lineage short.
    Output: node, root; the smallest nodes themselves have no row.
    """
    e = edges.select("u", "v")
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        if _is_star_forest(e):
            return e.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
    raise RuntimeError("connected components did not converge")


def connected_components(edges: DataFrame, max_rounds: int = MAX_COMPONENT_ROUNDS) -> DataFrame:
    """Label every node of the link graph with the smallest identity in its component.

    Identity nodes are written with a prefix that sorts before phone nodes, so
    the smallest node of a component is always an identity. The edges are
    computed once, for both the components and the list of nodes.
    Output: node_kind ('id' or 'mobile'), node, component.
    """
    all_edges = cut_lineage(
        edges.select(F.concat(F.lit("i:"), F.col("id")).alias("u"), F.concat(F.lit("m:"), F.col("mobile")).alias("v"))
    )
    parent = smallest_in_component(all_edges.dropna().distinct(), max_rounds)
    phones = all_edges.dropna().select(F.col("v").alias("node"))
    nodes = all_edges.select(F.col("u").alias("node")).unionByName(phones).distinct()
    labelled = nodes.join(parent, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    return labelled.select(
        F.when(F.col("node").startswith("i:"), F.lit("id")).otherwise(F.lit("mobile")).alias("node_kind"),
        F.substring("node", 3, 1 << 30).alias("node"),
        F.substring("root", 3, 1 << 30).alias("component"),
    )


# Reference SQL (DuckDB); shared_phone_identities is checked by a plain self-join.
PHONE_LINK_DEGREES_SQL = (
    f"SELECT mobile, count(DISTINCT id) AS n_ids FROM ({LINK_EDGES_SQL}) WHERE mobile IS NOT NULL GROUP BY mobile"
)

IDENTITY_LINK_DEGREES_SQL = f"SELECT id, count(DISTINCT mobile) AS n_mobiles FROM ({LINK_EDGES_SQL}) GROUP BY id"

SHARED_PHONE_IDENTITIES_SQL = (
    f"WITH e AS (SELECT DISTINCT id, mobile FROM ({LINK_EDGES_SQL}) WHERE mobile IS NOT NULL)"
    f" SELECT i.id, coalesce(x.n, 0) AS n_shared FROM (SELECT DISTINCT id FROM ({LINK_EDGES_SQL})) i"
    " LEFT JOIN (SELECT a.id, count(DISTINCT b.id) AS n FROM e a JOIN e b ON a.mobile = b.mobile AND a.id <> b.id"
    " GROUP BY a.id) x ON i.id = x.id"
)

APPROX_PHONE_DEGREES_SQL = (
    f"SELECT mobile, CAST(count(DISTINCT id) AS DOUBLE) AS n_ids_est FROM ({LINK_EDGES_SQL})"
    " WHERE mobile IS NOT NULL GROUP BY mobile"
)
