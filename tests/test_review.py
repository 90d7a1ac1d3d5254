"""Reconciliation, feed and graph jobs against SQL, and graph laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, run_sql
from wagerlens.operators import graph as G
from wagerlens.plans import review_jobs as J

CASES = [
    (J.reconcile_wagers_job, J.RECONCILE_WAGERS_SQL),
    (J.reconcile_legs_job, J.RECONCILE_LEGS_SQL),
    (J.reconcile_day_drilldown_job, J.RECONCILE_DAY_DRILLDOWN_SQL),
    (J.recommendation_feed_job, J.RECOMMENDATION_FEED_SQL),
    (J.feed_category_counts_job, J.FEED_CATEGORY_COUNTS_SQL),
    (J.repeated_recommendation_keys_job, J.REPEATED_RECOMMENDATION_KEYS_SQL),
    (J.user_ip_counts_job, J.USER_IP_COUNTS_SQL),
    (J.hub_ips_job, J.HUB_IPS_SQL),
    (J.shared_ip_graph_job, J.SHARED_IP_GRAPH_SQL),
    (J.graph_edges_job, J.GRAPH_EDGES_SQL),
    (J.linked_accounts_k_hop_job, J.LINKED_ACCOUNTS_K_HOP_SQL),
    (J.linked_users_job, J.LINKED_USERS_SQL),
    (J.neighbourhood_edges_job, J.NEIGHBOURHOOD_EDGES_SQL),
    (J.edge_strength_job, J.EDGE_STRENGTH_SQL),
    (J.node_link_document_job, J.NODE_LINK_DOCUMENT_SQL),
    (J.linked_account_components_job, J.LINKED_ACCOUNT_COMPONENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_matches_sql(spark, request, sample, job, sql):
    base = request.getfixturevalue(sample)
    assert_same(job(spark, base), base, sql)


def test_reconcile_newest_first(spark, sf001):
    days = [r.day for r in J.reconcile_wagers_job(spark, sf001).collect()]
    present = [d for d in days if d is not None]
    assert present == sorted(present, reverse=True)


def test_customer_feed_order(spark, odd):
    ttls = [r.ttl for r in J.customer_feed_job(spark, odd).collect()]
    assert ttls == sorted(ttls)
    _, rows = run_sql(odd, J.CUSTOMER_FEED_SQL)
    assert sorted(ttls) == sorted(r[-1] for r in rows)


def _path_graph(spark):
    # Made-up path u1 - ipA - u2 - ipB - u3 for the test.
    edges = spark.createDataFrame(
        [("u1", "ipA", 1), ("u2", "ipA", 2), ("u2", "ipB", 1), ("u3", "ipB", 5)],
        "source string, target string, weight bigint",
    )
    nodes = edges.select(F.col("source").alias("id"), F.lit("user").alias("type")).unionByName(
        edges.select(F.col("target").alias("id"), F.lit("ip").alias("type"))).distinct()
    return nodes, edges


@pytest.mark.parametrize("depth,expected", [
    (0, {"u1"}), (1, {"u1", "ipA"}), (2, {"u1", "ipA", "u2"}), (3, {"u1", "ipA", "u2", "ipB"}),
    (4, {"u1", "ipA", "u2", "ipB", "u3"}),
])
def test_k_hop_depths(spark, depth, expected):
    nodes, edges = _path_graph(spark)
    seeds = spark.createDataFrame([("u1",), ("nobody",)], "seed string")
    got = G.k_hop(nodes, edges, seeds, depth)
    assert {r.id for r in got.collect()} == expected
    assert got.where(F.col("seed") == "nobody").count() == 0
    stored = G.k_hop(nodes, edges, seeds, depth, checkpoint_every=1)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, got.collect()))


def test_components_of_path_and_singleton(spark):
    _, edges = _path_graph(spark)
    edges = edges.unionByName(spark.createDataFrame([("u9", "ipZ", 1)], "source string, target string, weight bigint"))
    got = {r.user: (r.component, r.size) for r in G.connected_users(edges).collect()}
    assert got == {"u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3), "u9": ("u9", 1)}


def test_components_match_search(spark, sf001):
    comps = J.linked_account_components_job(spark, sf001)
    users = comps.count()
    assert users == comps.select("user").distinct().count()
    # Every user in a component of size s shares its label with s users.
    sizes = comps.groupBy("component").agg(F.count("*").alias("n"), F.max("size").alias("s"))
    assert sizes.where(F.col("n") != F.col("s")).count() == 0
    # A component's label is its smallest member.
    mins = comps.groupBy("component").agg(F.min("user").alias("m"))
    assert mins.where(F.col("m") != F.col("component")).count() == 0


def test_node_link_document(spark, sf001):
    doc = J.node_link_document_job(spark, sf001)
    reached = J.linked_accounts_k_hop_job(spark, sf001)
    for row in doc.collect():
        ids = [(n.type, n.id) for n in row.nodes]
        assert ids == sorted(ids)
        assert len(ids) == reached.where(F.col("seed") == row.seed).count()
        links = [(l.source, l.target) for l in row.links]
        assert links == sorted(links)


def test_node_link_json_round_trip(spark, sf001):
    import json
    docs = {r.seed: r for r in J.node_link_document_job(spark, sf001).collect()}
    for row in J.node_link_json_job(spark, sf001).collect():
        parsed = json.loads(row.document)
        doc = docs[row.seed]
        assert parsed["nodes"] == [{"id": n.id, "type": n.type} for n in doc.nodes]
        assert parsed["links"] == [{"source": l.source, "target": l.target} for l in doc.links]


def test_table_reconciles_with_itself(spark, odd):
    from wagerlens.operators import reconcile as RC
    from wagerlens.sources.tables import read_table
    wagers = read_table(spark, odd, "wagers")
    assert RC.reconcile(wagers, wagers, "Finalised", "BetAndReturnsID").count() == 0


def test_search_grows_with_depth(spark, sf001):
    from wagerlens.sources.tables import read_table
    nodes, edges = G.shared_ip_graph(read_table(spark, sf001, "tax_legs"))
    seeds = J.seed_users(read_table(spark, sf001, "accounts"))
    previous = set()
    for depth in range(0, 4):
        reached = {(r.seed, r.type, r.id) for r in G.k_hop(nodes, edges, seeds, depth).collect()}
        assert previous <= reached
        previous = reached
