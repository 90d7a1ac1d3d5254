"""The user-IP graph of bet legs and searches over it.

Users and IP addresses are nodes, keyed by ``(type, id)``; an edge joins a
user to an IP it bet from, weighted by the number of legs. Addresses shared
by very many users (carriers, proxies) are removed as hubs before any search,
which also bounds the number of users per address.

Searches are breadth-first frontier expansions written as joins: each hop
joins the frontier to the two-way edge list, drops nodes already visited and
appends the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import rules as R
from wagerlens.functions.rules import GraphRules
from wagerlens.operators.components import connected_components
from wagerlens.sources.tables import materialize

USER, IP = "user", "ip"


def clean_ip(legs: DataFrame, rules: GraphRules = R.DEFAULT_GRAPH_RULES) -> DataFrame:
    """Legs with a usable address: long enough before cleaning, then unquoted and trimmed."""
    ip = F.col("UserIP")
    kept = legs.where(ip.isNotNull() & (F.length(F.trim(ip)) > rules.min_ip_length))
    return kept.withColumn("UserIP", F.trim(F.replace(ip, F.lit(rules.quote_entity), F.lit(""))))


def user_ip_counts(legs: DataFrame, rules: GraphRules = R.DEFAULT_GRAPH_RULES) -> DataFrame:
    """Legs per clean IP, user and account."""
    return (
        clean_ip(legs.select("UserIP", "UserID", "AccountID"), rules)
        .groupBy("UserIP", "UserID", "AccountID")
        .agg(F.count(F.lit(1)).alias("counts"))
    )


def hub_ips(user_ip: DataFrame, min_users: int = R.DEFAULT_GRAPH_RULES.min_hub_users) -> DataFrame:
    """Addresses with at least ``min_users`` distinct non-NULL users."""
    return (
        user_ip.where(F.col("UserID").isNotNull())
        .groupBy("UserIP")
        .agg(F.count_distinct("UserID").alias("users"))
        .where(F.col("users") >= min_users)
    )


def drop_hubs(user_ip: DataFrame, min_users: int = R.DEFAULT_GRAPH_RULES.min_hub_users) -> DataFrame:
    """All rows of non-hub addresses."""
    return user_ip.join(hub_ips(user_ip, min_users).select("UserIP"), "UserIP", "left_anti")


def graph_nodes(filtered: DataFrame, rules: GraphRules = R.DEFAULT_GRAPH_RULES) -> DataFrame:
    users = filtered.where(F.col("UserID").isNotNull()).select(
        F.col("UserID").alias("id"), F.lit(rules.user_node_size).alias("size"), F.lit(USER).alias("type")
    )
    ips = filtered.select(F.col("UserIP").alias("id"), F.lit(rules.ip_node_size).alias("size"), F.lit(IP).alias("type"))
    return users.unionByName(ips).distinct()


def graph_edges(filtered: DataFrame) -> DataFrame:
    """User-to-IP edges; a user with two accounts on one IP has two parallel edges."""
    return filtered.select(F.col("UserID").alias("source"), F.col("UserIP").alias("target"),
                           F.col("counts").alias("weight"))


def shared_ip_graph(legs: DataFrame, rules: GraphRules = R.DEFAULT_GRAPH_RULES) -> tuple[DataFrame, DataFrame]:
    """Node and edge tables of the graph with hubs removed."""
    filtered = drop_hubs(user_ip_counts(legs, rules), rules.min_hub_users)
    return graph_nodes(filtered, rules), graph_edges(filtered)


def _links(edges: DataFrame) -> DataFrame:
    """Distinct undirected adjacency between typed nodes (weights ignored)."""
    e = edges.where(F.col("source").isNotNull()).select("source", "target").distinct()
    forward = e.select(F.lit(USER).alias("from_type"), F.col("source").alias("from_id"),
                       F.lit(IP).alias("to_type"), F.col("target").alias("to_id"))
    backward = e.select(F.lit(IP).alias("from_type"), F.col("target").alias("from_id"),
                        F.lit(USER).alias("to_type"), F.col("source").alias("to_id"))
    return forward.unionByName(backward)


def k_hop(nodes: DataFrame, edges: DataFrame, seeds: DataFrame, depth: int = 2,
          checkpoint_every: int = 4) -> DataFrame:
    """Nodes within ``depth`` hops of each seed user, with the shortest hop count.

    ``seeds`` has one column ``seed`` of user ids; a seed that is not a node
    of the graph gives no rows.
    """
    links = _links(edges)
    user_nodes = nodes.where(F.col("type") == USER).select(F.col("id").alias("seed"))
    start = seeds.select("seed").where(F.col("seed").isNotNull()).distinct().join(user_nodes, "seed", "left_semi")
    visited = start.select("seed", F.col("seed").alias("id"), F.lit(USER).alias("type"), F.lit(0).alias("hops"))
    frontier = visited
    for hop in range(1, depth + 1):
        step = frontier.join(
            links, (frontier["type"] == links["from_type"]) & (frontier["id"] == links["from_id"])
        ).select("seed", F.col("to_id").alias("id"), F.col("to_type").alias("type")).distinct()
        new = step.join(visited, ["seed", "id", "type"], "left_anti").withColumn("hops", F.lit(hop))
        visited = visited.unionByName(new)
        frontier = new
        if checkpoint_every and hop % checkpoint_every == 0 and hop < depth:
            visited = materialize(visited, "k-hop")
            frontier = visited.where(F.col("hops") == hop)
    return visited


def linked_users(reached: DataFrame) -> DataFrame:
    return reached.where(F.col("type") == USER).select("seed", F.col("id").alias("user"))


def neighbourhood_edges(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Per seed, the edges whose IP end was reached; parallel edges stay."""
    ips = reached.where(F.col("type") == IP).select("seed", F.col("id").alias("target"))
    return ips.join(edges, "target").select("seed", "source", "target", "weight")


def edge_strength(neighbourhood: DataFrame) -> DataFrame:
    """Weight relative to the strongest edge of the seed's neighbourhood."""
    strongest = neighbourhood.groupBy("seed").agg(F.max("weight").alias("_m"))
    j = neighbourhood.join(strongest, "seed")
    return j.select(
        "seed", "source", "target", "weight",
        (F.col("weight").cast("double") / F.col("_m").cast("double")).alias("strength"),
        (F.lit(2) * (F.col("_m") - F.col("weight"))).cast("bigint").alias("distance"),
    )


def node_link_document(reached: DataFrame, neighbourhood: DataFrame) -> DataFrame:
    """One ``{nodes, links}`` document per seed, both lists sorted."""
    nodes = reached.groupBy("seed").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("type", "id"))),
                    lambda s: F.struct(s["id"].alias("id"), s["type"].alias("type"))).alias("nodes")
    )
    links = neighbourhood.groupBy("seed").agg(
        F.sort_array(F.collect_list(F.struct("source", "target"))).alias("links")
    )
    out = nodes.join(links, "seed", "left")
    empty = F.array().cast("array<struct<source:string,target:string>>")
    return out.select("seed", "nodes", F.coalesce("links", empty).alias("links"))


def node_link_json(documents: DataFrame) -> DataFrame:
    """Each seed's node-link document as JSON text, ready for a drawing tool.

    Links without a source, from legs without a user, cannot be drawn and are left out.
    """
    links = F.filter("links", lambda link: link["source"].isNotNull()).alias("links")
    return documents.select("seed", F.to_json(F.struct("nodes", links)).alias("document"))


def connected_users(edges: DataFrame) -> DataFrame:
    """Each user's component (smallest user id in it) and the component's size.

    The users of an address are linked to the smallest of them, which keeps
    the number of links below the number of edges.
    """
    e = edges.where(F.col("source").isNotNull()).select(F.col("source").alias("user"), F.col("target").alias("ip"))
    e = materialize(e.distinct(), "component-edges")
    first = e.groupBy("ip").agg(F.min("user").alias("first"))
    groups = connected_components(e.join(first, "ip").select("user", "first"))
    labels = e.select("user").distinct().join(groups.withColumnRenamed("node", "user"), "user", "left").select(
        "user", F.coalesce("component", "user").alias("component"))
    labels = materialize(labels, "component-labels")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("user", "component", "size")


def strongest_chains(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Per user, the strongest chain of users and addresses to one of the ``goals`` (one column of user ids).

    A chain is as strong as its lightest edge; parallel edges add up. The result has ``user, strength,
    hops, path`` for every user who is no goal and has a chain; ``path`` runs from the user to the goal
    and has the fewest edges among the chains of that strength.

    The search starts at the goals and goes one address further in each round. A user who gains a
    stronger chain passes it on, with its path, in the next round, so each round only handles users whose
    chain has just changed, and the first chain of the final strength is a shortest one.
    """
    links = materialize(edges.where(F.col("source").isNotNull()).groupBy(F.col("source").alias("user"), F.col("target").alias("ip"))
                        .agg(F.sum("weight").alias("weight")), "chain-links")
    unlimited = F.lit((1 << 63) - 1)
    frontier = links.join(goals.toDF("user"), "user", "left_semi").select("user").distinct()
    frontier = materialize(frontier.select("user", unlimited.alias("strength"), F.array("user").alias("path")), "chain-ends")
    reached = frontier
    while not frontier.isEmpty():
        # Only the winners' paths are fetched; the edges carry a number and a name.
        at_ip = frontier.select("user", "strength").join(links, "user").groupBy("ip").agg(
            F.max(F.struct(F.least("strength", "weight").alias("strength"), F.col("user").alias("next"))).alias("m"))
        offers = at_ip.join(links, "ip").groupBy("user").agg(
            F.max(F.struct(F.least("m.strength", "weight").alias("strength"), "ip", "m.next")).alias("o")).select("user", "o.*")
        known = reached.select("user", F.col("strength").alias("known"))
        better = offers.join(known, "user", "left").where("known IS NULL OR strength > known")
        rest = frontier.select(F.col("user").alias("next"), F.col("path").alias("rest"))
        frontier = materialize(better.join(rest, "next").select(
            "user", "strength", F.concat(F.array("user", "ip"), "rest").alias("path")), "chain-ends")
        reached = materialize(reached.join(frontier, "user", "left_anti").unionByName(frontier), "chains")
    return reached.where(F.col("strength") < unlimited).select(
        "user", "strength", (F.size("path") - 1).alias("hops"), "path")
