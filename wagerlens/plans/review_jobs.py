"""Reconciliation, recommendation feed and shared-IP graph jobs.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB
dialect) and serve as test oracles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators import feed as FD
from wagerlens.operators import graph as G
from wagerlens.operators import reconcile as RC
from wagerlens.operators.accounts import subscription_status
from wagerlens.plans.common import Tables, clock
from wagerlens.sources.tables import read_table

# Inspection targets of the shipped jobs: a suspect settlement day, a
# customer PIN for the feed, and accounts whose linked users are searched.
SUSPECT_DAY = date(2024, 2, 13)
FEED_PIN = 1001007
SEED_ACCOUNTS = (1000007, 1000020, 1000041)
SEARCH_DEPTH = 2


def reconcile_wagers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement days on which source and replica disagree on distinct wager keys."""
    t = Tables(spark, base_dir)
    return RC.reconcile(t.wagers, t.wager_replica, "Finalised", "BetAndReturnsID")


def reconcile_legs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement days on which the leg snapshot and its analytics copy disagree on distinct leg keys."""
    legs, copy = (read_table(spark, base_dir, name) for name in ("tax_legs", "leg_replica"))
    return RC.reconcile(legs, copy, "Finalised", "WTLS_ID")


RECONCILE_LEGS_SQL = """
WITH s AS (SELECT CAST(Finalised AS DATE) AS day, count(DISTINCT WTLS_ID) AS n FROM tax_legs GROUP BY 1),
     t AS (SELECT CAST(Finalised AS DATE) AS day, count(DISTINCT WTLS_ID) AS n FROM leg_replica GROUP BY 1)
SELECT coalesce(s.day, t.day) AS day, s.n AS source_metric, t.n AS target_metric, s.n - t.n AS metric_diff
FROM s FULL JOIN t ON s.day = t.day WHERE s.n IS DISTINCT FROM t.n
"""


def subscription_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each account may be sent marketing messages."""
    return subscription_status(read_table(spark, base_dir, "subscriptions"))


def reconcile_day_drilldown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides' wager keys on the suspect day."""
    t = Tables(spark, base_dir)
    return RC.reconcile_day(t.wagers, t.wager_replica, "Finalised", "BetAndReturnsID", SUSPECT_DAY)


def recommendation_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live feed rows (computed, not stored; see the pipeline for the stored table)."""
    return FD.recommendation_feed(Tables(spark, base_dir).recommendations, clock(spark).now_utc)


def customer_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inspected customer's live recommendations in expiry order."""
    return FD.customer_feed(recommendation_feed_job(spark, base_dir), FEED_PIN)


def feed_category_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live feed rows per recommendation category."""
    return FD.category_counts(recommendation_feed_job(spark, base_dir))


def repeated_recommendation_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendation ids on more than one row, which the feed drops."""
    return FD.repeated_keys(Tables(spark, base_dir).recommendations)


def user_ip_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bet legs per cleaned IP address, user and account."""
    return G.user_ip_counts(Tables(spark, base_dir).tax_legs)


def hub_ips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses shared by so many users that they carry no linking signal."""
    return G.hub_ips(G.user_ip_counts(Tables(spark, base_dir).tax_legs))


def shared_ip_graph_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The node table; node and edge views are published for the searches."""
    nodes, edges = G.shared_ip_graph(Tables(spark, base_dir).tax_legs)
    nodes.createOrReplaceTempView("nodes")
    edges.createOrReplaceTempView("edges")
    return nodes


def graph_edges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-to-IP edges of the graph, hub addresses removed."""
    return G.shared_ip_graph(Tables(spark, base_dir).tax_legs)[1]


def seed_users(accounts: DataFrame, account_ids=SEED_ACCOUNTS) -> DataFrame:
    return accounts.where(F.col("AccountID").isin(*account_ids)).select(F.col("UserID").alias("seed")).distinct()


def _search(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    nodes, edges = G.shared_ip_graph(t.tax_legs)
    reached = G.k_hop(nodes, edges, seed_users(t.accounts), SEARCH_DEPTH)
    return nodes, edges, reached


def linked_accounts_k_hop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes within the search depth of each seed user, with hop counts."""
    return _search(spark, base_dir)[2]


def linked_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users sharing a non-hub address with each seed user (within two hops)."""
    return G.linked_users(_search(spark, base_dir)[2])


def neighbourhood_edges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seed, the edges whose address was reached by the search."""
    _, edges, reached = _search(spark, base_dir)
    return G.neighbourhood_edges(edges, reached)


def edge_strength_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each neighbourhood edge's weight relative to the seed's strongest edge."""
    _, edges, reached = _search(spark, base_dir)
    return G.edge_strength(G.neighbourhood_edges(edges, reached))


def node_link_document_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One node-link document per seed for drawing its neighbourhood."""
    _, edges, reached = _search(spark, base_dir)
    return G.node_link_document(reached, G.neighbourhood_edges(edges, reached))


def node_link_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seed's neighbourhood as one JSON document of nodes and links."""
    return G.node_link_json(node_link_document_job(spark, base_dir))


def linked_account_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's cluster of users linked through shared non-hub addresses."""
    _, edges = G.shared_ip_graph(Tables(spark, base_dir).tax_legs)
    return G.connected_users(edges)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), used as test oracles.

RECONCILE_WAGERS_SQL = """
WITH s AS (SELECT CAST(Finalised AS DATE) AS day, COUNT(DISTINCT BetAndReturnsID) AS m FROM wagers GROUP BY 1),
t AS (SELECT CAST(Finalised AS DATE) AS day, COUNT(DISTINCT BetAndReturnsID) AS m FROM wager_replica GROUP BY 1)
SELECT coalesce(s.day, t.day) AS day, s.m AS source_metric, t.m AS target_metric, s.m - t.m AS metric_diff
FROM s FULL OUTER JOIN t ON s.day IS NOT DISTINCT FROM t.day
WHERE s.m IS NULL OR t.m IS NULL OR s.m <> t.m
ORDER BY day DESC NULLS LAST
"""

RECONCILE_DAY_DRILLDOWN_SQL = """
WITH s AS (SELECT BetAndReturnsID, COUNT(*) AS rows FROM wagers
           WHERE CAST(Finalised AS DATE) = DATE '2024-02-13' GROUP BY 1),
t AS (SELECT BetAndReturnsID, COUNT(*) AS rows FROM wager_replica
      WHERE CAST(Finalised AS DATE) = DATE '2024-02-13' GROUP BY 1)
SELECT 'source' AS side, s.BetAndReturnsID, s.rows,
  EXISTS (SELECT 1 FROM t WHERE t.BetAndReturnsID IS NOT DISTINCT FROM s.BetAndReturnsID) AS in_other FROM s
UNION ALL
SELECT 'target', t.BetAndReturnsID, t.rows,
  EXISTS (SELECT 1 FROM s WHERE s.BetAndReturnsID IS NOT DISTINCT FROM t.BetAndReturnsID) FROM t
"""

_FEED_SQL = """
WITH once AS (
  SELECT uuid FROM recommendations WHERE uuid IS NOT NULL GROUP BY uuid HAVING COUNT(*) = 1
), feed AS (
  SELECT r.uuid, r.pin, r.genweb_event_id AS eventId, r.rbhq_meeting_venue AS meeting, r.utc_date AS utcDate,
    r.race_number AS raceNumber, r.runner_number AS runnerNumber, r.runner_name_formatted AS runnerName,
    r.hour_formatted AS scheduledEventStartTime, r.utc_time AS utcEventStartTime,
    r.commentary_home_page AS commentary, r.recommendation_type AS recommendationCategory,
    CASE r.recommendation_type WHEN 'Last Run Winner' THEN '01' WHEN 'Missed by a whisker' THEN '02'
      WHEN 'On a Hatrick' THEN '30' WHEN 'Top Picks' THEN '31' WHEN 'Last Winner Track and Distance' THEN '35'
      WHEN 'Track and Distance Top Pick' THEN '36' END AS code_iq,
    CAST(epoch(r.utc_time) AS BIGINT) AS ttl
  FROM recommendations r JOIN once USING (uuid)
  WHERE r.utc_time >= TIMESTAMP '2024-06-30 23:00:00' AND r.genweb_event_id > 0 AND r.pin > 0
    AND r.runner_number > 0
    AND r.recommendation_type IN ('Last Run Winner', 'Missed by a whisker', 'On a Hatrick', 'Top Picks',
                                  'Last Winner Track and Distance', 'Track and Distance Top Pick')
)
"""

RECOMMENDATION_FEED_SQL = _FEED_SQL + "SELECT * FROM feed\n"
CUSTOMER_FEED_SQL = _FEED_SQL + "SELECT * FROM feed WHERE pin = 1001007 ORDER BY ttl\n"
FEED_CATEGORY_COUNTS_SQL = _FEED_SQL + "SELECT recommendationCategory, COUNT(*) AS rows FROM feed GROUP BY 1\n"

REPEATED_RECOMMENDATION_KEYS_SQL = """
SELECT uuid, COUNT(*) AS copies FROM recommendations WHERE uuid IS NOT NULL GROUP BY uuid HAVING COUNT(*) > 1
"""

_USER_IP_SQL = """
WITH ui AS (
  SELECT trim(replace(UserIP, '&quot;', '')) AS UserIP, UserID, AccountID, COUNT(*) AS counts
  FROM tax_legs WHERE UserIP IS NOT NULL AND length(trim(UserIP)) > 5
  GROUP BY 1, 2, 3
), hubs AS (
  SELECT UserIP, COUNT(DISTINCT UserID) AS users FROM ui WHERE UserID IS NOT NULL
  GROUP BY UserIP HAVING COUNT(DISTINCT UserID) >= 10
), kept AS (
  SELECT * FROM ui WHERE UserIP NOT IN (SELECT UserIP FROM hubs)
)
"""

USER_IP_COUNTS_SQL = _USER_IP_SQL + "SELECT * FROM ui\n"
HUB_IPS_SQL = _USER_IP_SQL + "SELECT * FROM hubs\n"
SHARED_IP_GRAPH_SQL = _USER_IP_SQL + """
SELECT DISTINCT UserID AS id, 10 AS size, 'user' AS type FROM kept WHERE UserID IS NOT NULL
UNION
SELECT DISTINCT UserIP, 2, 'ip' FROM kept
"""
GRAPH_EDGES_SQL = _USER_IP_SQL + "SELECT UserID AS source, UserIP AS target, counts AS weight FROM kept\n"

_SEARCH_SQL = _USER_IP_SQL + """
, links AS (
  SELECT DISTINCT 'user' AS ft, UserID AS fi, 'ip' AS tt, UserIP AS ti FROM kept WHERE UserID IS NOT NULL
  UNION
  SELECT DISTINCT 'ip', UserIP, 'user', UserID FROM kept WHERE UserID IS NOT NULL
), seeds AS (
  SELECT DISTINCT a.UserID AS seed FROM accounts a
  WHERE a.AccountID IN (1000007, 1000020, 1000041)
    AND a.UserID IN (SELECT UserID FROM kept WHERE UserID IS NOT NULL)
), walk AS (
  WITH RECURSIVE w(seed, type, id, hops) AS (
    SELECT seed, 'user', seed, 0 FROM seeds
    UNION
    SELECT w.seed, l.tt, l.ti, w.hops + 1 FROM w JOIN links l ON l.ft = w.type AND l.fi = w.id WHERE w.hops < 2
  )
  SELECT seed, id, type, CAST(MIN(hops) AS INTEGER) AS hops FROM w GROUP BY seed, id, type
)
"""

LINKED_ACCOUNTS_K_HOP_SQL = _SEARCH_SQL + "SELECT seed, id, type, hops FROM walk\n"
LINKED_USERS_SQL = _SEARCH_SQL + "SELECT seed, id AS user FROM walk WHERE type = 'user'\n"
NEIGHBOURHOOD_EDGES_SQL = _SEARCH_SQL + """
SELECT w.seed, k.UserID AS source, k.UserIP AS target, k.counts AS weight
FROM walk w JOIN kept k ON w.type = 'ip' AND k.UserIP = w.id
"""
EDGE_STRENGTH_SQL = _SEARCH_SQL + """
, ne AS (SELECT w.seed, k.UserID AS source, k.UserIP AS target, k.counts AS weight
         FROM walk w JOIN kept k ON w.type = 'ip' AND k.UserIP = w.id),
m AS (SELECT seed, MAX(weight) AS m FROM ne GROUP BY seed)
SELECT ne.seed, source, target, weight, CAST(weight AS DOUBLE) / m AS strength, CAST(2 * (m - weight) AS BIGINT) AS distance
FROM ne JOIN m USING (seed)
"""

NODE_LINK_DOCUMENT_SQL = _SEARCH_SQL + """
, ne AS (SELECT w.seed, k.UserID AS source, k.UserIP AS target
         FROM walk w JOIN kept k ON w.type = 'ip' AND k.UserIP = w.id),
doc_nodes AS (SELECT seed, list(struct_pack(id := id, type := type) ORDER BY type NULLS FIRST, id NULLS FIRST) AS nodes
              FROM walk GROUP BY seed),
doc_links AS (SELECT seed, list(struct_pack(source := source, target := target) ORDER BY source NULLS FIRST, target NULLS FIRST) AS links
              FROM ne GROUP BY seed)
SELECT n.seed, n.nodes, coalesce(l.links, []) AS links FROM doc_nodes n LEFT JOIN doc_links l USING (seed)
"""

LINKED_ACCOUNT_COMPONENTS_SQL = _USER_IP_SQL + """
, e AS (SELECT DISTINCT UserID AS u, UserIP AS ip FROM kept WHERE UserID IS NOT NULL),
pairs AS (SELECT DISTINCT a.u AS a, b.u AS b FROM e a JOIN e b USING (ip)),
reach AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM r JOIN pairs p ON r.b = p.a
  )
  SELECT a, MIN(b) AS component FROM r GROUP BY a
)
SELECT a AS user, component, COUNT(*) OVER (PARTITION BY component) AS size FROM reach
"""
