"""Studies of customers against SQL, and rules worked by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tests.oracle import assert_same
from wagerlens.operators import graph as G
from wagerlens.operators import history as H
from wagerlens.operators import risk as K
from wagerlens.plans import study_jobs as S

STUDIES = [
    (S.linked_account_risk_job, S.LINKED_ACCOUNT_RISK_SQL), (S.acquisition_cohorts_job, S.ACQUISITION_COHORTS_SQL),
    (S.bonus_campaign_results_job, S.BONUS_CAMPAIGN_RESULTS_SQL),
    (S.affiliate_monthly_statement_job, S.AFFILIATE_MONTHLY_STATEMENT_SQL),
    (S.deposit_limit_breaches_job, S.DEPOSIT_LIMIT_BREACHES_SQL),
]


@pytest.mark.parametrize("job, sql", STUDIES, ids=[job.__name__ for job, _ in STUDIES])
def test_same_as_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job", [job for job, _ in STUDIES] + [S.exclusion_evasion_links_job])
def test_odd_rows(spark, odd, job):
    assert job(spark, odd).count() > 0


def test_a_nested_assignment_gives_way_to_the_surrounding_one(spark):
    d = lambda n: dt.date(2024, 1, n)
    rows = [(1, "outer", d(1), d(20)), (1, "inner", d(5), d(8)), (1, "next", d(20), d(25)), (1, "never", None, d(9)), (1, None, d(5), d(8)),
            (2, "b", d(1), d(2)), (2, "a", d(1), d(2)), (2, "a", d(1), d(2)), (2, "touching", d(3), d(3)), (3, "backwards", d(9), d(3))]
    spans = spark.createDataFrame(rows, "account_id long, affiliate_name string, adjusted_scd_start date, adjusted_scd_end date")
    got = sorted((r.account_id, r.adjusted_scd_start.day, r.adjusted_scd_end.day, r.affiliate_name) for r in H.disjoint_spans(spans).collect())
    assert got == [(1, 1, 4, "outer"), (1, 5, 8, "inner"), (1, 9, 19, "outer"), (1, 20, 20, "next"), (1, 21, 25, "next"),
                   (2, 1, 2, "a"), (2, 3, 3, "touching")]


def test_risk_of_a_cluster(spark):
    at = lambda month: dt.datetime(2024, month, 1)
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("z", "z")], "user string, component string")
    accounts = spark.createDataFrame([(2001, "a", at(3)), (2002, "b", None), (2003, "b", None), (2004, "c", at(5)), (999, "a", None)],
                                     "AccountID long, UserID string, SelfExcludeSetOn timestamp_ntz")
    statuses = spark.createDataFrame([(2001, "Self_Excluded"), (2002, "Deposit Limit Set"), (2003, "Closed"), (2004, "On a Spell")],
                                     "AccountID long, rg_current_status string")
    abuse = spark.createDataFrame([(2002, "true"), (2003, "false")], "AccountID long, bb_abuser_flag string")
    legs = spark.createDataFrame([(2002, at(2)), (2002, at(4)), (2003, at(3)), (2004, at(6))], "AccountID long, TransactionDate timestamp_ntz")
    bonuses = spark.createDataFrame([(2001, 5), (2001, 7), (2004, 1), (999, 100)], "AccountID long, BonusBetValue int")
    got = K.linked_account_risk(clusters, accounts, statuses, abuse, legs, bonuses).collect()
    assert [tuple(r) for r in got] == [("a", 3, 4, 1, 2, 1, 13)]


def chain(weights: dict, goals: set, user: str) -> tuple[int, int] | None:
    """Strength and hops of the best chain from ``user``, by a search through all edges of each weight or more."""
    for least in sorted(set(weights.values()), reverse=True):
        seen, now, hops = {("user", user)}, {("user", user)}, 0
        while now:
            hops += 1
            heavy = [(("user", u), ("ip", i)) for (u, i), w in weights.items() if w >= least]
            now = {b for x, y in heavy for a, b in ((x, y), (y, x)) if a in now} - seen
            seen |= now
            if any(("user", g) in now for g in goals):
                return least, hops
    return None


@pytest.mark.parametrize("seed", range(4))
def test_strongest_chains(spark, seed):
    rng = random.Random(seed)
    # Users and addresses share names; some edges are parallel, some have no user.
    edges = [(f"n{rng.randrange(25)}", f"n{rng.randrange(25)}", rng.randrange(1, 6)) for _ in range(45)] + [(None, "n1", 9), (None, "n2", 9)]
    weights: dict = {}
    for u, i, w in edges:
        if u:
            weights[u, i] = weights.get((u, i), 0) + w
    goals = {"n3", "n4", "absent"}
    got = {r.user: r for r in G.strongest_chains(spark.createDataFrame(edges, "source string, target string, weight long"),
                                                 spark.createDataFrame([(g,) for g in [*goals, None]], "id string")).collect()}
    expected = {u: chain(weights, goals, u) for u in {u for u, _ in weights} - goals}
    assert {u: (r.strength, r.hops) for u, r in got.items()} == {u: c for u, c in expected.items() if c}
    for user, r in got.items():
        steps = [(a, b) if k % 2 == 0 else (b, a) for k, (a, b) in enumerate(zip(r.path, r.path[1:]))]
        assert r.path[0] == user and r.path[-1] in goals and len(steps) == r.hops
        assert min(weights[s] for s in steps) == r.strength


def test_no_chain_without_excluded_users(spark):
    edges = spark.createDataFrame([("a", "1", 2), ("b", "1", 3)], "source string, target string, weight long")
    assert G.strongest_chains(edges, spark.createDataFrame([], "id string")).count() == 0
    assert G.strongest_chains(edges.limit(0), spark.createDataFrame([("a",)], "id string")).count() == 0


def test_days_around_bonus_claims_are_not_sent_to_every_task(spark, sf001, capsys):
    S.bonus_campaign_results_job(spark, sf001).explain()
    assert re.search(r"SortMergeJoin \[AccountID#\d+L?, at#\d+\]", capsys.readouterr().out)
