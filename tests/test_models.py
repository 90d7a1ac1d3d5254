"""Approximate measures against exact brute force; the classifier on held-out accounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import run_sql
from wagerlens.operators import graph as G
from wagerlens.operators.profiles import account_features, profile_classifier
from wagerlens.plans import model_jobs as J
from wagerlens.sources.tables import read_table


def test_daily_active_accounts_close_to_exact(spark, sf001):
    est = {r.day: r.accounts_est for r in J.approx_daily_active_accounts_job(spark, sf001).collect()}
    _, rows = run_sql(sf001, "SELECT CAST(TransactionDate AS DATE), COUNT(DISTINCT AccountID) FROM wagers GROUP BY 1")
    exact = dict(rows)
    assert set(est) == set(exact)
    within = 0
    for d, n in exact.items():
        assert est[d] >= 1
        if n < 100:
            assert est[d] == n
        if abs(est[d] - n) <= 0.05 * n:
            within += 1
    assert within >= 0.95 * len(exact)


def test_stake_quantiles_are_group_values_near_rank(spark, sf001):
    got = J.approx_stake_quantiles_job(spark, sf001).collect()
    wagers = read_table(spark, sf001, "wagers")
    rows = wagers.where((F.col("BetTypeID") != 11) & (F.col("TotalAmount") > 0)).distinct()
    for r in got:
        group = rows.where(F.col("SportID").eqNullSafe(r.SportID)).select("TotalAmount")
        values = sorted(x[0] for x in group.collect())
        n = len(values)
        assert n == r.rows
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = q * n
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_hubs_bracket_exact(spark, odd):
    legs = read_table(spark, odd, "tax_legs")
    exact = {r.UserIP: r.users for r in G.hub_ips(G.user_ip_counts(legs), 1).collect()}
    got = {r.UserIP: r.users_est for r in J.approx_hub_ips_job(spark, odd).collect()}
    for ip, n in exact.items():
        if n >= 11:
            assert ip in got
        if n < 9:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.05 * exact[ip]


def test_classifier_learns_a_profile_that_wagers_show(spark, sf001):
    """Made-up labels that follow from the stakes must be recognised on accounts kept from training."""
    wagers, legs = read_table(spark, sf001, "wagers"), read_table(spark, sf001, "tax_legs")
    stakes = account_features(wagers, legs).select("AccountID", "stake_avg").toPandas()
    low, high = stakes.stake_avg.quantile([0.3, 0.7])
    made = [(int(a), "small" if x < low else "large" if x > high else "medium") for a, x in stakes.itertuples(index=False)
            if a % 4]
    scored = profile_classifier(wagers, legs, spark.createDataFrame(made, "AccountID int, bdt_profile string")).toPandas()
    assert len(scored) == len(stakes)
    assert scored.predicted_profile.isin(["small", "medium", "large"]).all()
    held = scored[scored.is_holdout & scored.bdt_profile.notna()]
    commonest = held.bdt_profile.value_counts(normalize=True).max()
    assert (held.bdt_profile == held.predicted_profile).mean() >= commonest + 0.2


def test_monthly_active_accounts_from_sketches(spark, sf001):
    est = {r.month: r.accounts_est for r in J.approx_monthly_active_accounts_job(spark, sf001).collect()}
    _, rows = run_sql(sf001, "SELECT CAST(date_trunc('month', TransactionDate) AS DATE), COUNT(DISTINCT AccountID) "
                             "FROM wagers GROUP BY 1")
    exact = dict(rows)
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= max(0.05 * n, 0), (month, est[month], n)
