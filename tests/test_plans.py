"""Physical-plan checks: pushed filters, pruned columns, no Python, no Cartesian products."""

from __future__ import annotations

import pytest

from wagerlens.plans import account_jobs as AJ
from wagerlens.plans import daily_jobs as DJ
from wagerlens.plans import ingest_jobs as IJ
from wagerlens.plans import ledger_jobs as LJ
from wagerlens.plans import review_jobs as RJ


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    DJ.daily_summary_job, DJ.daily_fees_job, LJ.tax_ledger_job, AJ.account_trailing_totals_job,
    RJ.reconcile_wagers_job, RJ.recommendation_feed_job, RJ.linked_accounts_k_hop_job,
    IJ.wager_key_validation_job, LJ.customer_ledger_lookup_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_no_cartesian(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_daily_activity_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(DJ.daily_wallet_job(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "InterfaceTag" not in scan and "Special" not in scan and "UserID" not in scan
    assert "PushedFilters: [IsNotNull(BetStatusID), Not(EqualTo(BetStatusID,14))]" in scan


def test_daily_activity_aggregates_before_each_exchange(spark, sf0001):
    df = DJ.daily_stakes_job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # Directly below every exchange is a partial aggregate (copies and per-day
    # sums are combined before rows move).
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1], lines[i:i + 2]


def test_preferences_read_the_legs_once(spark, sf0001):
    assert plan_of(AJ.customer_preferences_job(spark, sf0001)).count("FileScan parquet") == 1


def test_lookup_pushes_account(spark, sf0001):
    plan = plan_of(LJ.customer_ledger_lookup_job(spark, sf0001))
    assert "EqualTo(AccountID,1000007)" in plan


def test_drilldown_pushes_day_range(spark, sf0001):
    plan = plan_of(RJ.reconcile_day_drilldown_job(spark, sf0001))
    assert "GreaterThanOrEqual(Finalised,2024-02-13" in plan


def test_ledger_account_joins_share_one_exchange(spark, sf0001):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(LJ.tax_ledger_job(spark, sf0001))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # The ledger rows are exchanged once on (AccountID, salt) and all three
    # account joins reuse that partitioning.
    assert plan.count("Exchange hashpartitioning(AccountID") == 1
    joins = [line.split("SortMergeJoin", 1)[1] for line in plan.splitlines() if "SortMergeJoin" in line]
    assert sum(join.startswith(" [AccountID") for join in joins) == 3, joins


def test_daily_activity_shuffles_no_texts(spark, sf0001):
    plan = plan_of(DJ.daily_wallet_job(spark, sf0001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("EventDescription" in line or "Outcome" in line for line in exchanges)
