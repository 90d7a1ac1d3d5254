"""Daily activity, fee and revenue jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from wagerlens.operators import daily as D
from wagerlens.plans import daily_jobs as J
from wagerlens.sources.schemas import WAGERS

CASES = [
    (J.reporting_day_job, J.REPORTING_DAY_SQL),
    (J.daily_wallet_job, J.DAILY_WALLET_SQL),
    (J.daily_stakes_job, J.DAILY_STAKES_SQL),
    (J.daily_payouts_job, J.DAILY_PAYOUTS_SQL),
    (J.daily_revenue_job, J.DAILY_REVENUE_SQL),
    (J.daily_distinct_accounts_job, J.DAILY_DISTINCT_ACCOUNTS_SQL),
    (J.daily_fees_job, J.DAILY_FEES_SQL),
    (J.daily_net_revenue_job, J.DAILY_NET_REVENUE_SQL),
    (J.bank_fees_by_channel_job, J.BANK_FEES_BY_CHANNEL_SQL),
    (J.consumption_tax_by_state_job, J.CONSUMPTION_TAX_BY_STATE_SQL),
    (J.brand_monthly_revenue_job, J.BRAND_MONTHLY_REVENUE_SQL),
    (J.daily_summary_job, J.DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_matches_sql(spark, request, sample, job, sql):
    base = request.getfixturevalue(sample)
    assert_same(job(spark, base), base, sql)


def test_daily_summary_columns(spark, sf0001):
    df = J.daily_summary_job(spark, sf0001)
    assert len(df.columns) == 42
    assert df.count() == df.select("account_id", "transaction_date").distinct().count()


def test_many_wagers_are_summed_in_more_tasks(spark, monkeypatch):
    values = {"BetAndReturnsID": "id", "AccountID": "id % 70", "BetTypeID": "1", "BetStatusID": "1", "TotalAmount": "5", "BetAmount": "5",
              "TransactionDate": "date_add(DATE'2024-01-01', CAST(id % 2 AS int))", "Finalised": "DATE'2024-01-03'"}
    wagers = spark.range(2000).selectExpr(*(
        f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in WAGERS.fields))
    few = D.daily_activity(wagers)
    monkeypatch.setattr(D, "TASK_WAGERS", 100)
    many = D.daily_activity(wagers)
    assert many.rdd.getNumPartitions() == 20
    assert few.count() == 70 and sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
