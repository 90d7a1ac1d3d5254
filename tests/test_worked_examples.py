"""Hand-computed examples of the daily rules, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.operators import daily as D
from wagerlens.operators import fees as FE
from wagerlens.plans.daily_jobs import daily_summary
from wagerlens.sources.schemas import TAX_LEGS, WAGERS

DAY = dt.datetime(2024, 3, 1, 10, 0)


def _wager(i, bet_type, status, description, stake, ret, balance, free=Decimal(0), outcome=None):
    return {
        "BetAndReturnsID": i, "TransactionID": i, "AccountID": 2000, "UserID": "u", "EventID": 1,
        "SportID": 1, "BetTypeID": bet_type, "BetStatusID": status, "BetMethodID": 1, "LicenseID": 1,
        "TransactionDate": DAY, "OutcomeDate": None, "Finalised": DAY + dt.timedelta(hours=2),
        "BetAmount": stake, "TotalAmount": stake, "ReturnAmount": ret, "BalanceEffect": balance,
        "FreeBetBalance": free, "EventDescription": description, "Outcome": outcome, "Special": None,
        "InterfaceTag": None,
    }


def _leg(i, sport, state, stake, ret, free=Decimal(0)):
    row = {f.name: None for f in TAX_LEGS.fields}
    row.update({
        "WTLS_ID": i, "TransactionID": i, "AccountID": 2000, "SportID": sport, "ToteDerived": 0, "BetTypeID": 2,
        "TransactionDate": DAY, "Finalised": DAY + dt.timedelta(hours=2), "BetAmount": stake,
        "TotalAmount": stake, "BetReturn": ret, "FreeBetBalance": free, "POCState": state,
    })
    return row


def _example(spark):
    # Made-up account day for the test: three transfers and four bets.
    d = Decimal
    wagers = [
        _wager(1, 11, 1, "POLI Deposit", d(0), d(0), d(500)),
        _wager(2, 11, 1, "EFT Withdrawal", d(0), d(0), d(-100)),
        _wager(3, 11, 1, "Adjustment", d(0), d(0), d(5)),
        _wager(4, 2, 1, "Race", d(100), d(40), d(-60)),
        _wager(5, 2, 1, "Race", d(20), d(30), d(30), free=d(-20)),
        _wager(6, 2, 13, "Race", d(50), d(50), d(0)),
        _wager(7, 2, 14, "Race", d(70), d(0), d(-70)),
    ]
    legs = [_leg(4, 1, "NSW", d(100), d(40)), _leg(5, 2, "ACT", d(20), d(30), free=d(-20))]
    w = spark.createDataFrame([tuple(r[f.name] for f in WAGERS.fields) for r in wagers], WAGERS)
    lg = spark.createDataFrame([tuple(r[f.name] for f in TAX_LEGS.fields) for r in legs], TAX_LEGS)
    return w, lg


def test_daily_summary_worked_example(spark):
    w, lg = _example(spark)
    row = daily_summary(w, lg, dt.datetime(2024, 3, 2, 9)).first().asDict()
    expected = {
        "deposits": 500, "withdrawals": 100, "adjustments": 5, "bet_amount": 120, "bet_count": 2,
        "turnover_amount": 100, "freebet_amount": 20, "dividend_amount": 70, "bet_cancelled_amount": 50,
        "bet_cancelled_count": 50, "revenue_gross_amount": 30, "revenue_non_bb_amount": 60,
        "consolidated_balance_effect": 375, "transaction_count": 6,
    }
    for k, v in expected.items():
        assert row[k] == v, k
    assert row["product_fees"] == Decimal("2.67")
    assert row["gst"] == Decimal("2.727")
    assert row["poct_fees"] == Decimal("3")
    assert row["bank_fees"] == Decimal("3.275")
    assert row["revenue_ngr_amount"] == Decimal("12.7335")


def test_true_cancelled_count_option(spark):
    w, _ = _example(spark)
    row = D.daily_activity(w, true_cancelled_count=True).first()
    assert row.bet_cancelled_count == 1


def test_reporting_day_boundaries(spark):
    placed = dt.datetime(2024, 3, 1, 23)
    df = spark.createDataFrame(
        [(placed, dt.datetime(2024, 3, 2, 1)), (placed, dt.datetime(2024, 3, 2, 23)), (placed, dt.datetime(1900, 1, 1))],
        "TransactionDate timestamp_ntz, Finalised timestamp_ntz",
    )
    got = [r[0] for r in df.select(X.reporting_day()).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 1)]
    calendar = [r[0] for r in df.select(X.reporting_day(rule="calendar")).collect()]
    assert calendar == [dt.date(2024, 3, 2), dt.date(2024, 3, 2), dt.date(2024, 3, 1)]


def test_fee_days_follow_settlement(spark):
    w, lg = _example(spark)
    fees = FE.daily_fees(lg.withColumn("Finalised", F.col("Finalised") + F.expr("INTERVAL 3 DAYS")), w)
    days = sorted(r.reporting_date for r in fees.collect())
    assert days == [dt.date(2024, 3, 1), dt.date(2024, 3, 4)]
