"""Per-account jobs against their SQL statements, plus rule boundary cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wagerlens.functions.clock import Clock
from wagerlens.operators import accounts as A
from wagerlens.operators import bonuses as B
from wagerlens.operators import rollups as U
from wagerlens.plans import account_jobs as J

CASES = [
    (J.account_identity_job, J.ACCOUNT_IDENTITY_SQL),
    (J.account_lifetime_days_job, J.ACCOUNT_LIFETIME_DAYS_SQL),
    (J.affiliate_status_job, J.AFFILIATE_STATUS_SQL),
    (J.trading_profile_job, J.TRADING_PROFILE_SQL),
    (J.rg_status_job, J.RG_STATUS_SQL),
    (J.acquisition_category_job, J.ACQUISITION_CATEGORY_SQL),
    (J.target_generosity_job, J.TARGET_GENEROSITY_SQL),
    (J.deposit_limit_headroom_job, J.DEPOSIT_LIMIT_HEADROOM_SQL),
    (J.recommendation_eligible_job, J.RECOMMENDATION_ELIGIBLE_SQL),
    (J.account_lifetime_totals_job, J.ACCOUNT_LIFETIME_TOTALS_SQL),
    (J.account_average_sizes_job, J.ACCOUNT_AVERAGE_SIZES_SQL),
    (J.account_wallet_extremes_job, J.ACCOUNT_WALLET_EXTREMES_SQL),
    (J.account_activity_dates_job, J.ACCOUNT_ACTIVITY_DATES_SQL),
    (J.account_weekday_recency_job, J.ACCOUNT_WEEKDAY_RECENCY_SQL),
    (J.account_trailing_totals_job, J.ACCOUNT_TRAILING_TOTALS_SQL),
    (J.account_calendar_totals_job, J.ACCOUNT_CALENDAR_TOTALS_SQL),
    (J.account_monthly_kpis_job, J.ACCOUNT_MONTHLY_KPIS_SQL),
    (J.account_recent_deposits_job, J.ACCOUNT_RECENT_DEPOSITS_SQL),
    (J.bonus_totals_job, J.BONUS_TOTALS_SQL),
    (J.offer_funnel_job, J.OFFER_FUNNEL_SQL),
    (J.unclaimed_offers_job, J.UNCLAIMED_OFFERS_SQL),
    (J.abuse_level_job, J.ABUSE_LEVEL_SQL),
    (J.managed_history_job, J.MANAGED_HISTORY_SQL),
    (J.bonus_ratios_job, J.BONUS_RATIOS_SQL),
    (J.first_deposit_offer_job, J.FIRST_DEPOSIT_OFFER_SQL),
    (J.promotion_eligibility_job, J.PROMOTION_ELIGIBILITY_SQL),
    (J.customer_preferences_job, J.CUSTOMER_PREFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_matches_sql(spark, request, sample, job, sql):
    base = request.getfixturevalue(sample)
    assert_same(job(spark, base), base, sql)


CLOCK = Clock(dt.datetime(2024, 1, 30, 12, 0))


def test_trailing_window_edges(spark):
    # Made-up daily rows for the test: deposits 1, 2, 4, 8 on four days.
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 1, 22), Decimal(1)), (1, dt.date(2024, 1, 23), Decimal(2)),
         (1, dt.date(2024, 1, 29), Decimal(4)), (1, dt.date(2024, 1, 30), Decimal(8))],
        "account_id bigint, transaction_date date, deposits decimal(29,4)",
    )
    row = U.account_rollup(daily, U.trailing_aggs(CLOCK, ["deposits"], (7, 14))).first()
    assert row.deposits_last_7_days == Decimal(6)
    assert row.deposits_last_14_days == Decimal(7)
    assert row.deposits_today == Decimal(8)


def test_recent_deposits_mean_of_means(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), Decimal(100), 1), (1, dt.date(2024, 1, 2), Decimal(60), 3)],
        "account_id bigint, transaction_date date, deposits decimal(29,4), deposits_count bigint",
    )
    row = U.recent_deposits(daily).first()
    assert row.avg_deposits_day_latest_five_active_days == pytest.approx(80.0)
    assert row.avg_deposits_transaction_latest_five_active_days == pytest.approx(60.0)


def test_generosity_examples(spark):
    profiles = spark.createDataFrame(
        [(1, 0.2), (2, 0.1), (3, -1.0), (4, None)], "AccountID bigint, mean_sim_yield double"
    ).withColumn("num_bets", F.lit(1).cast("bigint")).withColumn("bdt_profile", F.lit("Normal")).withColumn(
        "bdt_function", F.lit(None).cast("string"))
    got = {r.AccountID: r.profiling_target_generosity for r in A.target_generosity(profiles).collect()}
    assert got == {1: 0.07, 2: 0.02, 3: 0.0, 4: 0.0}


def test_headroom_ignores_today_in_weekly(spark):
    # Made-up account for the test: daily limit 100, deposited 100 today.
    accounts = spark.createDataFrame(
        [(2000, Decimal(100), None, None, None)],
        "AccountID bigint, DepositLimitDaily decimal(19,4), DepositLimitWeekly decimal(19,4), "
        "DepositLimitFortnightly decimal(19,4), DepositLimitMonthly decimal(19,4)",
    )
    deposits = spark.createDataFrame(
        [(2000, Decimal(100), Decimal(0), Decimal(0), Decimal(0))],
        "account_id bigint, deposits_today decimal(38,4), deposits_last_7_days decimal(38,4), "
        "deposits_last_14_days decimal(38,4), deposits_last_28_days decimal(38,4)",
    )
    row = A.deposit_headroom(accounts, deposits).first()
    assert row.deposit_limit_remaining_daily == 0
    assert row.MaxDepositOffer == 100


def test_rg_status_limits(spark, sf0001):
    statuses = spark.read.parquet(f"{sf0001}/status_codes.parquet")
    accounts = spark.createDataFrame(
        [(2000, 1, None, None, None, None, Decimal("1000000000")),
         (2001, 1, None, None, None, None, None),
         (2002, 1, dt.datetime(2999, 12, 31), dt.datetime(2024, 1, 1), Decimal(5), Decimal(5), Decimal(5))],
        "AccountID bigint, StatusID int, SelfExclude timestamp_ntz, SelfExcludeSetOn timestamp_ntz, "
        "DepositLimitDaily decimal(19,4), DepositLimitWeekly decimal(19,4), DepositLimitFortnightly decimal(19,4)",
    ).withColumn("DepositLimitMonthly", F.col("DepositLimitDaily"))
    got = {r.AccountID: r.rg_current_status for r in A.rg_status(accounts, statuses, CLOCK).collect()}
    assert got == {2000: "Deposit Limit Set", 2001: "Deposit Limit Not Set", 2002: "Self_Excluded"}


def test_first_deposit_offer(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 1), dt.date(2023, 1, 2)), (dt.date(2023, 1, 3), dt.date(2023, 1, 2)),
         (dt.date(2023, 1, 3), None), (dt.date(2022, 6, 1), None), (None, None)],
        "b date, f date",
    )
    got = [r[0] for r in df.select(B.first_deposit_offer(F.col("b"), F.col("f"))).collect()]
    assert got == ["Deposit Offer", "No Deposit Offer", "Deposit Offer", "No Deposit Offer", "No Deposit Offer"]


def test_promotion_rules_order(spark):
    frame = spark.createDataFrame(
        [(3000, 4000, "NSW", dt.datetime(2020, 1, 1), dt.date(2024, 1, 1), "Normal", "Normal",
          "Deposit Limit Set", None, 3, 25.0)],
        "AccountID bigint, PIN bigint, HomeState string, account_opened_date timestamp_ntz, bet_date_last date, "
        "bdt_profile string, trading_profile string, rg_current_status string, affiliate_name string, "
        "bb_abuse_level int, bet_size_avg double",
    )
    eligible, cap = A.promotion_rules(CLOCK)
    row = frame.select(eligible.alias("e"), cap.alias("c")).first()
    assert (row.e, row.c) == (0, 50)


def test_account_metrics_one_row_per_account(spark, sf001):
    df = J.account_metrics_job(spark, sf001)
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet").where("AccountID > 1000").count()
    assert df.count() == accounts
    assert df.select("AccountID").distinct().count() == accounts
    assert len(df.columns) >= 150


def test_strict_protection_counts_today(spark):
    from wagerlens.functions.rules import AccountRules
    accounts = spark.createDataFrame(
        [(2000, Decimal(100), None, None, None)],
        "AccountID bigint, DepositLimitDaily decimal(19,4), DepositLimitWeekly decimal(19,4), "
        "DepositLimitFortnightly decimal(19,4), DepositLimitMonthly decimal(19,4)",
    )
    deposits = spark.createDataFrame(
        [(2000, Decimal(100), Decimal(9950), Decimal(0), Decimal(0))],
        "account_id bigint, deposits_today decimal(38,4), deposits_last_7_days decimal(38,4), "
        "deposits_last_14_days decimal(38,4), deposits_last_28_days decimal(38,4)",
    )
    row = A.deposit_headroom(accounts, deposits, AccountRules(strict_protection=True)).first()
    assert row.deposit_limit_remaining_weekly == 0
    assert row.MaxDepositOffer == 0


def test_account_metrics_agrees_with_component_jobs(spark, odd):
    metrics = J.account_metrics_job(spark, odd).cache()
    components = [
        (J.account_identity_job(spark, odd), "AccountID"),
        (J.account_lifetime_days_job(spark, odd), "AccountID"),
        (J.affiliate_status_job(spark, odd), "AccountID"),
        (J.trading_profile_job(spark, odd), "AccountID"),
        (J.rg_status_job(spark, odd), "AccountID"),
        (J.acquisition_category_job(spark, odd), "AccountID"),
        (J.deposit_limit_headroom_job(spark, odd), "AccountID"),
        (J.recommendation_eligible_job(spark, odd), "AccountID"),
        (J.promotion_eligibility_job(spark, odd), "AccountID"),
        (J.account_lifetime_totals_job(spark, odd), "account_id"),
        (J.account_activity_dates_job(spark, odd), "account_id"),
        (J.account_trailing_totals_job(spark, odd), "account_id"),
        (J.account_monthly_kpis_job(spark, odd), "account_id"),
        (J.account_recent_deposits_job(spark, odd), "account_id"),
        (J.account_average_sizes_job(spark, odd), "account_id"),
        (J.account_wallet_extremes_job(spark, odd), "account_id"),
        (J.account_weekday_recency_job(spark, odd), "account_id"),
        (J.account_calendar_totals_job(spark, odd), "account_id"),
        (J.unclaimed_offers_job(spark, odd), "AccountID"),
        (J.customer_preferences_job(spark, odd), "AccountID"),
        (J.bonus_totals_job(spark, odd).drop("first_bb_issued_date"), "AccountID"),
        (J.offer_funnel_job(spark, odd), "AccountID"),
        (J.bonus_ratios_job(spark, odd), "AccountID"),
        (J.first_deposit_offer_job(spark, odd).withColumnRenamed("deposit_offer", "first_deposit_offer"), "AccountID"),
    ]
    for comp, key in components:
        cols = [c for c in comp.columns if c != key]
        m = metrics.select(F.col("AccountID").alias("_k"), *cols)
        c = comp.select(F.col(key).alias("_k"), *cols)
        # Every component row of a customer account shows up unchanged in the metrics table.
        c = c.join(metrics.select(F.col("AccountID").alias("_k")), "_k", "left_semi")
        missing = c.exceptAll(m.join(c.select("_k"), "_k", "left_semi"))
        assert missing.count() == 0, (cols, missing.limit(3).collect())


def test_subscription_status(spark):
    # Made-up subscription statuses for the test.
    contacts = spark.createDataFrame(
        [(1, "active", "active"), (2, "Active", None), (3, None, None), (4, "unsubscribed", "active"),
         (5, "active", "bounced")],
        "account_id bigint, email_subscription_status string, sms_subscription_status string",
    )
    got = dict(A.subscription_status(contacts).collect())
    assert got == {1: "Active", 2: "Active", 3: "Active", 4: "Unsubscribed", 5: "Unsubscribed"}
    strict = dict(A.subscription_status(contacts, strict=True).collect())
    assert strict == {1: "Active", 2: "Unsubscribed", 3: "Unsubscribed", 4: "Unsubscribed", 5: "Unsubscribed"}


def test_preferences_in_metrics(spark, sf001):
    metrics = J.account_metrics_job(spark, sf001)
    prefs = J.customer_preferences_job(spark, sf001)
    cols = [c for c in prefs.columns if c != "AccountID"]
    m = metrics.select("AccountID", *cols)
    assert prefs.join(m.select("AccountID"), "AccountID", "left_semi").exceptAll(m).count() == 0
    assert len(metrics.columns) >= 180


def test_net_revenue_of_last_and_this_month(spark):
    days = [("2024-05-31", 1), ("2024-06-01", 10), ("2024-06-30", 100), ("2024-07-01", 1000), ("2024-07-02", 10000)]
    daily = spark.createDataFrame(days, "day string, revenue_ngr_amount int").selectExpr(
        "to_date(day) AS transaction_date", "revenue_ngr_amount")
    got = daily.agg(*U.monthly_net_revenue_aggs(Clock.parse("2024-07-01 09:00:00"))).first()
    assert got.asDict() == {"revenue_ngr_amount_last_month": 110, "revenue_ngr_amount_this_month": 1000}


def test_inactive_accounts_have_no_stamp(spark, sf0001):
    metrics = J.account_metrics_job(spark, sf0001)
    assert metrics.where("(account_id IS NULL) != (last_updated_timestamp IS NULL)").count() == 0
