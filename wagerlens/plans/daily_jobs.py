"""Daily activity, fee and revenue jobs.

Each ``*_job(spark, base_dir)`` reads the source tables of ``base_dir`` and
returns the job's result. The ``*_SQL`` constants state the same results in
plain SQL over tables of the same names; the test suite runs them on DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import clock as C
from wagerlens.operators import daily as D
from wagerlens.operators import fees as FE
from wagerlens.operators import ledger as L
from wagerlens.plans.common import Tables, clock


def reporting_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wager with the day it is reported on."""
    return D.reporting_days(Tables(spark, base_dir).wagers)


def daily_wallet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and reporting day: deposits, withdrawals, adjustments, counts, extremes."""
    return D.daily_activity(Tables(spark, base_dir).wagers, D.WALLET_MEASURES).select(*D.DAY_KEYS, *D.WALLET_MEASURES)


def daily_stakes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and reporting day: cash, free, exotic, multi and cancelled stakes."""
    return D.daily_activity(Tables(spark, base_dir).wagers, D.STAKE_MEASURES).select(*D.DAY_KEYS, *D.STAKE_MEASURES)


def daily_payouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and reporting day: returns, free-bet returns and boosted bets."""
    return D.daily_activity(Tables(spark, base_dir).wagers, D.PAYOUT_MEASURES).select(*D.DAY_KEYS, *D.PAYOUT_MEASURES)


def daily_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and reporting day: gross and cash revenue, wallet change, row count."""
    return D.daily_activity(Tables(spark, base_dir).wagers, D.REVENUE_MEASURES).select(*D.DAY_KEYS, *D.REVENUE_MEASURES)


def daily_distinct_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per placement day: distinct accounts and distinct wagers."""
    return D.daily_distinct_accounts(Tables(spark, base_dir).wagers)


def daily_fees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and settlement day: turnover, gross revenue and fees over the ledger."""
    t = Tables(spark, base_dir)
    return FE.daily_fees(t.tax_legs, t.wagers).select(
        *FE.FEE_KEYS, "turnover", "revenue_gross", "product_fees", "gst", "poct_fees", "bank_fees"
    )


def daily_net_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and settlement day: net gaming revenue after fees, taxes and adjustments."""
    t = Tables(spark, base_dir)
    return FE.net_revenue(FE.daily_fees(t.tax_legs, t.wagers)).select(
        *FE.FEE_KEYS, "ngr_adjustments", "revenue_ngr_amount"
    )


def daily_summary(wagers: DataFrame, legs: DataFrame, now_local) -> DataFrame:
    """The daily summary table: 33 activity measures, a load stamp and six fee columns."""
    activity = D.daily_activity(wagers)
    fees = FE.net_revenue(FE.daily_fees(legs, wagers))
    out = FE.attach_fees(activity, fees).withColumn("last_updated_timestamp", C.ntz(now_local))
    return out.select(
        *D.DAY_KEYS, *D.DAILY_MEASURES, "last_updated_timestamp",
        "revenue_ngr_amount", "product_fees", "gst", "poct_fees", "bank_fees", "ngr_adjustments",
    )


def daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily summary table over the whole wager history."""
    t = Tables(spark, base_dir)
    return daily_summary(t.wagers, t.tax_legs, clock(spark).now_local)


def bank_fees_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly transfer volume and bank fees per wallet channel label."""
    return FE.bank_fees_by_channel(Tables(spark, base_dir).wagers)


def consumption_tax_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly consumption tax per state over settled legs."""
    return FE.consumption_tax_by_state(Tables(spark, base_dir).tax_legs)


def brand_monthly_revenue(legs: DataFrame, wagers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly turnover, gross and net revenue per brand."""
    fees = FE.net_revenue(FE.daily_fees(legs, wagers))
    brands = L.account_brands(accounts).withColumnRenamed("AccountID", "_b_account")
    joined = fees.join(brands, F.col("account_id") == F.col("_b_account"), "left")
    return (
        joined.withColumn("brand", F.coalesce(F.col("brand"), F.lit(L.R.DEFAULT_BRAND.house_brand)))
        .groupBy(F.trunc("reporting_date", "month").alias("month"), "brand")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.sum("turnover").cast("decimal(38,8)").alias("turnover"),
            F.sum("revenue_gross").cast("decimal(38,8)").alias("revenue_gross"),
            F.sum("revenue_ngr_amount").cast("decimal(38,9)").alias("revenue_ngr_amount"),
        )
    )


def brand_monthly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly turnover, gross and net gaming revenue per brand."""
    t = Tables(spark, base_dir)
    return brand_monthly_revenue(t.tax_legs, t.wagers, t.accounts)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), used as test oracles.

_REPORTABLE_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM wagers WHERE BetStatusID IS NOT NULL AND BetStatusID <> 14
), d AS (
  SELECT *,
    AccountID AS account_id,
    CASE WHEN Finalised >= TransactionDate + INTERVAL 1 DAY THEN CAST(Finalised AS DATE)
         ELSE CAST(TransactionDate AS DATE) END AS transaction_date,
    (BetTypeID = 11 AND coalesce(strpos(EventDescription, 'Deposit') > 0, false)) AS is_dep,
    (BetTypeID = 11 AND coalesce(strpos(EventDescription, 'Withdrawal') > 0, false)) AS is_wd,
    (BetTypeID = 11 AND coalesce(strpos(EventDescription, 'Adjustment') > 0, false)) AS is_adj,
    (BetStatusID = 13 OR BetTypeID = 1) AS is_cx,
    (TotalAmount <> 0 AND FreeBetBalance <> 0) AS is_free,
    coalesce(strpos(Outcome, 'Boosted') > 0, false) AS is_boost
  FROM r
)
"""

DAILY_WALLET_SQL = _REPORTABLE_SQL + """
SELECT account_id, transaction_date,
  CAST(SUM(CASE WHEN is_dep THEN BalanceEffect ELSE 0 END) AS DECIMAL(29,4)) AS deposits,
  COUNT(*) FILTER (WHERE is_dep AND BalanceEffect <> 0) AS deposits_count,
  CAST(MAX(CASE WHEN is_dep THEN BalanceEffect END) AS DECIMAL(19,4)) AS max_deposit_on_day,
  CAST(MIN(CASE WHEN is_dep THEN BalanceEffect END) AS DECIMAL(19,4)) AS min_deposit_on_day,
  CAST(SUM(CASE WHEN is_wd THEN -BalanceEffect ELSE 0 END) AS DECIMAL(29,4)) AS withdrawals,
  COUNT(*) FILTER (WHERE is_wd AND BalanceEffect <> 0) AS withdrawals_count,
  CAST(MAX(CASE WHEN is_wd THEN -BalanceEffect END) AS DECIMAL(19,4)) AS max_withdrawal_on_day,
  CAST(MIN(CASE WHEN is_wd THEN -BalanceEffect END) AS DECIMAL(19,4)) AS min_withdrawal_on_day,
  CAST(SUM(CASE WHEN is_adj THEN BalanceEffect ELSE 0 END) AS DECIMAL(29,4)) AS adjustments,
  COUNT(*) FILTER (WHERE is_adj AND BalanceEffect <> 0) AS adjustments_count
FROM d GROUP BY account_id, transaction_date
"""

DAILY_STAKES_SQL = _REPORTABLE_SQL + """
SELECT account_id, transaction_date,
  CAST(SUM(CASE WHEN NOT is_cx THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS bet_amount,
  COUNT(*) FILTER (WHERE NOT is_cx AND TotalAmount <> 0) AS bet_count,
  CAST(SUM(CASE WHEN is_free THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS freebet_amount,
  COUNT(*) FILTER (WHERE is_free) AS freebet_count,
  CAST(SUM(CASE WHEN NOT is_cx AND NOT is_free THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS turnover_amount,
  COUNT(*) FILTER (WHERE NOT is_cx AND NOT is_free AND TotalAmount <> 0) AS turnover_bet_count,
  CAST(SUM(CASE WHEN BetTypeID = 5 AND TotalAmount <> 0 THEN BetAmount ELSE 0 END) AS DECIMAL(29,4)) AS exotic_bet_amount,
  COUNT(*) FILTER (WHERE BetTypeID = 5 AND TotalAmount <> 0) AS exotic_bet_count,
  CAST(SUM(CASE WHEN BetTypeID = 8 AND TotalAmount <> 0 THEN BetAmount ELSE 0 END) AS DECIMAL(29,4)) AS multi_bet_amount,
  COUNT(*) FILTER (WHERE BetTypeID = 8 AND TotalAmount <> 0) AS multi_bet_count,
  CAST(SUM(CASE WHEN is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS bet_cancelled_amount,
  CAST(SUM(CASE WHEN is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS bet_cancelled_count
FROM d GROUP BY account_id, transaction_date
"""

DAILY_PAYOUTS_SQL = _REPORTABLE_SQL + """
SELECT account_id, transaction_date,
  CAST(SUM(CASE WHEN NOT is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS dividend_amount,
  COUNT(*) FILTER (WHERE NOT is_cx AND ReturnAmount > 0) AS dividend_bet_count,
  CAST(SUM(CASE WHEN is_free THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS freebet_dividend_amount,
  COUNT(*) FILTER (WHERE is_free AND ReturnAmount > 0) AS freebet_dividend_count,
  CAST(SUM(CASE WHEN is_boost AND NOT is_cx THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS boosted_bet_amount,
  COUNT(*) FILTER (WHERE is_boost AND NOT is_cx) AS boosted_bet_count,
  CAST(SUM(CASE WHEN is_boost AND NOT is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS boosted_bet_dividend_amount
FROM d GROUP BY account_id, transaction_date
"""

DAILY_REVENUE_SQL = _REPORTABLE_SQL + """
SELECT account_id, transaction_date,
  CAST(SUM(CASE WHEN is_cx THEN 0 WHEN FreeBetBalance <> 0 THEN -ReturnAmount
                ELSE TotalAmount - ReturnAmount END) AS DECIMAL(29,4)) AS revenue_gross_amount,
  CAST(SUM(CASE WHEN is_cx THEN 0 WHEN FreeBetBalance <> 0 THEN 0
                ELSE TotalAmount - ReturnAmount END) AS DECIMAL(29,4)) AS revenue_non_bb_amount,
  CAST(SUM(BalanceEffect) AS DECIMAL(29,4)) AS consolidated_balance_effect,
  COUNT(*) AS transaction_count
FROM d GROUP BY account_id, transaction_date
"""

REPORTING_DAY_SQL = """
SELECT DISTINCT BetAndReturnsID, AccountID,
  CASE WHEN Finalised >= TransactionDate + INTERVAL 1 DAY THEN CAST(Finalised AS DATE)
       ELSE CAST(TransactionDate AS DATE) END AS transaction_date
FROM wagers
"""

DAILY_DISTINCT_ACCOUNTS_SQL = """
SELECT CAST(TransactionDate AS DATE) AS day,
  COUNT(DISTINCT AccountID) AS AccountCount,
  COUNT(DISTINCT BetAndReturnsID) AS TransactionCount
FROM wagers GROUP BY 1
"""

_LEDGER_FEE_ROWS_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM wagers WHERE BetTypeID = 11 AND AccountID >= 1000
), labelled AS (
  SELECT *, CASE
    WHEN EventDescription = 'EFT Deposit' AND strpos(Outcome, ': BS :') > 0 THEN 'Deposit - BS Cash-In'
    WHEN EventDescription = 'EFT Deposit' AND strpos(Outcome, ': EML :') > 0 THEN 'Deposit - EML'
    WHEN EventDescription = 'EFT Deposit' AND strpos(Outcome, ': FZ :') > 0 THEN 'Deposit - Credit Card FZ'
    WHEN EventDescription = 'EFT Deposit' AND strpos(Outcome, ': ZP :') > 0 THEN 'Deposit - PayID'
    WHEN EventDescription = 'EFT Deposit' THEN 'Deposit - EFT'
    WHEN EventDescription = 'POLI Deposit' THEN 'Deposit - POLI'
    WHEN EventDescription = 'BPAY Deposit' THEN 'Deposit - BPay'
    WHEN EventDescription = 'Bank Deposit' THEN 'Deposit - Bank'
    WHEN EventDescription = 'Credit Card Deposit' THEN 'Deposit - Credit Card'
    WHEN EventDescription = 'Cash Withdrawal' THEN 'Withdrawal - EML'
    WHEN EventDescription = 'EFT Withdrawal' THEN 'Withdrawal - EFT'
    WHEN EventDescription = 'Credit Card Withdrawal' THEN 'Withdrawal - Credit Card'
    WHEN EventDescription = 'Adjustment' THEN 'Adjustment'
    ELSE EventDescription END AS label
  FROM t
), transfers AS (
  SELECT AccountID AS account_id, CAST(TransactionDate AS DATE) AS reporting_date,
    CAST(0 AS DECIMAL(38,8)) AS turnover, CAST(0 AS DECIMAL(38,8)) AS revenue_gross,
    CAST(0 AS DECIMAL(38,8)) AS product_fee, CAST(0 AS DECIMAL(38,8)) AS gst, CAST(0 AS DECIMAL(38,8)) AS poct_fee,
    CAST(CASE label
      WHEN 'Deposit - BS Cash-In' THEN 0.04 * BalanceEffect
      WHEN 'Deposit - Credit Card' THEN 0.0143 * BalanceEffect
      WHEN 'Deposit - Credit Card FZ' THEN 0.0125 * BalanceEffect
      WHEN 'Deposit - POLI' THEN CASE WHEN 0.01 * BalanceEffect > 3 THEN 3 ELSE 0.01 * BalanceEffect END
      WHEN 'Deposit - BPay' THEN 0.99
      WHEN 'Deposit - PayID' THEN 0.48
      WHEN 'Withdrawal - EML' THEN 0.008 * abs(BalanceEffect)
      WHEN 'Withdrawal - EFT' THEN 0.275
      ELSE 0 END AS DECIMAL(38,8)) AS bank_fee,
    EventDescription AS description, BalanceEffect AS transfer_amount, label
  FROM labelled
), legs AS (
  SELECT AccountID AS account_id, CAST(Finalised AS DATE) AS reporting_date,
    CASE WHEN FreeBetBalance <> 0 THEN 0 ELSE TotalAmount END AS turnover,
    CASE WHEN FreeBetBalance <> 0 THEN -BetReturn ELSE TotalAmount - BetReturn END AS revenue_gross,
    TotalAmount * CASE
      WHEN SportID IN (1, 37, 39) AND ToteDerived = 1 THEN 0.0325
      WHEN SportID IN (1, 37, 39) AND ToteDerived = 0 THEN 0.025
      WHEN SportID = 2 THEN 0.0085
      WHEN SportID IN (7, 32) THEN 0.02
      WHEN SportID = 3 THEN 0.025
      ELSE 0 END AS product_fee,
    0.0909 * CASE WHEN FreeBetBalance <> 0 THEN -BetReturn ELSE TotalAmount - BetReturn END AS gst,
    CASE WHEN POCState IN ('NSW', 'QLD', 'SA', 'WA', 'TAS', 'NT') THEN 0.15 * (TotalAmount - BetReturn)
         WHEN POCState = 'VIC' THEN 0.10 * (TotalAmount - BetReturn)
         WHEN POCState = 'ACT' THEN 0.20 * CASE WHEN FreeBetBalance <> 0 THEN -BetReturn ELSE TotalAmount - BetReturn END
         ELSE 0 END AS poct_fee,
    0 AS bank_fee, NULL AS description, 0 AS transfer_amount
  FROM tax_legs
), ledger AS (
  SELECT account_id, reporting_date, turnover, revenue_gross, product_fee, gst, poct_fee, bank_fee,
         description, transfer_amount FROM legs
  UNION ALL
  SELECT account_id, reporting_date, turnover, revenue_gross, product_fee, gst, poct_fee, bank_fee,
         description, transfer_amount FROM transfers
), fees AS (
  SELECT account_id, reporting_date,
    CAST(SUM(turnover) AS DECIMAL(38,8)) AS turnover,
    CAST(SUM(revenue_gross) AS DECIMAL(38,8)) AS revenue_gross,
    CAST(SUM(product_fee) AS DECIMAL(38,8)) AS product_fees,
    CAST(SUM(gst) AS DECIMAL(38,8)) AS gst,
    CAST(SUM(poct_fee) AS DECIMAL(38,8)) AS poct_fees,
    CAST(SUM(bank_fee) AS DECIMAL(38,8)) AS bank_fees,
    CAST(coalesce(SUM(CASE WHEN strpos(description, 'Adjustment') > 0 THEN transfer_amount END), 0)
         AS DECIMAL(38,8)) AS ngr_adjustments
  FROM ledger GROUP BY account_id, reporting_date
)
"""

DAILY_FEES_SQL = _LEDGER_FEE_ROWS_SQL + """
SELECT account_id, reporting_date, turnover, revenue_gross, product_fees, gst, poct_fees, bank_fees FROM fees
"""

DAILY_NET_REVENUE_SQL = _LEDGER_FEE_ROWS_SQL + """
SELECT account_id, reporting_date, ngr_adjustments,
  CAST(revenue_gross - 1.1 * product_fees - gst - poct_fees - 1.1 * bank_fees - ngr_adjustments
       AS DECIMAL(38,9)) AS revenue_ngr_amount
FROM fees
"""

BANK_FEES_BY_CHANNEL_SQL = _LEDGER_FEE_ROWS_SQL + """
SELECT CAST(date_trunc('month', reporting_date) AS DATE) AS month, label AS WalletEventDescription,
  COUNT(*) AS transfers, CAST(SUM(transfer_amount) AS DECIMAL(29,4)) AS amount,
  CAST(SUM(bank_fee) AS DECIMAL(38,8)) AS bank_fees
FROM transfers GROUP BY 1, 2
"""

CONSUMPTION_TAX_BY_STATE_SQL = """
SELECT CAST(date_trunc('month', Finalised) AS DATE) AS month, POCState,
  COUNT(*) AS legs,
  CAST(SUM(TotalAmount - BetReturn) AS DECIMAL(38,4)) AS revenue,
  CAST(SUM(CASE WHEN POCState IN ('NSW', 'QLD', 'SA', 'WA', 'TAS', 'NT') THEN 0.15 * (TotalAmount - BetReturn)
                WHEN POCState = 'VIC' THEN 0.10 * (TotalAmount - BetReturn)
                WHEN POCState = 'ACT' THEN 0.20 * CASE WHEN FreeBetBalance <> 0 THEN -BetReturn
                                                       ELSE TotalAmount - BetReturn END
                ELSE 0 END) AS DECIMAL(38,8)) AS poct_fees
FROM tax_legs WHERE Finalised > TIMESTAMP '2000-01-01 00:00:00'
GROUP BY 1, 2
"""

BRAND_MONTHLY_REVENUE_SQL = _LEDGER_FEE_ROWS_SQL + """
, ngr AS (
  SELECT f.*, CAST(revenue_gross - 1.1 * product_fees - gst - poct_fees - 1.1 * bank_fees - ngr_adjustments
                   AS DECIMAL(38,9)) AS revenue_ngr_amount,
    CASE WHEN a.AccountID IS NULL THEN 'house'
         WHEN starts_with(lower(a.HeardAbout), 'ph_') THEN 'partner' ELSE 'house' END AS brand
  FROM fees f LEFT JOIN accounts a ON a.AccountID = f.account_id
)
SELECT CAST(date_trunc('month', reporting_date) AS DATE) AS month, brand,
  COUNT(DISTINCT account_id) AS accounts,
  CAST(SUM(turnover) AS DECIMAL(38,8)) AS turnover,
  CAST(SUM(revenue_gross) AS DECIMAL(38,8)) AS revenue_gross,
  CAST(SUM(revenue_ngr_amount) AS DECIMAL(38,9)) AS revenue_ngr_amount
FROM ngr GROUP BY 1, 2
"""

DAILY_SUMMARY_SQL = _LEDGER_FEE_ROWS_SQL.replace("WITH t AS (", "WITH r AS (\n  SELECT DISTINCT * FROM wagers WHERE BetStatusID IS NOT NULL AND BetStatusID <> 14\n), d AS (\n  SELECT *, AccountID AS account_id,\n    CASE WHEN Finalised >= TransactionDate + INTERVAL 1 DAY THEN CAST(Finalised AS DATE)\n         ELSE CAST(TransactionDate AS DATE) END AS transaction_date,\n    (BetTypeID = 11 AND coalesce(strpos(EventDescription, 'Deposit') > 0, false)) AS is_dep,\n    (BetTypeID = 11 AND coalesce(strpos(EventDescription, 'Withdrawal') > 0, false)) AS is_wd,\n    (BetTypeID = 11 AND coalesce(strpos(EventDescription, 'Adjustment') > 0, false)) AS is_adj,\n    (BetStatusID = 13 OR BetTypeID = 1) AS is_cx,\n    (TotalAmount <> 0 AND FreeBetBalance <> 0) AS is_free,\n    coalesce(strpos(Outcome, 'Boosted') > 0, false) AS is_boost\n  FROM r\n), t AS (", 1) + """
, activity AS (
  SELECT account_id, transaction_date,
    CAST(SUM(CASE WHEN is_dep THEN BalanceEffect ELSE 0 END) AS DECIMAL(29,4)) AS deposits,
    COUNT(*) FILTER (WHERE is_dep AND BalanceEffect <> 0) AS deposits_count,
    CAST(MAX(CASE WHEN is_dep THEN BalanceEffect END) AS DECIMAL(19,4)) AS max_deposit_on_day,
    CAST(MIN(CASE WHEN is_dep THEN BalanceEffect END) AS DECIMAL(19,4)) AS min_deposit_on_day,
    CAST(SUM(CASE WHEN is_wd THEN -BalanceEffect ELSE 0 END) AS DECIMAL(29,4)) AS withdrawals,
    COUNT(*) FILTER (WHERE is_wd AND BalanceEffect <> 0) AS withdrawals_count,
    CAST(MAX(CASE WHEN is_wd THEN -BalanceEffect END) AS DECIMAL(19,4)) AS max_withdrawal_on_day,
    CAST(MIN(CASE WHEN is_wd THEN -BalanceEffect END) AS DECIMAL(19,4)) AS min_withdrawal_on_day,
    CAST(SUM(CASE WHEN is_adj THEN BalanceEffect ELSE 0 END) AS DECIMAL(29,4)) AS adjustments,
    COUNT(*) FILTER (WHERE is_adj AND BalanceEffect <> 0) AS adjustments_count,
    CAST(SUM(CASE WHEN NOT is_cx THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS bet_amount,
    COUNT(*) FILTER (WHERE NOT is_cx AND TotalAmount <> 0) AS bet_count,
    CAST(SUM(CASE WHEN is_free THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS freebet_amount,
    COUNT(*) FILTER (WHERE is_free) AS freebet_count,
    CAST(SUM(CASE WHEN NOT is_cx AND NOT is_free THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS turnover_amount,
    COUNT(*) FILTER (WHERE NOT is_cx AND NOT is_free AND TotalAmount <> 0) AS turnover_bet_count,
    CAST(SUM(CASE WHEN BetTypeID = 5 AND TotalAmount <> 0 THEN BetAmount ELSE 0 END) AS DECIMAL(29,4)) AS exotic_bet_amount,
    COUNT(*) FILTER (WHERE BetTypeID = 5 AND TotalAmount <> 0) AS exotic_bet_count,
    CAST(SUM(CASE WHEN BetTypeID = 8 AND TotalAmount <> 0 THEN BetAmount ELSE 0 END) AS DECIMAL(29,4)) AS multi_bet_amount,
    COUNT(*) FILTER (WHERE BetTypeID = 8 AND TotalAmount <> 0) AS multi_bet_count,
    CAST(SUM(CASE WHEN is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS bet_cancelled_amount,
    CAST(SUM(CASE WHEN is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS bet_cancelled_count,
    CAST(SUM(CASE WHEN NOT is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS dividend_amount,
    COUNT(*) FILTER (WHERE NOT is_cx AND ReturnAmount > 0) AS dividend_bet_count,
    CAST(SUM(CASE WHEN is_free THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS freebet_dividend_amount,
    COUNT(*) FILTER (WHERE is_free AND ReturnAmount > 0) AS freebet_dividend_count,
    CAST(SUM(CASE WHEN is_boost AND NOT is_cx THEN TotalAmount ELSE 0 END) AS DECIMAL(29,4)) AS boosted_bet_amount,
    COUNT(*) FILTER (WHERE is_boost AND NOT is_cx) AS boosted_bet_count,
    CAST(SUM(CASE WHEN is_boost AND NOT is_cx THEN ReturnAmount ELSE 0 END) AS DECIMAL(29,4)) AS boosted_bet_dividend_amount,
    CAST(SUM(CASE WHEN is_cx THEN 0 WHEN FreeBetBalance <> 0 THEN -ReturnAmount
                  ELSE TotalAmount - ReturnAmount END) AS DECIMAL(29,4)) AS revenue_gross_amount,
    CAST(SUM(CASE WHEN is_cx THEN 0 WHEN FreeBetBalance <> 0 THEN 0
                  ELSE TotalAmount - ReturnAmount END) AS DECIMAL(29,4)) AS revenue_non_bb_amount,
    CAST(SUM(BalanceEffect) AS DECIMAL(29,4)) AS consolidated_balance_effect,
    COUNT(*) AS transaction_count
  FROM d GROUP BY account_id, transaction_date
)
SELECT a.*, TIMESTAMP '2024-07-01 09:00:00' AS last_updated_timestamp,
  CAST(f.revenue_gross - 1.1 * f.product_fees - f.gst - f.poct_fees - 1.1 * f.bank_fees - f.ngr_adjustments
       AS DECIMAL(38,9)) AS revenue_ngr_amount,
  f.product_fees, f.gst, f.poct_fees, f.bank_fees, f.ngr_adjustments
FROM activity a LEFT JOIN fees f ON f.account_id = a.account_id AND f.reporting_date = a.transaction_date
"""
