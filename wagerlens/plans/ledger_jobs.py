"""Tax ledger jobs: the full ledger and its building blocks.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB
dialect) over tables of the same names and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators import ledger as L
from wagerlens.operators import skew
from wagerlens.plans.common import Tables

# Account whose ledger rows the inspection job fetches by default.
LOOKUP_ACCOUNT = 1000007


def tax_ledger(t: Tables) -> DataFrame:
    """The ledger over the tables of one folder."""
    return L.tax_ledger(t.tax_legs, t.wagers, t.accounts, t.bet_type_codes, t.rating_history, t.affiliate_spans,
                        sports=t.sports, bet_methods=t.bet_methods)


def tax_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 73-column ledger of legs and kept transfers."""
    t = Tables(spark, base_dir)
    return tax_ledger(t)


def ledger_leg_measures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per leg: settlement date and week, free-bet flags, weight, revenue measures."""
    return L.leg_measures(Tables(spark, base_dir).tax_legs).select(
        "WTLS_ID", "FinalisedDate", "finalised_week", "IsFreeBet", "FreeBetBalance", "WeightInBet",
        "Turnover", "Revenue", "RevenueGross",
    )


def ledger_leg_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per leg: product, sport family, race type, bet type label and multi flags."""
    t = Tables(spark, base_dir)
    return L.leg_classes(t.tax_legs, t.bet_type_codes).select(
        "WTLS_ID", "ProductType", "SportType", "RaceType", "BetType", "IsSGM", "IsSRM", "IsMulti"
    )


def multi_leg_numbering_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each leg within its transaction."""
    legs = Tables(spark, base_dir).tax_legs.select("WTLS_ID", "TransactionID", "MultiLegID")
    return L.number_legs(legs).select("WTLS_ID", "TransactionID", "MultiLegNo")


def wallet_transfer_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept wallet transfers as ledger rows with channel label and signed amount."""
    t = Tables(spark, base_dir)
    return L.transfer_rows(t.wagers, t.bet_type_codes).select(
        "WTLS_ID", "AccountID", "TransactionDate", "Description", "WalletEventDescription",
        "TransferAmount", "ProductType", "SportType",
    )


def _salted_legs(legs: DataFrame):
    legs = legs.withColumn("_day", F.to_date("TransactionDate"))
    hot = skew.key_tasks(legs, "AccountID")
    return skew.salt_rows(legs, "AccountID", hot, "WTLS_ID"), hot


def ledger_rating_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leg with the client rating valid on its placement day."""
    t = Tables(spark, base_dir)
    legs, hot = _salted_legs(t.tax_legs.select("WTLS_ID", "AccountID", "TransactionDate"))
    history = skew.replicate_rows(t.rating_history, "account_id", hot)
    return L.rating_as_of(legs, history, salt_col=skew.SALT).select(
        "WTLS_ID", "AccountID", "scd_version", "client_rating_scd"
    )


def ledger_affiliate_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leg with the affiliate of every span covering its placement day."""
    t = Tables(spark, base_dir)
    legs, hot = _salted_legs(t.tax_legs.select("WTLS_ID", "AccountID", "TransactionDate"))
    spans = skew.replicate_rows(t.affiliate_spans, "account_id", hot)
    return L.affiliate_as_of(legs, spans, salt_col=skew.SALT).select("WTLS_ID", "affiliate_name_scd")


def ledger_brand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's brand from its acquisition text."""
    return L.account_brands(Tables(spark, base_dir).accounts)


def ledger_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows per product type."""
    t = Tables(spark, base_dir)
    return L.ledger_row_counts(t.tax_legs, t.wagers)


def customer_ledger_lookup(legs: DataFrame, wagers: DataFrame, account_id: int) -> DataFrame:
    """One customer's legs and transfers; the account filter reaches the scan."""
    leg_rows = legs.where(F.col("AccountID") == account_id).select(
        F.lit("leg").alias("source"), F.col("WTLS_ID").alias("id"), "TransactionDate", "Finalised", "TotalAmount"
    )
    transfers = (
        wagers.where((F.col("AccountID") == account_id) & (F.col("BetTypeID") == L.R.BET_TYPE_TRANSFER))
        .distinct()
        .select(F.lit("transfer").alias("source"), F.col("BetAndReturnsID").alias("id"),
                "TransactionDate", "Finalised", "TotalAmount")
    )
    return leg_rows.unionByName(transfers)


def customer_ledger_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inspected customer's bet legs and wallet transfers."""
    t = Tables(spark, base_dir)
    return customer_ledger_lookup(t.tax_legs, t.wagers, LOOKUP_ACCOUNT)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), used as test oracles.

LEG_MEASURES_SQL = """
SELECT WTLS_ID,
  CASE WHEN Finalised > TIMESTAMP '2000-01-01 00:00:00' THEN Finalised END AS FinalisedDate,
  CASE WHEN Finalised > TIMESTAMP '2000-01-01 00:00:00' THEN CAST(date_trunc('week', Finalised) AS TIMESTAMP) END
    AS finalised_week,
  CASE WHEN FreeBetBalance <> 0 THEN 1 ELSE 0 END AS IsFreeBet,
  CAST(CASE WHEN FreeBetBalance <> 0 THEN -TotalAmount ELSE 0 END AS DECIMAL(19,4)) AS FreeBetBalance,
  CASE WHEN MultiLegs > 0 THEN 1.0 / MultiLegs ELSE 1.0 END AS WeightInBet,
  CAST(CASE WHEN FreeBetBalance <> 0 THEN 0 ELSE TotalAmount END AS DECIMAL(19,4)) AS Turnover,
  CAST(TotalAmount - BetReturn AS DECIMAL(20,4)) AS Revenue,
  CAST(CASE WHEN FreeBetBalance <> 0 THEN -BetReturn ELSE TotalAmount - BetReturn END AS DECIMAL(20,4))
    AS RevenueGross
FROM tax_legs
"""

LEG_CLASSES_SQL = """
SELECT l.WTLS_ID,
  CASE WHEN l.ToteDerived = 1 THEN 'Parimutuel' ELSE 'Fixed-Odds' END AS ProductType,
  CASE WHEN l.SportID IN (1, 37, 39) THEN 'Racing' WHEN l.SportID = 0 THEN 'Others' ELSE 'Sports' END
    AS SportType,
  CASE l.RaceType WHEN 'G' THEN 'Greyhounds' WHEN 'H' THEN 'Harness' WHEN 'T' THEN 'Thoroughbreds' END
    AS RaceType,
  b.BetType,
  CASE WHEN l.IsSGM THEN 1 ELSE 0 END AS IsSGM,
  CASE WHEN l.Special = 'SameRaceMulti' THEN 1 ELSE 0 END AS IsSRM,
  CASE WHEN coalesce(l.IsSGM, false) OR coalesce(l.Special = 'SameRaceMulti', false)
            OR coalesce(b.BetType = 'Multi', false) OR coalesce(l.MultiLegs > 0, false) THEN 1 ELSE 0 END
    AS IsMulti
FROM tax_legs l LEFT JOIN bet_type_codes b ON b.BetTypeID = l.BetTypeID
"""

MULTI_LEG_NUMBERING_SQL = """
SELECT WTLS_ID, TransactionID,
  CAST(row_number() OVER (PARTITION BY TransactionID ORDER BY MultiLegID ASC NULLS FIRST, WTLS_ID) AS INTEGER)
    AS MultiLegNo
FROM tax_legs
"""

WALLET_TRANSFER_ROWS_SQL = """
SELECT DISTINCT BetAndReturnsID AS WTLS_ID, AccountID, TransactionDate, EventDescription AS Description,
  CASE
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
    ELSE EventDescription END AS WalletEventDescription,
  BalanceEffect AS TransferAmount, 'Transfer' AS ProductType, 'Transfer' AS SportType
FROM wagers WHERE BetTypeID = 11 AND AccountID >= 1000
"""

LEDGER_RATING_AS_OF_SQL = """
SELECT l.WTLS_ID, l.AccountID, h.scd_version, h.client_rating AS client_rating_scd
FROM tax_legs l LEFT JOIN rating_history h
  ON h.account_id = l.AccountID
 AND CASE WHEN h.scd_version = 1 THEN h.account_opened_date ELSE h.scd_start END <= CAST(l.TransactionDate AS DATE)
 AND (h.scd_end IS NULL OR CAST(l.TransactionDate AS DATE) < h.scd_end)
"""

LEDGER_AFFILIATE_AS_OF_SQL = """
SELECT l.WTLS_ID, s.affiliate_name AS affiliate_name_scd
FROM tax_legs l LEFT JOIN affiliate_spans s
  ON s.account_id = l.AccountID
 AND s.adjusted_scd_start <= CAST(l.TransactionDate AS DATE)
 AND CAST(l.TransactionDate AS DATE) <= s.adjusted_scd_end
"""

LEDGER_BRAND_SQL = """
SELECT AccountID, CASE WHEN starts_with(lower(HeardAbout), 'ph_') THEN 'partner' ELSE 'house' END AS brand
FROM accounts
"""

LEDGER_ROW_COUNTS_SQL = """
WITH rows AS (
  SELECT CASE WHEN ToteDerived = 1 THEN 'Parimutuel' ELSE 'Fixed-Odds' END AS ProductType,
         TotalAmount AS total_amount, CAST(0 AS DECIMAL(19,4)) AS transfer_amount FROM tax_legs
  UNION ALL
  SELECT 'Transfer', CAST(0 AS DECIMAL(19,4)), BalanceEffect
  FROM (SELECT DISTINCT * FROM wagers WHERE BetTypeID = 11 AND AccountID >= 1000)
)
SELECT ProductType, COUNT(*) AS rows, CAST(SUM(total_amount) AS DECIMAL(29,4)) AS total_amount,
  CAST(SUM(transfer_amount) AS DECIMAL(29,4)) AS transfer_amount
FROM rows GROUP BY ProductType
"""

CUSTOMER_LEDGER_LOOKUP_SQL = """
SELECT 'leg' AS source, WTLS_ID AS id, TransactionDate, Finalised, TotalAmount
FROM tax_legs WHERE AccountID = 1000007
UNION ALL
SELECT DISTINCT 'transfer', BetAndReturnsID, TransactionDate, Finalised, TotalAmount
FROM (SELECT DISTINCT * FROM wagers WHERE AccountID = 1000007 AND BetTypeID = 11)
"""

TAX_LEDGER_SQL = """
WITH legs AS (
  SELECT l.WTLS_ID, l.TransID, l.TransactionID, l.TransactionDate, l.OutcomeDate, l.FinalDate, l.Finalised,
    CASE WHEN l.Finalised > TIMESTAMP '2000-01-01 00:00:00' THEN l.Finalised END AS FinalisedDate,
    l.AccountID, l.UserID, l.EventID,
    CASE WHEN l.ToteDerived = 1 THEN 'Parimutuel' ELSE 'Fixed-Odds' END AS ProductType,
    CASE WHEN l.SportID IN (1, 37, 39) THEN 'Racing' WHEN l.SportID = 0 THEN 'Others' ELSE 'Sports' END AS SportType,
    l.SportID, (SELECT s.Sport FROM sports s WHERE s.SportID = l.SportID) AS Sport, l.RaceDate AS EventDate, l.Meeting AS EventVenue,
    CASE l.RaceType WHEN 'G' THEN 'Greyhounds' WHEN 'H' THEN 'Harness' WHEN 'T' THEN 'Thoroughbreds' END AS RaceType,
    l.RaceNum, l.RaceState AS EventState, l.OptionID, l.TeamA, l.TeamB, l.Description,
    CAST(NULL AS VARCHAR) AS WalletEventDescription, l.Outcome, l.BetTypeID, b.BetType,
    l.Special AS PriceType, l.ToteDerived,
    CASE WHEN l.FreeBetBalance <> 0 THEN 1 ELSE 0 END AS IsFreeBet,
    CAST(CASE WHEN l.FreeBetBalance <> 0 THEN -l.TotalAmount ELSE 0 END AS DECIMAL(19,4)) AS FreeBetBalance,
    CASE WHEN coalesce(l.IsSGM, false) OR coalesce(l.Special = 'SameRaceMulti', false)
              OR coalesce(b.BetType = 'Multi', false) OR coalesce(l.MultiLegs > 0, false) THEN 1 ELSE 0 END AS IsMulti,
    CASE WHEN l.IsSGM THEN 1 ELSE 0 END AS IsSGM,
    CASE WHEN l.Special = 'SameRaceMulti' THEN 1 ELSE 0 END AS IsSRM,
    l.MultiLegs, CASE WHEN l.MultiLegs > 0 THEN 1.0 / l.MultiLegs ELSE 1.0 END AS WeightInBet,
    CAST(row_number() OVER (PARTITION BY l.TransactionID ORDER BY l.MultiLegID ASC NULLS FIRST, l.WTLS_ID) AS INTEGER)
      AS MultiLegNo,
    l.MultiLegID, l.BetAmount, l.TotalAmount, l.Dividend, l.BetReturn, l.BetMethodID,
    (SELECT m.BetMethod FROM bet_methods m WHERE m.BetMethodID = l.BetMethodID) AS BetMethod, l.Referrer, l.MatchCompID, l.ParentDescription, l.ParentEvent,
    l.MarketTypeID, l.Country, l.Premium, l.LicenseID,
    CAST(CASE WHEN l.FreeBetBalance <> 0 THEN 0 ELSE l.TotalAmount END AS DECIMAL(19,4)) AS Turnover,
    CAST(l.TotalAmount - l.BetReturn AS DECIMAL(20,4)) AS Revenue,
    CAST(CASE WHEN l.FreeBetBalance <> 0 THEN -l.BetReturn ELSE l.TotalAmount - l.BetReturn END AS DECIMAL(20,4))
      AS RevenueGross,
    l.TransactionTime, l.Handicap, l.UserIP, l.QLDCode, l.MeetingType, l.POCState, l.AddrHomeState, l.InterfaceTag,
    CAST(0 AS DECIMAL(19,4)) AS TransferAmount
  FROM tax_legs l LEFT JOIN bet_type_codes b ON b.BetTypeID = l.BetTypeID
), transfers AS (
  SELECT w.BetAndReturnsID AS WTLS_ID, CAST(0 AS BIGINT) AS TransID, w.TransactionID, w.TransactionDate,
    w.OutcomeDate, w.TransactionDate AS FinalDate, w.TransactionDate AS Finalised,
    CASE WHEN w.TransactionDate > TIMESTAMP '2000-01-01 00:00:00' THEN w.TransactionDate END AS FinalisedDate,
    w.AccountID, w.UserID, w.EventID, 'Transfer' AS ProductType, 'Transfer' AS SportType, w.SportID,
    CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER),
    CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
    w.EventDescription,
    CASE
      WHEN w.EventDescription = 'EFT Deposit' AND strpos(w.Outcome, ': BS :') > 0 THEN 'Deposit - BS Cash-In'
      WHEN w.EventDescription = 'EFT Deposit' AND strpos(w.Outcome, ': EML :') > 0 THEN 'Deposit - EML'
      WHEN w.EventDescription = 'EFT Deposit' AND strpos(w.Outcome, ': FZ :') > 0 THEN 'Deposit - Credit Card FZ'
      WHEN w.EventDescription = 'EFT Deposit' AND strpos(w.Outcome, ': ZP :') > 0 THEN 'Deposit - PayID'
      WHEN w.EventDescription = 'EFT Deposit' THEN 'Deposit - EFT'
      WHEN w.EventDescription = 'POLI Deposit' THEN 'Deposit - POLI'
      WHEN w.EventDescription = 'BPAY Deposit' THEN 'Deposit - BPay'
      WHEN w.EventDescription = 'Bank Deposit' THEN 'Deposit - Bank'
      WHEN w.EventDescription = 'Credit Card Deposit' THEN 'Deposit - Credit Card'
      WHEN w.EventDescription = 'Cash Withdrawal' THEN 'Withdrawal - EML'
      WHEN w.EventDescription = 'EFT Withdrawal' THEN 'Withdrawal - EFT'
      WHEN w.EventDescription = 'Credit Card Withdrawal' THEN 'Withdrawal - Credit Card'
      WHEN w.EventDescription = 'Adjustment' THEN 'Adjustment'
      ELSE w.EventDescription END,
    w.Outcome, w.BetTypeID, b.BetType, w.Special, 0, 0, CAST(0 AS DECIMAL(19,4)), 0, 0, 0, 0, 0.0, 0,
    CAST(NULL AS BIGINT), CAST(0 AS DECIMAL(19,4)), CAST(0 AS DECIMAL(19,4)), CAST(0 AS DECIMAL(19,4)),
    CAST(0 AS DECIMAL(19,4)), w.BetMethodID, (SELECT m.BetMethod FROM bet_methods m WHERE m.BetMethodID = w.BetMethodID), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
    CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER),
    w.LicenseID, CAST(0 AS DECIMAL(19,4)), CAST(0 AS DECIMAL(20,4)), CAST(0 AS DECIMAL(20,4)),
    CAST(NULL AS TIMESTAMP), CAST(NULL AS DECIMAL(19,4)), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
    CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), w.InterfaceTag, w.BalanceEffect
  FROM (SELECT DISTINCT * FROM wagers WHERE BetTypeID = 11 AND AccountID >= 1000) w
  LEFT JOIN (SELECT * FROM bet_type_codes WHERE BetType = 'Transfer') b ON b.BetTypeID = w.BetTypeID
), rows AS (
  SELECT * FROM legs UNION ALL SELECT * FROM transfers
)
SELECT r.*, h.client_rating AS client_rating_scd, a.ClientRating AS client_rating_current,
  s.affiliate_name AS affiliate_name_scd, a.AffiliateName AS affiliate_name_current, a.DateOpened, a.HeardAbout,
  CASE WHEN starts_with(lower(a.HeardAbout), 'ph_') THEN 'partner' ELSE 'house' END AS brand,
  CAST(date_trunc('week', r.FinalisedDate) AS TIMESTAMP) AS finalised_week
FROM rows r
LEFT JOIN rating_history h
  ON h.account_id = r.AccountID
 AND CASE WHEN h.scd_version = 1 THEN h.account_opened_date ELSE h.scd_start END <= CAST(r.TransactionDate AS DATE)
 AND (h.scd_end IS NULL OR CAST(r.TransactionDate AS DATE) < h.scd_end)
LEFT JOIN affiliate_spans s
  ON s.account_id = r.AccountID
 AND s.adjusted_scd_start <= CAST(r.TransactionDate AS DATE) AND CAST(r.TransactionDate AS DATE) <= s.adjusted_scd_end
LEFT JOIN accounts a ON a.AccountID = r.AccountID
"""
