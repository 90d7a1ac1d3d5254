"""Studies of customers: linked accounts, cohorts, campaigns, affiliates and deposit limits.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators import accounts as A
from wagerlens.operators import bonuses as B
from wagerlens.operators import cohorts as C
from wagerlens.operators import daily as D
from wagerlens.operators import graph as G
from wagerlens.operators import ledger as L
from wagerlens.operators import risk as K
from wagerlens.operators.history import disjoint_spans
from wagerlens.plans.account_jobs import ABUSE_LEVEL_SQL, ACQUISITION_CATEGORY_SQL, RG_STATUS_SQL
from wagerlens.plans.common import Tables, clock
from wagerlens.plans.daily_jobs import DAILY_REVENUE_SQL, DAILY_STAKES_SQL, DAILY_SUMMARY_SQL, DAILY_WALLET_SQL, daily_summary
from wagerlens.plans.ledger_jobs import LEG_MEASURES_SQL
from wagerlens.plans.review_jobs import LINKED_ACCOUNT_COMPONENTS_SQL
from wagerlens.sources.tables import job_dir, rebuild_table


def linked_account_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster of users linked through shared addresses: bonus abusers, exclusions and bets around them."""
    t = Tables(spark, base_dir)
    _, edges = G.shared_ip_graph(t.tax_legs)
    return K.linked_account_risk(G.connected_users(edges), t.accounts, A.rg_status(t.accounts, t.status_codes, clock(spark)),
                                 B.abuse_level(t.abuse_flags), t.tax_legs, t.bonus_bets)


def exclusion_evasion_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer linked to someone excluded from betting, the strongest chain of users and addresses to them."""
    t = Tables(spark, base_dir)
    statuses = A.rg_status(t.accounts, t.status_codes, clock(spark)).where(F.col("rg_current_status").isin(*K.EXCLUDED))
    excluded = A.metric_accounts(t.accounts).join(statuses.select("AccountID"), "AccountID", "left_semi").select("UserID").distinct()
    _, edges = G.shared_ip_graph(t.tax_legs)
    return G.strongest_chains(edges, excluded).select(
        "user", F.element_at("path", -1).alias("excluded_user"), "strength", "hops", "path")


def acquisition_cohorts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts by opening month and acquisition category: activity and money by months since opening."""
    t = Tables(spark, base_dir)
    category = A.acquisition_categories(t.accounts).select(
        F.col("AccountID").alias("_id"), F.col("acquisition_source_category").alias("category"))
    members = A.metric_accounts(t.accounts).join(category, F.col("AccountID") == F.col("_id")).select(
        "AccountID", "category", F.to_date(F.date_trunc("month", "DateOpened")).alias("cohort_month"))
    return C.acquisition_cohorts(members, daily_summary(t.wagers, t.tax_legs, clock(spark).now_local))


def bonus_campaign_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per promotion, what customers deposit, stake and lose before and after claiming a bonus bet."""
    t = Tables(spark, base_dir)
    return C.bonus_campaign_results(t.bonus_bets, D.daily_activity(t.wagers), clock(spark).yesterday)


def affiliate_monthly_statement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per affiliate and month, what its customers staked and lost; the assignments without overlaps are stored."""
    t = Tables(spark, base_dir)
    spans = rebuild_table(disjoint_spans(t.affiliate_spans), posixpath.join(job_dir(spark, "affiliates"), "assignments"))
    return C.affiliate_statement(L.leg_measures(t.tax_legs), spans)


def deposit_limit_breaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of days on which deposits exceeded a limit of the account."""
    t = Tables(spark, base_dir)
    return K.deposit_limit_breaches(t.accounts, D.daily_activity(t.wagers), clock(spark).as_of)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), used as test oracles.

LINKED_ACCOUNT_RISK_SQL = f"""
WITH clusters AS ({LINKED_ACCOUNT_COMPONENTS_SQL}),
members AS (
  SELECT c.component, a.AccountID, a.SelfExcludeSetOn, r.rg_current_status IN ('Self_Excluded', 'On a Spell') AS is_out
  FROM clusters c JOIN accounts a ON a.UserID = c.user AND a.AccountID > 1000 JOIN ({RG_STATUS_SQL}) r USING (AccountID)
),
since AS (SELECT component, MIN(SelfExcludeSetOn) AS at FROM members WHERE is_out GROUP BY component)
SELECT component, COUNT(*) AS users,
  (SELECT COUNT(*) FROM members m WHERE m.component = c.component) AS accounts,
  (SELECT COUNT(*) FROM members m JOIN ({ABUSE_LEVEL_SQL}) x USING (AccountID)
   WHERE m.component = c.component AND x.bb_abuser_flag = 'true') AS abusers,
  (SELECT COUNT(*) FROM members m WHERE m.component = c.component AND is_out) AS excluded,
  (SELECT COUNT(DISTINCT m.AccountID) FROM members m JOIN since s USING (component) JOIN tax_legs l USING (AccountID)
   WHERE m.component = c.component AND NOT is_out AND l.TransactionDate > s.at) AS around_exclusion,
  CAST(COALESCE((SELECT SUM(b.BonusBetValue) FROM members m JOIN bonus_bets b USING (AccountID)
   WHERE m.component = c.component), 0) AS DECIMAL(38,4)) AS bonus_issued
FROM clusters c GROUP BY component HAVING COUNT(*) > 1
"""

ACQUISITION_COHORTS_SQL = f"""
WITH a AS (
  SELECT AccountID, acquisition_source_category AS category, CAST(date_trunc('month', DateOpened) AS DATE) AS cohort_month
  FROM accounts JOIN ({ACQUISITION_CATEGORY_SQL}) USING (AccountID)
)
SELECT category, cohort_month, CAST(datediff('month', cohort_month, transaction_date) AS INTEGER) AS month_no,
  (SELECT COUNT(*) FROM a b WHERE b.category = a.category AND b.cohort_month = a.cohort_month) AS accounts,
  COUNT(DISTINCT AccountID) FILTER (WHERE bet_amount <> 0) AS active_accounts,
  CAST(COALESCE(SUM(deposits), 0) AS DECIMAL(38,4)) AS deposits,
  CAST(COALESCE(SUM(turnover_amount), 0) AS DECIMAL(38,4)) AS turnover_amount,
  CAST(COALESCE(SUM(revenue_gross_amount), 0) AS DECIMAL(38,4)) AS revenue_gross_amount,
  CAST(COALESCE(SUM(revenue_ngr_amount), 0) AS DECIMAL(38,9)) AS revenue_ngr_amount
FROM a JOIN ({DAILY_SUMMARY_SQL}) s ON s.account_id = a.AccountID GROUP BY 1, 2, 3
"""


def _campaign_sums() -> str:
    sums = []
    for column, name in (("deposits", "deposits"), ("turnover_amount", "turnover"), ("revenue_gross_amount", "revenue_gross")):
        for side, first, last in (("before", -28, -1), ("after", 0, 27)):
            sums.append(f"CAST(COALESCE(SUM({column}) FILTER (WHERE transaction_date BETWEEN c + ({first}) AND c + {last}), 0)"
                        f" AS DECIMAL(38,4)) AS {name}_{side}")
    return ",\n  ".join(sums)


BONUS_CAMPAIGN_RESULTS_SQL = f"""
WITH b AS (SELECT *, CAST(ClaimedAt AS DATE) AS c, COALESCE(CAST(ClaimedAt AS DATE) + 27 <= DATE '2024-06-30', false) AS done
  FROM bonus_bets),
d AS (SELECT * FROM ({DAILY_WALLET_SQL}) JOIN ({DAILY_STAKES_SQL}) USING (account_id, transaction_date)
  JOIN ({DAILY_REVENUE_SQL}) USING (account_id, transaction_date)),
counts AS (SELECT BonusBetPromotion, COUNT(*) AS issued, COUNT(c) AS claimed, COUNT(*) FILTER (WHERE done) AS measured,
  CAST(COALESCE(SUM(BonusBetValue) FILTER (WHERE done), 0) AS DECIMAL(38,4)) AS value_measured FROM b GROUP BY 1),
sums AS (SELECT BonusBetPromotion,
  {_campaign_sums()}
  FROM b LEFT JOIN d ON done AND d.account_id = b.AccountID AND d.transaction_date BETWEEN c - 28 AND c + 27 GROUP BY 1)
SELECT counts.*, sums.* EXCLUDE (BonusBetPromotion)
FROM counts JOIN sums ON counts.BonusBetPromotion IS NOT DISTINCT FROM sums.BonusBetPromotion
"""

AFFILIATE_MONTHLY_STATEMENT_SQL = f"""
WITH l AS (
  SELECT WTLS_ID, AccountID, CAST(TransactionDate AS DATE) AS placed, FinalisedDate, m.Turnover, m.RevenueGross
  FROM tax_legs JOIN ({LEG_MEASURES_SQL}) m USING (WTLS_ID) WHERE FinalisedDate IS NOT NULL
),
one AS (
  SELECT l.*, affiliate_name, row_number() OVER (PARTITION BY WTLS_ID ORDER BY adjusted_scd_start DESC NULLS LAST,
    adjusted_scd_end DESC, affiliate_name NULLS LAST) AS n
  FROM l LEFT JOIN affiliate_spans s ON s.account_id = l.AccountID AND placed BETWEEN adjusted_scd_start AND adjusted_scd_end
)
SELECT affiliate_name, CAST(date_trunc('month', FinalisedDate) AS DATE) AS month, COUNT(DISTINCT AccountID) AS accounts,
  COUNT(*) AS legs, CAST(SUM(Turnover) AS DECIMAL(38,4)) AS turnover, CAST(SUM(RevenueGross) AS DECIMAL(38,4)) AS revenue_gross
FROM one WHERE n = 1 GROUP BY 1, 2
"""

DEPOSIT_LIMIT_BREACHES_SQL = f"""
WITH limits AS (
  SELECT AccountID, 'daily' AS period, 1 AS days, DepositLimitDaily AS deposit_limit FROM accounts
  UNION ALL SELECT AccountID, 'weekly', 7, DepositLimitWeekly FROM accounts
  UNION ALL SELECT AccountID, 'fortnightly', 14, DepositLimitFortnightly FROM accounts
  UNION ALL SELECT AccountID, 'monthly', 28, DepositLimitMonthly FROM accounts
),
days AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS day),
over_limit AS (
  SELECT l.AccountID, period, deposit_limit, day, SUM(deposits) AS total
  FROM limits l JOIN ({DAILY_WALLET_SQL}) w ON w.account_id = l.AccountID
  JOIN days d ON w.transaction_date BETWEEN d.day - (l.days - 1) AND d.day
  WHERE l.AccountID > 1000 AND deposit_limit <= 999999999
  GROUP BY 1, 2, 3, 4 HAVING SUM(deposits) > 0 AND SUM(deposits) > deposit_limit
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY AccountID, period ORDER BY day) AS INTEGER) AS run FROM over_limit)
SELECT AccountID, period, MIN(day) AS first_day, MAX(day) AS last_day, deposit_limit, CAST(MAX(total) AS DECIMAL(38,4)) AS deposits_peak
FROM runs GROUP BY AccountID, period, run, deposit_limit
"""
