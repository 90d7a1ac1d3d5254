"""Per-account jobs and the account metrics table.

Every per-account feature is an aggregate with one row per account, so the
metrics table is a chain of left joins on the account key over inputs that
are already hash-partitioned by it. The ``*_SQL`` constants state the same
results in plain SQL (DuckDB dialect) and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import rules as R
from wagerlens.functions import exprs as X
from wagerlens.functions.clock import Clock, ntz
from wagerlens.operators import accounts as A
from wagerlens.operators import bonuses as B
from wagerlens.operators import daily as D
from wagerlens.operators import ledger as L
from wagerlens.operators import rollups as U
from wagerlens.operators.preferences import PREFERENCE_SLOTS, customer_preferences
from wagerlens.plans.common import Tables, clock
from wagerlens.plans.daily_jobs import _REPORTABLE_SQL, daily_summary
from wagerlens.sources.tables import materialize


#: Days of deposits that count towards the weekly, fortnightly and monthly limits.
DEPOSIT_WINDOWS = (7, 14, 28)


def _daily(t: Tables) -> DataFrame:
    return D.daily_activity(t.wagers)


def account_identity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer account: identity, status, dates, rating and deposit limits under the metrics table's names."""
    t = Tables(spark, base_dir)
    return A.account_identity(t.accounts, t.status_codes)


def account_lifetime_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: days from opening to closure, permanent exclusion or today."""
    return A.lifetime_days(Tables(spark, base_dir).accounts, clock(spark))


def affiliate_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: cleaned affiliate name and whether it is managed, organic or restricted."""
    return A.affiliate_status(Tables(spark, base_dir).accounts)


def trading_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: the trading-profile label of its client rating."""
    return A.trading_profiles(Tables(spark, base_dir).accounts)


def rg_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: responsible-gambling status from exclusion, closure and deposit limits."""
    t = Tables(spark, base_dir)
    return A.rg_status(t.accounts, t.status_codes, clock(spark)).drop("self_exclude_raw")


def acquisition_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: the acquisition channel category of its acquisition text."""
    return A.acquisition_categories(Tables(spark, base_dir).accounts)


def target_generosity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profiled account: target bonus generosity from its simulated yield."""
    return A.target_generosity(Tables(spark, base_dir).account_profiles)


def deposits_by_window(daily: DataFrame, c: Clock) -> DataFrame:
    return U.account_rollup(daily, U.trailing_aggs(c, ["deposits"], DEPOSIT_WINDOWS))


def deposit_limit_headroom_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: remaining deposit allowance under each limit and the largest deposit offer."""
    t = Tables(spark, base_dir)
    c = clock(spark)
    # A wager is reported on the day it was placed or settled, so older ones add nothing to the longest window.
    start = ntz(f"{c.days_back(max(DEPOSIT_WINDOWS)).isoformat()} 00:00:00")
    recent = t.wagers.where((F.col("TransactionDate") >= start) | (F.col("Finalised") >= start))
    return A.deposit_headroom(t.accounts, deposits_by_window(D.daily_activity(recent), c))


def _eligibility_frame(t: Tables, c: Clock) -> DataFrame:
    rg = A.rg_status(t.accounts, t.status_codes, c)
    aff = A.affiliate_status(t.accounts)
    prof = t.account_profiles.select(F.col("AccountID").alias("_p_account"), "bdt_profile")
    return (
        rg.join(aff, "AccountID", "left")
        .join(prof, F.col("AccountID") == F.col("_p_account"), "left")
        .drop("_p_account")
    )


def recommendation_eligible_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: whether it may receive betting recommendations."""
    t = Tables(spark, base_dir)
    c = clock(spark)
    frame = _eligibility_frame(t, c)
    return frame.select("AccountID", A.recommendation_eligible(frame, c).alias("recommendation_eligible"))


def promotion_eligibility(t: Tables, c: Clock, daily: DataFrame | None = None) -> DataFrame:
    daily = _daily(t) if daily is None else daily
    frame = _eligibility_frame(t, c)
    ident = A.account_identity(t.accounts, t.status_codes).select("AccountID", "PIN", "HomeState", "account_opened_date")
    prof = A.trading_profiles(t.accounts)
    activity = U.account_rollup(daily, [F.max(F.when(F.col("bet_amount") != 0, F.col("transaction_date"))).alias("bet_date_last"),
                                        U.average_aggs()[2]])
    activity = activity.withColumnRenamed("account_id", "_u_account")
    abuse = B.abuse_level(t.abuse_flags).select(F.col("AccountID").alias("_x_account"), "bb_abuse_level")
    j = (
        frame.join(ident, "AccountID").join(prof, "AccountID", "left")
        .join(activity, F.col("AccountID") == F.col("_u_account"), "left")
        .join(abuse, F.col("AccountID") == F.col("_x_account"), "left")
    )
    eligible, cap = A.promotion_rules(c)
    return j.select("AccountID", eligible.alias("mbs_eligible"), cap.alias("mbs_cap"))


def promotion_eligibility_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion eligibility and stake cap per account."""
    return promotion_eligibility(Tables(spark, base_dir), clock(spark))


LIFETIME_REPORT_SUMS = [
    "deposits", "withdrawals", "adjustments", "deposits_count", "withdrawals_count", "bet_amount", "bet_count",
    "freebet_amount", "turnover_amount", "dividend_amount", "revenue_gross_amount",
]


def account_lifetime_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: active days and lifetime wallet, stake, payout and revenue sums."""
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.lifetime_aggs(LIFETIME_REPORT_SUMS))


def account_average_sizes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: average deposit, withdrawal and bet size."""
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.average_aggs())


def account_wallet_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: largest and smallest deposit and withdrawal."""
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.extreme_aggs())


def account_activity_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: first and last deposit, withdrawal and betting days, last free-bet, winning and losing days."""
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.activity_date_aggs())


def account_weekday_recency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: the last betting day on each weekday."""
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.weekday_aggs())


def account_trailing_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: deposits, turnover and gross revenue over windows ending yesterday, and today."""
    measures = ["deposits", "turnover_amount", "revenue_gross_amount"]
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.trailing_aggs(clock(spark), measures))


def account_calendar_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: turnover last and this week, gross revenue last and this month."""
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.calendar_aggs(clock(spark)))


def account_monthly_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: last and this month's wallet, revenue, turnover and free-bet totals, bet size and yield."""
    return U.account_rollup(_daily(Tables(spark, base_dir)), U.monthly_kpi_aggs(clock(spark)))


def account_recent_deposits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: average deposits over its five latest deposit days, per day and per deposit."""
    return U.recent_deposits(_daily(Tables(spark, base_dir)))


def bonus_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: bonus value issued and used over the lifetime and recent periods, with issue dates."""
    return B.bonus_totals(Tables(spark, base_dir).bonus_bets, clock(spark))


def offer_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: CRM offers sent, redeemed and not redeemed, and the conversion fraction."""
    return B.offer_funnel(Tables(spark, base_dir).bonus_bets)


def unclaimed_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: bonus bets never claimed."""
    return B.unclaimed_offers(Tables(spark, base_dir).bonus_bets)


def abuse_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flagged account: its bonus-abuse level and abuser flag."""
    return B.abuse_level(Tables(spark, base_dir).abuse_flags)


def managed_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: how many past affiliate assignments were managed."""
    return B.managed_history(Tables(spark, base_dir).affiliate_spans)


def bonus_ratios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: bonus value issued per unit of gross revenue, last and this month."""
    t = Tables(spark, base_dir)
    c = clock(spark)
    kpis = U.account_rollup(_daily(t), U.monthly_kpi_aggs(c))
    return B.bonus_ratios(B.bonus_totals(t.bonus_bets, c), kpis)


def first_deposit_offer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: whether its first bonus came with or before its first deposit."""
    t = Tables(spark, base_dir)
    c = clock(spark)
    first_bonus = B.bonus_totals(t.bonus_bets, c).select(F.col("AccountID").alias("_b_account"), "first_bb_issued_date")
    first_dep = U.account_rollup(_daily(t), [U.activity_date_aggs()[0]]).withColumnRenamed("account_id", "_d_account")
    a = (
        A.metric_accounts(t.accounts).select("AccountID")
        .join(first_bonus, F.col("AccountID") == F.col("_b_account"), "left")
        .join(first_dep, F.col("AccountID") == F.col("_d_account"), "left")
    )
    return a.select("AccountID", B.first_deposit_offer(F.col("first_bb_issued_date"), F.col("deposit_date_first"))
                    .alias("deposit_offer"))


def account_metrics(t: Tables, c: Clock, daily: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """The account metrics table: one row per customer account.

    ``daily`` is the daily summary table. Accounts without any activity in it
    have no ``last_updated_timestamp``.
    """
    trailing = ["deposits", "freebet_amount", "turnover_amount", "revenue_gross_amount", "revenue_ngr_amount"]
    aggs = [*U.lifetime_aggs(), F.sum("revenue_ngr_amount").alias("revenue_ngr_amount_lifetime")]
    aggs += (U.average_aggs() + U.extreme_aggs() + U.activity_date_aggs() + U.weekday_aggs()
             + U.trailing_aggs(c, trailing) + U.calendar_aggs(c) + U.monthly_net_revenue_aggs(c) + U.monthly_kpi_aggs(c))
    # An account's days lie in many files, so partial sums per task would hardly be fewer than days, and several times as wide.
    rollup = U.account_rollup(daily.repartition("account_id"), aggs)
    recent = U.recent_deposits(daily)
    bonus = B.bonus_measures(t.bonus_bets, c)
    abuse = B.abuse_level(t.abuse_flags)
    managed = B.managed_history(t.affiliate_spans, rules.accounts)
    profile = A.target_generosity(t.account_profiles)
    preferences = customer_preferences(t.tax_legs)
    base = A.account_attributes(t.accounts, t.status_codes, c, rules)

    # Each feature is one row per account; all joins are on the account key.
    # Columns are renamed and derived in a few wide projections rather than
    # one withColumn per column, which keeps plan analysis cheap for a
    # table of almost two hundred columns.
    joined = base
    for df, key, prefix in [
        (rollup, "account_id", "r"), (recent, "account_id", "w"), (bonus, "AccountID", "b"),
        (abuse, "AccountID", "x"), (managed, "account_id", "m"), (profile, "AccountID", "p"),
        (preferences, "AccountID", "c"), (A.marketing_profile(t.subscriptions), "account_id", "s"),
    ]:
        name = f"_{prefix}_account"
        right = df.select(F.col(key).alias(name), *[F.col(x) for x in df.columns if x != key])
        joined = joined.join(right, F.col("AccountID") == F.col(name), "left")

    derived = {
        "account_id": F.col("_r_account"),
        "deposits_last_1_days": F.col("deposits_today"),
        "bdt_profile": F.coalesce(F.col("bdt_profile"), F.lit(R.DEFAULT_BDT_PROFILE)),
        "live_unclaimed_bb_offer": F.coalesce(F.col("live_unclaimed_bb_offer"), F.lit(0)),
        "bb_abuser_flag": F.when(F.col("bb_abuse_level") == R.ABUSER_LEVEL, "true").otherwise("false"),
        "bb_abuse_level": F.coalesce(F.col("bb_abuse_level"), F.lit(0)),
        "adjusted_lifetime_turnover": F.coalesce(F.col("adjusted_lifetime_turnover"), X.money_zero()),
        "adjusted_freebet_percentage": F.coalesce(F.col("adjusted_freebet_percentage"), F.lit(0.0)),
        "managed_in_past": F.when(F.col("managed_count") > 0, "managed_in_past").otherwise("unmanaged_in_past"),
        "brand": L.brand(F.col("HeardAbout"), F.col("AccountID"), rules.brand),
        "first_deposit_offer": B.first_deposit_offer(F.col("first_bb_issued_date"), F.col("deposit_date_first"),
                                                     rules.accounts),
    }
    for p in ("Last", "This"):
        derived[f"{p}_Month_Bonusbet_issued_by_Revenue_Gross"] = F.try_divide(
            F.coalesce(F.col(f"{p}_Month_Bonus_bet_Issued"), F.lit(0)).cast("double"),
            F.nullif(F.coalesce(F.col(f"{p}_Month_Revenue_Gross"), F.lit(0)).cast("double"), F.lit(0.0)),
        )
    joined = joined.withColumns(derived)
    eligible, cap = A.promotion_rules(c, rules.accounts)
    joined = joined.select(
        "*",
        *A.headroom_columns(rules.accounts),
        A.recommendation_eligible(joined, c, rules.accounts).alias("recommendation_eligible"),
        eligible.alias("mbs_eligible"),
        cap.alias("mbs_cap"),
        F.when(F.col("account_id").isNotNull(), ntz(c.now_local)).alias("last_updated_timestamp"),
    )
    helpers = {"self_exclude_raw", "managed_count", "first_bb_issued_date", *A.LIMIT_COLUMNS.values()}
    keep = [x for x in joined.columns if x not in helpers and not (x.startswith("_") and x.endswith("_account"))]
    return joined.select(*keep)


def account_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account metrics table from the daily summary of the whole history."""
    t = Tables(spark, base_dir)
    c = clock(spark)
    summary = materialize(daily_summary(t.wagers, t.tax_legs, c.now_local), "daily-summary")
    return account_metrics(t, c, summary)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), used as test oracles.

_DAILY_ROWS_SQL = _REPORTABLE_SQL + """
, daily AS (
  SELECT account_id, transaction_date,
    SUM(CASE WHEN is_dep THEN BalanceEffect ELSE 0 END) AS deposits,
    COUNT(*) FILTER (WHERE is_dep AND BalanceEffect <> 0) AS deposits_count,
    MAX(CASE WHEN is_dep THEN BalanceEffect END) AS max_deposit_on_day,
    MIN(CASE WHEN is_dep THEN BalanceEffect END) AS min_deposit_on_day,
    SUM(CASE WHEN is_wd THEN -BalanceEffect ELSE 0 END) AS withdrawals,
    COUNT(*) FILTER (WHERE is_wd AND BalanceEffect <> 0) AS withdrawals_count,
    MAX(CASE WHEN is_wd THEN -BalanceEffect END) AS max_withdrawal_on_day,
    MIN(CASE WHEN is_wd THEN -BalanceEffect END) AS min_withdrawal_on_day,
    SUM(CASE WHEN is_adj THEN BalanceEffect ELSE 0 END) AS adjustments,
    SUM(CASE WHEN NOT is_cx THEN TotalAmount ELSE 0 END) AS bet_amount,
    COUNT(*) FILTER (WHERE NOT is_cx AND TotalAmount <> 0) AS bet_count,
    SUM(CASE WHEN is_free THEN TotalAmount ELSE 0 END) AS freebet_amount,
    SUM(CASE WHEN NOT is_cx AND NOT is_free THEN TotalAmount ELSE 0 END) AS turnover_amount,
    SUM(CASE WHEN NOT is_cx THEN ReturnAmount ELSE 0 END) AS dividend_amount,
    SUM(CASE WHEN is_cx THEN 0 WHEN FreeBetBalance <> 0 THEN -ReturnAmount
             ELSE TotalAmount - ReturnAmount END) AS revenue_gross_amount
  FROM d GROUP BY account_id, transaction_date
)
"""

ACCOUNT_LIFETIME_TOTALS_SQL = _DAILY_ROWS_SQL + """
SELECT account_id, COUNT(*) AS lifetime_active_days,
  CAST(SUM(deposits) AS DECIMAL(38,4)) AS deposits_lifetime,
  CAST(SUM(withdrawals) AS DECIMAL(38,4)) AS withdrawals_lifetime,
  CAST(SUM(adjustments) AS DECIMAL(38,4)) AS adjustments_lifetime,
  CAST(SUM(deposits_count) AS BIGINT) AS deposits_count_lifetime,
  CAST(SUM(withdrawals_count) AS BIGINT) AS withdrawals_count_lifetime,
  CAST(SUM(bet_amount) AS DECIMAL(38,4)) AS bet_amount_lifetime,
  CAST(SUM(bet_count) AS BIGINT) AS bet_count_lifetime,
  CAST(SUM(freebet_amount) AS DECIMAL(38,4)) AS freebet_amount_lifetime,
  CAST(SUM(turnover_amount) AS DECIMAL(38,4)) AS turnover_amount_lifetime,
  CAST(SUM(dividend_amount) AS DECIMAL(38,4)) AS dividend_amount_lifetime,
  CAST(SUM(revenue_gross_amount) AS DECIMAL(38,4)) AS revenue_gross_amount_lifetime
FROM daily GROUP BY account_id
"""

ACCOUNT_AVERAGE_SIZES_SQL = _DAILY_ROWS_SQL + """
SELECT account_id,
  CAST(SUM(deposits) AS DOUBLE) / NULLIF(SUM(deposits_count), 0) AS deposit_avg_size,
  CAST(SUM(withdrawals) AS DOUBLE) / NULLIF(SUM(withdrawals_count), 0) AS withdrawal_avg_size,
  CAST(SUM(bet_amount) AS DOUBLE) / NULLIF(SUM(bet_count), 0) AS bet_size_avg
FROM daily GROUP BY account_id
"""

ACCOUNT_WALLET_EXTREMES_SQL = _DAILY_ROWS_SQL + """
SELECT account_id,
  CAST(MAX(max_deposit_on_day) AS DECIMAL(19,4)) AS deposit_amount_max,
  CAST(MIN(min_deposit_on_day) AS DECIMAL(19,4)) AS deposit_amount_min,
  CAST(MAX(max_withdrawal_on_day) AS DECIMAL(19,4)) AS withdrawal_amount_max,
  CAST(MIN(min_withdrawal_on_day) AS DECIMAL(19,4)) AS withdrawal_amount_min
FROM daily GROUP BY account_id
"""

ACCOUNT_ACTIVITY_DATES_SQL = _DAILY_ROWS_SQL + """
SELECT account_id,
  MIN(transaction_date) FILTER (WHERE deposits <> 0) AS deposit_date_first,
  MAX(transaction_date) FILTER (WHERE deposits <> 0) AS deposit_date_last,
  MIN(transaction_date) FILTER (WHERE withdrawals <> 0) AS withdrawal_date_first,
  MAX(transaction_date) FILTER (WHERE withdrawals <> 0) AS withdrawal_date_last,
  MIN(transaction_date) FILTER (WHERE bet_amount <> 0) AS bet_date_first,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0) AS bet_date_last,
  MAX(transaction_date) FILTER (WHERE freebet_amount <> 0) AS freebet_date_last,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dividend_amount > 0) AS bet_date_last_winning,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dividend_amount <= 0) AS bet_date_last_losing
FROM daily GROUP BY account_id
"""

ACCOUNT_WEEKDAY_RECENCY_SQL = _DAILY_ROWS_SQL + """
SELECT account_id,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dayofweek(transaction_date) = 0) AS bet_on_sunday_last,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dayofweek(transaction_date) = 1) AS bet_on_monday_last,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dayofweek(transaction_date) = 2) AS bet_on_tuesday_last,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dayofweek(transaction_date) = 3) AS bet_on_wednesday_last,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dayofweek(transaction_date) = 4) AS bet_on_thursday_last,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dayofweek(transaction_date) = 5) AS bet_on_friday_last,
  MAX(transaction_date) FILTER (WHERE bet_amount <> 0 AND dayofweek(transaction_date) = 6) AS bet_on_saturday_last
FROM daily GROUP BY account_id
"""


def _trailing_sql() -> str:
    cols = []
    for m in ["deposits", "turnover_amount", "revenue_gross_amount"]:
        for n in (7, 14, 28, 91, 182, 364):
            cols.append(
                f"CAST(coalesce(SUM({m}) FILTER (WHERE transaction_date BETWEEN DATE '2024-07-01' - INTERVAL {n} DAY "
                f"AND DATE '2024-06-30'), 0) AS DECIMAL(38,4)) AS {m}_last_{n}_days"
            )
        cols.append(
            f"CAST(coalesce(SUM({m}) FILTER (WHERE transaction_date = DATE '2024-07-01'), 0) AS DECIMAL(38,4)) "
            f"AS {m}_today"
        )
    return _DAILY_ROWS_SQL + "SELECT account_id,\n  " + ",\n  ".join(cols) + "\nFROM daily GROUP BY account_id\n"


ACCOUNT_TRAILING_TOTALS_SQL = _trailing_sql()

ACCOUNT_CALENDAR_TOTALS_SQL = _DAILY_ROWS_SQL + """
SELECT account_id,
  CAST(coalesce(SUM(turnover_amount) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'), 0)
       AS DECIMAL(38,4)) AS turnover_amount_last_week,
  CAST(coalesce(SUM(turnover_amount) FILTER (WHERE transaction_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-01'), 0)
       AS DECIMAL(38,4)) AS turnover_amount_this_week,
  CAST(coalesce(SUM(revenue_gross_amount) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'), 0)
       AS DECIMAL(38,4)) AS revenue_gross_amount_last_month,
  CAST(coalesce(SUM(revenue_gross_amount) FILTER (WHERE transaction_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-01'), 0)
       AS DECIMAL(38,4)) AS revenue_gross_amount_this_month
FROM daily GROUP BY account_id
"""


def _monthly_sql() -> str:
    periods = {"Last": "transaction_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'",
               "This": "transaction_date = DATE '2024-07-01'"}
    names = [("Deposit_Value", "deposits"), ("Withdrawal_Value", "withdrawals"),
             ("Revenue_Gross", "revenue_gross_amount"), ("Turnover", "turnover_amount"), ("Freebet", "freebet_amount")]
    sums, ratios = [], []
    for p, cond in periods.items():
        for label, m in names:
            sums.append(f"CAST(coalesce(SUM({m}) FILTER (WHERE {cond}), 0) AS DECIMAL(38,4)) AS {p}_Month_{label}")
        ratios.append(f"CAST(coalesce(SUM(bet_amount) FILTER (WHERE {cond}), 0) AS DOUBLE) / "
                      f"NULLIF(coalesce(SUM(bet_count) FILTER (WHERE {cond}), 0), 0) AS {p}_Month_Average_Bet_Size")
        ratios.append(f"CAST(coalesce(SUM(revenue_gross_amount) FILTER (WHERE {cond}), 0) AS DOUBLE) / "
                      f"NULLIF(CAST(coalesce(SUM(turnover_amount) FILTER (WHERE {cond}), 0) AS DOUBLE), 0) "
                      f"AS {p}_Month_Yield_Gross")
    return _DAILY_ROWS_SQL + "SELECT account_id,\n  " + ",\n  ".join(sums + ratios) + "\nFROM daily GROUP BY account_id\n"


ACCOUNT_MONTHLY_KPIS_SQL = _monthly_sql()

ACCOUNT_RECENT_DEPOSITS_SQL = _DAILY_ROWS_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transaction_date DESC) AS rn
  FROM daily WHERE deposits > 0
)
SELECT account_id,
  AVG(CAST(deposits AS DOUBLE)) AS avg_deposits_day_latest_five_active_days,
  AVG(CAST(deposits AS DOUBLE) / NULLIF(deposits_count, 0)) AS avg_deposits_transaction_latest_five_active_days
FROM ranked WHERE rn <= 5 GROUP BY account_id
"""

ACCOUNT_IDENTITY_SQL = """
SELECT a.AccountID, a.AccountID + 1000 AS PIN, a.UserID, s.Status,
  CASE WHEN a.verified = 1 THEN 'true' ELSE 'false' END AS ID_verified,
  a.DateOpened AS account_opened_date,
  CASE WHEN s.Status = 'Closed' THEN a.ClosedDate END AS account_closed_date,
  a.ClientRating AS client_rating, a.HeardAbout AS acquisition_source, a.comment AS trader_comment, a.HomeState,
  a.DepositLimitDaily AS deposit_limit_daily, a.DepositLimitWeekly AS deposit_limit_weekly,
  a.DepositLimitFortnightly AS deposit_limit_fortnightly, a.DepositLimitMonthly AS deposit_limit_monthly
FROM accounts a LEFT JOIN status_codes s ON s.StatusID = a.StatusID
WHERE a.AccountID > 1000
"""

ACCOUNT_LIFETIME_DAYS_SQL = """
SELECT AccountID, CAST(date_diff('day', CAST(DateOpened AS DATE),
  CASE WHEN CAST(ClosedDate AS DATE) > DATE '2000-01-01' THEN CAST(ClosedDate AS DATE)
       WHEN CAST(SelfExclude AS DATE) > DATE '2100-01-01' THEN CAST(SelfExcludeSetOn AS DATE)
       ELSE DATE '2024-07-01' END) AS INTEGER) AS lifetime_days
FROM accounts WHERE AccountID > 1000
"""

AFFILIATE_STATUS_SQL = """
WITH a AS (
  SELECT AccountID, CASE WHEN starts_with(upper(AffiliateName), 'OB') THEN NULL ELSE AffiliateName END AS affiliate_name
  FROM accounts WHERE AccountID > 1000
)
SELECT AccountID, affiliate_name,
  CASE WHEN affiliate_name IS NULL THEN 'Organic' WHEN affiliate_name = 'Restricted' THEN 'Restricted'
       ELSE 'Managed' END AS Managed
FROM a
"""

TRADING_PROFILE_SQL = """
SELECT AccountID, CASE ClientRating WHEN -2 THEN 'Duplicate' WHEN -1 THEN 'Test Account' WHEN 0 THEN 'Not Rated'
  WHEN 1 THEN 'Hard' WHEN 2 THEN 'Small' WHEN 3 THEN 'VIP' WHEN 4 THEN 'Watch' WHEN 5 THEN 'Normal'
  WHEN 6 THEN 'Bonus Hunter' WHEN 7 THEN 'Fraud' WHEN 8 THEN 'Rebate' ELSE 'NA' END AS trading_profile
FROM accounts WHERE AccountID > 1000
"""

_RG_SQL = """
WITH a AS (
  SELECT a.*, s.Status, CAST(a.SelfExclude AS DATE) > DATE '2100-01-01' AS perm
  FROM accounts a LEFT JOIN status_codes s ON s.StatusID = a.StatusID WHERE a.AccountID > 1000
), rg AS (
  SELECT AccountID,
    CASE WHEN perm THEN 'Self_Excluded'
         WHEN Status = 'Closed' THEN 'Closed'
         WHEN CAST(SelfExclude AS DATE) > DATE '2024-07-01' THEN 'On a Spell'
         WHEN (DepositLimitDaily > 999999999 AND DepositLimitWeekly > 999999999
               AND DepositLimitFortnightly > 999999999 AND DepositLimitMonthly > 999999999)
           OR (DepositLimitDaily IS NULL AND DepositLimitWeekly IS NULL
               AND DepositLimitFortnightly IS NULL AND DepositLimitMonthly IS NULL) THEN 'Deposit Limit Not Set'
         ELSE 'Deposit Limit Set' END AS rg_current_status,
    CASE WHEN perm THEN SelfExcludeSetOn END AS permanent_self_excluded_on_date,
    CASE WHEN perm THEN TIMESTAMP '2100-01-01 00:00:00' END AS SelfExclude
  FROM a
)
"""

RG_STATUS_SQL = _RG_SQL + "SELECT * FROM rg\n"

ACQUISITION_CATEGORY_SQL = """
SELECT AccountID, CASE
  WHEN starts_with(lower(HeardAbout), 'ph_') THEN 'partner'
  WHEN starts_with(lower(HeardAbout), 'tbd_') THEN 'TBD'
  WHEN starts_with(lower(HeardAbout), 'g_') OR lower(HeardAbout) IN ('ios', 'android') THEN 'Paid Search'
  ELSE 'Organic' END AS acquisition_source_category
FROM accounts WHERE AccountID > 1000
"""

TARGET_GENEROSITY_SQL = """
WITH p AS (SELECT *, CASE WHEN mean_sim_yield > 0 THEN mean_sim_yield ELSE 0.005 END AS y FROM account_profiles)
SELECT AccountID, bdt_profile, num_bets AS profiling_num_bets, mean_sim_yield AS profiling_sim_yield,
  bdt_function AS profiling_bdt_function,
  greatest(0.0, round(0.94 * y * y + 0.18 * y - 0.0082, 2)) AS profiling_target_generosity
FROM p
"""

DEPOSIT_LIMIT_HEADROOM_SQL = _DAILY_ROWS_SQL + """
, w AS (
  SELECT account_id,
    SUM(deposits) FILTER (WHERE transaction_date = DATE '2024-07-01') AS d1,
    SUM(deposits) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-24' AND DATE '2024-06-30') AS d7,
    SUM(deposits) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-17' AND DATE '2024-06-30') AS d14,
    SUM(deposits) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-03' AND DATE '2024-06-30') AS d28
  FROM daily GROUP BY account_id
), rem AS (
  SELECT a.AccountID, a.DepositLimitDaily,
    CAST(greatest(0, coalesce(a.DepositLimitDaily, 10000) - coalesce(w.d1, 0)) AS DECIMAL(38,4)) AS deposit_limit_remaining_daily,
    CAST(greatest(0, coalesce(a.DepositLimitWeekly, 10000) - coalesce(w.d7, 0)) AS DECIMAL(38,4)) AS deposit_limit_remaining_weekly,
    CAST(greatest(0, coalesce(a.DepositLimitFortnightly, 10000) - coalesce(w.d14, 0)) AS DECIMAL(38,4))
      AS deposit_limit_remaining_fortnightly,
    CAST(greatest(0, coalesce(a.DepositLimitMonthly, 10000) - coalesce(w.d28, 0)) AS DECIMAL(38,4))
      AS deposit_limit_remaining_monthly
  FROM accounts a LEFT JOIN w ON w.account_id = a.AccountID WHERE a.AccountID > 1000
)
SELECT AccountID, deposit_limit_remaining_daily, deposit_limit_remaining_weekly, deposit_limit_remaining_fortnightly,
  deposit_limit_remaining_monthly,
  CAST(least(coalesce(DepositLimitDaily, deposit_limit_remaining_weekly), deposit_limit_remaining_weekly,
             deposit_limit_remaining_fortnightly, deposit_limit_remaining_monthly) AS DECIMAL(38,4)) AS MaxDepositOffer
FROM rem
"""

RECOMMENDATION_ELIGIBLE_SQL = _RG_SQL + """
, j AS (
  SELECT rg.*, coalesce(p.bdt_profile, 'Normal') AS bdt FROM rg LEFT JOIN account_profiles p ON p.AccountID = rg.AccountID
)
SELECT AccountID, CASE
  WHEN bdt IN ('Restricted', 'WISE', 'Corporate', 'SportRest', 'SportWISE')
    OR rg_current_status IN ('Self_Excluded', 'Closed', 'On a Spell')
    OR coalesce(SelfExclude > TIMESTAMP '2024-07-01 09:00:00' - INTERVAL 30 DAY, false) THEN 0 ELSE 1 END
  AS recommendation_eligible
FROM j
"""

BONUS_TOTALS_SQL = """
SELECT AccountID,
  greatest(MAX(CreatedEstimate), MAX(CASE WHEN ClaimedAt < CreatedEstimate THEN ClaimedAt END))
    AS bonus_bet_latest_issued_date,
  CAST(MIN(CreatedEstimate) AS DATE) AS first_bb_issued_date,
  CAST(COALESCE(SUM(BonusBetValue), 0) AS DECIMAL(29,4)) AS bonus_bet_issued_lifetime,
  CAST(SUM(BonusBetValue - RemainingValue) AS DECIMAL(30,4)) AS bonus_bet_used_lifetime,
  CAST(coalesce(SUM(BonusBetValue) FILTER (WHERE ClaimedAt BETWEEN TIMESTAMP '2024-04-01' AND TIMESTAMP '2024-07-01'), 0)
       AS DECIMAL(29,4)) AS bonus_bet_issued_last_91_days,
  CAST(coalesce(SUM(BonusBetValue) FILTER (WHERE ClaimedAt >= TIMESTAMP '2024-06-01' AND ClaimedAt < TIMESTAMP '2024-07-01'), 0)
       AS DECIMAL(29,4)) AS Last_Month_Bonus_bet_Issued,
  CAST(coalesce(SUM(BonusBetValue) FILTER (WHERE ClaimedAt >= TIMESTAMP '2024-07-01'), 0) AS DECIMAL(29,4))
    AS This_Month_Bonus_bet_Issued
FROM bonus_bets GROUP BY AccountID
"""

OFFER_FUNNEL_SQL = """
WITH f AS (
  SELECT AccountID,
    COUNT(DISTINCT CASE WHEN strpos(lower(BonusBetPromotion), 'crm') > 0 THEN BonusBetID END) AS offers_sent,
    COUNT(DISTINCT CASE WHEN strpos(lower(BonusBetPromotion), 'crm') > 0 AND ClaimedAt IS NOT NULL THEN BonusBetID END)
      AS offers_redeemed,
    COUNT(DISTINCT CASE WHEN strpos(lower(BonusBetPromotion), 'crm') > 0 AND ClaimedAt IS NULL THEN BonusBetID END)
      AS offers_not_redeemed
  FROM bonus_bets GROUP BY AccountID
)
SELECT *, CAST(CASE WHEN offers_sent > 0 THEN round(CAST(offers_redeemed AS DECIMAL(20,0)) / offers_sent, 2) ELSE 0 END
               AS DECIMAL(3,2)) AS offer_conversion_percentage
FROM f
"""

UNCLAIMED_OFFERS_SQL = """
SELECT AccountID, COUNT(DISTINCT CASE WHEN ClaimedAt IS NULL THEN BonusBetID END) AS live_unclaimed_bb_offer
FROM bonus_bets GROUP BY AccountID
"""

ABUSE_LEVEL_SQL = """
WITH s AS (
  SELECT AccountID, MAX(CASE
    WHEN reason_description IN ('Trader Input', 'Multiple Props on Same Event', 'BB odds > 5x avg cash odds') THEN 5
    WHEN reason_description = 'MBS promotions turnover abuse' THEN 4
    WHEN reason_description = 'MBS promotions is last bet date' THEN 3
    ELSE 2 END) AS bb_abuse_level
  FROM abuse_flags GROUP BY AccountID
)
SELECT AccountID, CAST(bb_abuse_level AS INTEGER) AS bb_abuse_level,
  CASE WHEN bb_abuse_level = 5 THEN 'true' ELSE 'false' END AS bb_abuser_flag
FROM s
"""

MANAGED_HISTORY_SQL = """
WITH m AS (
  SELECT account_id, COUNT(*) FILTER (WHERE affiliate_name IS NOT NULL AND strpos(lower(affiliate_name), 'org') = 0)
    AS managed_count
  FROM affiliate_spans GROUP BY account_id
)
SELECT account_id, managed_count,
  CASE WHEN managed_count > 0 THEN 'managed_in_past' ELSE 'unmanaged_in_past' END AS managed_in_past
FROM m
"""

BONUS_RATIOS_SQL = _DAILY_ROWS_SQL + """
, k AS (
  SELECT account_id,
    coalesce(SUM(revenue_gross_amount) FILTER (WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'), 0) AS lr,
    coalesce(SUM(revenue_gross_amount) FILTER (WHERE transaction_date = DATE '2024-07-01'), 0) AS tr
  FROM daily GROUP BY account_id
), b AS (
  SELECT AccountID,
    coalesce(SUM(BonusBetValue) FILTER (WHERE ClaimedAt >= TIMESTAMP '2024-06-01' AND ClaimedAt < TIMESTAMP '2024-07-01'), 0) AS lb,
    coalesce(SUM(BonusBetValue) FILTER (WHERE ClaimedAt >= TIMESTAMP '2024-07-01'), 0) AS tb
  FROM bonus_bets GROUP BY AccountID
)
SELECT coalesce(b.AccountID, k.account_id) AS AccountID,
  CAST(coalesce(b.lb, 0) AS DOUBLE) / NULLIF(CAST(coalesce(k.lr, 0) AS DOUBLE), 0)
    AS Last_Month_Bonusbet_issued_by_Revenue_Gross,
  CAST(coalesce(b.tb, 0) AS DOUBLE) / NULLIF(CAST(coalesce(k.tr, 0) AS DOUBLE), 0)
    AS This_Month_Bonusbet_issued_by_Revenue_Gross
FROM b FULL OUTER JOIN k ON k.account_id = b.AccountID
"""

FIRST_DEPOSIT_OFFER_SQL = _DAILY_ROWS_SQL + """
, f AS (SELECT account_id, MIN(transaction_date) FILTER (WHERE deposits <> 0) AS f FROM daily GROUP BY account_id),
b AS (SELECT AccountID, CAST(MIN(CreatedEstimate) AS DATE) AS b FROM bonus_bets GROUP BY AccountID)
SELECT a.AccountID, CASE WHEN b.b <= f.f OR (f.f IS NULL AND b.b > DATE '2022-07-01') THEN 'Deposit Offer'
  ELSE 'No Deposit Offer' END AS deposit_offer
FROM accounts a LEFT JOIN b ON b.AccountID = a.AccountID LEFT JOIN f ON f.account_id = a.AccountID
WHERE a.AccountID > 1000
"""

PROMOTION_ELIGIBILITY_SQL = _DAILY_ROWS_SQL.replace("WITH r AS (", "WITH rr AS (", 1).replace(
    "FROM r\n)", "FROM rr\n)", 1) + _RG_SQL.replace("WITH a AS (", ", a AS (", 1) + """
, act AS (
  SELECT account_id, MAX(transaction_date) FILTER (WHERE bet_amount <> 0) AS bet_date_last,
    CAST(SUM(bet_amount) AS DOUBLE) / NULLIF(SUM(bet_count), 0) AS bet_size_avg
  FROM daily GROUP BY account_id
), abuse AS (
  SELECT AccountID, MAX(CASE
    WHEN reason_description IN ('Trader Input', 'Multiple Props on Same Event', 'BB odds > 5x avg cash odds') THEN 5
    WHEN reason_description = 'MBS promotions turnover abuse' THEN 4
    WHEN reason_description = 'MBS promotions is last bet date' THEN 3 ELSE 2 END) AS lvl
  FROM abuse_flags GROUP BY AccountID
), base AS (
  SELECT a.AccountID, upper(trim(a.HomeState)) AS st, a.DateOpened, act.bet_date_last, act.bet_size_avg,
    coalesce(ab.lvl, 0) AS lvl,
    (coalesce(p.bdt_profile, 'Normal') IN ('Restricted', 'WISE', 'Corporate', 'SportRest', 'SportWISE')
      OR rg.rg_current_status IN ('Self_Excluded', 'Closed', 'On a Spell')) AS blocked,
    coalesce(a.ClientRating IN (1, 4, 7, 6), false) AS risky
  FROM accounts a
  JOIN rg ON rg.AccountID = a.AccountID
  LEFT JOIN account_profiles p ON p.AccountID = a.AccountID
  LEFT JOIN act ON act.account_id = a.AccountID
  LEFT JOIN abuse ab ON ab.AccountID = a.AccountID
  WHERE a.AccountID > 1000
)
SELECT AccountID,
  CASE WHEN st IN ('SA', 'WA') THEN 0
       WHEN DateOpened > TIMESTAMP '2024-07-01 09:00:00' - INTERVAL 28 DAY AND bet_date_last IS NULL THEN 1
       WHEN blocked OR risky OR lvl >= 3 THEN 0 ELSE 1 END AS mbs_eligible,
  CASE WHEN st IN ('SA', 'WA') THEN 0
       WHEN DateOpened > TIMESTAMP '2024-07-01 09:00:00' - INTERVAL 28 DAY AND bet_date_last IS NULL THEN 50
       WHEN blocked OR risky OR lvl >= 4 THEN 0
       WHEN bet_size_avg > 20 THEN 50 ELSE 20 END AS mbs_cap
FROM base
"""


def customer_preferences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's favourite days, race types, sports, team, venues and channel from its legs."""
    return customer_preferences(Tables(spark, base_dir).tax_legs)


def _preferences_sql() -> str:
    cols = []
    for category, name, ranks, share in PREFERENCE_SLOTS:
        for r in range(1, ranks + 1):
            column = f"{name}_{r}" if ranks > 1 or name == "fav_betting_channel" else name
            cond = f"category = '{category}' AND rank = {r}"
            cols.append(f"max(value) FILTER (WHERE {cond}) AS {column}")
            if share:
                cols.append(f"max(share) FILTER (WHERE {cond}) AS {share}_{r}")
    cols.append("string_agg(value, ', ' ORDER BY rank) FILTER (WHERE category = 'venue' AND rank <= 3) "
                "AS top_fav_racing_venues")
    racing = "SportID IN (1, 37, 39)"
    return f"""
WITH v AS (
  SELECT * FROM (
    SELECT AccountID, 'day' AS category, dayname(TransactionDate) AS value FROM tax_legs
    UNION ALL SELECT AccountID, 'racetype', CASE WHEN {racing} THEN CASE upper(trim(RaceType))
      WHEN 'G' THEN 'Greyhounds' WHEN 'H' THEN 'Harness' WHEN 'T' THEN 'Thoroughbreds' END END FROM tax_legs
    UNION ALL SELECT AccountID, 'sport', CASE WHEN NOT {racing} THEN CAST(SportID AS VARCHAR) END FROM tax_legs
    UNION ALL SELECT AccountID, 'team', CASE WHEN NOT {racing} THEN nullif(trim(TeamA), '') END FROM tax_legs
    UNION ALL SELECT AccountID, 'team', CASE WHEN NOT {racing} THEN nullif(trim(TeamB), '') END FROM tax_legs
    UNION ALL SELECT AccountID, 'venue_' || upper(trim(RaceType)),
      CASE WHEN {racing} THEN nullif(trim(Meeting), '') END FROM tax_legs
    UNION ALL SELECT AccountID, 'venue', CASE WHEN {racing} THEN nullif(trim(Meeting), '') END FROM tax_legs
    UNION ALL SELECT AccountID, 'channel', lower(nullif(trim(InterfaceTag), '')) FROM tax_legs
  ) WHERE value IS NOT NULL AND category IS NOT NULL
), c AS (
  SELECT AccountID, category, value, COUNT(*) AS legs FROM v GROUP BY AccountID, category, value
), t AS (
  SELECT AccountID, COUNT(*) AS total FROM tax_legs GROUP BY AccountID
), r AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.AccountID, category ORDER BY legs DESC, value) AS rank,
    legs / total AS share
  FROM c JOIN t USING (AccountID)
)
SELECT AccountID,
  {(','+chr(10)+'  ').join(cols)}
FROM r WHERE rank <= 3 GROUP BY AccountID
"""


CUSTOMER_PREFERENCES_SQL = _preferences_sql()
