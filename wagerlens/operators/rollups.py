"""Per-account rollups over the daily activity table.

All measures are conditional aggregates of one ``groupBy(account_id)``
over the per account and day rows (at most one row per account and day, so
no group is larger than the number of days). Date windows are literal bounds
derived from the reporting clock, so that they are constants.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.functions import rules as R
from wagerlens.functions.clock import Clock

LIFETIME_SUMS = [
    "deposits", "withdrawals", "adjustments", "deposits_count", "withdrawals_count", "adjustments_count",
    "bet_amount", "bet_count", "freebet_amount", "freebet_count", "freebet_dividend_amount",
    "boosted_bet_amount", "boosted_bet_count", "boosted_bet_dividend_amount", "turnover_amount",
    "turnover_bet_count", "dividend_amount", "dividend_bet_count", "revenue_gross_amount",
]
TRAILING_MEASURES = ["deposits", "freebet_amount", "turnover_amount", "revenue_gross_amount", "revenue_ngr_amount"]
WEEKDAYS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def _zero_sum(cond: str, value: str) -> Column:
    """The sum of ``value`` where ``cond`` holds, 0 if nowhere. A filter skips the other rows, where adding zeros takes time."""
    return F.expr(f"coalesce(sum({value}) FILTER (WHERE {cond}), 0)")


def _between(first: date, last: date) -> str:
    return f"transaction_date BETWEEN DATE'{first}' AND DATE'{last}'"


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def lifetime_aggs(sums: list[str] = LIFETIME_SUMS) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("lifetime_active_days")]
    aggs += [F.sum(m).alias(f"{m}_lifetime") for m in sums]
    return aggs


def average_aggs() -> list[Column]:
    return [
        _ratio(F.sum("deposits"), F.sum("deposits_count")).alias("deposit_avg_size"),
        _ratio(F.sum("withdrawals"), F.sum("withdrawals_count")).alias("withdrawal_avg_size"),
        _ratio(F.sum("bet_amount"), F.sum("bet_count")).alias("bet_size_avg"),
    ]


def extreme_aggs() -> list[Column]:
    return [
        F.max("max_deposit_on_day").alias("deposit_amount_max"),
        F.min("min_deposit_on_day").alias("deposit_amount_min"),
        F.max("max_withdrawal_on_day").alias("withdrawal_amount_max"),
        F.min("min_withdrawal_on_day").alias("withdrawal_amount_min"),
    ]


def activity_date_aggs() -> list[Column]:
    d = F.col("transaction_date")
    betting = F.col("bet_amount") != 0
    return [
        F.min(F.when(F.col("deposits") != 0, d)).alias("deposit_date_first"),
        F.max(F.when(F.col("deposits") != 0, d)).alias("deposit_date_last"),
        F.min(F.when(F.col("withdrawals") != 0, d)).alias("withdrawal_date_first"),
        F.max(F.when(F.col("withdrawals") != 0, d)).alias("withdrawal_date_last"),
        F.min(F.when(betting, d)).alias("bet_date_first"),
        F.max(F.when(betting, d)).alias("bet_date_last"),
        F.max(F.when(F.col("freebet_amount") != 0, d)).alias("freebet_date_last"),
        F.max(F.when(betting & (F.col("dividend_amount") > 0), d)).alias("bet_date_last_winning"),
        F.max(F.when(betting & (F.col("dividend_amount") <= 0), d)).alias("bet_date_last_losing"),
    ]


def weekday_aggs() -> list[Column]:
    d = F.col("transaction_date")
    betting = F.col("bet_amount") != 0
    return [
        F.max(F.when(betting & (F.dayofweek(d) == i + 1), d)).alias(f"bet_on_{name}_last")
        for i, name in enumerate(WEEKDAYS)
    ]


def trailing_aggs(clock: Clock, measures: list[str], windows=R.TRAILING_WINDOWS) -> list[Column]:
    """Sums over the N days ending yesterday, and over today."""
    today = _between(clock.as_of, clock.as_of)
    out = []
    for m in measures:
        for n in windows:
            inside = _between(clock.days_back(n), clock.yesterday)
            out.append(_zero_sum(inside, m).alias(f"{m}_last_{n}_days"))
        out.append(_zero_sum(today, m).alias(f"{m}_today"))
    return out


def calendar_aggs(clock: Clock) -> list[Column]:
    this_week = _between(clock.week_start, clock.as_of)
    last_week = _between(clock.last_week_start, clock.week_start - timedelta(days=1))
    months = month_bounds(clock)
    return [
        _zero_sum(last_week, "turnover_amount").alias("turnover_amount_last_week"),
        _zero_sum(this_week, "turnover_amount").alias("turnover_amount_this_week"),
        _zero_sum(months["Last"], "revenue_gross_amount").alias("revenue_gross_amount_last_month"),
        _zero_sum(months["This"], "revenue_gross_amount").alias("revenue_gross_amount_this_month"),
    ]


def monthly_net_revenue_aggs(clock: Clock) -> list[Column]:
    """Net gaming revenue of last and this month."""
    months = month_bounds(clock)
    return [_zero_sum(months[m], "revenue_ngr_amount").alias(f"revenue_ngr_amount_{m.lower()}_month") for m in ("Last", "This")]


def month_bounds(clock: Clock) -> dict[str, str]:
    """Conditions for the days of last month and of this one up to today."""
    return {
        "Last": _between(clock.last_month_start, clock.month_start - timedelta(days=1)),
        "This": _between(clock.month_start, clock.as_of),
    }


def monthly_kpi_aggs(clock: Clock) -> list[Column]:
    sums, ratios = [], []
    names = [("Deposit_Value", "deposits"), ("Withdrawal_Value", "withdrawals"),
             ("Revenue_Gross", "revenue_gross_amount"), ("Turnover", "turnover_amount"),
             ("Freebet", "freebet_amount")]
    for period, cond in month_bounds(clock).items():
        for label, measure in names:
            sums.append(_zero_sum(cond, measure).alias(f"{period}_Month_{label}"))
        ratios.append(_ratio(_zero_sum(cond, "bet_amount"), _zero_sum(cond, "bet_count"))
                      .alias(f"{period}_Month_Average_Bet_Size"))
        ratios.append(_ratio(_zero_sum(cond, "revenue_gross_amount"), _zero_sum(cond, "turnover_amount"))
                      .alias(f"{period}_Month_Yield_Gross"))
    return sums + ratios


def account_rollup(daily: DataFrame, aggs: list[Column]) -> DataFrame:
    return daily.groupBy("account_id").agg(*aggs)


def recent_deposits(daily: DataFrame, n: int = 5) -> DataFrame:
    """Average deposits over each account's ``n`` latest deposit days.

    Per day and per transaction (a mean of daily means). The per-account
    window holds at most one row per day.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("transaction_date").desc())
    latest = (
        daily.where(F.col("deposits") > 0)
        .select("account_id", "transaction_date", "deposits", "deposits_count")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
    )
    return latest.groupBy("account_id").agg(
        F.avg(F.col("deposits").cast("double")).alias("avg_deposits_day_latest_five_active_days"),
        F.avg(F.try_divide(F.col("deposits").cast("double"), F.col("deposits_count").cast("double")))
        .alias("avg_deposits_transaction_latest_five_active_days"),
    )
