"""Per account and reporting day activity from the wager fact.

The 33 daily measures (wallet, stakes, payouts, revenue) come from two
pre-aggregated shuffles. Exact repeats are dropped first: copies collapse
inside each input partition before the exchange, which is keyed by the whole
row, so even a wager repeated millions of times costs one row per task. The
measures are then partially aggregated per account and day before the
second exchange, so only per-day partial sums move; grouping by account
*and* day spreads a very large account over all of its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R

DAY_KEYS = ["account_id", "transaction_date"]

WALLET_MEASURES = [
    "deposits", "deposits_count", "max_deposit_on_day", "min_deposit_on_day",
    "withdrawals", "withdrawals_count", "max_withdrawal_on_day", "min_withdrawal_on_day",
    "adjustments", "adjustments_count",
]
STAKE_MEASURES = [
    "bet_amount", "bet_count", "freebet_amount", "freebet_count", "turnover_amount",
    "turnover_bet_count", "exotic_bet_amount", "exotic_bet_count", "multi_bet_amount",
    "multi_bet_count", "bet_cancelled_amount", "bet_cancelled_count",
]
PAYOUT_MEASURES = [
    "dividend_amount", "dividend_bet_count", "freebet_dividend_amount", "freebet_dividend_count",
    "boosted_bet_amount", "boosted_bet_count", "boosted_bet_dividend_amount",
]
REVENUE_MEASURES = [
    "revenue_gross_amount", "revenue_non_bb_amount", "consolidated_balance_effect", "transaction_count",
]
DAILY_MEASURES = WALLET_MEASURES + STAKE_MEASURES + PAYOUT_MEASURES + REVENUE_MEASURES

#: Wagers for one task that sums them by account and day; a day's measures take about 3 KB of its memory.
TASK_WAGERS = 200_000

_ACTIVITY_COLUMNS = [
    "BetAndReturnsID", "AccountID", "TransactionDate", "Finalised", "BetTypeID", "BetStatusID",
    "BetAmount", "TotalAmount", "ReturnAmount", "BalanceEffect", "FreeBetBalance",
]


def reporting_days(wagers: DataFrame) -> DataFrame:
    """Every distinct wager with the day it is reported on (no status filter)."""
    return (
        wagers.select("BetAndReturnsID", "AccountID", "TransactionDate", "Finalised")
        .distinct()
        .select("BetAndReturnsID", "AccountID", X.reporting_day().alias("transaction_date"))
    )


def reportable_wagers(wagers: DataFrame, day_rule: str = "elapsed") -> DataFrame:
    """Distinct wager rows that count in activity, with their reporting day and classifications.

    Rows with a NULL status or the excluded status are dropped. Exact repeats
    count once. Rows are classified before repeats are removed, so that the
    shuffle carries flags and a hash of the texts instead of the texts.
    """
    counted = F.col("BetStatusID").isNotNull() & (F.col("BetStatusID") != R.BET_STATUS_EXCLUDED)
    return wagers.where(counted).select(
        *_ACTIVITY_COLUMNS,
        F.xxhash64("EventDescription", F.lit(0), "Outcome").alias("_texts"),
        X.is_transfer_of(R.DEPOSIT_WORD).alias("_dep"),
        X.is_transfer_of(R.WITHDRAWAL_WORD).alias("_wd"),
        X.is_transfer_of(R.ADJUSTMENT_WORD).alias("_adj"),
        X.contains("Outcome", R.BOOSTED_WORD).alias("_boost"),
    ).distinct().select(
        "*",
        F.col("AccountID").alias("account_id"),
        X.reporting_day(rule=day_rule).alias("transaction_date"),
        X.is_cancelled().alias("_cx"),
        X.is_free().alias("_free"),
        X.truthy(F.col("TotalAmount") != 0).alias("_nonzero"),
        X.truthy(F.col("FreeBetBalance") != 0).alias("_bbal"),
    )


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(X.money_zero()))


def wallet_aggs() -> list[Column]:
    dep, wd, adj = F.col("_dep"), F.col("_wd"), F.col("_adj")
    be = F.col("BalanceEffect")
    nonzero_be = be != 0
    return [
        _sum_if(dep, be).alias("deposits"),
        F.count_if(dep & nonzero_be).alias("deposits_count"),
        F.max(F.when(dep, be)).alias("max_deposit_on_day"),
        F.min(F.when(dep, be)).alias("min_deposit_on_day"),
        _sum_if(wd, -be).alias("withdrawals"),
        F.count_if(wd & nonzero_be).alias("withdrawals_count"),
        F.max(F.when(wd, -be)).alias("max_withdrawal_on_day"),
        F.min(F.when(wd, -be)).alias("min_withdrawal_on_day"),
        _sum_if(adj, be).alias("adjustments"),
        F.count_if(adj & nonzero_be).alias("adjustments_count"),
    ]


def stake_aggs(true_cancelled_count: bool = False) -> list[Column]:
    cancelled, free, nonzero = F.col("_cx"), F.col("_free"), F.col("_nonzero")
    total = F.col("TotalAmount")
    stake = F.col("BetAmount")
    ret = F.col("ReturnAmount")
    exotic = (F.col("BetTypeID") == R.BET_TYPE_EXOTIC) & nonzero
    multi = (F.col("BetTypeID") == R.BET_TYPE_MULTI) & nonzero
    cash = ~cancelled & ~free
    return [
        _sum_if(~cancelled, total).alias("bet_amount"),
        F.count_if(~cancelled & nonzero).alias("bet_count"),
        _sum_if(free, total).alias("freebet_amount"),
        F.count_if(free).alias("freebet_count"),
        _sum_if(cash, total).alias("turnover_amount"),
        F.count_if(cash & nonzero).alias("turnover_bet_count"),
        _sum_if(exotic, stake).alias("exotic_bet_amount"),
        F.count_if(exotic).alias("exotic_bet_count"),
        _sum_if(multi, stake).alias("multi_bet_amount"),
        F.count_if(multi).alias("multi_bet_count"),
        _sum_if(cancelled, ret).alias("bet_cancelled_amount"),
        # By the book's definition the cancelled "count" holds the cancelled
        # return amount; the option gives a real row count instead.
        (F.count_if(cancelled) if true_cancelled_count else _sum_if(cancelled, ret)).alias("bet_cancelled_count"),
    ]


def payout_aggs() -> list[Column]:
    cancelled, free = F.col("_cx"), F.col("_free")
    ret = F.col("ReturnAmount")
    paid = ret > 0
    boosted = F.col("_boost") & ~cancelled
    return [
        _sum_if(~cancelled, ret).alias("dividend_amount"),
        F.count_if(~cancelled & paid).alias("dividend_bet_count"),
        _sum_if(free, ret).alias("freebet_dividend_amount"),
        F.count_if(free & paid).alias("freebet_dividend_count"),
        _sum_if(boosted, F.col("TotalAmount")).alias("boosted_bet_amount"),
        F.count_if(boosted).alias("boosted_bet_count"),
        _sum_if(boosted, ret).alias("boosted_bet_dividend_amount"),
    ]


def revenue_aggs() -> list[Column]:
    cancelled, has_free_balance = F.col("_cx"), F.col("_bbal")
    margin = F.col("TotalAmount") - F.col("ReturnAmount")
    gross = F.when(has_free_balance, -F.col("ReturnAmount")).otherwise(margin)
    non_bb = F.when(has_free_balance, F.lit(0).cast("decimal(20,4)")).otherwise(margin)
    return [
        F.sum(F.when(~cancelled, gross).otherwise(F.lit(0).cast("decimal(20,4)"))).cast("decimal(29,4)")
        .alias("revenue_gross_amount"),
        F.sum(F.when(~cancelled, non_bb).otherwise(F.lit(0).cast("decimal(20,4)"))).cast("decimal(29,4)")
        .alias("revenue_non_bb_amount"),
        F.sum("BalanceEffect").alias("consolidated_balance_effect"),
        F.count(F.lit(1)).alias("transaction_count"),
    ]


def daily_activity(wagers: DataFrame, measures: list[str] | None = None, day_rule: str = "elapsed",
                   true_cancelled_count: bool = False) -> DataFrame:
    """The 33 per account and reporting day measures (or a named subset)."""
    aggs = wallet_aggs() + stake_aggs(true_cancelled_count) + payout_aggs() + revenue_aggs()
    if measures is not None:
        wanted = set(measures)
        aggs = [a for a, name in zip(aggs, DAILY_MEASURES) if name in wanted]
    rows = reportable_wagers(wagers, day_rule)
    # Days without activity of a kind are almost nothing in a shuffle, by whose bytes Spark would size the tasks, but not in memory.
    tasks = wagers.count() // TASK_WAGERS
    if tasks > wagers.sparkSession.sparkContext.defaultParallelism:
        # With fewer partitions than is usual, a join would deal the days out again.
        usual = int(wagers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(max(tasks, usual), *DAY_KEYS)
    return rows.groupBy(*DAY_KEYS).agg(*aggs)


def daily_distinct_keys(df: DataFrame, ts: str, key: str, metric: str) -> DataFrame:
    """Distinct keys per calendar day of ``ts``."""
    return df.groupBy(F.to_date(ts).alias("day")).agg(F.count_distinct(key).alias(metric))


def daily_distinct_accounts(wagers: DataFrame) -> DataFrame:
    """Per placement day: distinct accounts and distinct wager keys.

    One scan of three columns; Spark expands each row once per distinct
    count in memory and de-duplicates (day, id) pairs map-side before the
    shuffle, which reads less than one scan per count would.
    """
    return wagers.groupBy(F.to_date("TransactionDate").alias("day")).agg(
        F.count_distinct("AccountID").alias("AccountCount"),
        F.count_distinct("BetAndReturnsID").alias("TransactionCount"),
    )
