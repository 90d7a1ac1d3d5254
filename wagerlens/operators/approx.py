"""Approximate measures for very large tables.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a sketch is a
few kilobytes whatever the input size, sketches merge, and in their sparse
mode small cardinalities are counted exactly. Quantiles use
``percentile_approx``, whose answer is always a value of the group and whose
rank error is bounded by ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import rules as R
from wagerlens.operators.graph import clean_ip

SKETCH_LG_K = 12
QUANTILE_ACCURACY = 10000


def approx_distinct(c: str, lg_k: int = SKETCH_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_daily_active_accounts(wagers: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct accounts per placement day."""
    return wagers.groupBy(F.to_date("TransactionDate").alias("day")).agg(
        approx_distinct("AccountID", lg_k).alias("accounts_est")
    )


def daily_account_sketches(wagers: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per-day sketches that can be stored and merged across loads."""
    return wagers.groupBy(F.to_date("TransactionDate").alias("day")).agg(
        F.hll_sketch_agg(F.col("AccountID"), lg_k).alias("sketch")
    )


def monthly_from_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct accounts per month, merging the stored daily sketches.

    A month's figure is not the sum of its days (an account active on two
    days counts once); merging sketches gives it without re-reading wagers.
    """
    return sketches.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts_est")
    )


def approx_stake_quantiles(wagers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile stake per sport."""
    rows = wagers.where((F.col("BetTypeID") != R.BET_TYPE_TRANSFER) & (F.col("TotalAmount") > 0)).select(
        "BetAndReturnsID", "SportID", "TotalAmount").distinct()
    q = rows.groupBy("SportID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("TotalAmount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("SportID", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_hub_ips(legs: DataFrame, min_users: int = R.DEFAULT_GRAPH_RULES.min_hub_users,
                   lg_k: int = 14) -> DataFrame:
    """Addresses whose estimated distinct users reach ``min_users``."""
    est = (
        clean_ip(legs.select("UserIP", "UserID").where(F.col("UserID").isNotNull()))
        .groupBy("UserIP").agg(approx_distinct("UserID", lg_k).alias("users_est"))
    )
    return est.where(F.col("users_est") >= min_users)
