"""Approximate measures and the betting-profile classifier.

These jobs have no exact SQL statement; the tests check them against exact
brute-force results (approximate measures) or held-out accuracy
(classifier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerlens.operators import approx as AP
from wagerlens.operators import profiles as PR
from wagerlens.plans.common import Tables


def approx_daily_active_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct accounts per placement day."""
    return AP.approx_daily_active_accounts(Tables(spark, base_dir).wagers)


def approx_monthly_active_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct accounts per placement month, from mergeable daily sketches."""
    return AP.monthly_from_daily_sketches(AP.daily_account_sketches(Tables(spark, base_dir).wagers))


def approx_stake_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stake percentiles per sport."""
    return AP.approx_stake_quantiles(Tables(spark, base_dir).wagers)


def approx_hub_ips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub addresses from estimated distinct-user counts."""
    return AP.approx_hub_ips(Tables(spark, base_dir).tax_legs)


def bettor_profile_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted betting profile for every account with wagers."""
    t = Tables(spark, base_dir)
    return PR.profile_classifier(t.wagers, t.tax_legs, t.account_profiles)
