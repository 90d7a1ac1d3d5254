"""Risk among customers who share addresses, and beyond their own limits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wagerlens.functions import rules as R
from wagerlens.functions.clock import day
from wagerlens.functions.exprs import dec
from wagerlens.operators.accounts import metric_accounts
from wagerlens.sources.tables import materialize

EXCLUDED = ("Self_Excluded", "On a Spell")
#: Days that each deposit limit counts, by its column.
LIMIT_DAYS = {"DepositLimitDaily": ("daily", 1), "DepositLimitWeekly": ("weekly", 7),
              "DepositLimitFortnightly": ("fortnightly", 14), "DepositLimitMonthly": ("monthly", 28)}


def linked_account_risk(clusters: DataFrame, accounts: DataFrame, statuses: DataFrame, abuse: DataFrame, legs: DataFrame,
                        bonuses: DataFrame) -> DataFrame:
    """Per cluster of linked users: accounts, bonus abusers, excluded customers, and who bets around an exclusion.

    ``clusters`` has ``user, component``. Someone bets around an exclusion whose own account is open and
    bets after the first exclusion in the cluster.
    """
    users = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("users")).where("users > 1")
    last_bet = legs.groupBy(F.col("AccountID").alias("_l")).agg(F.max("TransactionDate").alias("last_bet"))
    issued = bonuses.groupBy(F.col("AccountID").alias("_b")).agg(F.sum("BonusBetValue").alias("issued"))
    members = clusters.join(metric_accounts(accounts)
                            .select("AccountID", "UserID", "SelfExcludeSetOn"), F.col("user") == F.col("UserID"))
    members = members.join(statuses.select(F.col("AccountID").alias("_s"), F.col("rg_current_status").isin(*EXCLUDED).alias("excluded")),
                           F.col("AccountID") == F.col("_s"), "left")
    members = members.join(abuse.select(F.col("AccountID").alias("_a"), (F.col("bb_abuser_flag") == "true").alias("abuser")),
                           F.col("AccountID") == F.col("_a"), "left")
    members = members.join(last_bet, F.col("AccountID") == F.col("_l"), "left").join(issued, F.col("AccountID") == F.col("_b"), "left")
    members = materialize(members.select("component", "excluded", "abuser", "last_bet", "issued", "SelfExcludeSetOn"), "cluster-members")
    first = members.where("excluded").groupBy("component").agg(F.min("SelfExcludeSetOn").alias("since"))
    counts = members.join(first, "component", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("abuser").alias("abusers"), F.count_if("excluded").alias("excluded"),
        F.count_if(~F.col("excluded") & (F.col("last_bet") > F.col("since"))).alias("around_exclusion"), F.sum("issued").alias("issued"))
    zero = F.lit(0).cast("long")
    return users.join(counts, "component", "left").select(
        "component", "users", *(F.coalesce(c, zero).alias(c) for c in ("accounts", "abusers", "excluded", "around_exclusion")),
        F.coalesce("issued", F.lit(0)).cast("decimal(38,4)").alias("bonus_issued"))


def deposit_limit_breaches(accounts: DataFrame, deposits: DataFrame, as_of: date) -> DataFrame:
    """Stretches of days on which an account's deposits exceed one of its limits.

    ``deposits`` has ``account_id, transaction_date, deposits``. Only accounts with a limit are looked at; each
    of their deposits counts on every day of the limit's period that begins with it.
    """
    limits = metric_accounts(accounts).select("AccountID", F.explode(F.array(*(
        F.struct(F.lit(name).alias("period"), F.lit(days).alias("days"), F.col(c).cast("decimal(19,4)").alias("deposit_limit"))
        for c, (name, days) in LIMIT_DAYS.items()))).alias("l")).select("AccountID", "l.*").where(
        F.col("deposit_limit") <= dec(R.NO_LIMIT_ABOVE))
    # Spark takes the limits to be as small as the accounts: without the hint it may send them all to every task.
    spread = limits.hint("merge").join(deposits.where("deposits != 0"), F.col("AccountID") == F.col("account_id")).withColumn(
        "day", F.explode(F.expr("sequence(transaction_date, date_add(transaction_date, days - 1))"))).where(F.col("day") <= day(as_of))
    sums = spread.groupBy("AccountID", "period", "deposit_limit", "day").agg(F.sum("deposits").cast("decimal(38,4)").alias("total"))
    over = sums.where("total > deposit_limit AND total > 0")
    place = F.row_number().over(W.partitionBy("AccountID", "period").orderBy("day"))
    return over.withColumn("run", F.date_sub("day", place)).groupBy("AccountID", "period", "run", "deposit_limit").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max("total").alias("deposits_peak")).select(
        "AccountID", "period", "first_day", "last_day", "deposit_limit", "deposits_peak")
