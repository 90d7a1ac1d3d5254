"""Fees, taxes and net gaming revenue over the ledger.

The fee aggregation reads only the dozen ledger columns it needs, so it is
computed straight from the leg snapshot and the transfers rather than from
the full 73-column ledger. All money stays decimal; the net revenue formula
works on sums cast to ``decimal(28,8)`` so that it fits ``decimal(38,9)``
without rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R

FEE_KEYS = ["account_id", "reporting_date"]
FEE_TYPE = "decimal(38,8)"
NGR_TYPE = "decimal(38,9)"


def fee_rows(legs: DataFrame, wagers: DataFrame, min_account: int = R.DEFAULT_ACCOUNT_RULES.transfer_min_account) -> DataFrame:
    """Per ledger row: account, settlement day and the amounts the fees need."""
    free = X.truthy(F.col("FreeBetBalance") != 0)
    revenue = F.col("TotalAmount") - F.col("BetReturn")
    gross = F.when(free, -F.col("BetReturn")).otherwise(revenue)
    leg_rows = legs.select(
        F.col("AccountID").alias("account_id"),
        F.to_date("Finalised").alias("reporting_date"),
        F.when(free, X.money_zero()).otherwise(F.col("TotalAmount")).alias("turnover"),
        gross.cast("decimal(20,4)").alias("revenue_gross"),
        X.product_fee().alias("product_fee"),
        X.gst(gross).alias("gst"),
        X.consumption_tax("POCState", revenue, gross).alias("poct_fee"),
        F.lit(0).cast(FEE_TYPE).alias("bank_fee"),
        F.lit(None).cast("string").alias("Description"),
        X.money_zero().alias("TransferAmount"),
    )
    transfers = (
        wagers.where((F.col("BetTypeID") == R.BET_TYPE_TRANSFER) & (F.col("AccountID") >= min_account))
        .select("BetAndReturnsID", "AccountID", "TransactionDate", "EventDescription", "Outcome", "BalanceEffect")
        .distinct()
        .select(
            F.col("AccountID").alias("account_id"),
            F.to_date("TransactionDate").alias("reporting_date"),
            X.money_zero().alias("turnover"),
            F.lit(0).cast("decimal(20,4)").alias("revenue_gross"),
            F.lit(0).cast(FEE_TYPE).alias("product_fee"),
            F.lit(0).cast(FEE_TYPE).alias("gst"),
            F.lit(0).cast(FEE_TYPE).alias("poct_fee"),
            X.bank_fee(X.wallet_label(), F.col("BalanceEffect")).alias("bank_fee"),
            F.col("EventDescription").alias("Description"),
            F.col("BalanceEffect").alias("TransferAmount"),
        )
    )
    return leg_rows.unionByName(transfers)


def daily_fees(legs: DataFrame, wagers: DataFrame, min_account: int = R.DEFAULT_ACCOUNT_RULES.transfer_min_account) -> DataFrame:
    """Per account and settlement day: turnover, gross revenue and each fee."""
    rows = fee_rows(legs, wagers, min_account)
    adjustment = X.contains("Description", R.ADJUSTMENT_WORD)
    deposit = X.contains("Description", R.DEPOSIT_WORD)
    return rows.groupBy(*FEE_KEYS).agg(
        F.sum("turnover").cast(FEE_TYPE).alias("turnover"),
        F.sum("revenue_gross").cast(FEE_TYPE).alias("revenue_gross"),
        F.sum("product_fee").cast(FEE_TYPE).alias("product_fees"),
        F.sum("gst").cast(FEE_TYPE).alias("gst"),
        F.sum("poct_fee").cast(FEE_TYPE).alias("poct_fees"),
        F.sum("bank_fee").cast(FEE_TYPE).alias("bank_fees"),
        F.coalesce(F.sum(F.when(deposit, F.col("TransferAmount"))), X.money_zero()).cast(FEE_TYPE).alias("deposits"),
        F.coalesce(F.sum(F.when(adjustment, F.col("TransferAmount"))), X.money_zero()).cast(FEE_TYPE)
        .alias("ngr_adjustments"),
    )


def net_revenue(fees: DataFrame) -> DataFrame:
    """Add ``revenue_ngr_amount`` to per-day fee sums."""
    def part(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(28,8)") if name == "ngr_adjustments" else F.col(name).cast("decimal(28,8)")

    loading = X.dec(R.NGR_FEE_LOADING)
    ngr = (
        part("revenue_gross")
        - loading * part("product_fees")
        - part("gst")
        - part("poct_fees")
        - loading * part("bank_fees")
        - part("ngr_adjustments")
    )
    return fees.withColumn("revenue_ngr_amount", ngr.cast(NGR_TYPE))


def attach_fees(daily: DataFrame, fees: DataFrame) -> DataFrame:
    """Left join of daily activity and daily fees on account and day.

    Fees are dated by settlement and activity by the reporting day, so fees
    on a day without an activity row are not carried (the fee table itself
    has the complete totals).
    """
    f = fees.select(
        F.col("account_id").alias("_f_account"),
        F.col("reporting_date").alias("_f_day"),
        "revenue_ngr_amount", "product_fees", "gst", "poct_fees", "bank_fees", "ngr_adjustments",
    )
    joined = daily.join(
        f,
        (F.col("account_id") == F.col("_f_account")) & (F.col("transaction_date") == F.col("_f_day")),
        "left",
    )
    return joined.drop("_f_account", "_f_day")


def bank_fees_by_channel(wagers: DataFrame, min_account: int = R.DEFAULT_ACCOUNT_RULES.transfer_min_account) -> DataFrame:
    """Monthly transfer volume and bank fees per wallet label."""
    rows = (
        wagers.where((F.col("BetTypeID") == R.BET_TYPE_TRANSFER) & (F.col("AccountID") >= min_account))
        .select("BetAndReturnsID", "AccountID", "TransactionDate", "EventDescription", "Outcome", "BalanceEffect")
        .distinct()
        .select(
            F.trunc(F.to_date("TransactionDate"), "month").alias("month"),
            X.wallet_label().alias("WalletEventDescription"),
            "BalanceEffect",
        )
    )
    return rows.groupBy("month", "WalletEventDescription").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("BalanceEffect").alias("amount"),
        F.sum(X.bank_fee(F.col("WalletEventDescription"), F.col("BalanceEffect"))).cast(FEE_TYPE).alias("bank_fees"),
    )


def consumption_tax_by_state(legs: DataFrame) -> DataFrame:
    """Monthly consumption tax per stored state text over settled legs."""
    free = X.truthy(F.col("FreeBetBalance") != 0)
    revenue = F.col("TotalAmount") - F.col("BetReturn")
    gross = F.when(free, -F.col("BetReturn")).otherwise(revenue)
    rows = legs.where(F.col("Finalised") > F.lit(R.UNSET_BEFORE).cast("timestamp_ntz")).select(
        F.trunc(F.to_date("Finalised"), "month").alias("month"),
        "POCState",
        revenue.alias("revenue"),
        X.consumption_tax("POCState", revenue, gross).alias("poct_fee"),
    )
    return rows.groupBy("month", "POCState").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("poct_fee").cast(FEE_TYPE).alias("poct_fees"),
    )
