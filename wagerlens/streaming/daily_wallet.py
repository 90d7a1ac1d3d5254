"""Per account and day wallet totals kept current from a stream of wager files.

Rows may arrive late by any amount, so there is no watermark: the stream
drops repeats of a wager key it has already seen (the key set lives in the
state store; use the RocksDB provider at scale) and keeps a running
aggregate per account and reporting day. Each micro-batch's changed
aggregates go to a change log, whose newest row per key is the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R
from wagerlens.operators.daily import DAY_KEYS
from wagerlens.sources.schemas import WAGERS
from wagerlens.streaming import changelog

WALLET_COLUMNS = ["deposits", "deposits_count", "withdrawals", "withdrawals_count", "adjustments", "adjustments_count"]
RESULT_SCHEMA = (
    "account_id bigint, transaction_date date, deposits decimal(29,4), deposits_count bigint, "
    "withdrawals decimal(29,4), withdrawals_count bigint, adjustments decimal(29,4), adjustments_count bigint, "
    "batch bigint"
)


def wallet_updates(wagers: DataFrame) -> DataFrame:
    rows = (
        wagers.where(F.col("BetStatusID").isNotNull() & (F.col("BetStatusID") != R.BET_STATUS_EXCLUDED))
        .dropDuplicates(["BetAndReturnsID"])
        .select(F.col("AccountID").alias("account_id"), X.reporting_day().alias("transaction_date"),
                "BetTypeID", "EventDescription", "BalanceEffect")
    )
    dep = X.is_transfer_of(R.DEPOSIT_WORD)
    wd = X.is_transfer_of(R.WITHDRAWAL_WORD)
    adj = X.is_transfer_of(R.ADJUSTMENT_WORD)
    be = F.col("BalanceEffect")
    zero = X.money_zero()
    return rows.groupBy(*DAY_KEYS).agg(
        F.sum(F.when(dep, be).otherwise(zero)).alias("deposits"),
        F.count_if(dep & (be != 0)).alias("deposits_count"),
        F.sum(F.when(wd, -be).otherwise(zero)).alias("withdrawals"),
        F.count_if(wd & (be != 0)).alias("withdrawals_count"),
        F.sum(F.when(adj, be).otherwise(zero)).alias("adjustments"),
        F.count_if(adj & (be != 0)).alias("adjustments_count"),
    )


def run_daily_wallet_stream(spark: SparkSession, source_dir: str, lake: str,
                            files_per_batch: int | None = None, compact_log: bool = True) -> DataFrame:
    """Process every arrived file and return the current per account and day totals.

    With ``compact_log`` the change log is folded into a snapshot after the run.
    """
    log_dir = posixpath.join(lake, "daily_wallet_log")
    reader = spark.readStream.schema(WAGERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    query = (
        wallet_updates(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: changelog.write_batch(batch, batch_id, log_dir))
        .option("checkpointLocation", posixpath.join(lake, "_checkpoints", "daily_wallet"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if compact_log:
        changelog.compact(spark, log_dir, DAY_KEYS, RESULT_SCHEMA)
    return changelog.latest(spark, log_dir, DAY_KEYS, RESULT_SCHEMA).select(*DAY_KEYS, *WALLET_COLUMNS)
