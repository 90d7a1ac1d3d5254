"""The recommendation API table maintained from a stream of recommendation files.

Per ``uuid`` the stream keeps a running row count and the row itself
(streaming aggregation in update mode). A uuid seen more than once so far is
withdrawn; the served table applies the liveness test at read time, so a
recommendation drops out as soon as its race time passes.
"""

from __future__ import annotations

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators import feed as FD
from wagerlens.sources.schemas import RECOMMENDATIONS
from wagerlens.streaming import changelog

LIVE_COLUMNS = ["uuid", "pin", "eventId", "code_iq", "ttl"]


def uuid_updates(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(F.struct(*FD.SOURCE_COLUMNS)).alias("row"),
    )


def served_feed(spark: SparkSession, log_dir: str, now_utc: datetime) -> DataFrame:
    state = changelog.latest(spark, log_dir, ["uuid"])
    live = state.where(F.col("copies") == 1).select("uuid", "row.*").where(FD.is_live(now_utc))
    return FD.feed_columns(live)


def run_live_feed_stream(spark: SparkSession, source_dir: str, lake: str, now_utc: datetime,
                         files_per_batch: int | None = None, compact_log: bool = True) -> DataFrame:
    """Process every arrived file and return the live API rows.

    With ``compact_log`` the change log is folded into a snapshot after the run.
    """
    log_dir = posixpath.join(lake, "live_feed_log")
    reader = spark.readStream.schema(RECOMMENDATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    query = (
        uuid_updates(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: changelog.write_batch(batch, batch_id, log_dir))
        .option("checkpointLocation", posixpath.join(lake, "_checkpoints", "live_feed"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if compact_log:
        changelog.compact(spark, log_dir, ["uuid"])
    return served_feed(spark, log_dir, now_utc).select(*LIVE_COLUMNS)
