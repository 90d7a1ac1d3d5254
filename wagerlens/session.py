"""A SparkSession configured for the wagering jobs.

Settings worth keeping on a cluster: adaptive execution (coalescing, skew
splitting of hot accounts), zone-less timestamps, no web UI for batch runs.
Shuffle partitions scale with the cluster; pass ``shuffle_partitions``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Runtime bloom filters shrink the large side of selective joins (such as
    # a merge's search for incoming keys) before it is shuffled.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Keep whole-stage code generation on for the wide per-account tables
    # (close to two hundred columns); the default stops at one hundred.
    "spark.sql.codegen.maxFields": "400",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "wagerlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
