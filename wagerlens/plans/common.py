"""Shared pieces of the runnable jobs: the reporting clock and table access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerlens.functions.clock import Clock
from wagerlens.sources.tables import read_table

# The moment the shipped jobs report as of (local wall-clock time). A
# scheduler overrides it with the session setting ``wagerlens.now``.
DEFAULT_NOW = "2024-07-01 09:00:00"
NOW_SETTING = "wagerlens.now"


def clock(spark: SparkSession) -> Clock:
    return Clock.parse(spark.conf.get(NOW_SETTING, DEFAULT_NOW))


class Tables:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
