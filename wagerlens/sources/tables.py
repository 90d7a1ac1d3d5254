"""Reading and writing tables.

Sources are read with declared schemas (Parquet folders, catalog tables or
JDBC). Derived tables are written as Parquet under a *lake* folder, which on a
cluster must be shared storage: it comes from the session setting
``wagerlens.lake.dir`` or, when unset, from the session's warehouse folder.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wagerlens.sources.schemas import SCHEMAS

LAKE_SETTING = "wagerlens.lake.dir"
JOBS_SETTING = "wagerlens.jobs.dir"


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.read.table(name)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a remote table over JDBC.

    A plain JDBC read is a single task; give ``partition_column`` with bounds
    and ``num_partitions`` to split the read into parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the contents of the Parquet table at ``path`` and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def rebuild_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Recreate a derived table from a query.

    Unlike drop-then-create, the old contents stay readable until the new
    ones are committed by the write.
    """
    return overwrite_table(df, path, partition_by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def lake_root(spark: SparkSession) -> str:
    """Shared folder for derived tables: the lake setting, else the warehouse."""
    configured = spark.conf.get(LAKE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(warehouse.rstrip("/"), "wagerlens")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the lake for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(lake_root(spark), f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")


def job_dir(spark: SparkSession, label: str) -> str:
    """Where a job keeps its tables: a standing folder under ``wagerlens.jobs.dir``, which each run
    updates or replaces, or a fresh folder for every run when that setting is unset."""
    configured = spark.conf.get(JOBS_SETTING, None)
    return posixpath.join(configured.rstrip("/"), label) if configured else new_run_dir(spark, label)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registered with the context.

    Taken from ``spark.checkpoint.dir``, which on a cluster names shared
    storage. Only when the session names none is a folder under the lake
    (itself under the session's warehouse) registered instead; jobs never fall
    back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or posixpath.join(lake_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the input only once
    (a reliable checkpoint of an unpersisted plan evaluates it twice).
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
