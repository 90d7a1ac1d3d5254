"""A keyed change log written by a streaming query, and its latest state.

Streaming aggregations in update mode emit, per micro-batch, the keys whose
value changed. Each batch is written to its own folder (``batch=<id>``) in
overwrite mode, so a replayed batch replaces its own output exactly. The
current table is the newest row per key.

Compaction folds everything up to a batch into one snapshot
(``<log>_snapshots/upto=<id>``); readers start from the newest complete
snapshot and read only the batches after it, so reads stay proportional to
the state plus recent changes rather than to the whole history.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.sources.ingest import list_dirs, path_exists

BATCH = "batch"
UPTO = "upto="


def write_batch(batch: DataFrame, batch_id: int, log_dir: str) -> None:
    batch.write.mode("overwrite").parquet(posixpath.join(log_dir, f"{BATCH}={batch_id}"))


def _snapshot_root(log_dir: str) -> str:
    return log_dir.rstrip("/") + "_snapshots"


def newest_snapshot(spark: SparkSession, log_dir: str) -> tuple[int, str] | None:
    """The highest complete snapshot as (last batch folded in, folder)."""
    best = None
    for folder in list_dirs(spark, _snapshot_root(log_dir)):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(UPTO) and path_exists(spark, posixpath.join(folder, "_SUCCESS")):
            upto = int(name[len(UPTO):])
            if best is None or upto > best[0]:
                best = (upto, folder)
    return best


def _rows(spark: SparkSession, log_dir: str, schema: str | None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    log = reader.parquet(log_dir)
    snapshot = newest_snapshot(spark, log_dir)
    if snapshot is None:
        return log
    upto, folder = snapshot
    base = spark.read.schema(log.schema).parquet(folder)
    return base.unionByName(log.where(F.col(BATCH) > upto))


def latest(spark: SparkSession, log_dir: str, keys: list[str], schema: str | None = None,
           keep_batch: bool = False) -> DataFrame:
    """The newest logged row of every key."""
    rows = _rows(spark, log_dir, schema)
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v"))
    out = newest.select(*keys, "_v.*")
    return out if keep_batch else out.drop(BATCH)


def compact(spark: SparkSession, log_dir: str, keys: list[str], schema: str | None = None) -> int | None:
    """Fold the log into a new snapshot; returns the last batch folded in."""
    state = latest(spark, log_dir, keys, schema, keep_batch=True)
    upto = state.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    current = newest_snapshot(spark, log_dir)
    if current is not None and current[0] >= upto:
        return current[0]
    state.write.mode("overwrite").parquet(posixpath.join(_snapshot_root(log_dir), f"{UPTO}{upto}"))
    return upto
