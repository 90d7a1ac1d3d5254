"""Replication of operational tables: snapshots, day slices and keyed upserts.

Dimensions are copied whole. Facts are loaded day-wise: the rows touching
the window's days are sliced from the source, checked for bad keys, and
merged into the analytics copy by key (matched rows take every source value,
new keys are inserted, nothing is deleted).

The analytics copy is a Parquet table partitioned by ranges of the key. A key
never changes its range, so a merge reads and rewrites only the ranges of the
incoming rows, whatever else about a row has changed. Keys are given out in
order of time, so a window's rows lie in few ranges. The new contents are first
written to a staging folder and marked ready, then swapped in with Spark's
dynamic partition overwrite; a merge interrupted while swapping is completed
from the staging folder by the next run, and rerunning a merge is harmless
because it is idempotent.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.sources.tables import materialize

PART = "_part"
PIECE = "_piece"
NEW = "_new"
BATCH = "batch"
#: Pieces of a part that different tasks may write, each to a file of its own.
PART_PIECES = 8
READY = "_READY"
DONE = "_DONE"


@dataclass(frozen=True)
class FactSpec:
    """How one fact table is replicated: its whole-number key, and how many keys a stored part spans."""

    name: str
    key: str
    slice_columns: tuple[str, ...]
    part_keys: int = 1_000_000


WAGERS_SPEC = FactSpec("wagers", "BetAndReturnsID", ("TransactionDate", "Finalised"))
LEGS_SPEC = FactSpec("tax_legs", "WTLS_ID", ("Finalised",))
BONUS_SPEC = FactSpec("bonus_bets", "BonusBetID", ("CreatedAt", "ClaimedAt"))


def _runs(days) -> list[tuple[date, date]]:
    """Consecutive runs of days as inclusive (first, last) pairs."""
    out: list[tuple[date, date]] = []
    for d in sorted(set(days)):
        if out and d == out[-1][1] + timedelta(days=1):
            out[-1] = (out[-1][0], d)
        else:
            out.append((d, d))
    return out


def day_filter(columns, days) -> Column:
    """Any of ``columns`` falls on one of ``days``, written as timestamp ranges.

    Ranges (``c >= first AND c < last + 1 day``) are pushed into the Parquet
    scan as row-group filters, unlike ``to_date(c) IN (...)``.
    """
    cond = None
    for c in columns:
        for first, last in _runs(days):
            lo = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
            hi = F.lit(f"{(last + timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
            term = (F.col(c) >= lo) & (F.col(c) < hi)
            cond = term if cond is None else (cond | term)
    return cond


def day_slice(df: DataFrame, columns, days) -> DataFrame:
    """Rows where any listed column falls on a wanted day, repeats kept."""
    return df.where(day_filter(columns, days))


def key_report(df: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or repeated, split into exact repeats and conflicts.

    Repeats are found on the key column alone; only their rows are compared.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("copies"))
    repeated = repeated.where(F.col("_key").isNull() | (F.col("copies") > 1))
    rows = df.select(F.col(key).alias("_own"), F.struct(*df.columns).alias("_row"))
    out = rows.join(repeated, F.col("_own").eqNullSafe(F.col("_key"))).groupBy(F.col("_key").alias(key), "copies").agg(
        F.count_distinct("_row").alias("distinct_rows"))
    reason = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("distinct_rows") == 1, "repeat")
        .otherwise("conflict")
    )
    return out.withColumn("reason", reason)


def key_versions(slice_df: DataFrame, key: str, keep_last_by: str | None = None) -> DataFrame:
    """Per key the number of different rows and one of them: the last to arrive by ``keep_last_by``, else any."""
    columns = [c for c in slice_df.columns if c != keep_last_by]
    row = F.struct(*columns)
    if keep_last_by:
        rows = slice_df.groupBy(*columns).agg(F.max(keep_last_by).alias("_arrival"))
        pick = F.max_by(row, "_arrival")
    else:
        rows, pick = slice_df.distinct(), F.any_value(row)
    return rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("versions"), pick.alias("_row"))


def split_versions(versions: DataFrame, key: str, keep_last: bool = False) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (one row per non-NULL key) and rejected keys.

    Identical repeats count once. By default a key with two different rows,
    or a NULL key, is rejected as a whole. With ``keep_last`` a conflicting key
    keeps its last arrival and is still reported; only NULL keys are dropped.
    """
    known, single = F.col("_key").isNotNull(), F.col("versions") == 1
    rejected = versions.where(~known | ~single).select(
        F.col("_key").alias(key), "versions", F.when(~known, "null_key").otherwise("conflict").alias("reason"))
    return versions.where(known if keep_last else known & single).select("_row.*"), rejected


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def with_partition(df: DataFrame, spec: FactSpec) -> DataFrame:
    return df.withColumn(PART, F.expr(f"{spec.key} div {spec.part_keys}"))


def key_layout(df: DataFrame, spec: FactSpec, pieces: int = PART_PIECES) -> DataFrame:
    """Bring the rows of each range of keys together before a partitioned write, so that a part gets few files.

    Adds ``_piece``, the range within the part. The ranges follow from the keys alone:
    ``repartitionByRange`` would first compute all rows once more to sample their keys.
    """
    piece = F.expr(f"{spec.key} div {max(1, spec.part_keys // pieces)}")
    return df.withColumn(PIECE, piece).repartition(PART, PIECE)


def read_copy(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """The analytics copy without its storage partition column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)


def adopt_copy(spark: SparkSession, rows: DataFrame, target: str, spec: FactSpec) -> DataFrame:
    """Store an existing replica as the partitioned analytics copy at ``target``."""
    key_layout(with_partition(rows, spec), spec).drop(PIECE).write.mode("overwrite").partitionBy(PART).parquet(target)
    return read_copy(spark, target, rows.columns)


def _swap_in(spark: SparkSession, staging: str, target: str, schema=None) -> None:
    if schema is None:
        schema = spark.read.parquet(staging).schema
    (
        spark.read.schema(schema).parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(target)
    )
    _touch(spark, posixpath.join(staging, DONE))


def finish_pending(spark: SparkSession, target: str) -> int:
    """Complete merges whose partitions were staged but not swapped in."""
    done = 0
    for run in list_dirs(spark, posixpath.join(target + "_staging")):
        if path_exists(spark, posixpath.join(run, READY)) and not path_exists(spark, posixpath.join(run, DONE)):
            _swap_in(spark, run, target)
            done += 1
    return done


@dataclass
class MergeResult:
    table: DataFrame
    report: DataFrame
    rejected: DataFrame


def merge_accepted(spark: SparkSession, target: str, accepted: DataFrame, spec: FactSpec, batches: int = 1) -> tuple[int, int]:
    """Put ``accepted`` rows in place of the stored ones with their keys; creates the copy when it is missing.

    ``_new`` numbers the rows from 1 in the order of their arrival; of one key the last row stays. Returns how
    many stored rows were replaced and how many keys were inserted, both counted while the rows are written.
    The rows of several ``batches`` are dealt out in as many times more pieces, so that no task sorts more than for one.
    """
    finish_pending(spark, target)
    rows = with_partition(accepted, spec)
    schema = rows.drop(NEW).schema
    exists = path_exists(spark, target)
    if exists:
        touched = [r[PART] for r in rows.select(PART).distinct().collect()]
        if not touched:
            return 0, 0
        current = spark.read.schema(schema).parquet(target).where(F.col(PART).isin(*touched))
        rows = current.withColumn(NEW, F.lit(0)).unionByName(rows)
    # Stored and incoming rows meet in the exchange that also orders them for the write, so each moves once.
    same_key = Window.partitionBy(PART, PIECE, spec.key)
    rows = key_layout(rows, spec, PART_PIECES * batches).withColumns({"_oldest": F.min(NEW).over(same_key), "_newest": F.max(NEW).over(same_key)})
    counts = Observation()
    rows = rows.observe(counts, F.count_if(F.expr(f"{NEW} = 0 AND _newest > 0")).alias("updated"),
                        F.count_if(F.expr(f"_oldest > 0 AND {NEW} = _newest")).alias("inserted"))
    merged = rows.where(f"{NEW} = _newest").drop(NEW, "_oldest", "_newest", PIECE)
    staging = posixpath.join(target + "_staging", uuid.uuid4().hex)
    merged.write.mode("overwrite").partitionBy(PART).parquet(staging if exists else target)
    if exists:
        _touch(spark, posixpath.join(staging, READY))
        _swap_in(spark, staging, target, schema)
        fs, path, _ = _fs(spark, staging)
        fs.delete(path, True)  # written above by this very merge
    return counts.get["updated"], counts.get["inserted"]


def keep_batch(batch: DataFrame, batch_id: int, run: str, spec: FactSpec, keep_last_by: str, quarantine: str | None = None) -> None:
    """Store the :func:`key_versions` of a batch in the folder ``run`` for :func:`merge_batches`; report its conflicts."""
    spark, path = batch.sparkSession, posixpath.join(run, f"{BATCH}={batch_id}")
    versions = key_versions(batch, spec.key, keep_last_by)
    versions.write.mode("overwrite").parquet(path)
    if quarantine:
        stored = spark.read.schema(versions.schema).parquet(path)
        split_versions(stored, spec.key, keep_last=True)[1].write.mode("append").parquet(quarantine)
    _touch(spark, posixpath.join(path, READY))


def merge_batches(spark: SparkSession, kept: str, target: str, spec: FactSpec, own: str | None = None) -> None:
    """Merge at once the complete batches of each run under ``kept`` that has not been merged yet.

    The caller's ``own`` run is removed afterwards; others are only marked.
    """
    for run in list_dirs(spark, kept):
        done = posixpath.join(run, DONE)
        batches = [b for b in list_dirs(spark, run) if path_exists(spark, posixpath.join(b, READY))]
        if batches and not path_exists(spark, done):
            order = F.col(BATCH).cast("long") + 1
            rows = spark.read.option("basePath", run).parquet(*batches).where("_key IS NOT NULL").select("_row.*", order.alias(NEW))
            merge_accepted(spark, target, rows, spec, len(batches))
            _touch(spark, done)
    if own:
        fs, path, _ = _fs(spark, own)
        fs.delete(path, True)


def upsert(spark: SparkSession, target: str, source_rows: DataFrame, spec: FactSpec,
           quarantine: str | None = None, keep_last_by: str | None = None) -> MergeResult:
    """Merge ``source_rows`` into the partitioned copy at ``target`` by key.

    Creates the copy when it is missing. Rejected keys (NULL or conflicting
    rows) leave the copy unchanged and are written to ``quarantine``.
    Returns the merged table, a one-row report (updated, inserted, affected,
    rejected) and the rejected keys.
    """
    columns = [c for c in source_rows.columns if c != keep_last_by]
    # Stage the incoming rows once: they are read several times below.
    versions = materialize(key_versions(source_rows, spec.key, keep_last_by), "merge-rows")
    accepted, rejected = split_versions(versions, spec.key, keep_last_by is not None)
    schema = with_partition(accepted, spec).schema
    if quarantine:
        rejected.write.mode("append").parquet(quarantine)

    updated, inserted = merge_accepted(spark, target, accepted.withColumn(NEW, F.lit(1)), spec)
    report = spark.createDataFrame([(updated, inserted, updated + inserted, rejected.count())],
                                   "updated bigint, inserted bigint, affected bigint, rejected bigint")
    return MergeResult(read_copy(spark, target, columns, schema), report, rejected)


def merge_report(source_rows: DataFrame, current: DataFrame, spec: FactSpec) -> DataFrame:
    """The report :func:`upsert` would give for merging ``source_rows`` into ``current``, from the keys alone."""
    versions = materialize(key_versions(source_rows, spec.key).select("_key", "versions"), "merge-keys")
    stored = current.select(F.col(spec.key).alias("_key")).join(versions, "_key", "left_semi").distinct()
    accepted = F.col("_key").isNotNull() & (F.col("versions") == 1)
    known = F.col("_stored").isNotNull()
    return versions.join(stored.withColumn("_stored", F.lit(True)), "_key", "left").agg(
        F.count_if(accepted & known).alias("updated"), F.count_if(accepted & ~known).alias("inserted"),
        F.count_if(accepted).alias("affected"), F.count_if(~accepted).alias("rejected"))


def incremental_load(spark: SparkSession, source: DataFrame, target: str, spec: FactSpec, days,
                     quarantine: str | None = None) -> MergeResult:
    """Slice the source on the window's days and merge the slice into the copy."""
    return upsert(spark, target, day_slice(source, spec.slice_columns, days), spec, quarantine)


def load_facts(spark: SparkSession, sources: dict[str, DataFrame], lake_dir: str, days,
               specs=(WAGERS_SPEC, LEGS_SPEC, BONUS_SPEC)) -> dict[str, MergeResult]:
    """The day-wise load of every fact: one slice over the whole window and one merge per fact."""
    results = {}
    for spec in specs:
        if spec.name in sources:
            results[spec.name] = incremental_load(
                spark, sources[spec.name], posixpath.join(lake_dir, spec.name), spec, days,
                posixpath.join(lake_dir, "quarantine", spec.name),
            )
    return results


def snapshot_load(spark: SparkSession, sources: dict[str, DataFrame], lake_dir: str) -> DataFrame:
    """Replace the copies of whole tables; returns the row count of each copy."""
    counts = []
    for name, df in sources.items():
        path = posixpath.join(lake_dir, name)
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
