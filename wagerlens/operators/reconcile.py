"""Reconciling a source table against its replica.

Distinct key counts per day are computed on each side (one partial
aggregation per side, keyed by day and key), matched with a null-safe full
outer join on the day, and only disagreeing days are kept. The drill-down
lists one day's keys on both sides.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.operators.daily import daily_distinct_keys
from wagerlens.sources.tables import materialize


def compare_counts(source: DataFrame, target: DataFrame, key: str = "day", metric: str = "metric") -> DataFrame:
    """Rows where the two sides' metrics differ or one side lacks the key."""
    s = source.select(F.col(key).alias("_s_key"), F.col(metric).alias("source_metric"))
    t = target.select(F.col(key).alias("_t_key"), F.col(metric).alias("target_metric"))
    j = s.join(t, s["_s_key"].eqNullSafe(t["_t_key"]), "full")
    out = j.select(
        F.coalesce("_s_key", "_t_key").alias(key),
        "source_metric",
        "target_metric",
        (F.col("source_metric") - F.col("target_metric")).alias("metric_diff"),
    )
    return out.where(F.col("metric_diff").isNull() | (F.col("metric_diff") != 0))


def newest_first(df: DataFrame, key: str = "day") -> DataFrame:
    return df.orderBy(F.col(key).desc_nulls_last())


def reconcile(source: DataFrame, target: DataFrame, ts: str, key: str) -> DataFrame:
    """Days of ``ts`` on which the distinct ``key`` counts differ, newest first."""
    s = daily_distinct_keys(source, ts, key, "metric")
    t = daily_distinct_keys(target, ts, key, "metric")
    return newest_first(compare_counts(s, t, "day", "metric"))


def reconcile_day(source: DataFrame, target: DataFrame, ts: str, key: str, on_day: date) -> DataFrame:
    """Both sides' keys on one day with their row counts and presence on the other side.

    The day filter is a timestamp range, so it reaches the Parquet scan.
    """
    start = F.lit(f"{on_day.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = start + F.expr("INTERVAL 1 DAY")

    def side(df: DataFrame, alias: str) -> DataFrame:
        rows = df.where((F.col(ts) >= start) & (F.col(ts) < end))
        return rows.groupBy(F.col(key).alias(f"_{alias}_key")).agg(F.count(F.lit(1)).alias(f"_{alias}_rows"))

    s, t = side(source, "s"), side(target, "t")
    j = s.join(t, s["_s_key"].eqNullSafe(t["_t_key"]), "full")
    src = j.where(F.col("_s_rows").isNotNull()).select(
        F.lit("source").alias("side"), F.col("_s_key").alias(key), F.col("_s_rows").alias("rows"),
        F.col("_t_rows").isNotNull().alias("in_other"),
    )
    tgt = j.where(F.col("_t_rows").isNotNull()).select(
        F.lit("target").alias("side"), F.col("_t_key").alias(key), F.col("_t_rows").alias("rows"),
        F.col("_s_rows").isNotNull().alias("in_other"),
    )
    return src.unionByName(tgt)


def _digests(rows: DataFrame, key: str, span: int) -> DataFrame:
    """``_key``, its range, and a checksum over all columns that tells NULLs apart."""
    columns = [F.col(c) for c in rows.columns]
    return rows.select(F.col(key).alias("_key"), F.floor(F.col(key) / span).alias("_range"),
                       F.xxhash64(*columns, *(c.isNull() for c in columns)).alias("_digest"))


def _differing(source: DataFrame, target: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` whose rows have other checksums or numbers on one side."""
    sides = source.withColumn("_side", F.lit(1)).unionByName(target.withColumn("_side", F.lit(-1)))
    # Sums of both halves of the checksum cancel out where the sides hold the same rows.
    sums = sides.groupBy(by).agg(
        F.sum("_side").alias("n"), F.sum(F.col("_side") * F.shiftright("_digest", 32)).alias("high"),
        F.sum(F.col("_side") * F.col("_digest").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    return sums.where("n != 0 OR high != 0 OR low != 0").select(by)


def compare_values(source: DataFrame, target: DataFrame, key: str, span: int = 10_000) -> DataFrame:
    """Keys on which two tables of the same columns disagree: ``key, source_rows, target_rows, changed_columns``.

    Checksums are first compared for ranges of ``span`` keys, which shuffles one
    row per range and task, then for the keys of ranges that differ. Only rows
    of differing keys are compared by value. Where a key has different rows on
    one side, its smallest row is compared.
    """
    s, t = _digests(source, key, span), _digests(target, key, span)
    ranges = materialize(_differing(s, t, "_range"), "differing-ranges")
    keys = materialize(_differing(s.join(ranges, "_range", "left_semi"), t.join(ranges, "_range", "left_semi"), "_key"), "differing-keys")

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.join(keys, F.col(key) == F.col("_key"), "left_semi")
        return rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.min(F.struct(*source.columns)).alias(name))

    both = side(source, "source").join(side(target, "target"), "_key", "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"target.{c}")), c) for c in source.columns)))
    known = F.col("source").isNotNull() & F.col("target").isNotNull()
    out = both.select(F.col("_key").alias(key), *(F.coalesce(f"{n}_rows", F.lit(0)).alias(f"{n}_rows") for n in ("source", "target")),
                      F.when(known, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where("source_rows != target_rows OR size(changed_columns) > 0")
