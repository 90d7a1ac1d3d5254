"""Spreading large keys over many tasks.

A single account can hold a large share of all wagers. Joins keyed on the
account would send all of its rows to one task, and adaptive execution leaves
several joins on one key alone. The helpers here find the *hot* keys, those with
more rows than an average task, and how many tasks each needs. They give each
hot row a salt derived from a row id and replicate the few dimension rows of the
hot keys once per salt value. Cold keys keep salt 0, so they cost nothing extra.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
#: Keys with this share of the rows are spread even when there are few tasks.
DEFAULT_MIN_SHARE = 0.01


def _shares(df: DataFrame, key: str, min_share: float) -> dict:
    """Keys holding at least ``min_share`` of the rows of ``df``, with their shares.

    One job over the key column: per-key counts (combined map-side), of which
    only the ``1 / min_share`` largest and the grand total reach the driver;
    no more keys than that can hold ``min_share`` each.
    """
    limit = int(1 / min_share) + 1
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc()).limit(limit).select(F.lit(False).alias("_total"), key, "_n")
    total = counts.agg(F.sum("_n").alias("_n")).select(
        F.lit(True).alias("_total"), F.lit(None).cast(df.schema[key].dataType).alias(key), "_n")
    rows = top.unionByName(total).collect()
    grand = next((r["_n"] for r in rows if r["_total"]), None) or 0
    return {r[key]: r["_n"] / grand for r in rows if not r["_total"] and r["_n"] >= grand * min_share}


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> list:
    """Keys holding at least ``min_share`` of the rows of ``df``."""
    return sorted(_shares(df, key, min_share))


def key_tasks(df: DataFrame, key: str) -> dict:
    """The hot keys of ``df`` and the number of tasks for each, a power of two.

    A task then holds no more of one key than an average task holds rows. All
    keys together need at most four times as many copies as there are tasks, or 200.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = _shares(df, key, min(DEFAULT_MIN_SHARE, 1 / tasks))
    return {k: 1 << (max(2, ceil(share * tasks)) - 1).bit_length() for k, share in shares.items()}


def _tasks(key: str, hot: dict) -> Column:
    """The number of tasks for the key of a row, 1 if it is not hot."""
    tasks = F.lit(1)
    for n in sorted(set(hot.values())):
        tasks = F.when(F.col(key).isin([k for k, m in hot.items() if m == n]), F.lit(n)).otherwise(tasks)
    return tasks


def salt_rows(df: DataFrame, key: str, hot: dict, row_id: str) -> DataFrame:
    """Add ``_salt``: a hash of ``row_id`` for rows of hot keys, else 0."""
    if not hot:
        return df.withColumn(SALT, F.lit(0))
    return df.withColumn(SALT, F.pmod(F.xxhash64(F.col(row_id)), _tasks(key, hot)).cast("int"))


def replicate_rows(df: DataFrame, key: str, hot: dict) -> DataFrame:
    """Add ``_salt``: one copy per salt value for hot keys, a single 0 otherwise."""
    if not hot:
        return df.withColumn(SALT, F.lit(0))
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), _tasks(key, hot) - 1)))
