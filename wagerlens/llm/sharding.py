"""A reproducible shuffle into shards whose sizes differ by one row at most.

Rows are numbered, and a Feistel network permutes the numbers: the number is
split into two digits, and each round adds a keyed hash of one digit to the
other. The digits cover a few more numbers than there are rows; a number that
lands outside is permuted again until it is inside (cycle walking). Shard and
slot follow from the permuted number alone, so where any row went, and which
row is in any slot, can be computed without a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.order import running_total
from wagerlens.sources.tables import table_path

ROUNDS = 4


def permuted(number: str, count: int, seed: int = 0) -> Column:
    """The place of row ``number`` (from 0) in a shuffle of ``count`` rows."""
    high = max(1, math.isqrt(max(count, 1) - 1) + 1)
    low = max(1, -(-count // high))

    def once(x: str) -> str:
        return f"""aggregate(sequence(1, {ROUNDS}), {x}, (a, k) -> if(k % 2 = 1,
            pmod(a div {low} + pmod(xxhash64(a % {low}, k, {seed}L), {high}L), {high}L) * {low}L + a % {low},
            (a div {low}) * {low}L + pmod(a % {low} + pmod(xxhash64(a div {low}, k, {seed}L), {low}L), {low}L)))"""

    # Fewer than `high` numbers lie outside, so a walk of that length always ends inside; with more
    # rows than 16 * 16, one of over 16 steps has a chance below 1e-16.
    place = f"aggregate(sequence(1, {min(high, 16)}), {once(number)}, (w, i) -> if(w < {count}, w, {once('w')}))"
    return F.expr(f"transform(array({place}), p -> if(p < {count}, p, raise_error('cycle walk did not end')))[0]")


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    The same rows, shard count and seed give the same result however the
    table is stored. ``key`` names the columns that tell rows apart; rows equal
    in them, NULLs included, take neighbouring numbers in any order. Columns
    named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    count = docs.count()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*key).alias("position"), F.lit(1).alias("one"),
                       *(F.col(k).alias(f"key{i}") for i, k in enumerate(key)))
    numbered = running_total(rows, "position", "one", "number", count, ties=tuple(f"key{i}" for i in range(len(key))))
    placed = numbered.select("row", (F.col("number") - 1).alias("number")).withColumn("place", permuted("number", count, seed))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                         F.expr(f"place div {shards}").alias("slot"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(base_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffled_shards(docs, 40, key=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
