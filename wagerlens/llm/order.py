"""Running totals and row numbers over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

#: Rows that are summed in one window, about.
ROWS_AT_ONCE = 1000


def running_total(rows: DataFrame, position: str, value: str, name: str, count: int, by: str | None = None,
                  ties: tuple[str | Column, ...] = ()) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each row, in order of ``position``.

    ``position`` is a 64-bit number spread over its whole range, such as a hash.
    Its leading bits cut the order into pieces, so no window holds a whole
    group of ``by`` or the table: pieces are summed first, and each row adds
    what its piece holds before it. ``count`` is the number of rows, ``ties``
    order those of equal position.
    """
    bits = max(1, (count // ROWS_AT_ONCE).bit_length())
    rows = rows.withColumn("_piece", F.shiftright(position, 64 - bits)).withColumn("_by", F.xxhash64(by) if by else F.lit(0))
    before = W.partitionBy("_by").orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    pieces = rows.groupBy("_by", "_piece").agg(F.sum(value).alias("_sum")).select(
        "_by", "_piece", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = W.partitionBy("_by", "_piece").orderBy(position, *ties).rowsBetween(W.unboundedPreceding, 0)
    return rows.join(pieces, ["_by", "_piece"]).withColumn(
        name, F.col("_before") + F.sum(value).over(within)).drop("_by", "_piece", "_before")
