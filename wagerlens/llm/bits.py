"""Bit fields built by Spark: sets of small numbers that every task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in one part of a field, as Spark's bitmap functions build it.
PART = 32768


def bit_field(places: DataFrame, size: int) -> bytearray:
    """``size`` bits with those set whose places ``places`` lists in its column ``bit``, from 0.

    Bit ``i`` is bit ``i % 8`` of byte ``i // 8``. The result is as large as ``size`` says,
    whatever the number of rows.
    """
    parts = places.groupBy(F.expr("bitmap_bucket_number(bit + 1)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit + 1))").alias("bits"))
    field = bytearray(PART // 8 * -(-size // PART))
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * PART // 8
        field[start:start + PART // 8] = row["bits"]
    return field
