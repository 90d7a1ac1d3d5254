"""Connected components of a graph given as a table of links.

Alternates two steps until the links stop changing: every node passes the
smallest node it can see to its larger neighbours, then to its smaller ones.
Each step is a grouped minimum (combined before the shuffle) and a join on the
node, whose busiest keys adaptive execution can split, so one node with very
many links does not end up in one task. The number of rounds grows with the
logarithm of the longest chain; the links of every round are written to the
session's checkpoint folder, so lost executors never replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.sources.tables import materialize


def _to_larger(links: DataFrame) -> DataFrame:
    """Hand each node's smallest neighbour to its larger neighbours. Links run from ``hi`` to ``lo``."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("least"))
    least = least.select(F.col("hi").alias("lo"), F.least("hi", "least").alias("least"))
    return links.join(least, "lo").select("hi", F.col("least").alias("lo")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Hand each node's smallest neighbour to its other smaller neighbours."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), "least")
    return moved.unionByName(least).select("hi", F.col("least").alias("lo")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link to another; ``component`` is its smallest node.

    ``links`` has two columns of one type, in any order and with repeats.
    Links with a NULL end and links from a node to itself are ignored, so a
    node that has no others is absent from the result.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                        "component-links")
    before, now = None, _digest(links)
    while now != before:
        links = materialize(_to_larger(links), "component-links")
        links = materialize(_to_smaller(links), "component-links")
        before, now = now, _digest(links)
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
