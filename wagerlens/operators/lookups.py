"""Dimension lookups for fact rows.

Dimensions are joined by key; adaptive execution broadcasts those that it
measures small, such as the code lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def dimension_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left join of ``columns`` of ``dim`` on ``key``; every fact row is kept."""
    return fact.join(dim.select(key, *columns), key, "left")


def restricted_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: list[str], condition: Column) -> DataFrame:
    """Like :func:`dimension_lookup`, with ``condition`` on the dimension in the join.

    A dimension row failing the condition leaves the looked-up columns NULL
    and keeps the fact row.
    """
    return dimension_lookup(fact, dim.where(condition), key, columns)
