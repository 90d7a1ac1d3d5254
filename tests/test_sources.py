"""Readers and writers: declared schemas, views, rewrites, JDBC option checks."""

from __future__ import annotations

import os
import posixpath

import pytest

from wagerlens.sources import tables as T
from wagerlens.sources.schemas import SCHEMAS


def test_sources_read_with_declared_schemas(spark, odd):
    for name, schema in SCHEMAS.items():
        if os.path.exists(os.path.join(odd, f"{name}.parquet")):
            df = T.read_table(spark, odd, name)
            assert df.schema == schema, name
            assert df.count() >= 0


def test_views_and_catalog_reads(spark, odd):
    df = T.read_table(spark, odd, "status_codes")
    view = T.publish_view(df, "status_codes_view")
    assert T.table_scan(spark, "status_codes_view").count() == view.count() == df.count()


def test_rebuild_replaces_contents(spark, scratch):
    path = posixpath.join(scratch, "rebuild-example")
    T.rebuild_table(spark.range(5), path)
    assert T.rebuild_table(spark.range(3), path).count() == 3


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        T.jdbc_scan(spark, "jdbc:unused://host/db", "t", partition_column="id", num_partitions=4)


def test_new_run_dirs_are_fresh(spark):
    assert T.new_run_dir(spark, "x") != T.new_run_dir(spark, "x")
    assert T.new_run_dir(spark, "x").startswith(T.lake_root(spark))
