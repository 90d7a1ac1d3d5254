"""The derived-table rebuild writes every table and each matches its own job."""

from __future__ import annotations

import posixpath

from tests.oracle import assert_same
from wagerlens.plans import daily_jobs, ledger_jobs, review_jobs
from wagerlens.plans.common import clock
from wagerlens.plans.pipeline import (
    MONTH,
    daily_summary_table_job,
    publish_recommendation_feed,
    rebuild_derived_tables,
)
from wagerlens.sources.tables import new_run_dir


def test_rebuild_writes_all_tables(spark, odd):
    lake = new_run_dir(spark, "rebuild-test")
    counts = {r.table_name: r.rows for r in rebuild_derived_tables(spark, odd, lake, clock(spark)).collect()}
    assert set(counts) == {"tax_ledger", "daily_summary", "account_metrics", "graph_nodes", "graph_edges",
                           "recommendation_api"}
    assert counts["tax_ledger"] == ledger_jobs.tax_ledger_job(spark, odd).count()
    assert counts["daily_summary"] == daily_jobs.daily_summary_job(spark, odd).count()
    assert counts["graph_edges"] == review_jobs.graph_edges_job(spark, odd).count()
    stored = spark.read.parquet(posixpath.join(lake, "daily_summary")).drop(MONTH)
    fresh = daily_jobs.daily_summary_job(spark, odd)
    assert stored.select(*fresh.columns).exceptAll(fresh).count() == 0


def test_feed_table_is_replaced(spark, odd):
    lake = new_run_dir(spark, "feed-test")
    first = publish_recommendation_feed(spark, odd, lake, clock(spark)).count()
    second = publish_recommendation_feed(spark, odd, lake, clock(spark)).count()
    assert first == second == review_jobs.recommendation_feed_job(spark, odd).count()


def test_rebuild_counts_match_sql(spark, odd):
    from tests.oracle import assert_same
    from wagerlens.plans.pipeline import REBUILD_DERIVED_TABLES_SQL, rebuild_derived_tables_job
    assert_same(rebuild_derived_tables_job(spark, odd), odd, REBUILD_DERIVED_TABLES_SQL)


def test_stored_daily_summary_matches_sql(spark, odd):
    stored = daily_summary_table_job(spark, odd)
    assert stored.columns == daily_jobs.daily_summary_job(spark, odd).columns
    assert_same(stored, odd, daily_jobs.DAILY_SUMMARY_SQL)
