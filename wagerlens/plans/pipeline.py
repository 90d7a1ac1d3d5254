"""Rebuild every derived table from the current replicas, in dependency order.

ledger -> daily summary -> account metrics -> graph tables -> feed. Each
table is written to the lake (partitioned by month where it has a date) and
the next stage reads the stored table, which cuts the lineage between
stages and lets a failed run restart from the last stored stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions.clock import Clock
from wagerlens.operators import feed as FD
from wagerlens.operators import graph as G
from wagerlens.plans.account_jobs import account_metrics
from wagerlens.plans.common import Tables, clock
from wagerlens.plans.daily_jobs import DAILY_SUMMARY_SQL, daily_summary
from wagerlens.plans.ledger_jobs import TAX_LEDGER_SQL, tax_ledger
from wagerlens.plans.review_jobs import GRAPH_EDGES_SQL, RECOMMENDATION_FEED_SQL, SHARED_IP_GRAPH_SQL
from wagerlens.sources.tables import job_dir, rebuild_table

MONTH = "month"


def by_month(df: DataFrame, date_col: str) -> DataFrame:
    """``df`` with the month of ``date_col``, by which stored tables are partitioned."""
    return df.withColumn(MONTH, F.date_format(F.col(date_col), "yyyy-MM"))


def rebuild_derived_tables(spark: SparkSession, base_dir: str, lake: str, c: Clock) -> DataFrame:
    """Write all derived tables under ``lake``; returns each table's row count."""
    t = Tables(spark, base_dir)
    paths = {}

    def store(name: str, df: DataFrame, month_of: str | None = None) -> DataFrame:
        path = posixpath.join(lake, name)
        paths[name] = path
        if month_of:
            return rebuild_table(by_month(df, month_of), path, [MONTH]).drop(MONTH)
        return rebuild_table(df, path)

    store("tax_ledger", tax_ledger(t), "TransactionDate")
    summary = store("daily_summary", daily_summary(t.wagers, t.tax_legs, c.now_local), "transaction_date")
    store("account_metrics", account_metrics(t, c, summary))
    nodes, edges = G.shared_ip_graph(t.tax_legs)
    store("graph_nodes", nodes)
    store("graph_edges", edges)
    store("recommendation_api", FD.recommendation_feed(t.recommendations, c.now_utc))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, path in paths.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def rebuild_derived_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every derived table in the job's folder; returns each table's row count."""
    return rebuild_derived_tables(spark, base_dir, job_dir(spark, "derived"), clock(spark))


def daily_summary_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily summary table by month (written in place of the last one, then read back)."""
    t = Tables(spark, base_dir)
    summary = daily_summary(t.wagers, t.tax_legs, clock(spark).now_local)
    path = posixpath.join(job_dir(spark, "daily-summary"), "daily_summary")
    return rebuild_table(by_month(summary, "transaction_date"), path, [MONTH]).drop(MONTH)


def publish_recommendation_feed(spark: SparkSession, base_dir: str, lake: str, c: Clock) -> DataFrame:
    """Write the API table in place of the previous one and return it."""
    feed = FD.recommendation_feed(Tables(spark, base_dir).recommendations, c.now_utc)
    return rebuild_table(feed, posixpath.join(lake, "recommendation_api"))


def recommendation_feed_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored API table (written, then read back)."""
    return publish_recommendation_feed(spark, base_dir, job_dir(spark, "feed"), clock(spark))


def _rebuild_counts_sql() -> str:
    parts = [
        ("tax_ledger", TAX_LEDGER_SQL),
        ("daily_summary", DAILY_SUMMARY_SQL),
        ("account_metrics", "SELECT AccountID FROM accounts WHERE AccountID > 1000"),
        ("graph_nodes", SHARED_IP_GRAPH_SQL),
        ("graph_edges", GRAPH_EDGES_SQL),
        ("recommendation_api", RECOMMENDATION_FEED_SQL),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM ({sql})" for name, sql in parts)


# Row counts of the rebuilt tables, each stated by its own statement.
REBUILD_DERIVED_TABLES_SQL = _rebuild_counts_sql()
