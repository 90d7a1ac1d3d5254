"""Keeping the standing copies and histories right: the nightly run, repair, and comparison with the source.

Each job keeps its tables in the folder that
:func:`wagerlens.sources.tables.job_dir` gives. A copy that is missing there starts
from the stored replica. The ``*_SQL`` constants state the same results in plain
SQL (DuckDB dialect).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions.clock import Clock
from wagerlens.operators import reconcile as C
from wagerlens.operators.daily import daily_distinct_keys
from wagerlens.operators.history import updated_ratings
from wagerlens.plans.account_jobs import account_metrics
from wagerlens.plans.common import Tables, clock
from wagerlens.plans.daily_jobs import daily_summary
from wagerlens.plans.ledger_jobs import tax_ledger
from wagerlens.plans.pipeline import MONTH, by_month
from wagerlens.plans.review_jobs import RECONCILE_WAGERS_SQL
from wagerlens.sources import ingest as I
from wagerlens.sources.schemas import WAGER_COLUMNS
from wagerlens.sources.tables import job_dir, materialize, rebuild_table


def _standing_copy(spark: SparkSession, stored: DataFrame, path: str, spec: I.FactSpec) -> str:
    if not I.path_exists(spark, path):
        I.adopt_copy(spark, stored, path, spec)
    return path


def nightly_refresh(spark: SparkSession, base_dir: str, lake: str, c: Clock) -> DataFrame:
    """Merge the window's wagers and legs into the standing copies, then rebuild what follows from them.

    Ledger, daily summary and metrics read the merged copies and replace the
    previous ones. Returns ``table_name, rows, amount`` of all five tables.
    Running the same night again changes nothing, and what the source has lost
    stays in the copies.
    """
    t = Tables(spark, base_dir)
    merged = {}
    for name, source, stored, spec in (("wager_replica", t.wagers, t.wager_replica, I.WAGERS_SPEC),
                                       ("leg_replica", t.tax_legs, t.leg_replica, I.LEGS_SPEC)):
        path = _standing_copy(spark, stored, posixpath.join(lake, name), spec)
        merged[name] = I.incremental_load(spark, source, path, spec, c.load_window(), posixpath.join(lake, "quarantine", name)).table
    t.wagers, t.tax_legs = merged["wager_replica"], merged["leg_replica"]

    def totals(amount: str) -> list[Column]:
        return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias("amount")]

    stored = {}

    def store(name: str, df: DataFrame, amount: str, month_of: str | None = None) -> DataFrame:
        path = posixpath.join(lake, name)
        stored[name] = Observation()  # sums while the rows are written, so that they need not be read again
        df = df.observe(stored[name], *totals(amount))
        return rebuild_table(by_month(df, month_of), path, [MONTH]).drop(MONTH) if month_of else rebuild_table(df, path)

    store("tax_ledger", tax_ledger(t), "Turnover", "TransactionDate")
    summary = store("daily_summary", daily_summary(t.wagers, t.tax_legs, c.now_local), "turnover_amount", "transaction_date")
    store("account_metrics", account_metrics(t, c, summary), "turnover_amount_lifetime")
    out = spark.createDataFrame([(name, seen.get["rows"], seen.get["amount"]) for name, seen in stored.items()],
                                "table_name string, rows bigint, amount decimal(38,4)")
    for name, table in merged.items():
        out = out.unionByName(table.agg(*totals("TotalAmount")).select(F.lit(name).alias("table_name"), "rows", "amount"))
    return out


def nightly_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole night, from the merge of new wagers and legs to the metrics table."""
    return nightly_refresh(spark, base_dir, job_dir(spark, "nightly"), clock(spark))


def replica_repair(spark: SparkSession, base_dir: str, lake: str, days: list | None = None) -> DataFrame:
    """Merge every source wager of the settlement days on which the standing replica disagrees; report these days.

    ``days`` names others to merge instead.

    ``day, source_metric, target_before, target_after, repaired``: distinct keys
    settled on the day in the source, and in the replica before and after. A day
    on which the source has lost rows stays unrepaired, as the replica keeps them.
    """
    t = Tables(spark, base_dir)
    key, day = I.WAGERS_SPEC.key, "Finalised"
    path = _standing_copy(spark, t.wager_replica, posixpath.join(lake, "wager_replica"), I.WAGERS_SPEC)
    replica = I.read_copy(spark, path, t.wagers.columns)
    before = materialize(daily_distinct_keys(replica, day, key, "before"), "replica-days")
    source = materialize(daily_distinct_keys(t.wagers, day, key, "source"), "source-days")
    if days is None:
        suspect = C.compare_counts(source.withColumnRenamed("source", "metric"), before.withColumnRenamed("before", "metric"))
        days = [r["day"] for r in suspect.where("day IS NOT NULL").select("day").collect()]  # days since the first wager at most
    if days:
        merged = I.incremental_load(spark, t.wagers, path, I.WAGERS_SPEC, days, posixpath.join(lake, "quarantine", "wager_replica"))
        replica = merged.table
    after = daily_distinct_keys(replica, day, key, "after")
    both = source.join(before, "day", "full").join(after, "day", "full")
    counts = both.select("day", *(F.coalesce(c, F.lit(0)).alias(n) for c, n in (
        ("source", "source_metric"), ("before", "target_before"), ("after", "target_after"))))
    return counts.withColumn("repaired", F.col("target_after") == F.col("source_metric")).where(
        "source_metric != target_before OR NOT repaired")


def replica_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the standing wager replica day by day and report what still differs."""
    return replica_repair(spark, base_dir, job_dir(spark, "repair"))


def rating_history_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The client-rating history brought up to date with today's accounts, stored in place of the previous one."""
    t = Tables(spark, base_dir)
    path = posixpath.join(job_dir(spark, "ratings"), "rating_history")
    history = spark.read.parquet(path) if I.path_exists(spark, path) else t.rating_history
    # The stored history is read and replaced by one job, so its successor is complete before it goes.
    return rebuild_table(materialize(updated_ratings(history, t.accounts, clock(spark).as_of), "rating-history"), path)


def reconcile_wager_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wager that the source and the replica hold differently, with the changed columns."""
    t = Tables(spark, base_dir)
    return C.compare_values(t.wagers, t.wager_replica, I.WAGERS_SPEC.key)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), used as test oracles.

REPLICA_REPAIR_SQL = f"""
WITH suspect AS (SELECT day FROM ({RECONCILE_WAGERS_SQL})),
slice AS (SELECT DISTINCT * FROM wagers WHERE CAST(Finalised AS DATE) IN (SELECT day FROM suspect)
  OR CAST(TransactionDate AS DATE) IN (SELECT day FROM suspect)),
accepted AS (SELECT * FROM slice WHERE BetAndReturnsID IN (SELECT BetAndReturnsID FROM slice GROUP BY 1 HAVING COUNT(*) = 1)),
merged AS (SELECT * FROM wager_replica WHERE BetAndReturnsID NOT IN (SELECT BetAndReturnsID FROM accepted) UNION ALL SELECT * FROM accepted),
counts AS (
  SELECT CAST(Finalised AS DATE) AS day, COUNT(DISTINCT CASE WHEN side = 's' THEN id END) AS source_metric,
    COUNT(DISTINCT CASE WHEN side = 'b' THEN id END) AS target_before, COUNT(DISTINCT CASE WHEN side = 'a' THEN id END) AS target_after
  FROM (SELECT 's' AS side, BetAndReturnsID AS id, Finalised FROM wagers UNION ALL SELECT 'b', BetAndReturnsID, Finalised FROM wager_replica
    UNION ALL SELECT 'a', BetAndReturnsID, Finalised FROM merged) GROUP BY 1
)
SELECT *, target_after = source_metric AS repaired FROM counts WHERE source_metric <> target_before OR source_metric <> target_after
"""

RATING_HISTORY_UPDATE_SQL = """
WITH h AS (SELECT DISTINCT * FROM rating_history),
latest AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY scd_version DESC) = 1),
changed AS (
  SELECT a.AccountID, a.ClientRating, a.DateOpened, COALESCE(l.scd_version, 0) AS version
  FROM accounts a LEFT JOIN latest l ON l.account_id = a.AccountID
  WHERE a.ClientRating IS NOT NULL AND NOT (l.account_id IS NOT NULL AND l.scd_end IS NULL AND l.client_rating = a.ClientRating)
)
SELECT h.account_id, h.scd_version, h.client_rating, h.account_opened_date, h.scd_start,
  CASE WHEN c.AccountID IS NOT NULL AND (h.scd_end IS NULL OR h.scd_end > DATE '2024-07-01') THEN DATE '2024-07-01' ELSE h.scd_end END AS scd_end
FROM h LEFT JOIN changed c ON c.AccountID = h.account_id AND c.version = h.scd_version
UNION ALL
SELECT AccountID, CAST(version + 1 AS INTEGER), ClientRating, CAST(DateOpened AS DATE), DATE '2024-07-01', NULL FROM changed
"""


def _changed_columns() -> str:
    return ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in WAGER_COLUMNS)


RECONCILE_WAGER_VALUES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (BetAndReturnsID) *, COUNT(*) OVER (PARTITION BY BetAndReturnsID) AS n FROM wagers),
t AS (SELECT DISTINCT ON (BetAndReturnsID) *, COUNT(*) OVER (PARTITION BY BetAndReturnsID) AS n FROM wager_replica),
j AS (SELECT COALESCE(s.BetAndReturnsID, t.BetAndReturnsID) AS BetAndReturnsID, COALESCE(s.n, 0) AS source_rows, COALESCE(t.n, 0) AS target_rows,
  CASE WHEN s.n IS NULL OR t.n IS NULL THEN CAST([] AS VARCHAR[]) ELSE [x FOR x IN [{_changed_columns()}] IF x IS NOT NULL] END AS changed_columns
  FROM s FULL JOIN t ON s.BetAndReturnsID = t.BetAndReturnsID)
SELECT * FROM j WHERE source_rows <> target_rows OR len(changed_columns) > 0
"""
