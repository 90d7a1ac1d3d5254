"""Replication jobs: snapshot copies, day slices, keyed merges and key checks.

Each job keeps its tables in the folder that
:func:`wagerlens.sources.tables.job_dir` gives: a standing one that scheduled
runs update, or a fresh one for each run, which starts from the stored replica.
The ``*_SQL`` constants state the expected results in plain SQL (DuckDB
dialect) and serve as test oracles.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.sources import ingest as I
from wagerlens.sources.schemas import WAGER_COLUMNS
from wagerlens.sources.tables import job_dir
from wagerlens.plans.common import Tables, clock

SNAPSHOT_TABLES = ("accounts", "bet_type_codes", "status_codes", "rating_history", "affiliate_spans", "recommendations")


def wager_window_merge(spark: SparkSession, base_dir: str, lake: str, days=None) -> I.MergeResult:
    """Adopt the stored replica as the analytics copy and merge the window into it."""
    t = Tables(spark, base_dir)
    target = posixpath.join(lake, "wager_replica")
    if not I.path_exists(spark, target):
        I.adopt_copy(spark, t.wager_replica, target, I.WAGERS_SPEC)
    days = clock(spark).load_window() if days is None else days
    return I.incremental_load(spark, t.wagers, target, I.WAGERS_SPEC, days, posixpath.join(lake, "quarantine", "wagers"))


def incremental_wager_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica after merging the window's source wagers."""
    return wager_window_merge(spark, base_dir, job_dir(spark, "wager-upsert")).table


def merge_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updated, inserted, affected and rejected key counts of merging the window, without writing the merge."""
    t = Tables(spark, base_dir)
    rows = I.day_slice(t.wagers, I.WAGERS_SPEC.slice_columns, clock(spark).load_window())
    return I.merge_report(rows, t.wager_replica, I.WAGERS_SPEC)


def incremental_leg_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day-wise load of settled legs into a new analytics copy."""
    lake = job_dir(spark, "leg-load")
    t = Tables(spark, base_dir)
    return I.incremental_load(spark, t.tax_legs, posixpath.join(lake, "tax_legs"), I.LEGS_SPEC,
                              clock(spark).load_window(), posixpath.join(lake, "quarantine", "tax_legs")).table


def incremental_bonus_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day-wise load of bonus bets created or claimed in the window."""
    lake = job_dir(spark, "bonus-load")
    t = Tables(spark, base_dir)
    return I.incremental_load(spark, t.bonus_bets, posixpath.join(lake, "bonus_bets"), I.BONUS_SPEC,
                              clock(spark).load_window(), posixpath.join(lake, "quarantine", "bonus_bets")).table


def replica_day_slice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window's source wager rows, written to the staging table."""
    lake = job_dir(spark, "wager-slice")
    path = posixpath.join(lake, "staging", "wagers")
    rows = I.day_slice(Tables(spark, base_dir).wagers, I.WAGERS_SPEC.slice_columns, clock(spark).load_window())
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*WAGER_COLUMNS)


def snapshot_dimensions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full copies of the dimensions, histories and recommendations."""
    t = Tables(spark, base_dir)
    lake = job_dir(spark, "snapshot")
    return I.snapshot_load(spark, {name: getattr(t, name) for name in SNAPSHOT_TABLES}, lake)


def wager_key_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source wager keys that are NULL or repeated."""
    return I.key_report(Tables(spark, base_dir).wagers, "BetAndReturnsID")


# ---------------------------------------------------------------------------
# The expected results in plain SQL (DuckDB dialect), used as test oracles.

_WINDOW = """(CAST(TransactionDate AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01')
   OR CAST(Finalised AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01'))"""

_MERGE_SQL = f"""
WITH slice AS (SELECT DISTINCT * FROM wagers WHERE {_WINDOW}),
versions AS (SELECT BetAndReturnsID, COUNT(*) AS n FROM slice GROUP BY BetAndReturnsID),
accepted AS (SELECT s.* FROM slice s JOIN versions v USING (BetAndReturnsID) WHERE v.n = 1),
merged AS (
  SELECT * FROM wager_replica WHERE BetAndReturnsID NOT IN (SELECT BetAndReturnsID FROM accepted)
  UNION ALL SELECT * FROM accepted
)
"""

INCREMENTAL_WAGER_UPSERT_SQL = _MERGE_SQL + "SELECT * FROM merged\n"

MERGE_REPORT_SQL = _MERGE_SQL + """
SELECT
  (SELECT COUNT(*) FROM accepted WHERE BetAndReturnsID IN (SELECT BetAndReturnsID FROM wager_replica)) AS updated,
  (SELECT COUNT(*) FROM accepted WHERE BetAndReturnsID NOT IN (SELECT BetAndReturnsID FROM wager_replica)) AS inserted,
  (SELECT COUNT(*) FROM accepted) AS affected,
  (SELECT COUNT(*) FROM versions WHERE n > 1 OR BetAndReturnsID IS NULL) AS rejected
"""

INCREMENTAL_LEG_LOAD_SQL = """
SELECT * FROM tax_legs WHERE CAST(Finalised AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01')
"""

INCREMENTAL_BONUS_LOAD_SQL = """
SELECT * FROM bonus_bets
WHERE CAST(CreatedAt AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01')
   OR CAST(ClaimedAt AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01')
"""

REPLICA_DAY_SLICE_SQL = f"SELECT * FROM wagers WHERE {_WINDOW}\n"

SNAPSHOT_DIMENSIONS_SQL = """
SELECT 'accounts' AS table_name, COUNT(*) AS rows FROM accounts
UNION ALL SELECT 'bet_type_codes', COUNT(*) FROM bet_type_codes
UNION ALL SELECT 'status_codes', COUNT(*) FROM status_codes
UNION ALL SELECT 'rating_history', COUNT(*) FROM rating_history
UNION ALL SELECT 'affiliate_spans', COUNT(*) FROM affiliate_spans
UNION ALL SELECT 'recommendations', COUNT(*) FROM recommendations
"""

WAGER_KEY_VALIDATION_SQL = """
WITH g AS (
  SELECT BetAndReturnsID, COUNT(*) AS copies FROM wagers GROUP BY BetAndReturnsID
), d AS (
  SELECT BetAndReturnsID, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM wagers) GROUP BY BetAndReturnsID
)
SELECT g.BetAndReturnsID, g.copies, d.distinct_rows,
  CASE WHEN g.BetAndReturnsID IS NULL THEN 'null_key' WHEN d.distinct_rows = 1 THEN 'repeat' ELSE 'conflict' END
    AS reason
FROM g JOIN d ON g.BetAndReturnsID IS NOT DISTINCT FROM d.BetAndReturnsID
WHERE g.BetAndReturnsID IS NULL OR g.copies > 1
"""


def fact_window_load(spark: SparkSession, base_dir: str, lake: str, days=None) -> DataFrame:
    """Load the window's rows of every fact into its analytics copy; one merge report row per fact.

    The wager copy starts from the stored replica; the leg and bonus copies
    are created by their first load.
    """
    t = Tables(spark, base_dir)
    target = posixpath.join(lake, "wagers")
    if not I.path_exists(spark, target):
        I.adopt_copy(spark, t.wager_replica, target, I.WAGERS_SPEC)
    days = clock(spark).load_window() if days is None else days
    results = I.load_facts(spark, {"wagers": t.wagers, "tax_legs": t.tax_legs, "bonus_bets": t.bonus_bets}, lake, days)
    reports = [r.report.select(F.lit(name).alias("table_name"), "*") for name, r in results.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def fact_window_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day-wise load of wagers, legs and bonus bets for the window, with per-fact merge counts."""
    return fact_window_load(spark, base_dir, job_dir(spark, "fact-load"))


FACT_WINDOW_LOAD_SQL = MERGE_REPORT_SQL.replace("SELECT\n  (SELECT COUNT(*) FROM accepted WHERE", "SELECT 'wagers' AS table_name,\n  (SELECT COUNT(*) FROM accepted WHERE", 1) + """
UNION ALL
SELECT 'tax_legs', 0, COUNT(*), COUNT(*), 0
FROM tax_legs WHERE CAST(Finalised AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01')
UNION ALL
SELECT 'bonus_bets', 0, COUNT(*), COUNT(*), 0
FROM bonus_bets WHERE CAST(CreatedAt AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01')
   OR CAST(ClaimedAt AS DATE) IN (DATE '2024-06-30', DATE '2024-07-01')
"""
