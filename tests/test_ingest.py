"""Replication jobs against SQL, and the laws of the keyed merge."""

from __future__ import annotations

import datetime as dt
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wagerlens.plans import ingest_jobs as J
from wagerlens.sources import ingest as I
from wagerlens.sources.schemas import WAGER_COLUMNS
from wagerlens.sources.tables import JOBS_SETTING, new_run_dir, read_table

CASES = [
    (J.incremental_wager_upsert_job, J.INCREMENTAL_WAGER_UPSERT_SQL),
    (J.merge_report_job, J.MERGE_REPORT_SQL),
    (J.incremental_leg_load_job, J.INCREMENTAL_LEG_LOAD_SQL),
    (J.incremental_bonus_load_job, J.INCREMENTAL_BONUS_LOAD_SQL),
    (J.replica_day_slice_job, J.REPLICA_DAY_SLICE_SQL),
    (J.snapshot_dimensions_job, J.SNAPSHOT_DIMENSIONS_SQL),
    (J.wager_key_validation_job, J.WAGER_KEY_VALIDATION_SQL),
    (J.fact_window_load_job, J.FACT_WINDOW_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_matches_sql(spark, request, sample, job, sql):
    base = request.getfixturevalue(sample)
    assert_same(job(spark, base), base, sql)


def _rows(df):
    return sorted(map(tuple, df.select(*WAGER_COLUMNS).collect()), key=repr)


def test_merge_is_idempotent_and_day_by_day(spark, odd):
    lake = new_run_dir(spark, "merge-laws")
    once = J.wager_window_merge(spark, odd, posixpath.join(lake, "a")).table
    first = _rows(once)
    twice = J.wager_window_merge(spark, odd, posixpath.join(lake, "a")).table
    assert _rows(twice) == first
    days = (dt.date(2024, 6, 30), dt.date(2024, 7, 1))
    J.wager_window_merge(spark, odd, posixpath.join(lake, "b"), days=days[:1])
    stepwise = J.wager_window_merge(spark, odd, posixpath.join(lake, "b"), days=days[1:]).table
    assert _rows(stepwise) == first


def test_upsert_small_example(spark, scratch):
    spec = I.FactSpec("t", "k", ("ts",))
    target = posixpath.join(scratch, "upsert-example")
    ts = dt.datetime(2024, 1, 1)
    schema = "k bigint, v string, ts timestamp_ntz"
    I.upsert(spark, target, spark.createDataFrame([(1, "a", ts), (2, "b", ts)], schema), spec)
    result = I.upsert(spark, target, spark.createDataFrame(
        [(2, "c", ts), (3, "d", ts), (3, "d", ts), (4, "x", ts), (4, "y", ts), (None, "n", ts)], schema), spec)
    got = sorted((r.k, r.v) for r in result.table.collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    report = result.report.first()
    assert (report.updated, report.inserted, report.affected, report.rejected) == (1, 1, 2, 2)


def test_interrupted_swap_is_completed(spark, scratch):
    spec = I.FactSpec("t", "k", ("ts",))
    target = posixpath.join(scratch, "upsert-resume")
    ts = dt.datetime(2024, 1, 1)
    schema = "k bigint, v string, ts timestamp_ntz"
    I.upsert(spark, target, spark.createDataFrame([(1, "a", ts)], schema), spec)
    # Stage a merge by hand and stop before swapping it in.
    staged = I.with_partition(spark.createDataFrame([(1, "z", ts)], schema), spec)
    staging = posixpath.join(target + "_staging", "manual")
    staged.write.mode("overwrite").partitionBy(I.PART).parquet(staging)
    I._touch(spark, posixpath.join(staging, I.READY))
    assert I.finish_pending(spark, target) == 1
    assert [r.v for r in I.read_copy(spark, target, ["k", "v", "ts"]).collect()] == ["z"]


def test_slice_filter_reaches_scan(spark, sf001):
    wagers = read_table(spark, sf001, "wagers")
    plan = I.day_slice(wagers, ("TransactionDate", "Finalised"), [dt.date(2024, 6, 30)])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "TransactionDate" in plan.split("PushedFilters")[1]


def test_key_appears_once_when_its_dates_change(spark, scratch):
    spec = I.FactSpec("t", "k", ("ts",), part_keys=10)
    target = posixpath.join(scratch, "moved")
    schema = "k bigint, v string, ts timestamp_ntz"
    days = [dt.datetime(2024, month, 5) for month in (1, 2, 3)]
    I.upsert(spark, target, spark.createDataFrame([(1, "a", days[0]), (2, "b", days[1]), (30, "c", None)], schema), spec)
    out = I.upsert(spark, target, spark.createDataFrame([(1, "moved", days[2]), (31, "d", None)], schema), spec)
    assert sorted((r.k, r.v) for r in out.table.collect()) == [(1, "moved"), (2, "b"), (30, "c"), (31, "d")]
    assert tuple(out.report.first()) == (1, 1, 2, 0)


def test_merge_leaves_other_parts_alone(spark, scratch):
    spec = I.FactSpec("t", "k", ("ts",), part_keys=10)
    target = posixpath.join(scratch, "parts")
    I.upsert(spark, target, spark.range(50).selectExpr("id AS k", "'a' AS v"), spec)
    before = {r[0] for r in spark.read.parquet(target).where("_part != 2").selectExpr("_metadata.file_path").distinct().collect()}
    I.upsert(spark, target, spark.createDataFrame([(25, "b")], "k bigint, v string"), spec)
    after = {r[0] for r in spark.read.parquet(target).where("_part != 2").selectExpr("_metadata.file_path").distinct().collect()}
    assert before == after and spark.read.parquet(target).where("v = 'b'").count() == 1


def test_last_arrival_wins_even_if_it_repeats_an_earlier_row(spark, scratch):
    spec = I.FactSpec("t", "k", ("ts",))
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "a", 3)], "k bigint, v string, n int")
    out = I.upsert(spark, posixpath.join(scratch, "arrivals"), rows, spec, keep_last_by="n")
    assert [(r.k, r.v) for r in out.table.collect()] == [(1, "a")]
    assert [(r.k, r.versions) for r in out.rejected.collect()] == [(1, 2)]


def test_scheduled_merges_update_one_table(spark, scratch, odd):
    spark.conf.set(JOBS_SETTING, f"{scratch}/standing")
    try:
        first = _rows(J.incremental_wager_upsert_job(spark, odd))
        again = J.incremental_wager_upsert_job(spark, odd)
        assert _rows(again) == first
        assert all("/standing/wager-upsert/" in path for path in again.inputFiles())
    finally:
        spark.conf.unset(JOBS_SETTING)


def test_report_without_a_merge_equals_the_merge(spark, scratch):
    # Made-up keys: 1 is stored, 2 is new and repeated, 3 conflicts, and one is missing.
    spec = I.FactSpec("facts", "id", ("at",))
    stored = spark.createDataFrame([(1, "a"), (9, "z")], "id long, value string")
    rows = spark.createDataFrame([(1, "b"), (2, "c"), (2, "c"), (3, "d"), (3, "e"), (None, "f")], "id long, value string")
    I.adopt_copy(spark, stored, f"{scratch}/reported", spec)
    report = I.merge_report(rows, stored, spec).first()
    assert report == I.upsert(spark, f"{scratch}/reported", rows, spec).report.first()
    assert tuple(report) == (1, 1, 2, 2)


def test_report_counts_every_replaced_row(spark, scratch):
    """Stored keys that repeat count once for each stored row, and an empty merge counts nothing."""
    spec = I.FactSpec("t", "k", ("ts",), part_keys=10)
    target = posixpath.join(scratch, "counted")
    I.adopt_copy(spark, spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], "k bigint, v string"), target, spec)
    rows = spark.createDataFrame([(1, "c"), (3, "d"), (40, "e")], "k bigint, v string")
    out = I.upsert(spark, target, rows, spec)
    assert tuple(out.report.first()) == (2, 2, 4, 0)
    assert sorted(map(tuple, out.table.collect()), key=repr) == [(1, "c"), (2, "b"), (3, "d"), (40, "e"), (None, "n")]
    assert tuple(I.upsert(spark, target, rows.limit(0), spec).report.first()) == (0, 0, 0, 0)
    assert tuple(I.upsert(spark, posixpath.join(scratch, "nothing"), rows.limit(0), spec).report.first()) == (0, 0, 0, 0)


def test_stream_merges_once_per_run_and_after_a_stop(spark, scratch, sf0001, monkeypatch):
    """Made-up versions of two wagers: the last file wins, also if the first run stops before its merge."""
    from wagerlens.streaming.wager_ingest import ingest_wager_stream
    lake = posixpath.join(scratch, "stream-runs")
    inbox, target, checkpoint, quarantine = (posixpath.join(lake, x) for x in ("inbox", "copy", "progress", "bad"))
    replica = read_table(spark, sf0001, "wager_replica")
    two = replica.orderBy("BetAndReturnsID").limit(2).localCheckpoint()
    merge, merges = I.merge_accepted, []

    def arrive(*outcomes):
        for outcome in outcomes:
            two.withColumn("Outcome", F.lit(outcome)).coalesce(1).write.mode("append").parquet(inbox)

    def run():
        return ingest_wager_stream(spark, inbox, target, checkpoint, replica, quarantine, files_per_batch=1)

    def stop(*_):
        raise InterruptedError

    arrive("a", "b", "c")
    monkeypatch.setattr(I, "merge_accepted", stop)
    with pytest.raises(InterruptedError):
        run()
    os.makedirs(posixpath.join(checkpoint + "_kept", "broken-off", "batch=0"))  # a batch that was never written
    monkeypatch.setattr(I, "merge_accepted", lambda *a: merges.append(a) or merge(*a))
    changed = run().join(two.select("BetAndReturnsID"), "BetAndReturnsID")
    assert [r.Outcome for r in changed.collect()] == ["c", "c"] and len(merges) == 1
    arrive("d", "e")
    out = run()
    assert [r.Outcome for r in out.join(two.select("BetAndReturnsID"), "BetAndReturnsID").collect()] == ["e", "e"]
    assert len(merges) == 2 and out.count() == replica.count() and spark.read.parquet(quarantine).count() == 0


def test_change_log_compaction_keeps_latest_rows(spark, scratch):
    from wagerlens.streaming import changelog
    log = posixpath.join(scratch, "change-log")
    schema = "k bigint, v string"
    changelog.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0, log)
    changelog.write_batch(spark.createDataFrame([(2, "c")], schema), 1, log)
    assert sorted(map(tuple, changelog.latest(spark, log, ["k"]).collect())) == [(1, "a"), (2, "c")]
    assert changelog.compact(spark, log, ["k"]) == 1
    changelog.write_batch(spark.createDataFrame([(1, "d"), (3, "e")], schema), 2, log)
    assert sorted(map(tuple, changelog.latest(spark, log, ["k"]).collect())) == [(1, "d"), (2, "c"), (3, "e")]
    assert changelog.compact(spark, log, ["k"]) == 2
    assert sorted(map(tuple, changelog.latest(spark, log, ["k"]).collect())) == [(1, "d"), (2, "c"), (3, "e")]


def test_storing_a_copy_computes_its_rows_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def see(k):
        seen.add(1)
        return str(k)

    rows = spark.range(100).select(F.col("id").alias("k"), F.udf(see)("id").alias("v"))
    copy = I.adopt_copy(spark, rows, posixpath.join(scratch, "once"), I.FactSpec("t", "k", ("ts",), part_keys=10))
    assert seen.value == 100 and {(r.k, r.v) for r in copy.collect()} == {(k, str(k)) for k in range(100)}
