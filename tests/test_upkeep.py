"""The nightly run, repairs and comparisons against SQL and their own laws. Damaged rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wagerlens.operators.history import updated_ratings
from wagerlens.operators.reconcile import compare_values
from wagerlens.plans import upkeep_jobs as U
from wagerlens.plans.account_jobs import account_metrics_job
from wagerlens.plans.common import Tables, clock
from wagerlens.plans.daily_jobs import daily_summary_job
from wagerlens.plans.ledger_jobs import tax_ledger_job


@pytest.mark.parametrize("job, sql", [
    (U.replica_repair_job, U.REPLICA_REPAIR_SQL), (U.rating_history_update_job, U.RATING_HISTORY_UPDATE_SQL),
    (U.reconcile_wager_values_job, U.RECONCILE_WAGER_VALUES_SQL)], ids=["repair", "ratings", "values"])
def test_same_as_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_a_second_night_changes_nothing(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    first = {r.table_name: (r.rows, r.amount) for r in U.nightly_refresh(spark, sf0001, lake, clock(spark)).collect()}
    assert {r.table_name: (r.rows, r.amount) for r in U.nightly_refresh(spark, sf0001, lake, clock(spark)).collect()} == first
    # The same tables from a folder in which the merged copies stand for the source.
    t = Tables(spark, sf0001)
    for name in ("accounts", "abuse_flags", "account_profiles", "affiliate_spans", "bet_methods", "bet_type_codes", "bonus_bets", "rating_history",
                 "sports", "status_codes", "subscriptions"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for name, copy in (("wagers", "wager_replica"), ("tax_legs", "leg_replica")):
        spark.read.parquet(f"{lake}/{copy}").drop("_part").write.parquet(f"{tmp_path}/{name}.parquet")
    for name, job, amount in (("tax_ledger", tax_ledger_job, "Turnover"), ("daily_summary", daily_summary_job, "turnover_amount"),
                              ("account_metrics", account_metrics_job, "turnover_amount_lifetime")):
        got = job(spark, str(tmp_path)).agg(F.count(F.lit(1)), F.sum(amount)).first()
        assert tuple(got) == first[name]
    lost = t.wager_replica.join(t.wagers, "BetAndReturnsID", "left_anti").select("BetAndReturnsID")
    kept = spark.read.parquet(f"{lake}/wager_replica").select("BetAndReturnsID")
    assert lost.count() > 0 and lost.join(kept, "BetAndReturnsID", "left_anti").count() == 0


def test_the_same_repair_again_changes_nothing(spark, sf0001, tmp_path):
    first = {r.day: r for r in U.replica_repair(spark, sf0001, str(tmp_path)).collect()}
    days = [d for d, r in first.items() if r.source_metric != r.target_before]
    second = {r.day: r for r in U.replica_repair(spark, sf0001, str(tmp_path), days[::-1]).collect()}
    assert any(r.repaired for r in first.values())
    assert {d: r.target_after for d, r in second.items()} == {d: r.target_after for d, r in first.items() if not r.repaired}


def test_ratings_by_hand(spark):
    d = dt.date
    now, opened = d(2024, 7, 1), dt.datetime(2023, 1, 1)
    history = spark.createDataFrame(
        [(1, 1, 0, None, d(2023, 1, 1), None), (2, 1, 0, None, d(2023, 1, 1), d(2024, 1, 1)), (2, 2, 3, None, d(2024, 1, 1), None),
         (3, 1, 5, None, d(2023, 1, 1), d(2024, 2, 1)), (4, 1, 5, None, d(2023, 1, 1), None), (9, 1, 5, None, d(2023, 1, 1), None)] * 2,
        "account_id long, scd_version int, client_rating int, account_opened_date date, scd_start date, scd_end date")
    accounts = spark.createDataFrame([(1, 0, opened), (2, 4, opened), (3, 5, opened), (4, None, opened), (5, 1, opened)],
                                     "AccountID long, ClientRating int, DateOpened timestamp_ntz")
    got = updated_ratings(history, accounts, now)
    assert sorted((r.account_id, r.scd_version, r.client_rating, r.scd_end) for r in got.collect()) == [
        (1, 1, 0, None), (2, 1, 0, d(2024, 1, 1)), (2, 2, 3, now), (2, 3, 4, None), (3, 1, 5, d(2024, 2, 1)), (3, 2, 5, None),
        (4, 1, 5, None), (5, 1, 1, None), (9, 1, 5, None)]
    assert sorted(map(str, updated_ratings(got, accounts, now).collect())) == sorted(map(str, got.collect()))


def test_changed_values_by_hand(spark):
    rows = [(i, "x", None, 1) for i in range(50)]
    changed = [(1, None, "x", 1), (2, "y", None, 2), (3, "x", None, 1), (3, "x", None, 1), (10_007, "x", None, 1), (5, "x ", None, 1)]
    as_decimal = lambda table: spark.createDataFrame([(i, a, b, str(n)) for i, a, b, n in table], "id long, a string, b string, n string").selectExpr(
        "id", "a", "b", "cast(n AS decimal(19,4)) AS n")
    source, target = as_decimal(rows), as_decimal([r for r in rows if r[0] not in (1, 2, 3, 4, 5)] + changed)
    got = {r.id: (r.source_rows, r.target_rows, r.changed_columns) for r in compare_values(source, target, "id").collect()}
    assert got == {1: (1, 1, ["a", "b"]), 2: (1, 1, ["a", "n"]), 3: (1, 2, []), 4: (1, 0, []), 5: (1, 1, ["a"]), 10_007: (0, 1, [])}
    assert {r.id: (r.target_rows, r.source_rows, r.changed_columns) for r in compare_values(target, source, "id").collect()} == got
    assert compare_values(source, source, "id").count() == 0
