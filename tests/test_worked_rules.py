"""Hand-worked edge cases of single rules, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions.clock import Clock
from wagerlens.operators import bonuses as B
from wagerlens.operators import feed as FD
from wagerlens.operators import graph as G
from wagerlens.operators import reconcile as RC
from wagerlens.sources.schemas import SCHEMAS

CLOCK = Clock.parse("2024-07-01 09:00:00")


def test_wallet_labels(spark):
    cases = {
        ("EFT Deposit", "ref : BS : 1"): "Deposit - BS Cash-In",
        ("EFT Deposit", None): "Deposit - EFT",
        ("Cash Withdrawal", ": BS :"): "Withdrawal - EML",
        ("eft deposit", ": BS :"): "eft deposit",
        (None, ": BS :"): None,
    }
    rows = spark.createDataFrame(list(cases), "EventDescription string, Outcome string")
    assert {(r[0], r[1]): r[2] for r in rows.select("*", X.wallet_label()).collect()} == cases


def test_addresses_are_cleaned_after_the_length_test(spark):
    rows = spark.createDataFrame([(x,) for x in ("1.2.3", " 1.2.3  ", "1.2.34", " &quot;10.0.0.1&quot; ", "&quot;", None)],
                                 "UserIP string")
    assert sorted(r.UserIP for r in G.clean_ip(rows).collect()) == ["", "1.2.34", "10.0.0.1"]


def test_an_address_with_ten_users_is_a_hub(spark):
    users = [("nine", f"u{i}") for i in range(9)] + [("nine", None)] + [("ten", f"u{i}") for i in range(10)]
    rows = spark.createDataFrame([(ip, u, 1, 1) for ip, u in users],
                                 "UserIP string, UserID string, AccountID int, counts long")
    assert [tuple(r) for r in G.hub_ips(rows).collect()] == [("ten", 10)]
    assert {r.UserIP for r in G.drop_hubs(rows).collect()} == {"nine"}


def test_bonus_periods_meet_at_midnight(spark):
    claimed = {"2024-03-31 23:59:59": 1, "2024-04-01 00:00:00": 2, "2024-06-01 00:00:00": 4, "2024-07-01 00:00:00": 8,
               "2024-07-01 00:00:01": 16}
    rows = spark.createDataFrame([(1, t, v) for t, v in claimed.items()], "AccountID int, at string, v int").select(
        "AccountID", F.col("at").cast("timestamp_ntz").alias("ClaimedAt"),
        F.col("at").cast("timestamp_ntz").alias("CreatedEstimate"), F.col("v").cast("decimal(19,4)").alias("BonusBetValue"),
        F.lit(None).cast("decimal(19,4)").alias("RemainingValue"))
    got = B.bonus_totals(rows, CLOCK).first()
    assert got.bonus_bet_issued_last_91_days == 2 + 4 + 8
    assert got.Last_Month_Bonus_bet_Issued == 4
    assert got.This_Month_Bonus_bet_Issued == 8 + 16
    assert got.bonus_bet_issued_lifetime == 31
    assert got.bonus_bet_used_lifetime is None  # no remaining value is known


def test_offer_funnel_counts_crm_offers_with_an_id(spark):
    now = dt.datetime(2024, 6, 1)
    rows = spark.createDataFrame(
        [(1, 1, "CRM spring", now), (1, 2, "crm", None), (1, 3, "a Crm b", None), (1, None, "CRM", now), (1, 4, "Other", now),
         (1, 5, None, None), (2, 6, "Other", None)],
        "AccountID int, BonusBetID int, BonusBetPromotion string, ClaimedAt timestamp_ntz")
    got = {r.AccountID: (r.offers_sent, r.offers_redeemed, r.offers_not_redeemed, float(r.offer_conversion_percentage))
           for r in B.offer_funnel(rows).collect()}
    assert got == {1: (3, 1, 2, 0.33), 2: (0, 0, 0, 0.0)}


def test_abuse_level_is_the_highest_score(spark):
    rows = spark.createDataFrame([(1, "MBS promotions turnover abuse"), (1, "Trader Input"), (2, "trader input"), (3, None)],
                                 "AccountID int, reason_description string")
    assert {tuple(r) for r in B.abuse_level(rows).collect()} == {(1, 5, "true"), (2, 2, "false"), (3, 2, "false")}


def test_organic_and_unnamed_affiliates_are_unmanaged(spark):
    rows = spark.createDataFrame([(1, "Organic"), (1, None), (2, "Partner"), (2, "ORG web")],
                                 "account_id int, affiliate_name string")
    assert {tuple(r) for r in B.managed_history(rows).collect()} == {
        (1, 0, "unmanaged_in_past"), (2, 1, "managed_in_past")}


def test_feed_keeps_live_rows_with_a_unique_id(spark):
    schema = SCHEMAS["recommendations"]
    now = CLOCK.now_utc
    good = {"pin": 7, "genweb_event_id": 1, "runner_number": 1, "recommendation_type": "Last Run Winner", "utc_time": now}
    changes = {
        "starts now": {}, "started": {"utc_time": now - dt.timedelta(seconds=1)}, "no pin": {"pin": 0},
        "no event": {"genweb_event_id": None}, "no runner": {"runner_number": 0}, "other kind": {"recommendation_type": "x"},
    }
    rows = [{"uuid": name, **good, **change} for name, change in changes.items()]
    # The second row of a repeated id counts even though it is not live itself.
    rows += [{"uuid": "twice", **good}, {"uuid": "twice", **good, "pin": 0}, {"uuid": None, **good}]
    recs = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    assert [(r.uuid, r.code_iq) for r in FD.recommendation_feed(recs, now).collect()] == [("starts now", "01")]


def test_reconciliation_compares_distinct_keys_per_day(spark):
    def side(rows):
        return spark.createDataFrame([(dt.datetime(2024, 3, d, 23), k) for d, k in rows], "at timestamp_ntz, id int")

    got = RC.reconcile(side([(1, 1), (1, 1), (1, 2), (2, 3), (3, 4), (3, 5)]), side([(1, 1), (1, 2), (3, 4), (4, 6)]), "at", "id")
    assert [(r.day.day, r.source_metric, r.target_metric, r.metric_diff) for r in got.collect()] == [
        (4, None, 1, None), (3, 2, 1, 1), (2, 1, None, None)]
