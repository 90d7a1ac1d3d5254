"""Ledger jobs against their SQL statements, plus ledger-wide laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, run_sql
from wagerlens.operators import ledger as L
from wagerlens.plans import ledger_jobs as J
from wagerlens.plans.common import Tables

CASES = [
    (J.ledger_leg_measures_job, J.LEG_MEASURES_SQL),
    (J.ledger_leg_classes_job, J.LEG_CLASSES_SQL),
    (J.multi_leg_numbering_job, J.MULTI_LEG_NUMBERING_SQL),
    (J.wallet_transfer_rows_job, J.WALLET_TRANSFER_ROWS_SQL),
    (J.ledger_rating_as_of_job, J.LEDGER_RATING_AS_OF_SQL),
    (J.ledger_affiliate_as_of_job, J.LEDGER_AFFILIATE_AS_OF_SQL),
    (J.ledger_brand_job, J.LEDGER_BRAND_SQL),
    (J.ledger_row_counts_job, J.LEDGER_ROW_COUNTS_SQL),
    (J.customer_ledger_lookup_job, J.CUSTOMER_LEDGER_LOOKUP_SQL),
    (J.tax_ledger_job, J.TAX_LEDGER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_matches_sql(spark, request, sample, job, sql):
    base = request.getfixturevalue(sample)
    assert_same(job(spark, base), base, sql)


def test_tax_ledger_keeps_every_row(spark, sf001):
    ledger = J.tax_ledger_job(spark, sf001)
    assert len(ledger.columns) == 73
    _, rows = run_sql(sf001, """
      SELECT (SELECT COUNT(*) FROM tax_legs l LEFT JOIN rating_history h ON h.account_id = l.AccountID
               AND CASE WHEN h.scd_version = 1 THEN h.account_opened_date ELSE h.scd_start END
                   <= CAST(l.TransactionDate AS DATE)
               AND (h.scd_end IS NULL OR CAST(l.TransactionDate AS DATE) < h.scd_end))
    """)
    legs = spark.read.parquet(f"{sf001}/tax_legs.parquet").count()
    n_bet_rows = ledger.where(F.col("ProductType") != "Transfer").select("WTLS_ID").distinct().count()
    assert n_bet_rows == legs
    transfers = J.wallet_transfer_rows_job(spark, sf001).count()
    assert ledger.where(F.col("ProductType") == "Transfer").select("WTLS_ID").distinct().count() == transfers
    assert ledger.count() >= legs + transfers


def test_point_in_time_boundaries(spark):
    # Made-up rows for the test: one account, ratings changing inside January.
    legs = spark.createDataFrame(
        [(1, 5, dt.datetime(2024, 1, 2, 10)), (2, 5, dt.datetime(2024, 1, 9, 23)), (3, 5, dt.datetime(2024, 1, 10, 1))],
        "WTLS_ID bigint, AccountID bigint, TransactionDate timestamp_ntz",
    ).withColumn("_day", F.to_date("TransactionDate"))
    history = spark.createDataFrame(
        [(5, 1, 3, dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 1, 10)),
         (5, 2, 4, dt.date(2024, 1, 1), dt.date(2024, 1, 10), None)],
        "account_id bigint, scd_version int, client_rating int, account_opened_date date, scd_start date, scd_end date",
    )
    got = {r.WTLS_ID: r.scd_version for r in L.rating_as_of(legs, history).collect()}
    assert got == {1: 1, 2: 1, 3: 2}
    spans = spark.createDataFrame(
        [(5, "a", dt.date(2024, 1, 1), dt.date(2024, 1, 10)), (5, "b", dt.date(2024, 1, 10), dt.date(2024, 1, 20)),
         (5, "c", None, dt.date(2024, 1, 20))],
        "account_id bigint, affiliate_name string, adjusted_scd_start date, adjusted_scd_end date",
    )
    rows = sorted((r.WTLS_ID, r.affiliate_name_scd) for r in L.affiliate_as_of(legs, spans).collect())
    assert rows == [(1, "a"), (2, "a"), (3, "a"), (3, "b")]


def test_salted_join_equals_plain_join(spark, sf001):
    legs = spark.read.parquet(f"{sf001}/tax_legs.parquet").select("WTLS_ID", "AccountID", "TransactionDate")
    history = spark.read.parquet(f"{sf001}/rating_history.parquet")
    plain = L.rating_as_of(legs.withColumn("_day", F.to_date("TransactionDate")), history)
    salted = J.ledger_rating_as_of_job(spark, sf001)
    cols = ["WTLS_ID", "scd_version", "client_rating_scd"]
    assert sorted(map(tuple, plain.select(cols).collect()), key=str) == sorted(
        map(tuple, salted.select(cols).collect()), key=str)


def test_brand_prefix_is_literal(spark):
    # Made-up acquisition texts for the test.
    accounts = spark.createDataFrame(
        [(1, "PH_google"), (2, "phx"), (3, None), (4, " ph_lead"), (5, "pH_x")], "AccountID bigint, HeardAbout string"
    )
    got = dict(L.account_brands(accounts).collect())
    assert got == {1: "partner", 2: "house", 3: "house", 4: "house", 5: "partner"}


def test_transfer_amounts(spark):
    from wagerlens.functions import exprs as X
    df = spark.createDataFrame(
        [("Deposit - POLI", Decimal("200")), ("Deposit - POLI", Decimal("300")), ("Deposit - POLI", Decimal("500")),
         ("Withdrawal - EFT", Decimal("-100")), ("Withdrawal - EML", Decimal("-50")), ("Deposit - Bank", Decimal("9"))],
        "label string, x decimal(19,4)",
    )
    fees = [r[0] for r in df.select(X.bank_fee(F.col("label"), F.col("x"))).collect()]
    assert fees == [Decimal("2"), Decimal("3"), Decimal("3"), Decimal("0.275"), Decimal("0.4"), Decimal("0")]


def test_legs_are_numbered_by_leg_id_with_unknown_ones_first(spark):
    rows = [(11, 7, 2), (12, 7, None), (13, 7, 1), (14, 7, 1), (15, 8, 5), (16, None, 1)]
    legs = spark.createDataFrame(rows, "WTLS_ID bigint, TransactionID bigint, MultiLegID bigint")
    assert {r.WTLS_ID: r.MultiLegNo for r in L.number_legs(legs).collect()} == {12: 1, 13: 2, 14: 3, 11: 4, 15: 1, 16: 1}


def test_ledger_keeps_long_outcomes(spark, sf0001):
    t = Tables(spark, sf0001)
    long_text = "made-up outcome " * 20
    legs = t.tax_legs.limit(5).withColumn("Outcome", F.lit(long_text))
    transfers = t.wagers.where("BetTypeID = 11 AND AccountID > 1000").limit(5).withColumn("Outcome", F.lit(long_text))
    rows = L.bet_rows(legs, t.bet_type_codes).unionByName(L.transfer_rows(transfers, t.bet_type_codes))
    assert {r.Outcome for r in rows.select("Outcome").collect()} == {long_text} and rows.count() == 10


def test_hot_keys_finds_only_large_keys(spark):
    from wagerlens.operators import skew
    rows = [(1,)] * 400 + [(i,) for i in range(2, 602)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k bigint")
    assert skew.hot_keys(df, "k", 0.1) == [1]
    assert skew.hot_keys(df, "k", 0.5) == []
    assert skew.hot_keys(df.where("k > 1"), "k", 0.01) == []


def test_large_keys_are_spread_over_several_tasks(spark):
    from wagerlens.operators import skew
    # Half a percent of the rows is eight times the average of 1,600 tasks.
    rows = [(1, i) for i in range(200)] + [(2, i) for i in range(10_000)] + [(1000 + i, i) for i in range(29_800)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k bigint, id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1600")
    try:
        hot = skew.key_tasks(df.coalesce(1), "k")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert hot == {1: 8, 2: 512}
    salted = skew.salt_rows(df, "k", hot, "id")
    assert {r.k: r.n for r in salted.where("k < 1000").groupBy("k").agg(F.countDistinct(skew.SALT).alias("n")).collect()} == {1: 8, 2: 512}
    dims = skew.replicate_rows(df.select("k").distinct(), "k", hot)
    assert salted.join(dims, ["k", skew.SALT]).count() == len(rows) - 1


def test_exchange_by_transaction_carries_no_derived_columns(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = L.bet_rows(t.tax_legs, t.bet_type_codes)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Window [row_number", 1)
    assert "ProductType" in above and "ProductType" not in below
