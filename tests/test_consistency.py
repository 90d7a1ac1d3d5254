"""Totals that different jobs compute from the same rows must agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from wagerlens.plans import account_jobs as AJ
from wagerlens.plans import daily_jobs as DJ
from wagerlens.plans import ledger_jobs as LJ


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_bank_fees_agree_between_daily_and_monthly(spark, odd):
    daily = _total(DJ.daily_fees_job(spark, odd), "bank_fees")
    monthly = _total(DJ.bank_fees_by_channel_job(spark, odd), "bank_fees")
    assert daily == monthly


def test_consumption_tax_agrees_for_settled_legs(spark, odd):
    fees = DJ.daily_fees_job(spark, odd).where(F.col("reporting_date") > F.lit("2000-01-01").cast("date"))
    assert _total(fees, "poct_fees") == _total(DJ.consumption_tax_by_state_job(spark, odd), "poct_fees")


def test_lifetime_totals_add_up_daily_rows(spark, odd):
    wallet = DJ.daily_wallet_job(spark, odd)
    life = AJ.account_lifetime_totals_job(spark, odd)
    assert _total(wallet, "deposits") == _total(life, "deposits_lifetime")
    assert _total(wallet, "withdrawals") == _total(life, "withdrawals_lifetime")
    assert wallet.count() == _total(life, "lifetime_active_days")


def test_brand_revenue_adds_up_to_daily_net_revenue(spark, odd):
    daily = _total(DJ.daily_net_revenue_job(spark, odd), "revenue_ngr_amount")
    monthly = _total(DJ.brand_monthly_revenue_job(spark, odd), "revenue_ngr_amount")
    assert daily == monthly


def test_ledger_row_counts_match_ledger(spark, odd):
    counts = {r.ProductType: r.rows for r in LJ.ledger_row_counts_job(spark, odd).collect()}
    legs = spark.read.parquet(f"{odd}/tax_legs.parquet").count()
    transfers = LJ.wallet_transfer_rows_job(spark, odd).count()
    assert counts.get("Parimutuel", 0) + counts.get("Fixed-Odds", 0) == legs
    assert counts.get("Transfer", 0) == transfers
