"""Customers followed over time: by the month they joined, around a bonus, and by affiliate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.clock import day

#: Days before and from a bonus claim on that are compared.
CAMPAIGN_DAYS = 28


def _months(column: str) -> Column:
    return F.year(column) * 12 + F.month(column)


def acquisition_cohorts(members: DataFrame, daily: DataFrame) -> DataFrame:
    """Activity per acquisition category, opening month and months since then.

    ``members`` has ``AccountID, category, cohort_month``, ``daily`` is the daily
    summary. ``accounts`` is the whole cohort in every row; activity before the opening has a negative month.
    """
    sizes = members.groupBy("category", "cohort_month").agg(F.count(F.lit(1)).alias("accounts"))
    money = ("deposits", "turnover_amount", "revenue_gross_amount", "revenue_ngr_amount")
    monthly = daily.groupBy("account_id", _months("transaction_date").alias("month")).agg(
        F.max(F.coalesce(F.col("bet_amount") != 0, F.lit(False))).alias("active"), *(F.sum(c).alias(c) for c in money))
    rows = monthly.join(members, F.col("account_id") == F.col("AccountID")).groupBy(
        "category", "cohort_month", (F.col("month") - _months("cohort_month")).cast("int").alias("month_no")).agg(
        F.count_if("active").alias("active_accounts"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in money))
    same = F.col("c.category").eqNullSafe(F.col("s.category")) & (F.col("c.cohort_month") == F.col("s.cohort_month"))
    return rows.alias("c").join(sizes.alias("s"), same).select(
        "c.category", "c.cohort_month", "month_no", "accounts", "active_accounts",
        *(F.col(c).cast("decimal(38,9)" if c == "revenue_ngr_amount" else "decimal(38,4)").alias(c) for c in money))


def bonus_campaign_results(bonuses: DataFrame, daily: DataFrame, yesterday: date) -> DataFrame:
    """Deposits, stakes and losses before and after bonus claims, per promotion.

    A claim is measured once its days after have passed. A day in several periods counts for each.
    """
    money = ("deposits", "turnover_amount", "revenue_gross_amount")
    claim = F.to_date("ClaimedAt")
    marked = bonuses.select("AccountID", "BonusBetPromotion", "BonusBetValue", claim.alias("claim"), F.coalesce(
        F.date_add(claim, CAMPAIGN_DAYS - 1) <= day(yesterday), F.lit(False)).alias("measured"))
    counts = marked.groupBy("BonusBetPromotion").agg(
        F.count(F.lit(1)).alias("issued"), F.count("claim").alias("claimed"), F.count_if("measured").alias("measured"),
        F.sum(F.when(F.col("measured"), F.col("BonusBetValue"))).alias("value_measured"))
    # Periods are counted by day before any activity is joined, so each account and day is joined once per promotion.
    days = marked.where("measured").select("AccountID", "BonusBetPromotion", F.explode(F.sequence(
        F.lit(-CAMPAIGN_DAYS), F.lit(CAMPAIGN_DAYS - 1))).alias("offset"), "claim")
    days = days.groupBy("AccountID", "BonusBetPromotion", F.date_add("claim", F.col("offset")).alias("at")).agg(
        F.count_if(F.col("offset") < 0).alias("before"), F.count_if(F.col("offset") >= 0).alias("after"))
    # A claim has many days, which Spark takes to be as small as the claims: without the hint it may send them all to every task.
    active = days.hint("merge").join(daily, (F.col("AccountID") == F.col("account_id")) & (F.col("at") == F.col("transaction_date")))
    names = {"deposits": "deposits", "turnover_amount": "turnover", "revenue_gross_amount": "revenue_gross"}
    sums = active.groupBy("BonusBetPromotion").agg(*(
        F.sum(F.col(c).cast("decimal(25,4)") * F.col(side).cast("decimal(9,0)")).alias(f"{names[c]}_{side}")
        for c in money for side in ("before", "after")))
    columns = [f"{names[c]}_{side}" for c in money for side in ("before", "after")]
    both = counts.alias("c").join(sums.alias("s"), F.col("c.BonusBetPromotion").eqNullSafe(F.col("s.BonusBetPromotion")), "left")
    return both.select("c.BonusBetPromotion", "issued", "claimed", "measured", *(
        F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("value_measured", *columns)))


def affiliate_statement(legs: DataFrame, spans: DataFrame) -> DataFrame:
    """Stakes and losses per affiliate and month of settlement.

    ``legs`` are measured bet legs, ``spans`` assignments without overlaps, so that a leg counts once. Legs are
    summed by account and day before the join, which leaves large accounts a row per day.
    """
    daily = legs.where("FinalisedDate IS NOT NULL").groupBy(
        "AccountID", F.to_date("TransactionDate").alias("placed"), F.trunc("FinalisedDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("Turnover").alias("turnover"), F.sum("RevenueGross").alias("revenue_gross"))
    covered = (F.col("AccountID") == F.col("account_id")) & F.col("placed").between(F.col("adjusted_scd_start"), F.col("adjusted_scd_end"))
    sums = [F.sum(c).alias(c) for c in ("legs", "turnover", "revenue_gross")]
    accounts = daily.join(spans, covered, "left").groupBy("affiliate_name", "month", "AccountID").agg(*sums)
    return accounts.groupBy("affiliate_name", "month").agg(F.count(F.lit(1)).alias("accounts"), *sums).select(
        "affiliate_name", "month", "accounts", "legs", F.col("turnover").cast("decimal(38,4)").alias("turnover"),
        F.col("revenue_gross").cast("decimal(38,4)").alias("revenue_gross"))
