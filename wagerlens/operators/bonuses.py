"""Bonus-bet, abuse and affiliate-history measures per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R
from wagerlens.functions.clock import Clock, day, ntz
from wagerlens.functions.rules import AccountRules


def bonus_total_aggs(clock: Clock) -> list:
    """Issued and used bonus value over the lifetime and recent periods.

    The period sums are keyed on ``ClaimedAt`` compared with midnight bounds,
    as the book has always reported them.
    """
    claimed = F.col("ClaimedAt")
    value = F.col("BonusBetValue")
    start_91 = ntz(f"{clock.days_back(91).isoformat()} 00:00:00")
    today = ntz(f"{clock.as_of.isoformat()} 00:00:00")
    month = ntz(f"{clock.month_start.isoformat()} 00:00:00")
    last_month = ntz(f"{clock.last_month_start.isoformat()} 00:00:00")

    def period_sum(cond):
        return F.coalesce(F.sum(F.when(X.truthy(cond), value)), X.money_zero()).cast("decimal(29,4)")

    return [
        F.greatest(
            F.max("CreatedEstimate"),
            F.max(F.when(claimed < F.col("CreatedEstimate"), claimed)),
        ).alias("bonus_bet_latest_issued_date"),
        F.to_date(F.min("CreatedEstimate")).alias("first_bb_issued_date"),
        F.coalesce(F.sum(value), X.money_zero()).alias("bonus_bet_issued_lifetime"),
        F.sum(value - F.col("RemainingValue")).cast("decimal(30,4)").alias("bonus_bet_used_lifetime"),
        period_sum(claimed.between(start_91, today)).alias("bonus_bet_issued_last_91_days"),
        period_sum((claimed >= last_month) & (claimed < month)).alias("Last_Month_Bonus_bet_Issued"),
        period_sum(claimed >= month).alias("This_Month_Bonus_bet_Issued"),
    ]


def offer_funnel_aggs() -> list:
    """CRM offers sent, redeemed and not redeemed.

    Bonus ids are unique in the bonus table, so counting qualifying rows
    counts distinct ids without a distinct aggregation.
    """
    crm = X.truthy(F.lower(F.col("BonusBetPromotion")).contains("crm"))
    claimed = F.col("ClaimedAt").isNotNull()
    has_id = F.col("BonusBetID").isNotNull()
    return [
        F.count_if(crm & has_id).alias("offers_sent"),
        F.count_if(crm & claimed & has_id).alias("offers_redeemed"),
        F.count_if(crm & ~claimed & has_id).alias("offers_not_redeemed"),
    ]


def conversion_column() -> "F.Column":
    """Redeemed over sent as a two-decimal fraction, 0 when nothing was sent."""
    fraction = F.round(F.col("offers_redeemed").cast("decimal(20,0)") / F.col("offers_sent").cast("decimal(20,0)"), 2)
    return F.when(F.col("offers_sent") > 0, fraction).otherwise(F.lit(0)).cast("decimal(3,2)").alias(
        "offer_conversion_percentage")


def unclaimed_aggs() -> list:
    """Bonus bets never claimed (ids are unique); expiry is not considered."""
    return [F.count_if(F.col("ClaimedAt").isNull() & F.col("BonusBetID").isNotNull()).alias("live_unclaimed_bb_offer")]


def bonus_totals(bonuses: DataFrame, clock: Clock) -> DataFrame:
    return bonuses.groupBy("AccountID").agg(*bonus_total_aggs(clock))


def offer_funnel(bonuses: DataFrame) -> DataFrame:
    return bonuses.groupBy("AccountID").agg(*offer_funnel_aggs()).select("*", conversion_column())


def unclaimed_offers(bonuses: DataFrame) -> DataFrame:
    return bonuses.groupBy("AccountID").agg(*unclaimed_aggs())


def bonus_measures(bonuses: DataFrame, clock: Clock) -> DataFrame:
    """All per-account bonus measures of the metrics table in one aggregation."""
    out = bonuses.groupBy("AccountID").agg(*bonus_total_aggs(clock), *offer_funnel_aggs(), *unclaimed_aggs())
    return out.select("*", conversion_column())


def abuse_level(flags: DataFrame) -> DataFrame:
    """Highest abuse score per flagged account, and the abuser flag."""
    out = flags.groupBy("AccountID").agg(F.max(X.abuse_score()).cast("int").alias("bb_abuse_level"))
    return out.withColumn(
        "bb_abuser_flag", F.when(F.col("bb_abuse_level") == R.ABUSER_LEVEL, "true").otherwise("false")
    )


def managed_history(spans: DataFrame, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    """How many affiliate assignments of an account were managed."""
    name = F.col("affiliate_name")
    managed = name.isNotNull() & ~X.truthy(F.lower(name).contains(rules.organic_affiliate_marker.lower()))
    out = spans.groupBy("account_id").agg(F.count_if(managed).alias("managed_count"))
    return out.withColumn(
        "managed_in_past", F.when(F.col("managed_count") > 0, "managed_in_past").otherwise("unmanaged_in_past")
    )


def bonus_ratios(totals: DataFrame, kpis: DataFrame) -> DataFrame:
    """Bonus value issued per unit of gross revenue, last and this month."""
    k = kpis.select(F.col("account_id").alias("_k_account"), "Last_Month_Revenue_Gross", "This_Month_Revenue_Gross")
    t = totals.select("AccountID", "Last_Month_Bonus_bet_Issued", "This_Month_Bonus_bet_Issued")
    j = t.join(k, F.col("AccountID") == F.col("_k_account"), "full")
    out = j.select(F.coalesce("AccountID", "_k_account").alias("AccountID"), *[
        F.try_divide(
            F.coalesce(F.col(f"{p}_Month_Bonus_bet_Issued"), F.lit(0)).cast("double"),
            F.nullif(F.coalesce(F.col(f"{p}_Month_Revenue_Gross"), F.lit(0)).cast("double"), F.lit(0.0)),
        ).alias(f"{p}_Month_Bonusbet_issued_by_Revenue_Gross")
        for p in ("Last", "This")
    ])
    return out


def first_deposit_offer(first_bonus: "F.Column", first_deposit: "F.Column",
                        rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> "F.Column":
    """'Deposit Offer' when the first bonus came with or before the first deposit."""
    with_deposit = X.truthy(first_bonus <= first_deposit)
    no_deposit = first_deposit.isNull() & X.truthy(first_bonus > day(rules.first_deposit_offer_after))
    return F.when(with_deposit | no_deposit, "Deposit Offer").otherwise("No Deposit Offer")
