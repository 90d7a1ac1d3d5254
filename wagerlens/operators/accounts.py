"""Per-account attributes: identity, statuses, limits and eligibility.

Every function maps the customer dimension (one row per account) to
columns of the account metrics table. Rules that protect players
(exclusion cool-off, eligibility order, deposit headroom) follow the book's
established behaviour by default; ``AccountRules.strict_protection`` closes
the known gaps (see the README).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R
from wagerlens.functions.clock import Clock, day, ntz
from wagerlens.functions.rules import AccountRules, BrandRules
from wagerlens.operators.lookups import dimension_lookup

LIMIT_COLUMNS = {
    "daily": "DepositLimitDaily",
    "weekly": "DepositLimitWeekly",
    "fortnightly": "DepositLimitFortnightly",
    "monthly": "DepositLimitMonthly",
}


def metric_accounts(accounts: DataFrame, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    """Customer accounts, without the house accounts."""
    return accounts.where(F.col("AccountID") > rules.metrics_min_account_exclusive)


def with_status(accounts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Attach the status label; the code list is fixed, so it is broadcast."""
    return dimension_lookup(accounts, statuses, "StatusID", ["Status"])


def account_identity(accounts: DataFrame, statuses: DataFrame, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    a = with_status(metric_accounts(accounts, rules), statuses)
    return a.select(
        "AccountID",
        (F.col("AccountID") + R.PIN_OFFSET).alias("PIN"),
        "UserID",
        "Status",
        F.when(X.truthy(F.col("verified") == 1), "true").otherwise("false").alias("ID_verified"),
        F.col("DateOpened").alias("account_opened_date"),
        F.when(X.truthy(F.col("Status") == "Closed"), F.col("ClosedDate")).alias("account_closed_date"),
        F.col("ClientRating").alias("client_rating"),
        F.col("HeardAbout").alias("acquisition_source"),
        F.col("comment").alias("trader_comment"),
        "HomeState",
        *[F.col(src).alias(f"deposit_limit_{name}") for name, src in LIMIT_COLUMNS.items()],
    )


def is_permanently_excluded(self_exclude: str = "SelfExclude") -> Column:
    return X.truthy(X.after_day(self_exclude, R.PERMANENT_AFTER))


def lifetime_days_column(clock: Clock) -> Column:
    end = (
        F.when(X.after_day("ClosedDate", R.UNSET_BEFORE), F.to_date("ClosedDate"))
        .when(is_permanently_excluded(), F.to_date("SelfExcludeSetOn"))
        .otherwise(day(clock.as_of))
    )
    return F.datediff(end, F.to_date("DateOpened")).alias("lifetime_days")


def lifetime_days(accounts: DataFrame, clock: Clock, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    return metric_accounts(accounts, rules).select("AccountID", lifetime_days_column(clock))


def affiliate_name_column(rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> Column:
    unmanaged = X.starts_with_literal(F.upper(F.col("AffiliateName")), rules.unmanaged_affiliate_prefix)
    return F.when(unmanaged, F.lit(None).cast("string")).otherwise(F.col("AffiliateName")).alias("affiliate_name")


def managed_column(rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> Column:
    """Reads ``affiliate_name`` (see :func:`affiliate_name_column`)."""
    return (
        F.when(F.col("affiliate_name").isNull(), F.lit("Organic"))
        .when(F.col("affiliate_name") == rules.restricted_affiliate, F.lit("Restricted"))
        .otherwise(F.lit("Managed"))
    ).alias("Managed")


def affiliate_status(accounts: DataFrame, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    a = metric_accounts(accounts, rules).select("AccountID", affiliate_name_column(rules))
    return a.select("*", managed_column(rules))


def trading_profiles(accounts: DataFrame, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    return metric_accounts(accounts, rules).select("AccountID", X.trading_profile().alias("trading_profile"))


def rg_columns(clock: Clock) -> list[Column]:
    """Status and exclusion columns; reads ``Status`` and the raw account columns."""
    perm = is_permanently_excluded()
    none_set = F.lit(True)
    all_null = F.lit(True)
    for name in LIMIT_COLUMNS.values():
        c = F.col(name)
        none_set = none_set & (c > X.dec(R.NO_LIMIT_ABOVE))
        all_null = all_null & c.isNull()
    status = (
        F.when(perm, F.lit("Self_Excluded"))
        .when(F.col("Status") == "Closed", F.lit("Closed"))
        .when(F.to_date("SelfExclude") > day(clock.as_of), F.lit("On a Spell"))
        .when(none_set | all_null, F.lit("Deposit Limit Not Set"))
        .otherwise(F.lit("Deposit Limit Set"))
    )
    return [
        status.alias("rg_current_status"),
        F.when(perm, F.col("SelfExcludeSetOn")).alias("permanent_self_excluded_on_date"),
        F.when(perm, ntz(R.PERMANENT_EXCLUSION_OUTPUT)).alias("SelfExclude"),
        F.col("SelfExclude").alias("self_exclude_raw"),
    ]


def rg_status(accounts: DataFrame, statuses: DataFrame, clock: Clock,
              rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    """Responsible-gambling status and the exclusion columns of the metrics table."""
    return with_status(metric_accounts(accounts, rules), statuses).select("AccountID", *rg_columns(clock))


def acquisition_category(heard_about: Column, account_id: Column, rules: BrandRules = R.DEFAULT_BRAND) -> Column:
    h = F.lower(heard_about)
    partner = X.starts_with_literal(h, rules.partner_prefix)
    if rules.category_override_ids:
        partner = partner | account_id.isin(*rules.category_override_ids)
    if rules.partner_names:
        partner = partner | X.truthy(h.isin(*rules.partner_names))
    expr = F.when(partner, F.lit(rules.partner_brand)).when(
        X.starts_with_literal(h, rules.tbd_prefix), F.lit(rules.tbd_label)
    )
    for text, label in rules.named_affiliates:
        expr = expr.when(X.truthy(h == text), F.lit(label))
    paid = X.starts_with_literal(h, rules.paid_search_prefix) | X.truthy(h.isin(*rules.paid_search_exact))
    return expr.when(paid, F.lit(rules.paid_search_label)).otherwise(F.lit(rules.organic_label))


def acquisition_categories(accounts: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    return metric_accounts(accounts, rules.accounts).select(
        "AccountID",
        acquisition_category(F.col("HeardAbout"), F.col("AccountID"), rules.brand).alias("acquisition_source_category"),
    )


def account_attributes(accounts: DataFrame, statuses: DataFrame, clock: Clock,
                       rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Every per-account attribute of the metrics table in one pass over the accounts."""
    a = with_status(metric_accounts(accounts, rules.accounts), statuses)
    ident = account_identity(accounts, statuses, rules.accounts).columns
    first = a.select(
        *[c for c in a.columns],
        (F.col("AccountID") + R.PIN_OFFSET).alias("PIN"),
        F.when(X.truthy(F.col("verified") == 1), "true").otherwise("false").alias("ID_verified"),
        F.col("DateOpened").alias("account_opened_date"),
        F.when(X.truthy(F.col("Status") == "Closed"), F.col("ClosedDate")).alias("account_closed_date"),
        F.col("ClientRating").alias("client_rating"),
        F.col("HeardAbout").alias("acquisition_source"),
        F.col("comment").alias("trader_comment"),
        *[F.col(src).alias(f"deposit_limit_{name}") for name, src in LIMIT_COLUMNS.items()],
        lifetime_days_column(clock),
        affiliate_name_column(rules.accounts),
        X.trading_profile().alias("trading_profile"),
        acquisition_category(F.col("HeardAbout"), F.col("AccountID"), rules.brand).alias("acquisition_source_category"),
    )
    keep = ident + ["HeardAbout", "RunningBalance", "RunningFreeBetBalance", *LIMIT_COLUMNS.values(),
                    "lifetime_days", "affiliate_name", "trading_profile", "acquisition_source_category"]
    return first.select(*keep, managed_column(rules.accounts), *rg_columns(clock))


def target_generosity(profiles: DataFrame) -> DataFrame:
    a, b, c = R.GENEROSITY_CURVE
    y = F.when(X.truthy(F.col("mean_sim_yield") > 0), F.col("mean_sim_yield")).otherwise(F.lit(R.GENEROSITY_DEFAULT_YIELD))
    curve = F.lit(a) * y * y + F.lit(b) * y + F.lit(c)
    return profiles.select(
        "AccountID",
        "bdt_profile",
        F.col("num_bets").alias("profiling_num_bets"),
        F.col("mean_sim_yield").alias("profiling_sim_yield"),
        F.col("bdt_function").alias("profiling_bdt_function"),
        F.greatest(F.lit(0.0), F.round(curve, 2)).alias("profiling_target_generosity"),
    )


HEADROOM_WINDOWS = {"daily": "deposits_today", "weekly": "deposits_last_7_days",
                    "fortnightly": "deposits_last_14_days", "monthly": "deposits_last_28_days"}


def headroom_columns(rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> list[Column]:
    """Remaining deposit allowance under each limit, and the largest offer.

    Reads the four raw limit columns and ``deposits_today`` /
    ``deposits_last_{7,14,28}_days``. By default the 7, 14 and 28-day totals
    end yesterday and the offer uses the raw daily limit; strict protection
    counts today's deposits in every window and caps the offer by the daily
    headroom.
    """
    remaining = {}
    for name, used in HEADROOM_WINDOWS.items():
        spent = F.coalesce(F.col(used), F.lit(0))
        if rules.strict_protection and name != "daily":
            spent = spent + F.coalesce(F.col("deposits_today"), F.lit(0))
        limit = F.coalesce(F.col(LIMIT_COLUMNS[name]), X.dec(R.DEFAULT_DEPOSIT_LIMIT))
        remaining[name] = F.greatest(F.lit(0), limit - spent).cast("decimal(38,4)")
    first = remaining["daily"] if rules.strict_protection else F.col("DepositLimitDaily")
    offer = F.least(first, remaining["weekly"], remaining["fortnightly"], remaining["monthly"]).cast("decimal(38,4)")
    cols = [c.alias(f"deposit_limit_remaining_{name}") for name, c in remaining.items()]
    return cols + [offer.alias("MaxDepositOffer")]


def deposit_headroom(accounts: DataFrame, deposits_by_window: DataFrame,
                     rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> DataFrame:
    """Headroom per customer account from per-account deposit window totals."""
    d = deposits_by_window.select(F.col("account_id").alias("_d_account"), *HEADROOM_WINDOWS.values())
    a = metric_accounts(accounts, rules).join(d, F.col("AccountID") == F.col("_d_account"), "left")
    return a.select("AccountID", *headroom_columns(rules))


def blocked(bdt_profile: Column, rg: Column, affiliate: Column, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> Column:
    cond = X.truthy(F.coalesce(bdt_profile, F.lit(R.DEFAULT_BDT_PROFILE)).isin(*R.BLOCKED_BDT_PROFILES))
    cond = cond | X.truthy(rg.isin(*R.BLOCKED_RG_STATUSES))
    if rules.blocked_affiliates:
        cond = cond | X.truthy(affiliate.isin(*rules.blocked_affiliates))
    return cond


def recommendation_eligible(frame: DataFrame, clock: Clock, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> Column:
    """0 for blocked accounts or an exclusion inside the cool-off, else 1.

    ``frame`` must hold bdt_profile, rg_current_status, affiliate_name,
    SelfExclude (the metrics output) and self_exclude_raw.
    """
    cooloff = ntz(clock.now_local - timedelta(days=rules.recommendation_cooloff_days))
    exclusion = F.col("self_exclude_raw") if rules.strict_protection else F.col("SelfExclude")
    is_blocked = blocked(F.col("bdt_profile"), F.col("rg_current_status"), F.col("affiliate_name"), rules)
    return F.when(is_blocked | X.truthy(exclusion > cooloff), F.lit(0)).otherwise(F.lit(1))


def promotion_rules(clock: Clock, rules: AccountRules = R.DEFAULT_ACCOUNT_RULES) -> tuple[Column, Column]:
    """``mbs_eligible`` and ``mbs_cap`` over a frame of account features.

    Needs PIN, HomeState, account_opened_date, bet_date_last, bdt_profile,
    trading_profile, rg_current_status, affiliate_name, bb_abuse_level and
    bet_size_avg. Rules are tested in order; the first match wins.
    """
    new_since = ntz(clock.now_local - timedelta(days=rules.new_account_days))
    state = F.upper(F.trim(F.col("HomeState")))
    is_override = X.truthy(F.col("PIN").isin(*rules.promotion_override_pins)) if rules.promotion_override_pins else F.lit(False)
    excluded_state = X.truthy(state.isin(*rules.excluded_states))
    is_new = X.truthy(F.col("account_opened_date") > new_since) & F.col("bet_date_last").isNull()
    is_blocked = blocked(F.col("bdt_profile"), F.col("rg_current_status"), F.col("affiliate_name"), rules)
    risky = X.truthy(F.col("trading_profile").isin(*R.RISKY_TRADING_PROFILES))
    abuse = F.coalesce(F.col("bb_abuse_level"), F.lit(0))
    eligible = F.when(is_override, F.lit(rules.promotion_override_eligible))
    cap = F.when(is_override, F.lit(rules.promotion_override_cap))
    if rules.strict_protection:
        eligible = F.when(is_blocked, F.lit(0)).when(is_override, F.lit(rules.promotion_override_eligible))
        cap = F.when(is_blocked, F.lit(0)).when(is_override, F.lit(rules.promotion_override_cap))
    eligible = (
        eligible.when(excluded_state, F.lit(0))
        .when(is_new, F.lit(1))
        .when(is_blocked | risky | (abuse >= rules.eligibility_abuse_level), F.lit(0))
        .otherwise(F.lit(1))
    )
    cap = cap.when(excluded_state, F.lit(0)).when(is_new, F.lit(rules.new_account_cap)).when(
        is_blocked | risky | (abuse >= rules.cap_abuse_level), F.lit(0)
    )
    for threshold, tier_cap in rules.cap_tiers:
        cap = cap.when(X.truthy(F.col("bet_size_avg") > threshold), F.lit(tier_cap))
    cap = cap.otherwise(F.lit(rules.base_cap))
    return eligible, cap


def subscription_status(contacts: DataFrame, strict: bool = False) -> DataFrame:
    """``sfmc_status`` from e-mail and SMS subscription statuses.

    By default a non-NULL status other than ``active`` unsubscribes and a
    NULL status counts as active; strict mode needs both to be ``active``.
    """
    email, sms = F.col("email_subscription_status"), F.col("sms_subscription_status")
    if strict:
        ok = X.truthy((F.lower(email) == "active") & (F.lower(sms) == "active"))
    else:
        ok = ~(X.truthy(F.lower(email) != "active") | X.truthy(F.lower(sms) != "active"))
    return contacts.select("account_id", F.when(ok, "Active").otherwise("Unsubscribed").alias("sfmc_status"))


def marketing_profile(contacts: DataFrame) -> DataFrame:
    """Each account's marketing consent, the results of its bonus bets and its turnover adjusted for generosity."""
    columns = [c for c in contacts.columns if c.startswith(("bb_", "adjusted_"))]
    status = subscription_status(contacts)
    return status.join(contacts.select("account_id", *columns), "account_id")
