"""The tax ledger: bet legs and kept wallet transfers in one 73-column table.

Legs come from the bet-leg snapshot, transfers from the wager fact. Both are
shaped to the same 65 columns, unioned by name, and enriched with the client
rating and affiliate valid on the placement day plus current customer
attributes and the brand.

Partitioning: numbering legs needs the legs clustered by ``TransactionID``;
all enrichment joins are on the account and share one exchange by
``(AccountID, salt)``, where the salt spreads the rows of very large accounts
over many tasks (see :mod:`wagerlens.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R
from wagerlens.functions.rules import BrandRules
from wagerlens.operators import skew
from wagerlens.operators.lookups import dimension_lookup, restricted_lookup

LEDGER_COLUMNS = [
    "WTLS_ID", "TransID", "TransactionID", "TransactionDate", "OutcomeDate", "FinalDate", "Finalised",
    "FinalisedDate", "AccountID", "UserID", "EventID", "ProductType", "SportType", "SportID", "Sport",
    "EventDate", "EventVenue", "RaceType", "RaceNum", "EventState", "OptionID", "TeamA", "TeamB",
    "Description", "WalletEventDescription", "Outcome", "BetTypeID", "BetType", "PriceType", "ToteDerived",
    "IsFreeBet", "FreeBetBalance", "IsMulti", "IsSGM", "IsSRM", "MultiLegs", "WeightInBet",
    "MultiLegNo", "MultiLegID", "BetAmount", "TotalAmount", "Dividend", "BetReturn", "BetMethodID",
    "BetMethod", "Referrer", "MatchCompID", "ParentDescription", "ParentEvent", "MarketTypeID",
    "Country", "Premium", "LicenseID", "Turnover", "Revenue", "RevenueGross", "TransactionTime",
    "Handicap", "UserIP", "QLDCode", "MeetingType", "POCState", "AddrHomeState", "InterfaceTag",
    "TransferAmount",
]

ENRICHED_COLUMNS = LEDGER_COLUMNS + [
    "client_rating_scd", "client_rating_current", "affiliate_name_scd", "affiliate_name_current",
    "DateOpened", "HeardAbout", "brand", "finalised_week",
]


def leg_measures(legs: DataFrame) -> DataFrame:
    """Settlement date and week, free-bet flags, leg weight and revenue measures.

    The free flag reads the *input* ``FreeBetBalance``; the output column of the
    same name is the house-funded stake as a negative amount.
    """
    free = X.truthy(F.col("FreeBetBalance") != 0)
    revenue = F.col("TotalAmount") - F.col("BetReturn")
    finalised = X.finalised_date()
    return legs.select(
        "*",
        finalised.alias("FinalisedDate"),
        X.week_monday(finalised).alias("finalised_week"),
        F.when(free, 1).otherwise(0).alias("IsFreeBet"),
        F.when(free, -F.col("TotalAmount")).otherwise(X.money_zero()).cast("decimal(19,4)").alias("_FreeBetBalance"),
        F.when(X.truthy(F.col("MultiLegs") > 0), F.lit(1.0) / F.col("MultiLegs").cast("double"))
        .otherwise(F.lit(1.0)).alias("WeightInBet"),
        F.when(free, X.money_zero()).otherwise(F.col("TotalAmount")).cast("decimal(19,4)").alias("Turnover"),
        revenue.alias("Revenue"),
        F.when(free, -F.col("BetReturn")).otherwise(revenue).cast("decimal(20,4)").alias("RevenueGross"),
    ).drop("FreeBetBalance").withColumnRenamed("_FreeBetBalance", "FreeBetBalance")


def leg_classes(legs: DataFrame, bet_types: DataFrame) -> DataFrame:
    """Product, sport family, race type, bet type label and the multi flags."""
    labelled = dimension_lookup(legs, bet_types, "BetTypeID", ["BetType"])
    sgm = F.when(X.truthy(F.col("IsSGM")), 1).otherwise(0)
    srm = F.when(X.truthy(F.col("Special") == R.SAME_RACE_MULTI), 1).otherwise(0)
    multi = (
        X.truthy(F.col("IsSGM"))
        | X.truthy(F.col("Special") == R.SAME_RACE_MULTI)
        | X.truthy(F.col("BetType") == "Multi")
        | X.truthy(F.col("MultiLegs") > 0)
    )
    return labelled.select(
        "*",
        X.product_type().alias("ProductType"),
        X.sport_type().alias("SportType"),
        X.race_type_label().alias("_RaceType"),
        sgm.alias("_IsSGM"),
        srm.alias("IsSRM"),
        F.when(multi, 1).otherwise(0).alias("IsMulti"),
    ).drop("RaceType", "IsSGM").withColumnRenamed("_RaceType", "RaceType").withColumnRenamed("_IsSGM", "IsSGM")


def number_legs(legs: DataFrame) -> DataFrame:
    """``MultiLegNo``: position of the leg within its transaction, which has a handful of legs.

    Ordered by ``MultiLegID`` with NULLs first; ties are broken by ``WTLS_ID``
    so that the numbering is deterministic.
    """
    order = [F.col("MultiLegID").asc_nulls_first(), F.col("WTLS_ID").asc()]
    return legs.withColumn("MultiLegNo", F.row_number().over(Window.partitionBy("TransactionID").orderBy(*order)))


def bet_rows(legs: DataFrame, bet_types: DataFrame, sports: DataFrame | None = None,
             bet_methods: DataFrame | None = None) -> DataFrame:
    """Shape bet legs into the 65 ledger columns (no row is gained or lost)."""
    # Numbered first, so that the exchange by transaction carries no derived columns.
    shaped = leg_classes(leg_measures(number_legs(legs)), bet_types)
    shaped = _attach_label(shaped, sports, "SportID", "Sport")
    shaped = _attach_label(shaped, bet_methods, "BetMethodID", "BetMethod")
    renames = {
        "EventDate": F.col("RaceDate"),
        "EventVenue": F.col("Meeting"),
        "EventState": F.col("RaceState"),
        "PriceType": F.col("Special"),
        "WalletEventDescription": F.lit(None).cast("string"),
        "TransferAmount": X.money_zero(),
    }
    cols = [renames[c].alias(c) if c in renames else F.col(c) for c in LEDGER_COLUMNS]
    return shaped.select(*cols, "finalised_week")


def _attach_label(df: DataFrame, dim: DataFrame | None, key: str, label: str) -> DataFrame:
    if dim is None:
        return df.withColumn(label, F.lit(None).cast("string"))
    return dimension_lookup(df, dim, key, [label])


def transfer_rows(wagers: DataFrame, bet_types: DataFrame, min_account: int = R.DEFAULT_ACCOUNT_RULES.transfer_min_account,
                  bet_methods: DataFrame | None = None) -> DataFrame:
    """Kept wallet transfers shaped into the 65 ledger columns.

    Transfers (bet type 11) of accounts at or above ``min_account``; exact
    repeats count once. Bet measures are zero, event fields NULL.
    """
    rows = wagers.where((F.col("BetTypeID") == R.BET_TYPE_TRANSFER) & (F.col("AccountID") >= min_account)).distinct()
    rows = restricted_lookup(rows, bet_types, "BetTypeID", ["BetType"], F.col("BetType") == "Transfer")
    rows = _attach_label(rows, bet_methods, "BetMethodID", "BetMethod")
    zero = X.money_zero()
    null = {
        "string": F.lit(None).cast("string"), "bigint": F.lit(None).cast("bigint"),
        "int": F.lit(None).cast("int"), "ts": F.lit(None).cast("timestamp_ntz"),
        "money": F.lit(None).cast("decimal(19,4)"),
    }
    values: dict[str, Column] = {
        "WTLS_ID": F.col("BetAndReturnsID"),
        "TransID": F.lit(0).cast("bigint"),
        "TransactionID": F.col("TransactionID"),
        "TransactionDate": F.col("TransactionDate"),
        "OutcomeDate": F.col("OutcomeDate"),
        "FinalDate": F.col("TransactionDate"),
        "Finalised": F.col("TransactionDate"),
        "FinalisedDate": X.finalised_date("TransactionDate"),
        "AccountID": F.col("AccountID"),
        "UserID": F.col("UserID"),
        "EventID": F.col("EventID"),
        "ProductType": F.lit("Transfer"),
        "SportType": F.lit("Transfer"),
        "SportID": F.col("SportID"),
        "Sport": null["string"],
        "EventDate": null["ts"],
        "EventVenue": null["string"],
        "RaceType": null["string"],
        "RaceNum": null["int"],
        "EventState": null["string"],
        "OptionID": null["bigint"],
        "TeamA": null["string"],
        "TeamB": null["string"],
        "Description": F.col("EventDescription"),
        "WalletEventDescription": X.wallet_label(),
        "Outcome": F.col("Outcome"),
        "BetTypeID": F.col("BetTypeID"),
        "BetType": F.col("BetType"),
        "PriceType": F.col("Special"),
        "ToteDerived": F.lit(0),
        "IsFreeBet": F.lit(0),
        "FreeBetBalance": zero,
        "IsMulti": F.lit(0),
        "IsSGM": F.lit(0),
        "IsSRM": F.lit(0),
        "MultiLegs": F.lit(0),
        "WeightInBet": F.lit(0.0),
        "MultiLegNo": F.lit(0),
        "MultiLegID": null["bigint"],
        "BetAmount": zero,
        "TotalAmount": zero,
        "Dividend": zero,
        "BetReturn": zero,
        "BetMethodID": F.col("BetMethodID"),
        "BetMethod": F.col("BetMethod"),
        "Referrer": null["string"],
        "MatchCompID": null["bigint"],
        "ParentDescription": null["string"],
        "ParentEvent": null["bigint"],
        "MarketTypeID": null["int"],
        "Country": null["string"],
        "Premium": null["int"],
        "LicenseID": F.col("LicenseID"),
        "Turnover": zero,
        "Revenue": F.lit(0).cast("decimal(20,4)"),
        "RevenueGross": F.lit(0).cast("decimal(20,4)"),
        "TransactionTime": null["ts"],
        "Handicap": null["money"],
        "UserIP": null["string"],
        "QLDCode": null["string"],
        "MeetingType": null["string"],
        "POCState": null["string"],
        "AddrHomeState": null["string"],
        "InterfaceTag": F.col("InterfaceTag"),
        "TransferAmount": F.col("BalanceEffect"),
    }
    out = rows.select(*[values[c].alias(c) for c in LEDGER_COLUMNS])
    return out.withColumn("finalised_week", X.week_monday(F.col("FinalisedDate")))


def ledger_union(bets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Bag union of leg rows and transfer rows, aligned by name."""
    return bets.unionByName(transfers)


def rating_as_of(rows: DataFrame, history: DataFrame, day_col: str = "_day", account_col: str = "AccountID",
                 salt_col: str | None = None) -> DataFrame:
    """Attach ``client_rating_scd`` valid on ``day_col``.

    Version 1 starts at the opening date; ``scd_end`` is exclusive and NULL
    means open. Overlapping versions duplicate the row.
    """
    h = history.select(
        F.col("account_id").alias("_h_account"),
        F.col("scd_version"),
        F.col("client_rating").alias("client_rating_scd"),
        F.when(F.col("scd_version") == 1, F.col("account_opened_date")).otherwise(F.col("scd_start")).alias("_h_start"),
        F.col("scd_end").alias("_h_end"),
        *([F.col(salt_col)] if salt_col else []),
    )
    if salt_col:
        h = h.withColumnRenamed(salt_col, "_h_salt")
    cond = (F.col(account_col) == F.col("_h_account")) & (F.col("_h_start") <= F.col(day_col)) & (
        F.col("_h_end").isNull() | (F.col(day_col) < F.col("_h_end"))
    )
    if salt_col:
        cond = cond & (F.col(salt_col) == F.col("_h_salt"))
    out = rows.join(h, cond, "left").drop("_h_account", "_h_start", "_h_end")
    return out.drop("_h_salt") if salt_col else out


def affiliate_as_of(rows: DataFrame, spans: DataFrame, day_col: str = "_day", account_col: str = "AccountID",
                    salt_col: str | None = None) -> DataFrame:
    """Attach ``affiliate_name_scd`` whose span covers ``day_col``.

    Both bounds are inclusive and a NULL bound never matches, so rows on a
    shared boundary day appear once per covering span.
    """
    s = spans.select(
        F.col("account_id").alias("_s_account"),
        F.col("affiliate_name").alias("affiliate_name_scd"),
        F.col("adjusted_scd_start").alias("_s_start"),
        F.col("adjusted_scd_end").alias("_s_end"),
        *([F.col(salt_col).alias("_s_salt")] if salt_col else []),
    )
    cond = (F.col(account_col) == F.col("_s_account")) & F.col(day_col).between(F.col("_s_start"), F.col("_s_end"))
    if salt_col:
        cond = cond & (F.col(salt_col) == F.col("_s_salt"))
    out = rows.join(s, cond, "left").drop("_s_account", "_s_start", "_s_end")
    return out.drop("_s_salt") if salt_col else out


def brand(heard_about: Column, account_id: Column, rules: BrandRules = R.DEFAULT_BRAND) -> Column:
    """Partner brand for the partner prefix or an override id, else the house brand."""
    partner = X.starts_with_literal(F.lower(heard_about), rules.partner_prefix)
    if rules.brand_override_ids:
        partner = partner | account_id.isin(*rules.brand_override_ids)
    return F.when(partner, F.lit(rules.partner_brand)).otherwise(F.lit(rules.house_brand))


def account_brands(accounts: DataFrame, rules: BrandRules = R.DEFAULT_BRAND) -> DataFrame:
    return accounts.select("AccountID", brand(F.col("HeardAbout"), F.col("AccountID"), rules).alias("brand"))


def tax_ledger(legs: DataFrame, wagers: DataFrame, accounts: DataFrame, bet_types: DataFrame,
               rating_history: DataFrame, affiliate_spans: DataFrame, rules: R.Rules = R.DEFAULT_RULES,
               hot_accounts: dict[int, int] | None = None,
               sports: DataFrame | None = None, bet_methods: DataFrame | None = None) -> DataFrame:
    """The 73-column ledger.

    ``sports`` and ``bet_methods`` label the codes; a code that they lack keeps its row without a label.
    ``hot_accounts`` says over how many tasks large accounts are spread;
    when None they are found with :func:`skew.key_tasks`.
    """
    rows = ledger_union(bet_rows(legs, bet_types, sports, bet_methods),
                        transfer_rows(wagers, bet_types, rules.accounts.transfer_min_account, bet_methods))
    rows = rows.withColumn("_day", F.to_date("TransactionDate"))
    if hot_accounts is None:
        # Counted on the account column of the inputs alone: a narrow scan,
        # not a second evaluation of the shaped ledger.
        hot_accounts = skew.key_tasks(
            legs.select("AccountID").unionByName(
                wagers.where(F.col("BetTypeID") == R.BET_TYPE_TRANSFER).select("AccountID")),
            "AccountID",
        )
    rows = skew.salt_rows(rows, "AccountID", hot_accounts, "WTLS_ID")
    history = skew.replicate_rows(rating_history, "account_id", hot_accounts)
    spans = skew.replicate_rows(affiliate_spans, "account_id", hot_accounts)
    clients = skew.replicate_rows(
        accounts.select(
            F.col("AccountID").alias("_c_account"),
            F.col("ClientRating").alias("client_rating_current"),
            F.col("AffiliateName").alias("affiliate_name_current"),
            "DateOpened",
            "HeardAbout",
        ),
        "_c_account", hot_accounts,
    ).withColumnRenamed(skew.SALT, "_c_salt")
    rows = rating_as_of(rows, history, salt_col=skew.SALT)
    rows = affiliate_as_of(rows, spans, salt_col=skew.SALT)
    rows = rows.join(
        clients,
        (F.col("AccountID") == F.col("_c_account")) & (F.col(skew.SALT) == F.col("_c_salt")),
        "left",
    )
    rows = rows.withColumn("brand", brand(F.col("HeardAbout"), F.col("AccountID"), rules.brand))
    return rows.select(*ENRICHED_COLUMNS)


def ledger_row_counts(legs: DataFrame, wagers: DataFrame, min_account: int = 1000) -> DataFrame:
    """Ledger rows per product type with stake and transfer totals."""
    leg_part = legs.select(
        X.product_type().alias("ProductType"),
        F.col("TotalAmount").alias("total_amount"),
        X.money_zero().alias("transfer_amount"),
    )
    transfers = (
        wagers.where((F.col("BetTypeID") == R.BET_TYPE_TRANSFER) & (F.col("AccountID") >= min_account))
        .select("BetAndReturnsID", "BalanceEffect").distinct()
        .select(F.lit("Transfer").alias("ProductType"), X.money_zero().alias("total_amount"),
                F.col("BalanceEffect").alias("transfer_amount"))
    )
    return leg_part.unionByName(transfers).groupBy("ProductType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("transfer_amount").alias("transfer_amount"),
    )
