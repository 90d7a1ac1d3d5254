"""Column expressions generated from the business rules.

Each function returns a :class:`pyspark.sql.Column` built from built-in
functions only, so every rule stays inside whole-stage code generation.
Money stays decimal: rates are ``Decimal`` literals, never floats.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerlens.functions import rules as R
from wagerlens.functions.clock import day

MONEY = "decimal(19,4)"
FEE = "decimal(38,8)"


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def dec(value: Decimal | int | str) -> Column:
    """An exact decimal literal with the digits it is written with."""
    d = Decimal(value)
    digits = max(len(d.as_tuple().digits), 1)
    scale = max(-d.as_tuple().exponent, 0)
    precision = max(digits, scale + 1)
    return F.lit(str(d)).cast(f"decimal({precision},{scale})")


def money_zero() -> Column:
    return F.lit(0).cast(MONEY)


def truthy(c: Column) -> Column:
    """A condition with NULL read as false, safe to negate."""
    return F.coalesce(c, F.lit(False))


def contains(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test, NULL read as false."""
    return truthy(col(c).contains(text))


def reporting_day(placed: str = "TransactionDate", finalised: str = "Finalised", rule: str = "elapsed") -> Column:
    """The day a wager is reported on.

    With ``rule="elapsed"`` (the book's rule) the settlement date when
    settlement came at least 24 whole hours after placement, else the
    placement date; a bet placed at 23:00 and settled at 01:00 keeps its
    placement day. With ``rule="calendar"`` any later settlement date
    counts. Unsettled bets carry 1900-01-01 and keep their placement day.
    """
    if rule == "calendar":
        settled_late = F.to_date(col(finalised)) > F.to_date(col(placed))
    elif rule == "elapsed":
        settled_late = col(finalised) >= col(placed) + F.expr("INTERVAL 1 DAY")
    else:
        raise ValueError(f"unknown reporting-day rule {rule!r}")
    return F.when(settled_late, F.to_date(col(finalised))).otherwise(F.to_date(col(placed)))


def is_cancelled(status: str = "BetStatusID", bet_type: str = "BetTypeID") -> Column:
    return truthy((col(status) == R.BET_STATUS_CANCELLED) | (col(bet_type) == R.BET_TYPE_VOID))


def is_free(total: str = "TotalAmount", free_balance: str = "FreeBetBalance") -> Column:
    return truthy((col(total) != 0) & (col(free_balance) != 0))


def is_transfer_of(word: str, bet_type: str = "BetTypeID", description: str = "EventDescription") -> Column:
    return truthy(col(bet_type) == R.BET_TYPE_TRANSFER) & contains(description, word)


def finalised_date(ts: str = "Finalised") -> Column:
    """The settlement timestamp, or NULL when it is the unset sentinel."""
    return F.when(col(ts) > F.lit(R.UNSET_BEFORE).cast("timestamp_ntz"), col(ts))


def week_monday(ts: Column) -> Column:
    """Midnight of the Monday on or before a zone-less timestamp."""
    return F.date_trunc("week", ts).cast("timestamp_ntz")


def product_type(tote: str = "ToteDerived") -> Column:
    return F.when(truthy(col(tote) == 1), F.lit("Parimutuel")).otherwise(F.lit("Fixed-Odds"))


def sport_type(sport: str = "SportID") -> Column:
    return (
        F.when(col(sport).isin(*R.RACING_SPORTS), F.lit("Racing"))
        .when(col(sport) == R.OTHER_SPORT, F.lit("Others"))
        .otherwise(F.lit("Sports"))
    )


def race_type_label(race_type: str = "RaceType") -> Column:
    expr = None
    for letter, label in R.RACE_TYPES.items():
        cond = col(race_type) == letter
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def wallet_label(description: str = "EventDescription", outcome: str = "Outcome") -> Column:
    """The wallet channel label of a transfer; unknown text passes through."""
    expr = None
    for text, marker, label in R.WALLET_CHANNELS:
        cond = col(description) == text
        if marker is not None:
            cond = cond & contains(outcome, marker)
        cond = truthy(cond)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(col(description))


def bank_fee(label: str | Column, amount: str | Column) -> Column:
    """Bank fee of one transfer from its wallet label and signed amount."""
    x = col(amount)
    expr = None
    for name, kind, value, cap in R.BANK_FEES:
        if kind == "rate":
            fee = x * dec(value)
        elif kind == "abs_rate":
            fee = F.abs(x) * dec(value)
        elif kind == "flat":
            fee = dec(value)
        else:
            raw = x * dec(value)
            fee = F.when(raw > dec(cap), dec(cap)).otherwise(raw)
        fee = fee.cast(FEE)
        cond = truthy(col(label) == name)
        expr = F.when(cond, fee) if expr is None else expr.when(cond, fee)
    return expr.otherwise(F.lit(0).cast(FEE))


def product_fee(total: str = "TotalAmount", sport: str = "SportID", tote: str = "ToteDerived") -> Column:
    expr = None
    for sports, tote_value, rate in R.PRODUCT_FEE_RATES:
        cond = col(sport).isin(*sports)
        if tote_value is not None:
            cond = cond & (col(tote) == tote_value)
        cond = truthy(cond)
        fee = (col(total) * dec(rate)).cast(FEE)
        expr = F.when(cond, fee) if expr is None else expr.when(cond, fee)
    return expr.otherwise(F.lit(0).cast(FEE))


def gst(revenue_gross: Column) -> Column:
    return (revenue_gross * dec(R.GST_RATE)).cast(FEE)


def consumption_tax(state: str, revenue: Column, revenue_gross: Column) -> Column:
    expr = None
    for states, rate, base in R.POCT_RATES:
        amount = revenue if base == "revenue" else revenue_gross
        fee = (amount * dec(rate)).cast(FEE)
        cond = truthy(col(state).isin(*states))
        expr = F.when(cond, fee) if expr is None else expr.when(cond, fee)
    return expr.otherwise(F.lit(0).cast(FEE))


def trading_profile(rating: str = "ClientRating") -> Column:
    pairs = []
    for k, v in R.TRADING_PROFILES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col(rating)), F.lit(R.TRADING_PROFILE_UNKNOWN))


def abuse_score(reason: str = "reason_description") -> Column:
    expr = None
    for text, score in R.ABUSE_SCORES:
        cond = truthy(col(reason) == text)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(R.DEFAULT_ABUSE_SCORE))


def recommendation_code(kind: str = "recommendation_type") -> Column:
    pairs = []
    for name, code in R.RECOMMENDATION_CODES:
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), col(kind))


def after_day(ts: str | Column, text: str) -> Column:
    """The calendar date of ``ts`` is later than the date ``text``."""
    return F.to_date(col(ts)) > day(text)


def starts_with_literal(c: Column, prefix: str) -> Column:
    """Prefix test on the exact characters (``_`` is no wildcard)."""
    return truthy(F.left(c, F.lit(len(prefix))) == prefix)
