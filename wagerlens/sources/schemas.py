"""Declared schemas of the operational tables.

Sources are read with these schemas instead of whatever a file or a JDBC
driver reports, so a job fails fast on a changed upstream type and money is
always ``decimal(19,4)``.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(kind: str) -> T.DataType:
    if kind.startswith("decimal("):
        precision, scale = kind[len("decimal("):-1].split("|")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[kind]


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name type, ..."`` text; decimals are written ``decimal(p|s)``."""
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().split(" ")
        fields.append(T.StructField(name, _type(kind), True))
    return T.StructType(fields)


WAGERS = _schema(
    "BetAndReturnsID bigint, TransactionID bigint, AccountID bigint, UserID string, EventID bigint, "
    "SportID int, BetTypeID int, BetStatusID int, BetMethodID int, LicenseID int, "
    "TransactionDate timestamp_ntz, OutcomeDate timestamp_ntz, Finalised timestamp_ntz, "
    "BetAmount decimal(19|4), TotalAmount decimal(19|4), ReturnAmount decimal(19|4), "
    "BalanceEffect decimal(19|4), FreeBetBalance decimal(19|4), "
    "EventDescription string, Outcome string, Special string, InterfaceTag string"
)

TAX_LEGS = _schema(
    "WTLS_ID bigint, TransID bigint, TransactionID bigint, AccountID bigint, UserID string, EventID bigint, "
    "OptionID bigint, MultiLegID bigint, MatchCompID bigint, ParentEvent bigint, SportID int, RaceNum int, "
    "BetTypeID int, BetMethodID int, MultiLegs int, MarketTypeID int, LicenseID int, ToteDerived int, "
    "Premium int, IsSGM boolean, TransactionDate timestamp_ntz, OutcomeDate timestamp_ntz, "
    "FinalDate timestamp_ntz, Finalised timestamp_ntz, RaceDate timestamp_ntz, TransactionTime timestamp_ntz, "
    "BetAmount decimal(19|4), TotalAmount decimal(19|4), Dividend decimal(19|4), BetReturn decimal(19|4), "
    "FreeBetBalance decimal(19|4), Handicap decimal(19|4), Meeting string, RaceType string, RaceState string, "
    "TeamA string, TeamB string, Description string, Outcome string, Special string, Referrer string, "
    "ParentDescription string, Country string, UserIP string, QLDCode string, MeetingType string, "
    "POCState string, AddrHomeState string, InterfaceTag string"
)

ACCOUNTS = _schema(
    "AccountID bigint, UserID string, StatusID int, ClientRating int, verified int, "
    "DateOpened timestamp_ntz, ClosedDate timestamp_ntz, SelfExclude timestamp_ntz, "
    "SelfExcludeSetOn timestamp_ntz, RunningBalance decimal(19|4), RunningFreeBetBalance decimal(19|4), "
    "DepositLimitDaily decimal(19|4), DepositLimitWeekly decimal(19|4), "
    "DepositLimitFortnightly decimal(19|4), DepositLimitMonthly decimal(19|4), "
    "HomeState string, HeardAbout string, AffiliateName string, comment string"
)

BET_TYPE_CODES = _schema("BetTypeID int, BetType string")
STATUS_CODES = _schema("StatusID int, Status string")

RATING_HISTORY = _schema(
    "account_id bigint, scd_version int, client_rating int, account_opened_date date, "
    "scd_start date, scd_end date"
)

AFFILIATE_SPANS = _schema(
    "account_id bigint, affiliate_name string, adjusted_scd_start date, adjusted_scd_end date"
)

BONUS_BETS = _schema(
    "BonusBetID bigint, AccountID bigint, CreatedAt timestamp_ntz, CreatedEstimate timestamp_ntz, "
    "ClaimedAt timestamp_ntz, BonusBetValue decimal(19|4), RemainingValue decimal(19|4), "
    "BonusBetPromotion string"
)

RECOMMENDATIONS = _schema(
    "uuid string, pin bigint, genweb_event_id bigint, race_number int, runner_number int, "
    "utc_date date, utc_time timestamp_ntz, rbhq_meeting_venue string, runner_name_formatted string, "
    "hour_formatted string, commentary_home_page string, recommendation_type string"
)

ABUSE_FLAGS = _schema("AccountID bigint, reason_description string, flagged_at timestamp_ntz")

ACCOUNT_PROFILES = _schema(
    "AccountID bigint, UserID string, num_bets bigint, mean_sim_yield double, "
    "bdt_profile string, bdt_function string"
)

SCHEMAS: dict[str, T.StructType] = {
    "wagers": WAGERS,
    "wager_replica": WAGERS,
    "tax_legs": TAX_LEGS,
    "leg_replica": TAX_LEGS,
    "accounts": ACCOUNTS,
    "bet_type_codes": BET_TYPE_CODES,
    "status_codes": STATUS_CODES,
    "rating_history": RATING_HISTORY,
    "affiliate_spans": AFFILIATE_SPANS,
    "bonus_bets": BONUS_BETS,
    "recommendations": RECOMMENDATIONS,
    "abuse_flags": ABUSE_FLAGS,
    "account_profiles": ACCOUNT_PROFILES,
}

# Key column of each replicated table (None: no key, copied whole).
TABLE_KEYS: dict[str, str | None] = {
    "wagers": "BetAndReturnsID",
    "wager_replica": "BetAndReturnsID",
    "tax_legs": "WTLS_ID",
    "accounts": "AccountID",
    "bonus_bets": "BonusBetID",
    "bet_type_codes": "BetTypeID",
    "status_codes": "StatusID",
    "rating_history": None,
    "affiliate_spans": None,
    "recommendations": None,
    "abuse_flags": None,
    "account_profiles": "AccountID",
}

WAGER_COLUMNS = [f.name for f in WAGERS.fields]
LEG_COLUMNS = [f.name for f in TAX_LEGS.fields]
