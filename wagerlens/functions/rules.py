"""Business rules of the wagering book: codes, rates, labels and thresholds.

Every value here is a business constant that the jobs must reproduce exactly.
They are kept as plain data so that a rule change is a one-line edit and the
column expressions in :mod:`wagerlens.functions.exprs` are generated from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Bet type codes (BetTypeID): void counts as cancelled, exotic, multi, wallet transfer.
BET_TYPE_VOID = 1
BET_TYPE_EXOTIC = 5
BET_TYPE_MULTI = 8
BET_TYPE_TRANSFER = 11

# Bet status codes (BetStatusID): settled, open, cancelled, excluded from reporting.
BET_STATUS_SETTLED = 1
BET_STATUS_OPEN = 2
BET_STATUS_CANCELLED = 13
BET_STATUS_EXCLUDED = 14

# Sport families (SportID): racing codes and the "others" code.
RACING_SPORTS = (1, 37, 39)
OTHER_SPORT = 0

# Race type letters and their labels.
RACE_TYPES = {"G": "Greyhounds", "H": "Harness", "T": "Thoroughbreds"}

# Special value that marks a same-race multi.
SAME_RACE_MULTI = "SameRaceMulti"

# Sentinel dates: anything up to UNSET_BEFORE means "never"; exclusions past
# PERMANENT_AFTER are permanent; open intervals end at OPEN_END.
UNSET_BEFORE = "2000-01-01"
PERMANENT_AFTER = "2100-01-01"
PERMANENT_EXCLUSION_OUTPUT = "2100-01-01 00:00:00"
OPEN_END = "3000-01-01"

# A deposit limit above this value means "no limit"; a missing limit is read as
# DEFAULT_DEPOSIT_LIMIT when headroom is computed.
NO_LIMIT_ABOVE = Decimal("999999999")
DEFAULT_DEPOSIT_LIMIT = Decimal("10000")

# Product fee rates on TotalAmount, first match wins:
# (sport ids, required ToteDerived value or None for any, rate).
PRODUCT_FEE_RATES = (
    ((1, 37, 39), 1, Decimal("0.0325")),
    ((1, 37, 39), 0, Decimal("0.025")),
    ((2,), None, Decimal("0.0085")),
    ((7, 32), None, Decimal("0.02")),
    ((3,), None, Decimal("0.025")),
)

# Goods and services tax on gross revenue.
GST_RATE = Decimal("0.0909")

# Point-of-consumption tax by state: (states, rate, base) where base is
# "revenue" (TotalAmount - BetReturn) or "gross" (RevenueGross).
POCT_RATES = (
    (("NSW", "QLD", "SA", "WA", "TAS", "NT"), Decimal("0.15"), "revenue"),
    (("VIC",), Decimal("0.10"), "revenue"),
    (("ACT",), Decimal("0.20"), "gross"),
)

# Multiplier applied to product and bank fees in net gaming revenue.
NGR_FEE_LOADING = Decimal("1.1")

# Wallet channels: (EventDescription, text Outcome must contain or None, label).
# Rows are tested in order; the first match wins.
WALLET_CHANNELS = (
    ("EFT Deposit", ": BS :", "Deposit - BS Cash-In"),
    ("EFT Deposit", ": EML :", "Deposit - EML"),
    ("EFT Deposit", ": FZ :", "Deposit - Credit Card FZ"),
    ("EFT Deposit", ": ZP :", "Deposit - PayID"),
    ("EFT Deposit", None, "Deposit - EFT"),
    ("POLI Deposit", None, "Deposit - POLI"),
    ("BPAY Deposit", None, "Deposit - BPay"),
    ("Bank Deposit", None, "Deposit - Bank"),
    ("Credit Card Deposit", None, "Deposit - Credit Card"),
    ("Cash Withdrawal", None, "Withdrawal - EML"),
    ("EFT Withdrawal", None, "Withdrawal - EFT"),
    ("Credit Card Withdrawal", None, "Withdrawal - Credit Card"),
    ("Adjustment", None, "Adjustment"),
)

# Bank fees per wallet label: (label, kind, amount, cap). Kinds: "rate" is
# amount * x, "capped" is min(amount * x, cap), "flat" is amount, "abs_rate" is
# amount * |x|. Labels not listed cost nothing.
BANK_FEES = (
    ("Deposit - BS Cash-In", "rate", Decimal("0.04"), None),
    ("Deposit - Credit Card", "rate", Decimal("0.0143"), None),
    ("Deposit - Credit Card FZ", "rate", Decimal("0.0125"), None),
    ("Deposit - POLI", "capped", Decimal("0.01"), Decimal("3")),
    ("Deposit - BPay", "flat", Decimal("0.99"), None),
    ("Deposit - PayID", "flat", Decimal("0.48"), None),
    ("Withdrawal - EML", "abs_rate", Decimal("0.008"), None),
    ("Withdrawal - EFT", "flat", Decimal("0.275"), None),
)

# Words in EventDescription that classify a transfer.
DEPOSIT_WORD = "Deposit"
WITHDRAWAL_WORD = "Withdrawal"
ADJUSTMENT_WORD = "Adjustment"
BOOSTED_WORD = "Boosted"

# Trading profile labels by client rating; any other rating is "NA".
TRADING_PROFILES = {
    -2: "Duplicate",
    -1: "Test Account",
    0: "Not Rated",
    1: "Hard",
    2: "Small",
    3: "VIP",
    4: "Watch",
    5: "Normal",
    6: "Bonus Hunter",
    7: "Fraud",
    8: "Rebate",
}
TRADING_PROFILE_UNKNOWN = "NA"

# Profiles and statuses that block recommendations and promotions.
BLOCKED_BDT_PROFILES = ("Restricted", "WISE", "Corporate", "SportRest", "SportWISE")
BLOCKED_RG_STATUSES = ("Self_Excluded", "Closed", "On a Spell")
RISKY_TRADING_PROFILES = ("Hard", "Watch", "Fraud", "Bonus Hunter")
DEFAULT_BDT_PROFILE = "Normal"

# Bonus-abuse reasons and their scores; any other reason scores DEFAULT_ABUSE_SCORE.
ABUSE_SCORES = (
    ("Trader Input", 5),
    ("Multiple Props on Same Event", 5),
    ("BB odds > 5x avg cash odds", 5),
    ("MBS promotions turnover abuse", 4),
    ("MBS promotions is last bet date", 3),
)
DEFAULT_ABUSE_SCORE = 2
ABUSER_LEVEL = 5

# Recommendation types accepted by the feed and their API codes, in order.
RECOMMENDATION_CODES = (
    ("Last Run Winner", "01"),
    ("Missed by a whisker", "02"),
    ("On a Hatrick", "30"),
    ("Top Picks", "31"),
    ("Last Winner Track and Distance", "35"),
    ("Track and Distance Top Pick", "36"),
)

# Offset between AccountID and the customer-facing PIN.
PIN_OFFSET = 1000

# Trailing window lengths (days) of the account metrics.
TRAILING_WINDOWS = (7, 14, 28, 91, 182, 364)

# Coefficients of the target-generosity curve a*y^2 + b*y + c, and the yield
# used when the simulated yield is missing or not positive.
GENEROSITY_CURVE = (0.94, 0.18, -0.0082)
GENEROSITY_DEFAULT_YIELD = 0.005


@dataclass(frozen=True)
class BrandRules:
    """Brand and acquisition-channel rules.

    ``partner_prefix`` marks accounts acquired through the partner brand.
    Override lists hold account ids that are assigned to the partner whatever
    their acquisition text says; they are empty unless configured.
    """

    partner_brand: str = "partner"
    house_brand: str = "house"
    partner_prefix: str = "ph_"
    partner_names: tuple[str, ...] = ()
    brand_override_ids: tuple[int, ...] = ()
    category_override_ids: tuple[int, ...] = ()
    tbd_prefix: str = "tbd_"
    tbd_label: str = "TBD"
    named_affiliates: tuple[tuple[str, str], ...] = ()
    paid_search_prefix: str = "g_"
    paid_search_exact: tuple[str, ...] = ("ios", "android")
    paid_search_label: str = "Paid Search"
    organic_label: str = "Organic"


@dataclass(frozen=True)
class AccountRules:
    """Thresholds and lists used by the per-account metrics."""

    transfer_min_account: int = 1000          # transfers kept for AccountID >= this
    metrics_min_account_exclusive: int = 1000  # metrics rows for AccountID > this
    blocked_affiliates: tuple[str, ...] = ()
    promotion_override_pins: tuple[int, ...] = ()
    promotion_override_eligible: int = 1
    promotion_override_cap: int = 20
    excluded_states: tuple[str, ...] = ("SA", "WA")
    new_account_days: int = 28
    new_account_cap: int = 50
    eligibility_abuse_level: int = 3
    cap_abuse_level: int = 4
    cap_tiers: tuple[tuple[float, int], ...] = ((20.0, 50),)
    base_cap: int = 20
    recommendation_cooloff_days: int = 30
    first_deposit_offer_after: str = "2022-07-01"
    restricted_affiliate: str = "Restricted"
    unmanaged_affiliate_prefix: str = "OB"
    organic_affiliate_marker: str = "org"
    strict_protection: bool = False


@dataclass(frozen=True)
class GraphRules:
    """Parameters of the shared-IP graph."""

    min_hub_users: int = 10
    min_ip_length: int = 5
    quote_entity: str = "&quot;"
    user_node_size: int = 10
    ip_node_size: int = 2


DEFAULT_BRAND = BrandRules()
DEFAULT_ACCOUNT_RULES = AccountRules()
DEFAULT_GRAPH_RULES = GraphRules()


@dataclass(frozen=True)
class Rules:
    """All rule sets together, passed to the end-to-end jobs."""

    brand: BrandRules = field(default_factory=BrandRules)
    accounts: AccountRules = field(default_factory=AccountRules)
    graph: GraphRules = field(default_factory=GraphRules)


DEFAULT_RULES = Rules()
