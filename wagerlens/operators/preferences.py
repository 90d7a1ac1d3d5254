"""Each customer's betting preferences from their bet legs.

For every account: the two weekdays, three race types and three sports it
bets on most, its most-backed team, its favourite venue per race type and
overall, its top three venues, and its usual betting channel, each with the
share of the account's legs where the metrics table reports one.

All categories go through one pipeline: legs are counted per (account,
category, value) with map-side combining, ranked per account and category
(a group holds one row per distinct value, so even the largest account's
group is small), and the top ranks are pivoted into columns by one
aggregation. Ties are broken by the value itself, so results are
deterministic. Text values are compared after trimming; race-type letters
and channels ignore letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.functions import rules as R

WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# (category, column in the output, number of ranks kept, share column prefix or None)
PREFERENCE_SLOTS = (
    ("day", "fav_day", 2, "bets_perc_fav_day"),
    ("racetype", "fav_racing", 3, "bets_perc_fav_racetype"),
    ("sport", "fav_sport", 3, "bets_perc_fav_sport"),
    ("team", "fav_team", 1, None),
    ("venue_T", "fav_thoroughbreds_venue", 1, None),
    ("venue_H", "fav_harness_venue", 1, None),
    ("venue_G", "fav_greyhound_venue", 1, None),
    ("venue", "fav_racing_venue", 1, None),
    ("channel", "fav_betting_channel", 1, None),
)
TOP_VENUES = 3
#: The category of all of an account's legs.
EVERY_LEG = "leg"


def _clean(c: Column) -> Column:
    t = F.trim(c)
    return F.when(F.length(t) > 0, t)


def preference_values(legs: DataFrame) -> DataFrame:
    """One row per leg and category it contributes to: (AccountID, category, value).

    Each leg counts in ``EVERY_LEG`` too, so that an account's total needs no second look at the legs.
    """
    race_letter = F.upper(F.trim(F.col("RaceType")))
    racing = F.col("SportID").isin(*R.RACING_SPORTS)
    weekday = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek("TransactionDate"))
    race_label = F.element_at(
        F.create_map(*[x for letter, label in R.RACE_TYPES.items() for x in (F.lit(letter), F.lit(label))]),
        race_letter,
    )
    venue = _clean(F.col("Meeting"))
    items = F.array(
        F.struct(F.lit("day").alias("category"), weekday.alias("value")),
        F.struct(F.lit("racetype").alias("category"), F.when(racing, race_label).alias("value")),
        F.struct(F.lit("sport").alias("category"),
                 F.when(~racing & F.col("SportID").isNotNull(), F.col("SportID").cast("string")).alias("value")),
        F.struct(F.lit("team").alias("category"), F.when(~racing, _clean(F.col("TeamA"))).alias("value")),
        F.struct(F.lit("team").alias("category"), F.when(~racing, _clean(F.col("TeamB"))).alias("value")),
        F.struct(F.concat(F.lit("venue_"), race_letter).alias("category"), F.when(racing, venue).alias("value")),
        F.struct(F.lit("venue").alias("category"), F.when(racing, venue).alias("value")),
        F.struct(F.lit("channel").alias("category"), F.lower(_clean(F.col("InterfaceTag"))).alias("value")),
        F.struct(F.lit(EVERY_LEG).alias("category"), F.lit("").alias("value")),
    )
    exploded = legs.where(F.col("AccountID").isNotNull()).select("AccountID", F.explode(items).alias("item")).select("AccountID", "item.*")
    return exploded.where(F.col("value").isNotNull() & F.col("category").isNotNull())


def ranked_preferences(legs: DataFrame) -> DataFrame:
    """Per account and category: each value's rank, leg count and share of the account's legs."""
    counts = preference_values(legs).groupBy("AccountID", "category", "value").agg(F.count(F.lit(1)).alias("legs"))
    # Both windows share one exchange by account, where an account has one row per value.
    total = F.max(F.when(F.col("category") == EVERY_LEG, F.col("legs"))).over(Window.partitionBy("AccountID"))
    w = Window.partitionBy("AccountID", "category").orderBy(F.col("legs").desc(), F.col("value").asc())
    ranked = counts.withColumn("share", F.col("legs") / total).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("category") != EVERY_LEG).select("AccountID", "category", "value", "legs", "rank", "share")


def customer_preferences(legs: DataFrame) -> DataFrame:
    """One row per account with legs: the favourite columns of the metrics table."""
    ranked = ranked_preferences(legs).where(F.col("rank") <= F.lit(max(TOP_VENUES, 3)))
    aggs = []
    for category, name, ranks, share in PREFERENCE_SLOTS:
        for r in range(1, ranks + 1):
            hit = (F.col("category") == category) & (F.col("rank") == r)
            column = f"{name}_{r}" if ranks > 1 or name == "fav_betting_channel" else name
            aggs.append(F.max(F.when(hit, F.col("value"))).alias(column))
            if share:
                aggs.append(F.max(F.when(hit, F.col("share"))).alias(f"{share}_{r}"))
    venues = F.sort_array(F.collect_list(F.when(
        (F.col("category") == "venue") & (F.col("rank") <= TOP_VENUES), F.struct("rank", "value"))))
    aggs.append(F.array_join(F.transform(venues, lambda v: v["value"]), ", ").alias("top_fav_racing_venues"))
    out = ranked.groupBy("AccountID").agg(*aggs)
    return out.withColumn("top_fav_racing_venues", F.when(F.col("top_fav_racing_venues") != "",
                                                          F.col("top_fav_racing_venues")))
