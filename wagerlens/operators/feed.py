"""The recommendation feed published to the customer API.

Ambiguous recommendation ids (an id on more than one row anywhere in the
table) are dropped entirely. That is decided by one aggregation keyed by
``uuid`` that keeps the row itself next to its count, so no second pass or
join over the table is needed; partial aggregation collapses a heavily
repeated id before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R
from wagerlens.functions.clock import ntz

FEED_COLUMNS = [
    "uuid", "pin", "eventId", "meeting", "utcDate", "raceNumber", "runnerNumber", "runnerName",
    "scheduledEventStartTime", "utcEventStartTime", "commentary", "recommendationCategory", "code_iq", "ttl",
]
SOURCE_COLUMNS = [
    "pin", "genweb_event_id", "rbhq_meeting_venue", "utc_date", "race_number", "runner_number",
    "runner_name_formatted", "hour_formatted", "utc_time", "commentary_home_page", "recommendation_type",
]
EPOCH = "1970-01-01 00:00:00"


def repeated_keys(df: DataFrame, key: str = "uuid") -> DataFrame:
    """Non-NULL keys on more than one row, with their row counts."""
    return (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unambiguous(recs: DataFrame) -> DataFrame:
    """Rows whose non-NULL ``uuid`` occurs exactly once in the table."""
    grouped = recs.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.any_value(F.struct(*SOURCE_COLUMNS)).alias("_row"),
    )
    return grouped.where(F.col("_copies") == 1).select("uuid", "_row.*")


def is_live(now_utc: datetime) -> "F.Column":
    codes = [name for name, _ in R.RECOMMENDATION_CODES]
    return (
        (F.col("utc_time") >= ntz(now_utc))
        & (F.col("genweb_event_id") > 0)
        & (F.col("pin") > 0)
        & (F.col("runner_number") > 0)
        & F.col("recommendation_type").isin(*codes)
    )


def feed_columns(recs: DataFrame) -> DataFrame:
    """The 14 API columns."""
    return recs.select(
        "uuid",
        "pin",
        F.col("genweb_event_id").alias("eventId"),
        F.col("rbhq_meeting_venue").alias("meeting"),
        F.col("utc_date").alias("utcDate"),
        F.col("race_number").alias("raceNumber"),
        F.col("runner_number").alias("runnerNumber"),
        F.col("runner_name_formatted").alias("runnerName"),
        F.col("hour_formatted").alias("scheduledEventStartTime"),
        F.col("utc_time").alias("utcEventStartTime"),
        F.col("commentary_home_page").alias("commentary"),
        F.col("recommendation_type").alias("recommendationCategory"),
        X.recommendation_code().alias("code_iq"),
        F.timestamp_diff("SECOND", ntz(EPOCH), F.col("utc_time")).alias("ttl"),
    )


def recommendation_feed(recs: DataFrame, now_utc: datetime) -> DataFrame:
    """Live, unambiguous recommendations as API rows."""
    return feed_columns(unambiguous(recs).where(is_live(now_utc)))


def customer_feed(feed: DataFrame, pin: int) -> DataFrame:
    """One customer's feed rows in expiry order."""
    return feed.where(F.col("pin") == pin).orderBy("ttl")


def category_counts(feed: DataFrame) -> DataFrame:
    return feed.groupBy("recommendationCategory").agg(F.count(F.lit(1)).alias("rows"))
