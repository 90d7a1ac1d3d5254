"""Histories with validity intervals: keeping one up to date, and making overlapping spans disjoint."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wagerlens.functions.clock import day


def updated_ratings(history: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """The client-rating history after comparing each account's latest version with its present rating.

    A latest version that is open and has the present rating stays. Otherwise
    it ends on ``as_of`` unless it ended before, and a new one starts there.
    Accounts without a rating, and those only the history knows, stay as they are.
    Applying it to its own result changes nothing.
    """
    history = history.distinct()
    latest = history.groupBy(F.col("account_id").alias("_id")).agg(
        F.max(F.struct("scd_version", "client_rating", "scd_end")).alias("latest"))
    rated = accounts.where("ClientRating IS NOT NULL").select(
        "AccountID", F.col("ClientRating").cast("int").alias("rating"), F.to_date("DateOpened").alias("opened"))
    same = F.col("latest").isNotNull() & F.col("latest.scd_end").isNull() & F.col("latest.client_rating").eqNullSafe(F.col("rating"))
    changed = rated.join(latest, F.col("AccountID") == F.col("_id"), "left").where(~same).select(
        "AccountID", "rating", "opened", F.coalesce("latest.scd_version", F.lit(0)).alias("version"))
    started = changed.select(
        F.col("AccountID").cast("long").alias("account_id"), (F.col("version") + 1).cast("int").alias("scd_version"),
        F.col("rating").alias("client_rating"), F.col("opened").alias("account_opened_date"),
        day(as_of).alias("scd_start"), F.lit(None).cast("date").alias("scd_end"))
    ending = changed.select(F.col("AccountID").alias("account_id"), F.col("version").alias("scd_version"), F.lit(True).alias("_ends"))
    over = F.col("_ends") & (F.col("scd_end").isNull() | (F.col("scd_end") > day(as_of)))
    kept = history.join(ending, ["account_id", "scd_version"], "left").withColumn(
        "scd_end", F.when(over, day(as_of)).otherwise(F.col("scd_end")))
    return kept.select(*started.columns).unionByName(started)


def disjoint_spans(spans: DataFrame) -> DataFrame:
    """Affiliate assignments ``account_id, affiliate_name, adjusted_scd_start, adjusted_scd_end`` without overlaps.

    Every day keeps one assignment: of those that cover it, the one that began
    last, then the one that ends last, then a name before none, then the first
    name. So after a nested assignment the surrounding one counts again. Both
    bounds are inclusive; a span without one covers nothing.
    """
    known = spans.where("adjusted_scd_start <= adjusted_scd_end").select(
        "account_id", "affiliate_name", F.col("adjusted_scd_start").alias("first"), F.col("adjusted_scd_end").alias("last")).distinct()
    # The answer can only change where a span begins or after one ends.
    cuts = known.select("account_id", F.explode(F.array("first", F.date_add("last", 1))).alias("at")).distinct()
    pieces = cuts.withColumn("until", F.date_sub(F.lead("at").over(W.partitionBy("account_id").orderBy("at")), 1))
    rank = F.struct((-F.unix_date("first")).alias("a"), (-F.unix_date("last")).alias("b"),
                    F.col("affiliate_name").isNull().alias("c"), "affiliate_name")
    return pieces.join(known, "account_id").where("at BETWEEN first AND last").groupBy("account_id", "at", "until").agg(
        F.min(rank).alias("best")).select("account_id", "best.affiliate_name", F.col("at").alias("adjusted_scd_start"),
                                          F.col("until").alias("adjusted_scd_end"))
