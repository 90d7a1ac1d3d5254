"""Learning each account's betting-profile label from its wager history.

Features are per-account aggregates of the wager fact and the leg snapshot
(one ``groupBy`` each, map-side combined). The label is the profile of
``account_profiles``; accounts without one are scored. Training and scoring
run in Spark ML, so nothing is collected to the driver. Accounts are split
into training and held-out sets by a hash of the account id, which keeps the
split stable between runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import exprs as X
from wagerlens.functions import rules as R
from wagerlens.sources.tables import materialize

FEATURES = [
    "bets", "transfers", "stake_total", "stake_avg", "return_ratio", "free_share", "exotic_share",
    "multi_share", "cancel_share", "deposit_total", "withdrawal_total", "legs", "racing_share",
    "tote_share", "sgm_share", "active_days", "win_share", "profit",
]


def account_features(wagers: DataFrame, legs: DataFrame) -> DataFrame:
    w = wagers.select("BetAndReturnsID", "AccountID", "TransactionDate", "BetTypeID", "BetStatusID",
                      "TotalAmount", "ReturnAmount", "FreeBetBalance", "BalanceEffect", "EventDescription").distinct()
    bet = F.col("BetTypeID") != R.BET_TYPE_TRANSFER
    agg = w.groupBy("AccountID").agg(
        F.count_if(bet).alias("bets"),
        F.count_if(~bet).alias("transfers"),
        F.sum(F.when(bet, F.col("TotalAmount")).otherwise(0)).cast("double").alias("stake_total"),
        F.sum(F.when(bet, F.col("ReturnAmount")).otherwise(0)).cast("double").alias("_returns"),
        F.count_if(bet & X.is_free()).alias("_free"),
        F.count_if(F.col("BetTypeID") == R.BET_TYPE_EXOTIC).alias("_exotic"),
        F.count_if(F.col("BetTypeID") == R.BET_TYPE_MULTI).alias("_multi"),
        F.count_if(bet & X.is_cancelled()).alias("_cancel"),
        F.sum(F.when(X.is_transfer_of(R.DEPOSIT_WORD), F.col("BalanceEffect")).otherwise(0)).cast("double")
        .alias("deposit_total"),
        F.sum(F.when(X.is_transfer_of(R.WITHDRAWAL_WORD), -F.col("BalanceEffect")).otherwise(0)).cast("double")
        .alias("withdrawal_total"),
        F.count_distinct(F.to_date("TransactionDate")).alias("active_days"),
        F.count_if(bet & X.truthy(F.col("ReturnAmount") > 0)).alias("_wins"),
    )
    n = F.greatest(F.col("bets"), F.lit(1)).cast("double")
    agg = agg.select(
        "AccountID", "bets", "transfers", "stake_total", "deposit_total", "withdrawal_total", "active_days",
        (F.col("stake_total") / n).alias("stake_avg"),
        F.coalesce(F.try_divide(F.col("_returns"), F.col("stake_total")), F.lit(0.0)).alias("return_ratio"),
        (F.col("_free") / n).alias("free_share"),
        (F.col("_exotic") / n).alias("exotic_share"),
        (F.col("_multi") / n).alias("multi_share"),
        (F.col("_cancel") / n).alias("cancel_share"),
        (F.col("_wins") / n).alias("win_share"),
        (F.col("_returns") - F.col("stake_total")).alias("profit"),
    )
    leg = legs.groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg(F.when(F.col("SportID").isin(*R.RACING_SPORTS), 1.0).otherwise(0.0)).alias("racing_share"),
        F.avg(F.when(X.truthy(F.col("ToteDerived") == 1), 1.0).otherwise(0.0)).alias("tote_share"),
        F.avg(F.when(X.truthy(F.col("IsSGM")), 1.0).otherwise(0.0)).alias("sgm_share"),
    )
    out = agg.join(leg, "AccountID", "left")
    return out.fillna(0, subset=["legs", "racing_share", "tote_share", "sgm_share"]).select(
        "AccountID", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )


def canonical_labels(profiles: DataFrame) -> DataFrame:
    """Profile labels with letter-case variants folded to their commonest spelling."""
    known = profiles.where(F.col("bdt_profile").isNotNull()).select(
        "AccountID", F.col("bdt_profile").alias("raw"), F.lower(F.trim("bdt_profile")).alias("folded"))
    spelling = (
        known.groupBy("folded", "raw").count()
        .groupBy("folded").agg(F.max_by("raw", F.struct("count", "raw")).alias("label"))
    )
    return known.join(spelling, "folded").select("AccountID", "label")


def is_holdout(account: str = "AccountID", share: int = 5) -> "F.Column":
    """One account in ``share`` is held out, chosen by a hash of its id."""
    return F.pmod(F.xxhash64(F.col(account)), F.lit(share)) == 0


def profile_classifier(wagers: DataFrame, legs: DataFrame, profiles: DataFrame, trees: int = 40,
                       seed: int = 7) -> DataFrame:
    """Per account: known label (if any), predicted label, confidence, held-out flag."""
    feats = account_features(wagers, legs)
    labels = canonical_labels(profiles)
    # Indexing, training and scoring all read the features: compute them once.
    data = materialize(feats.join(labels, "AccountID", "left").withColumn("is_holdout", is_holdout()), "profile-features")
    train = data.where(F.col("label").isNotNull() & ~F.col("is_holdout"))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label_idx", featuresCol="features", numTrees=trees, seed=seed,
                                    maxDepth=6)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    names = model.stages[0].labels
    scored = model.transform(data.fillna("", subset=["label"]))
    back = IndexToString(inputCol="prediction", outputCol="predicted_profile", labels=names + ["unknown"])
    scored = back.transform(scored)
    return scored.select(
        "AccountID",
        F.when(F.col("label") != "", F.col("label")).alias("bdt_profile"),
        "predicted_profile",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        "is_holdout",
    )
