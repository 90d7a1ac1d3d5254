"""Document fingerprints from spots: what follows the common words of a text.

Every common word is an anchor. An anchor and the next content words make one
signature, and a document's fingerprint is the set of its signatures, so
inserted headers, menus or edits only change the signatures they touch. One
content word in ``SPARSE`` (chosen by hash) is an anchor too, so that tables and
lists without common words have signatures. Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.operators.components import connected_components
from wagerlens.sources.tables import materialize

#: Common words that anchor signatures: English, French, German, Spanish.
ANCHORS = """
the of and to in is that it was for on are as with be at this have from or by not but
le la les de des du et un une que qui dans est pour par sur au en ne pas
der die das und ist von zu mit den dem ein eine nicht auf im
el los las y del con para se al lo como su
""".split()
#: Content words in a signature, and one in how many content words is an anchor.
CHAIN, SPARSE = 2, 8


def signatures(text: str) -> Column:
    """The sorted distinct signatures of a text column, as 32-bit numbers.

    A text with words but no anchor has one signature, of all its words. A text
    without words has none; a NULL counts as empty.
    """
    common = ", ".join(f"'{w}'" for w in ANCHORS)
    anchor = f"(x IN ({common}) OR pmod(xxhash64(x), {SPARSE}) = 0)"
    chain = ", ".join(f"get(s.content, p - m + {i})" for i in range(CHAIN))
    # The outer transforms over one-element arrays name a value, so that it is computed once.
    return F.expr(f"""
        transform(transform(array(filter(split(lower(coalesce({text}, '')), '[^\\\\p{{L}}\\\\p{{N}}]+'), x -> x != '')), w -> struct(
            w AS words,
            filter(transform(w, (x, i) -> if({anchor}, i, NULL)), i -> i IS NOT NULL) AS anchors,
            filter(w, x -> NOT {anchor}) AS content)), s -> CASE
            WHEN size(s.words) = 0 THEN cast(array() AS array<int>)
            WHEN size(s.anchors) = 0 THEN array(hash(s.words))
            ELSE array_sort(array_distinct(transform(s.anchors, (p, m) -> hash(s.words[p], {chain})))) END)[0]""")


def fingerprint(signatures: str | Column) -> Column:
    """The signatures as text."""
    return F.array_join(F.col(signatures).cast("array<string>") if isinstance(signatures, str)
                        else signatures.cast("array<string>"), ",")


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, component_id`` of each row of ``docs`` (``doc_id, text``): groups of like fingerprints.

    Equal fingerprints count once. Sets are partitioned by length so that only
    neighbouring partitions can be similar; there a set meets those that share
    one of its rarest signatures, and pairs whose lengths or places in the order
    rule them out are dropped before the sets are compared. Documents without
    words stay alone, named by their own ``doc_id``.
    """
    signed = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), signatures("text").alias("s"))
                         .withColumn("set_key", F.xxhash64("s")), "spot-signatures")
    sets = signed.where(F.size("s") > 0).groupBy("set_key").agg(F.first("s").alias("s"), F.min("doc_id").alias("first_id"))
    spots = sets.select("set_key", F.explode("s").alias("spot"))
    often = spots.groupBy("spot").agg(F.count(F.lit(1)).alias("sets"))
    step = math.log(100 / percent)
    ranked = materialize(
        spots.join(often, "spot").groupBy("set_key")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "spot"))).alias("r"))
        .select("set_key", F.transform("r", lambda x: x["spot"]).alias("r"), F.size("r").alias("n"))
        .withColumn("part", F.floor(F.log("n") / step)), "ranked-spots")
    prefix = F.slice("r", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    index = ranked.select("set_key", "n", "part", F.posexplode(prefix).alias("at", "spot"))
    probe = index.select(F.col("set_key").alias("other"), F.col("n").alias("m"), F.col("at").alias("bt"), "spot",
                         F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"))
    # At the first signature that two ordered sets share, this many more can be common.
    reach = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("bt"))
    pairs = index.join(probe, ["part", "spot"]).where(
        (F.col("set_key") != F.col("other")) & (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
        & (reach * 100 >= percent * (F.col("n") + F.col("m") - reach)))
    pairs = pairs.select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b")).distinct()
    sides = ranked.select(F.col("set_key").alias("a"), F.col("r").alias("ra")), ranked.select(
        F.col("set_key").alias("b"), F.col("r").alias("rb"))
    links = pairs.join(sides[0], "a").join(sides[1], "b").where(likeness("ra", "rb") * 100 >= percent).select("a", "b")
    groups = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("group_key"))
    named = sets.select("set_key", "first_id").join(groups, "set_key", "left").withColumn(
        "group_key", F.coalesce("group_key", "set_key"))
    names = named.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    found = named.join(names, "group_key").select("set_key", "component_id")
    return signed.where(F.size("s") > 0).select("doc_id", "set_key").join(found, "set_key").select(
        "doc_id", "component_id").unionByName(
        signed.where(F.size("s") == 0).select("doc_id", F.col("doc_id").alias("component_id")))
