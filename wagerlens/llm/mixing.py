"""Mix sources to target weights by weighted fair queueing.

Every source queues its shuffled documents. A document finishes at the
source's words up to its end divided by the source's target, so sources
progress in step with their targets. The mix is all documents in order of
finish time, cut where the budget is spent. A source too small for its target
queues again, up to a number of passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wagerlens.llm.order import running_total
from wagerlens.sources.tables import materialize, table_path

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: How often a document may be taken.
PASSES = 3
#: Finish times in a cut of the queue into this many pieces decide where the budget ends.
PIECES = 100_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources in order of name (NULL last) have the ``WEIGHTS`` and share the sum of
    all sizes. No target exceeds ``PASSES`` times its source's size; what that
    leaves over goes to the other sources by weight.
    """
    named = W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(named) - 1) % len(WEIGHTS) + 1).cast("int"))
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weights)
    # Sources reach their limit in order of limit by weight. The share per unit of weight, were exactly those
    # before a source at their limit, is greatest where that is so.
    fill = W.partitionBy(F.lit(0)).orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("source_size").over(fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)) * PASSES
    rest = F.sum("weight").over(fill.rowsBetween(0, W.unboundedFollowing))
    every = W.partitionBy(F.lit(0))
    table = table.withColumn("share", (F.sum("source_size").over(every) - full) / rest)
    return table.select("source", "source_size", F.least(
        (F.col("source_size") * PASSES).cast("double"), F.max("share").over(every) * F.col("weight")).alias("target"))


def fair_mix(docs: DataFrame, size: str = "size", seed: int = 0) -> DataFrame:
    """``row, size, source_size, target, finished`` for each row of ``docs`` (``doc_id, source`` and ``size``).

    ``row`` is the whole input row; ``finished`` lists the finish times at which
    the mix takes it, empty if never. A NULL size counts as 0; such rows are
    taken with their neighbours in the queue. Sources without any words have the
    target 0 and are taken once. Repeated rows queue one after the other.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", F.coalesce(size, F.lit(0)).alias("size"),
                       F.xxhash64("doc_id", "source", F.lit(seed)).alias("position"))
    narrow = materialize(rows.drop("row"), "document-sizes")
    targets = materialize(source_targets(narrow), "source-targets")
    count, budget = narrow.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()

    def queue(of: DataFrame) -> DataFrame:
        queued = running_total(of, "position", "size", "upto", count, by="source", ties=("doc_id", "size"))
        same = F.col("t.source").eqNullSafe(F.col("q.source"))
        return queued.alias("q").join(targets.alias("t"), same).select("q.*", "source_size", "target").withColumn(
            "finish", F.expr(f"""if(target > 0, transform(sequence(0, {PASSES - 1}), i -> (upto + i * source_size) / target),
                             array(0D))"""))

    end = _budget_end(queue(narrow).select("size", F.explode("finish").alias("finish")), budget)
    return queue(rows).select("row", "size", "source_size", "target", F.filter("finish", lambda t: t <= end).alias("finished"))


def mixed_stream(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, source`` and others) that the mix takes, in its order; repeats included."""
    mix = fair_mix(docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("doc")), seed=seed)
    return mix.select("row.doc", F.explode("finished").alias("at")).orderBy("at").select("doc.*")


def _budget_end(queue: DataFrame, budget: int) -> float:
    """The last finish time at which all words finished so far fit the budget."""
    piece = F.floor(F.col("finish") / (1 + F.col("finish")) * PIECES)
    pieces = materialize(queue.groupBy(piece.alias("piece")).agg(F.sum("size").alias("size")), "queue-pieces")
    upto = F.sum("size").over(W.partitionBy(F.lit(0)).orderBy("piece"))
    over = pieces.select("piece", "size", upto.alias("upto")).where(F.col("upto") > budget).orderBy("piece").first()
    if over is None:
        return float("inf")
    times = queue.where(piece == over["piece"]).groupBy("finish").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(W.partitionBy(F.lit(0)).orderBy("finish")) + (over["upto"] - over["size"])
    inside = times.select("finish", upto.alias("upto"))
    end = inside.agg(F.max(F.when(F.col("upto") <= budget, F.col("finish"))), F.min("finish")).first()
    # If not even the piece's first document fits, the mix ends just before it.
    return end[0] if end[0] is not None else end[1] * (1 - 1e-15)


def word_count(text: str):
    """Runs of characters other than ``\\x20`` and ``\\x09-\\x0D``; none in a NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "source", word_count("text").alias("size"))
    mix = fair_mix(docs)
    return mix.select("row.doc_id", "size", "source_size", "target", (F.size("finished") * F.col("size")).alias("taken"))
