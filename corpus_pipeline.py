"""A training corpus from raw documents: known languages, no near duplicates, no benchmark passages, mixed and sharded.

``STAGES`` lists the steps. Each takes the session, the documents so far and
the folder of the source tables; its result is written as Parquet and read
again as the documents of the next.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.decontamination import without_benchmark_passages
from wagerlens.llm.language import UNKNOWN, learn_profiles, least_score, with_language
from wagerlens.llm.mixing import mixed_stream
from wagerlens.llm.sharding import shuffled_shards
from wagerlens.llm.shingle_join import one_of_each_group
from wagerlens.sources.tables import checkpoint_root, table_path

SHARDS = 40


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in one of the labelled ones' languages; those in another, of random letters or without any go."""
    profiles = learn_profiles(docs)
    known = f"lang_pred != '{UNKNOWN}' AND score >= {least_score(docs, profiles)!r}D"
    return with_language(docs.select("text", F.struct(*docs.columns).alias("doc")), profiles).where(known).select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return without_benchmark_passages(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as the mix of sources takes them: some repeat, those beyond their source's share go."""
    return mixed_stream(docs)


def shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's shard and its slot there."""
    return shuffled_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result goes to a new folder under the checkpoint folder."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    folder = posixpath.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
