"""Streaming ingest of wager files into the analytics replica.

New Parquet files in the source folder are read as a stream. Each micro-batch
is kept beside the checkpoint, and all batches of a run are merged into the
partitioned replica at once (see :func:`wagerlens.sources.ingest.merge_batches`),
so the replica is rewritten once however many batches arrive: an identical
repeat changes nothing, a new key is inserted, a changed row replaces the stored
one and the rows of earlier batches. Two different rows of one key in the same
batch keep the later arrival (file order, then row order) and the key is written
to the quarantine.

Progress lives in the streaming checkpoint. What an interrupted run has kept is
merged before the next one starts; a batch replayed after a crash merges the same
rows again, which changes nothing, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.sources import ingest as I
from wagerlens.sources.schemas import WAGER_COLUMNS, WAGERS

ARRIVAL = "_arrival"


def arrival_order() -> "F.Column":
    """Arrival order within a batch: file modification time, file name, row position."""
    return F.struct(
        F.col("_metadata.file_modification_time"), F.col("_metadata.file_name"), F.col("_metadata.row_index")
    )


def wager_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WAGERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir).select(*WAGER_COLUMNS, arrival_order().alias(ARRIVAL))


def ingest_wager_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                        initial: DataFrame | None = None, quarantine: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Merge every file that has arrived into ``target`` and return the replica.

    ``initial`` seeds the replica when ``target`` does not exist yet. Runs
    until the files present at start are processed (``availableNow``).
    """
    if initial is not None and not I.path_exists(spark, target):
        I.adopt_copy(spark, initial, target, I.WAGERS_SPEC)

    kept = checkpoint.rstrip("/") + "_kept"
    I.merge_batches(spark, kept, target, I.WAGERS_SPEC)
    run = posixpath.join(kept, uuid.uuid4().hex)

    def keep_batch(batch: DataFrame, batch_id: int) -> None:
        I.keep_batch(batch, batch_id, run, I.WAGERS_SPEC, ARRIVAL, quarantine)

    query = (
        wager_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(keep_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        I.merge_batches(spark, kept, target, I.WAGERS_SPEC, own=run)
    return I.read_copy(spark, target, WAGER_COLUMNS)


def default_locations(lake: str) -> dict[str, str]:
    return {
        "target": posixpath.join(lake, "wager_replica"),
        "checkpoint": posixpath.join(lake, "_checkpoints", "wager_ingest"),
        "quarantine": posixpath.join(lake, "quarantine", "wager_stream"),
    }
