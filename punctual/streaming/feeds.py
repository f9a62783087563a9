"""Structured Streaming ingest of landed feed snapshots.

New snapshot files under a landing folder are picked up by the binary-file
stream source; its checkpoint records which files were processed, so a
restart resumes without reading a file twice. Each micro-batch is decoded on
the executors and written to ``<bronze>/<feed>/batch_id=<n>`` with an
overwrite of that batch's folder only, so a batch replayed after a failure
replaces its own output instead of duplicating it: every file's entities
land exactly once. Files that cannot be decoded are recorded the same way under
``<bronze>/quarantine_files``, with their error. The sink is separate from the batch-ingest tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctual.sources import feeds, landing


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _batch_writer(bronze_dir: str, ingested_at: dt.datetime | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = feeds.decode_feed_files(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for feed in feeds.FEEDS:
                rows = landing.lineage_columns(feeds.FEED_ROWS[feed](decoded), ingested_at)
                rows.write.mode("overwrite").parquet(f"{bronze_dir}/{feed}/batch_id={batch_id}")
            damaged = decoded.filter(F.col("error").isNotNull()).select("path", "feed", "error")
            damaged.write.mode("overwrite").parquet(f"{bronze_dir}/quarantine_files/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    return write


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    ingested_at: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; returns the running query.

    With ``available_now`` the query processes the files present and stops.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.pb")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.load(landing_dir).select("path", "content")
    writer = source.writeStream.foreachBatch(_batch_writer(bronze_dir, ingested_at)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_rows(spark: SparkSession, bronze_dir: str, feed: str) -> DataFrame | None:
    """The rows the stream wrote for ``feed`` (all batches), or None if none yet."""
    from punctual.operators.storage import path_exists

    path = f"{bronze_dir}/{feed}"
    if not path_exists(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path).drop("batch_id")


def rows_per_file(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per source file of the streamed bronze rows: path, feed, rows_ingested."""
    parts = []
    for feed in feeds.FEEDS:
        rows = streamed_rows(spark, bronze_dir, feed)
        if rows is not None:
            parts.append(rows.groupBy(F.col("_source_file").alias("path")).agg(
                F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("rows_ingested")
            ))
    if not parts:
        return spark.createDataFrame([], "path string, feed string, rows_ingested long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
