"""Comparing landed snapshots with bronze, and adding the rows that an ingest left out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.paths import path_key
from punctual.operators.storage import append_evolving, union_by_name
from punctual.plans.common import bronze, scratch
from punctual.plans.ingest import bronze_tables
from punctual.session import run_folder, table_path
from punctual.settings import SOURCE_FILE
from punctual.sources import feeds, landing


def reconcile_feed_files(
    spark: SparkSession,
    files: DataFrame,
    seen_dirs: list[str],
    dest_dir: str,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Add to bronze what is missing of partly ingested snapshots; report every file.

    ``files`` have ``path`` and ``content``; bronze is every table of the feeds in
    ``seen_dirs``, and ``dest_dir`` receives the appends. A file's entities are compared
    with its bronze rows by ``entity_id``. Returns path, feed, ``status`` (``corrupt``,
    ``empty``, ``new`` without any bronze row, ``partial`` or ``complete``), ``entities`` and
    ``missing`` (distinct ids) and ``rows_added``. Only partial files are added to, so new ones are
    left to the ingest; what is repeated in the file is repeated in bronze.
    """
    out = run_folder(spark, "reconciliation")
    feeds.decode_feed_files(files).withColumn("_key", path_key("path")).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    stored = [
        table.select(F.lit(feed).alias("feed"), path_key(SOURCE_FILE).alias("_key"), "entity_id")
        for feed, tables in bronze_tables(spark, seen_dirs, feeds.FEEDS).items()
        for table in tables
    ] or [spark.createDataFrame([], "feed string, _key string, entity_id string")]
    stored = union_by_name(stored).distinct()

    # One row per entity id of a file, and whether bronze has it.
    ids = decoded.filter("error IS NULL").groupBy("feed", "_key", "path", "entity_id").agg(F.count("*").alias("n"))
    ids = ids.join(stored.withColumn("found", F.lit(True)), ["feed", "_key", "entity_id"], "left")
    ids.withColumn("found", F.coalesce("found", F.lit(False))).write.parquet(f"{out}/ids")
    ids = spark.read.parquet(f"{out}/ids")
    lacking = ids.filter("NOT found")

    per_file = ids.groupBy("path").agg(
        F.count("*").alias("entities"),
        F.count_if(~F.col("found")).alias("missing"),
        F.sum(F.when(~F.col("found"), F.col("n"))).alias("rows"),
    )
    begun = stored.select("feed", "_key").distinct().withColumn("begun", F.lit(True))
    corrupt = decoded.filter("error IS NOT NULL").select("path", F.lit(True).alias("corrupt")).distinct()
    listing = files.select("path", landing.feed_of("path").alias("feed"), path_key("path").alias("_key"))
    joined = listing.join(per_file, "path", "left").join(corrupt, "path", "left").join(begun, ["feed", "_key"], "left")
    status = (
        F.when(F.col("corrupt"), "corrupt")
        .when(F.col("entities").isNull(), "empty")
        .when(F.col("begun").isNull(), "new")
        .when(F.col("missing") > 0, "partial")
        .otherwise("complete")
    )
    none = F.lit(0).cast("long")
    joined.select(
        "path",
        "feed",
        status.alias("status"),
        F.coalesce("entities", none).alias("entities"),
        F.coalesce("missing", none).alias("missing"),
        F.when(status == "partial", F.col("rows")).otherwise(none).alias("rows_added"),
    ).write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")

    owed = lacking.join(report.filter("status = 'partial'").select("path"), "path", "left_semi")
    absent = decoded.filter("error IS NULL").join(owed.select("path", "entity_id"), ["path", "entity_id"], "left_semi")
    for feed in feeds.FEEDS:
        rows = feeds.FEED_ROWS[feed](absent)
        if not rows.isEmpty():
            append_evolving(landing.lineage_columns(rows, ingested_at), table_path(dest_dir, feed))
    return report


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare all landed snapshots with bronze and add the missing rows of partly ingested ones."""
    dest = scratch(spark, "reconciliation")
    return reconcile_feed_files(spark, bronze(spark, tables_dir, "feed_files"), [tables_dir, dest], dest)
