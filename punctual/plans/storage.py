"""Storage jobs: reading tables, publishing, unions, layer counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.operators import storage
from punctual.plans.common import bronze, scratch, silver
from punctual.plans.ingest import csv_scan
from punctual.session import table_path
from punctual.settings import BRONZE_TABLES, INGESTED_AT, SOURCE_FILE


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze routes read by path; the same rows as reading it by catalog name."""
    return storage.table_scan(spark, table_path(tables_dir, "routes"))


def publish_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned trips as ``gold.silver_trips`` and report its row count."""
    out = scratch(spark, "publish_table")
    n = storage.publish_table(
        spark, silver(spark, tables_dir, "trips"), "gold", "silver_trips", f"{out}/gold"
    )
    return spark.createDataFrame([("gold.silver_trips", n)], storage.PUBLISH_SCHEMA)


def union_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stops and the stops rows read from the archives, by column name."""
    stored = bronze(spark, tables_dir, "stops").withColumnRenamed(SOURCE_FILE, "source")
    scanned = csv_scan(spark, tables_dir).withColumnRenamed("source_path", "source")
    both = storage.union_by_name([stored, scanned])
    cols = ["stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "location_type",
            "parent_station", "wheelchair_boarding", "platform_code", INGESTED_AT, "source"]
    return both.select(*cols)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the seven bronze tables."""
    tables = {
        name: bronze(spark, tables_dir, name)
        for name in BRONZE_TABLES
        if storage.path_exists(spark, table_path(tables_dir, name))
    }
    return storage.layer_row_counts(spark, tables)


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five bronze routes rows in a fixed order."""
    return storage.table_preview(
        bronze(spark, tables_dir, "routes"), ["route_id", INGESTED_AT, SOURCE_FILE]
    )
