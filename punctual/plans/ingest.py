"""Bronze ingest jobs and the landing-file building blocks they use.

Both ingests are incremental: a landed file whose path key already appears
among the source files of its bronze table is skipped, so rerunning a job
appends nothing. Files are listed, read, decoded and reported by tasks; of the
archives, only the distinct header lines are collected.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.paths import path_key
from punctual.operators.storage import (
    append_evolving,
    quarantine_append,
    read_optional,
    union_by_name,
)
from punctual.plans.common import bronze, scratch
from punctual.session import table_path
from punctual.settings import INGESTED_AT, SOURCE_FILE, TIMETABLE_TABLES
from punctual.sources import archives, feeds, landing


REPORT_SCHEMA = "path string, member string, table_name string, rows_appended long"


def archive_of(source: str = SOURCE_FILE):
    """The archive path of a timetable source file (``<archive>/<member>``)."""
    return F.regexp_extract(F.col(source), r"^(.*)/[^/]*$", 1)


def bronze_tables(spark: SparkSession, dirs: list[str], names) -> dict[str, list[DataFrame]]:
    """The tables ``names`` found in each of the folders ``dirs``."""
    out: dict[str, list[DataFrame]] = {}
    for name in names:
        for d in dirs:
            df = read_optional(spark, table_path(d, name))
            if df is not None:
                out.setdefault(name, []).append(df)
    return out


def unseen_archives(spark: SparkSession, files: DataFrame, seen_dirs: list[str]) -> DataFrame:
    """Rows of ``files`` whose archive no bronze timetable table of ``seen_dirs`` names."""
    seen = [
        df.select(SOURCE_FILE).distinct().select(path_key(archive_of()).alias("_key"))
        for dfs in bronze_tables(spark, seen_dirs, TIMETABLE_TABLES).values()
        for df in dfs
    ]
    if not seen:
        return files
    keyed = files.withColumn("_key", path_key("path"))
    return keyed.join(union_by_name(seen).distinct(), "_key", "left_anti").drop("_key")


def unseen_snapshots(spark: SparkSession, files: DataFrame, seen_dirs: list[str]) -> DataFrame:
    """path and feed of the ``files`` that no bronze table of their feed in ``seen_dirs`` names."""
    tables = bronze_tables(spark, seen_dirs, feeds.FEEDS)
    by_feed = {
        feed: union_by_name([df.select(SOURCE_FILE) for df in tables[feed]]) if feed in tables else None
        for feed in feeds.FEEDS
    }
    return landing.new_files(files.select("path"), by_feed)


def _without_stored(
    spark: SparkSession, rows: DataFrame, path: str, broken: Collection[dt.datetime]
) -> DataFrame:
    """``rows`` less those that runs which broke off had appended to ``path`` already.

    ``rows`` have no ingestion time yet. Stored rows are read only if their time is one
    of ``broken``; of repeated rows, as many stay as are missing.
    """
    stored = read_optional(spark, path) if broken else None
    if stored is None:
        return rows
    stored = stored.filter(F.col(INGESTED_AT).isin(list(broken))).drop(INGESTED_AT)
    columns = list(dict.fromkeys([*rows.columns, *stored.columns]))
    ours, theirs = (
        t.unionByName(o.limit(0), allowMissingColumns=True).select(*columns)
        for t, o in ((rows, stored), (stored, rows))
    )
    return ours.exceptAll(theirs)


def ingest_timetables(
    spark: SparkSession,
    archive_files: DataFrame,
    seen_dirs: list[str],
    dest_dir: str,
    ingested_at: dt.datetime | None = None,
    broken: Collection[dt.datetime] = (),
) -> DataFrame:
    """Append the members of not yet ingested archives to bronze; report per member.

    ``seen_dirs`` are folders of bronze tables whose source files mark
    archives as ingested; ``dest_dir`` receives the appends (one Parquet
    table per member, new columns accepted). Archives and members that cannot be
    read go to ``<dest_dir>/quarantine_archives``, each once. Rows that runs with the
    clocks ``broken`` have appended are not appended again. Returns path, member,
    table_name and rows_appended.
    """
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    candidates = unseen_archives(spark, archive_files, seen_dirs)
    run = f"{dest_dir}/_members/{ingested_at.strftime('%Y%m%d_%H%M%S')}-{uuid.uuid4().hex[:8]}"
    archives.extract_members(candidates, run).write.parquet(f"{run}/manifest")
    extracted = spark.read.parquet(f"{run}/manifest")
    members = extracted.filter(F.col("error").isNull())
    damaged = extracted.filter(F.col("error").isNotNull()).select("path", "member", "error")
    if not damaged.isEmpty():
        quarantine_append(spark, damaged, f"{dest_dir}/quarantine_archives")
    reports = [spark.createDataFrame([], REPORT_SCHEMA)]
    source = F.concat_ws("/", "path", "member")
    for member, columns in archives.column_names(members).items():
        table = member.removesuffix(".txt")
        mine = members.filter(F.col("member") == member)
        columns = [c for c in columns if c not in (INGESTED_AT, SOURCE_FILE)]
        rows = archives.member_rows(mine, columns).select(
            *(F.col(f"`{c}`") for c in columns),
            F.concat_ws("/", "_path", "_member").alias(SOURCE_FILE),
        )
        rows = _without_stored(spark, rows, table_path(dest_dir, table), broken)
        rows = landing.lineage_columns(rows, ingested_at).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_evolving(rows, table_path(dest_dir, table))
            counts = rows.groupBy(SOURCE_FILE).agg(F.count("*").alias("rows_appended"))
            mine.withColumn(SOURCE_FILE, source).join(counts, SOURCE_FILE, "left").select(
                "path", "member", F.lit(table).alias("table_name"),
                F.coalesce("rows_appended", F.lit(0).cast("long")).alias("rows_appended"),
            ).write.parquet(f"{run}/report/{table}")
        finally:
            rows.unpersist()
        reports.append(spark.read.schema(REPORT_SCHEMA).parquet(f"{run}/report/{table}"))
    return union_by_name(reports)


def ingest_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest new timetable archives into bronze stops, routes, trips and stop_times."""
    dest = scratch(spark, "ingest_schedule")
    return ingest_timetables(
        spark, bronze(spark, tables_dir, "timetable_files"), [tables_dir, dest], dest
    )


def ingest_feed_files(
    spark: SparkSession,
    files: DataFrame,
    seen_dirs: list[str],
    dest_dir: str,
    ingested_at: dt.datetime | None = None,
    broken: Collection[dt.datetime] = (),
) -> DataFrame:
    """Decode new feed snapshots into bronze; report path, feed, entities and status.

    A file is new when its path key is not among the source files of its
    feed's bronze tables in ``seen_dirs``. The decoded rows are persisted
    once and appended to ``<dest_dir>/<feed>.parquet`` with lineage; corrupt
    files go to ``<dest_dir>/quarantine_files`` with their error, one row per path
    across runs. Rows that runs with the clocks ``broken`` have appended are not
    appended again.
    """
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    fresh = unseen_snapshots(spark, files, seen_dirs)
    todo = files.join(fresh.select("path"), "path", "left_semi")
    decoded = feeds.decode_feed_files(todo).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for feed in feeds.FEEDS:
            rows = _without_stored(
                spark, feeds.FEED_ROWS[feed](decoded), table_path(dest_dir, feed), broken
            )
            if not rows.isEmpty():
                append_evolving(landing.lineage_columns(rows, ingested_at), table_path(dest_dir, feed))
        status = feeds.file_status(todo.select("path"), decoded).persist()
        bad = status.filter(F.col("status") == "corrupt").select(
            "path", "feed", "error", F.lit(ingested_at).cast("timestamp").alias(INGESTED_AT)
        )
        known = read_optional(spark, f"{dest_dir}/quarantine_files")
        if known is not None:
            bad = bad.join(known.select("path").distinct(), "path", "left_anti").checkpoint()
        if not bad.isEmpty():
            bad.write.mode("append").parquet(f"{dest_dir}/quarantine_files")
        report_dir = f"{dest_dir}/_reports/{ingested_at.strftime('%Y%m%d_%H%M%S')}"
        status.select("path", "feed", "entities", "status").write.mode("overwrite").parquet(report_dir)
        out = spark.read.parquet(report_dir)
        status.unpersist()
    finally:
        decoded.unpersist()
    return out


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest new protobuf snapshots into bronze vehiclepos, realtime and alerts."""
    dest = scratch(spark, "ingest_feeds")
    return ingest_feed_files(spark, bronze(spark, tables_dir, "feed_files"), [tables_dir, dest],
                             dest)


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timetable members of every landed archive, written out as files."""
    out = scratch(spark, "archive_extract")
    rows = archives.extract_members(bronze(spark, tables_dir, "timetable_files"), out)
    rows.filter(F.col("error").isNull()).select(
        "path", "member", "n_bytes", "n_lines"
    ).write.parquet(f"{out}/_manifest")
    return spark.read.parquet(f"{out}/_manifest")


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed snapshot and archive files with feed, run and fetch time from the path."""
    listing = bronze(spark, tables_dir, "feed_files").select("path", "modificationTime").unionByName(
        bronze(spark, tables_dir, "timetable_files").select("path", "modificationTime")
    )
    return landing.landing_manifest(listing)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stops.txt member of the landed archives, read by header name."""
    out = scratch(spark, "csv_scan")
    archives.extract_members(
        bronze(spark, tables_dir, "timetable_files"), out, ("stops.txt",)
    ).write.parquet(f"{out}/manifest")
    members = spark.read.parquet(f"{out}/manifest").filter(F.col("error").isNull())
    cols = ["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station",
            "wheelchair_boarding", "platform_code"]
    return archives.member_rows(members, cols).select(*cols, F.col("_path").alias("source_path"))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.decode_feed_files(bronze(spark, tables_dir, "feed_files"))


def feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity of every landed snapshot, or an error row per bad file."""
    return feeds.feed_decode(_decoded(spark, tables_dir))


def vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows of the vehiclepos snapshots."""
    return feeds.vehicle_positions(_decoded(spark, tables_dir))


def trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip update rows of the realtime snapshots."""
    return feeds.trip_updates(_decoded(spark, tables_dir))


def service_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows of the alerts snapshots."""
    return feeds.service_alerts(_decoded(spark, tables_dir))


def nested_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop updates of every trip update entity as a JSON array."""
    rows = feeds.trip_updates(_decoded(spark, tables_dir))
    return rows.select(F.col(SOURCE_FILE).alias("path"), "entity_id", "stop_time_updates_json")


def first_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-translation header and description of every alert entity."""
    rows = feeds.service_alerts(_decoded(spark, tables_dir))
    return rows.select(F.col(SOURCE_FILE).alias("path"), "entity_id", "header_text",
                       "description_text")


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed snapshots not yet present in their bronze table."""
    listing = bronze(spark, tables_dir, "feed_files").select("path")
    by_feed = {feed: read_optional(spark, table_path(tables_dir, feed)) for feed in feeds.FEEDS}
    return landing.new_files(listing, by_feed)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed file per feed and file name."""
    listing = bronze(spark, tables_dir, "feed_files").select("path").unionByName(
        bronze(spark, tables_dir, "timetable_files").select("path")
    )
    return landing.latest_snapshot(listing)


def path_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path key of every distinct realtime source file."""
    src = bronze(spark, tables_dir, "realtime").select(F.col(SOURCE_FILE).alias("source_file"))
    return src.distinct().select("source_file", path_key("source_file").alias("path_key"))


def lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows with the run's ingestion time and their source file."""
    rows = feeds.vehicle_positions(_decoded(spark, tables_dir))
    clock = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    return landing.lineage_columns(rows, clock).select(
        "entity_id", "trip_id", "vehicle_timestamp", INGESTED_AT, SOURCE_FILE
    )

