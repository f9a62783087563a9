"""Landing folder listings, incremental file selection and bronze lineage.

Landing paths carry the feed, the run and the fetch time, so listings are
parsed without opening a file. A listing should not read ``content``: with
a binary-file source, selecting only ``path`` and ``modificationTime`` prunes
the content column from the scan.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from punctual.functions.paths import feed_of, file_name_of, landing_stamp, path_key
from punctual.session import file_system, ship_package
from punctual.settings import INGESTED_AT, SOURCE_FILE

MANIFEST_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("feed", StringType()),
        StructField("run_id", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("file_name", StringType()),
        StructField("modified", TimestampType()),
    ]
)


def list_landing(
    spark: SparkSession, folder: str, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Every file below ``folder`` (path, modificationTime, length), none of them opened.

    With ``since``, only run folders (``<feed>/run_id=<yyyyMMdd>_...``) from that day to
    the day after ``until`` (now by default) are listed, so that a listing does not
    grow with all that ever landed. A folder that does not exist gives an empty
    listing instead of an error.
    """
    if since is not None:
        last = (until or dt.datetime.now(dt.timezone.utc)).date() + dt.timedelta(days=1)
        days = [since.date() + dt.timedelta(days=i) for i in range((last - since.date()).days + 1)]
        folder = f"{folder}/*/run_id={{{','.join(day.strftime('%Y%m%d') for day in days)}}}_*"
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        return files.select("path", "modificationTime", "length")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, modificationTime timestamp, length long")


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            plain = re.sub("^file:/+", "/", path)
            filesystem, inner = file_system(plain)
            with filesystem.open_input_stream(inner, compression=None) as source:
                yield pd.DataFrame({"path": [path], "content": [source.read()]})


def with_content(listing: DataFrame) -> DataFrame:
    """The path and content of each listed file, read by the tasks that hold its row.

    Only the listed files are opened, however many the folder holds, and their
    names never gather on one machine.
    """
    ship_package(listing.sparkSession)
    return listing.select("path").mapInPandas(_read_batches, "path string, content binary")


def landing_manifest(listing: DataFrame) -> DataFrame:
    """Per file: path, feed, run_id, fetched_at, file_name and modified time."""
    p = F.col("path")
    return listing.select(
        p,
        feed_of(p).alias("feed"),
        landing_stamp(p, "run_id").alias("run_id"),
        landing_stamp(p, "fetched_at").alias("fetched_at"),
        file_name_of(p).alias("file_name"),
        F.col("modificationTime").alias("modified"),
    )


def latest_snapshot(listing: DataFrame) -> DataFrame:
    """The greatest path (byte-wise) per feed and file name: the newest fetch."""
    p = F.col("path")
    return (
        listing.select(feed_of(p).alias("feed"), file_name_of(p).alias("file_name"), p)
        .groupBy("feed", "file_name")
        .agg(F.max(F.col("path").cast("binary")).alias("_p"))
        .select("feed", "file_name", F.col("_p").cast("string").alias("path"))
    )


def seen_keys(bronze: DataFrame | None, source_col: str = SOURCE_FILE) -> DataFrame | None:
    """Distinct path keys of a bronze table's source files; None without a table."""
    if bronze is None:
        return None
    return bronze.select(path_key(source_col).alias("_key")).distinct()


def new_files(
    listing: DataFrame,
    bronze_by_feed: dict[str, DataFrame | None],
    path_col: str = "path",
) -> DataFrame:
    """Files whose path key is not among their feed's bronze source keys.

    ``bronze_by_feed`` maps a feed to its bronze table (or None when absent,
    which makes all its files new). Files of feeds not in the map are new.
    Each comparison is a left-anti join on the key, so the listing and the
    bronze tables are never collected.
    """
    files = listing.select(
        F.col(path_col).alias("path"), feed_of(path_col).alias("feed"),
        path_key(path_col).alias("_key"),
    )
    seen_parts = []
    for feed, bronze in bronze_by_feed.items():
        keys = seen_keys(bronze)
        if keys is not None:
            seen_parts.append(keys.select(F.lit(feed).alias("feed"), "_key"))
    if not seen_parts:
        return files.select("path", "feed")
    seen = seen_parts[0]
    for part in seen_parts[1:]:
        seen = seen.unionByName(part)
    return files.join(seen.distinct(), ["feed", "_key"], "left_anti").select("path", "feed")


def lineage_columns(
    df: DataFrame,
    ingested_at: dt.datetime | Column | None = None,
    source: Column | str = SOURCE_FILE,
) -> DataFrame:
    """Add ``_ingested_at`` (one value per run; now by default) and ``_source_file``."""
    if ingested_at is None:
        ts = F.current_timestamp()
    elif isinstance(ingested_at, Column):
        ts = ingested_at
    else:
        if ingested_at.tzinfo is None:
            ingested_at = ingested_at.replace(tzinfo=dt.timezone.utc)
        ts = F.lit(ingested_at).cast("timestamp")
    src = F.col(source) if isinstance(source, str) else source
    return df.withColumns({INGESTED_AT: ts, SOURCE_FILE: src})
