"""Silver jobs: cleaning the seven bronze tables, rule evaluation and quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from punctual.operators.cleaning import CleanResult, clean_counts, clean_table
from punctual.operators.dedupe import dedupe_exact as dedupe_exact_rows
from punctual.operators.dedupe import dedupe_latest as dedupe_latest_rows
from punctual.operators import quality
from punctual.operators.storage import (
    overwrite_snapshot,
    quarantine_append,
    read_path_table,
    read_quarantine,
)
from punctual.plans.common import bronze, scratch, silver
from punctual.settings import BRONZE_TABLES, RULES


def clean_and_store(
    spark: SparkSession, bronze_df: DataFrame, name: str, out_dir: str
) -> tuple[CleanResult, dict]:
    """Clean one table, overwrite ``<out_dir>/silver/<name>``, append new rejects.

    The labelled rows are persisted around the writes so dedupe runs once.
    Returns the result and the row counts.
    """
    result = clean_table(bronze_df, RULES[name])
    result.labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_snapshot(result.valid, f"{out_dir}/silver/{name}")
        quarantine_append(spark, result.rejected, f"{out_dir}/quarantine/{name}")
        counts = clean_counts(bronze_df, result)
    finally:
        result.labelled.unpersist()
    return result, counts


def _clean_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        out = scratch(spark, f"clean_{name}")
        clean_and_store(spark, bronze(spark, tables_dir, name), name, out)
        return read_path_table(spark, f"{out}/silver/{name}")

    job.__name__ = f"clean_{name}"
    job.__doc__ = (
        f"Clean bronze {name} into silver (newest row per key, rules applied), "
        "quarantine the rejects; returns the stored silver rows."
    )
    return job


clean_stops = _clean_job("stops")
clean_routes = _clean_job("routes")
clean_trips = _clean_job("trips")
clean_stop_times = _clean_job("stop_times")
clean_vehiclepos = _clean_job("vehiclepos")
clean_realtime = _clean_job("realtime")
clean_alerts = _clean_job("alerts")

CLEAN_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("bronze_rows", LongType()),
        StructField("deduped_rows", LongType()),
        StructField("valid_rows", LongType()),
        StructField("quarantined_rows", LongType()),
        StructField("undecided_rows", LongType()),
    ]
)


class CleaningFailed(RuntimeError):
    """Raised after all tables were tried when some of them failed to clean."""


def clean_all(
    spark: SparkSession,
    tables: dict[str, DataFrame | Callable[[], DataFrame]],
    out_dir: str,
    raise_on_error: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Clean every table; returns (per-table counts, quality report).

    A table may be given as a function that opens it. One that is missing or
    fails does not stop the others: the report of those that worked is appended
    to ``<out_dir>/quality_report``, and the error is raised at the end unless
    ``raise_on_error`` is false.
    """
    rows, errors = [], {}
    for name, df in tables.items():
        try:
            opened = df() if callable(df) else df
            _, counts = clean_and_store(spark, opened, name, out_dir)
            rows.append((name, *[counts[f.name] for f in CLEAN_REPORT_SCHEMA.fields[1:]]))
        except Exception as exc:
            errors[name] = f"{type(exc).__name__}: {exc}"
    try:
        report = quality.quality_report(spark, tables, {n: RULES[n] for n in tables})
    except quality.QualityReportError as exc:
        report = exc.report
        errors = exc.failures | errors
    report.write.mode("append").parquet(f"{out_dir}/quality_report")
    summary = spark.createDataFrame(rows, CLEAN_REPORT_SCHEMA)
    if errors and raise_on_error:
        raise CleaningFailed("cleaning failed for: " + ", ".join(sorted(errors)))
    return summary, report


def clean_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all seven bronze tables and report their row counts."""
    out = scratch(spark, "clean_silver")
    summary, _ = clean_all(spark, _openers(spark, tables_dir), out)
    return summary


def _openers(spark: SparkSession, tables_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """A function for each bronze table that opens it."""
    return {name: partial(bronze, spark, tables_dir, name) for name in BRONZE_TABLES}


VALIDATION_SCHEMA = StructType(
    [
        *quality.REPORT_SCHEMA.fields,
        StructField("bronze_rows", LongType()),
        StructField("silver_rows", LongType()),
    ]
)


def validate_silver(
    spark: SparkSession,
    bronze_tables: dict[str, Callable[[], DataFrame]],
    silver_tables: dict[str, Callable[[], DataFrame]],
    report_path: str,
) -> DataFrame:
    """Check every cleaned table and compare its row count with bronze.

    Each table is given as a function that opens it. The report has one row per
    configured check, counted on the cleaned table, and a ``row_count`` row per
    table that passes when the cleaned table holds rows. It is appended to
    ``report_path``. A table that is missing or fails does not stop the others;
    :class:`~punctual.operators.quality.QualityReportError` follows once the
    report of those that worked is stored.
    """
    rows, failures = [], {}
    for name, opened in silver_tables.items():
        try:
            cleaned = opened()
            checks = quality.table_checks(cleaned, name, RULES[name]).collect()
            counts = quality.check_row_count(bronze_tables[name](), cleaned).first()
        except Exception as exc:
            failures[name] = f"{type(exc).__name__}: {exc}"
            continue
        rows += [(*check, None, None) for check in checks]
        rows.append((name, "row_count", "", None, counts["passed"], counts["bronze_rows"],
                     counts["silver_rows"]))
    report = spark.createDataFrame(rows, VALIDATION_SCHEMA)
    report.write.mode("append").parquet(report_path)
    if failures:
        raise quality.QualityReportError(failures, report)
    return report


def silver_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all seven bronze tables, then check what was stored."""
    out = scratch(spark, "silver_validation")

    def cleaned(name: str) -> DataFrame:
        overwrite_snapshot(silver(spark, tables_dir, name), f"{out}/silver/{name}")
        return read_path_table(spark, f"{out}/silver/{name}")

    return validate_silver(
        spark,
        _openers(spark, tables_dir),
        {name: partial(cleaned, name) for name in BRONZE_TABLES},
        f"{out}/silver_validation",
    )


def rule_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The not-null rule of the required stop columns on every bronze stops row."""
    stops = bronze(spark, tables_dir, "stops")
    test = quality.rule_not_null(stops, RULES["stops"].not_null)
    return stops.select("stop_id", "_source_file", test.alias("passes"))


def rule_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latitude range rule on every bronze stops row."""
    stops = bronze(spark, tables_dir, "stops")
    lo, hi = RULES["stops"].ranges["stop_lat"]
    return stops.select(
        "stop_id", "stop_lat", quality.rule_range(stops, "stop_lat", lo, hi).alias("in_range")
    )


def rule_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allowed location_type codes on every bronze stops row."""
    stops = bronze(spark, tables_dir, "stops")
    codes = RULES["stops"].allowed["location_type"]
    test = quality.rule_allowed_values(stops, "location_type", codes)
    return stops.select("stop_id", "location_type", test.alias("allowed"))


def quality_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze stops row labelled valid, invalid or undecided, with failed rules."""
    stops = bronze(spark, tables_dir, "stops")
    labelled = quality.label_rows(stops, RULES["stops"])
    return labelled.select("stop_id", "_source_file", "failed_rules", "status")


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest bronze stop_times row per trip and stop sequence."""
    return dedupe_latest_rows(bronze(spark, tables_dir, "stop_times"), RULES["stop_times"].key)


def dedupe_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trips without rows identical in every column."""
    return dedupe_exact_rows(bronze(spark, tables_dir, "trips"))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the required columns of bronze stops."""
    return quality.check_not_null(bronze(spark, tables_dir, "stops"), RULES["stops"].not_null)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows of the stop_times key in bronze."""
    return quality.check_unique(bronze(spark, tables_dir, "stop_times"), RULES["stop_times"].key)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze vehicle rows with a bearing outside 0-360."""
    lo, hi = RULES["vehiclepos"].ranges["bearing"]
    return quality.check_range(bronze(spark, tables_dir, "vehiclepos"), "bearing", lo, hi)


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stop_times rows whose pickup_type is a number outside its codes."""
    codes = RULES["stop_times"].allowed["pickup_type"]
    return quality.check_allowed_values(
        bronze(spark, tables_dir, "stop_times"), "pickup_type", codes
    )


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and cleaned row counts of stops."""
    return quality.check_row_count(
        bronze(spark, tables_dir, "stops"), silver(spark, tables_dir, "stops")
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured check of every bronze table, one row per check."""
    return quality.quality_report(spark, _openers(spark, tables_dir), RULES)


def quarantine_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean vehiclepos twice over the same bronze; the quarantine holds each reject once."""
    out = scratch(spark, "quarantine_append")
    vehicles = bronze(spark, tables_dir, "vehiclepos")
    for _ in range(2):
        clean_and_store(spark, vehicles, "vehiclepos", out)
    return read_quarantine(spark, f"{out}/quarantine/vehiclepos").select(
        "entity_id",
        "trip_id",
        "latitude",
        "longitude",
        "bearing",
        "vehicle_timestamp",
        "_ingested_at",
        "_source_file",
        F.col("failed_rules"),
    )
