"""Gold jobs: the on-time fact, route rollups, features and their building blocks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from punctual.functions import clock
from punctual.functions.updates import explode_stop_updates as explode_updates
from punctual.models.training import chronological_split as split_rows
from punctual.operators import features, punctuality
from punctual.operators.storage import PUBLISH_SCHEMA, Publication, publish_table, read_path_table
from punctual.plans.common import bronze, scratch, silver
from punctual.settings import LOOKBACK_HOURS, ON_TIME_THRESHOLD_SECONDS


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The on-time fact over the cleaned realtime, stop_times and routes."""
    return punctuality.on_time_fact(
        silver(spark, tables_dir, "realtime"),
        silver(spark, tables_dir, "stop_times"),
        silver(spark, tables_dir, "routes"),
        ON_TIME_THRESHOLD_SECONDS,
    )


def explode_stop_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop update of every bronze trip update."""
    rt = bronze(spark, tables_dir, "realtime")
    return explode_updates(rt, keep=["entity_id", "trip_id", "_ingested_at"])


def join_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned stop updates with their timetable stop sequence and arrival."""
    updates = explode_updates(
        silver(spark, tables_dir, "realtime"), keep=["entity_id", "trip_id"]
    )
    joined = punctuality.join_schedule(updates, silver(spark, tables_dir, "stop_times"))
    return joined.select(
        "entity_id",
        "trip_id",
        "stop_id",
        "actual_delay_seconds",
        "stop_sequence",
        "scheduled_arrival_time",
    )


def join_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trip updates with their route short name."""
    rt = silver(spark, tables_dir, "realtime").select("entity_id", "route_id")
    return punctuality.join_routes(rt, silver(spark, tables_dir, "routes")).select(
        "entity_id", "route_id", "route_short_name"
    )


def service_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC ingestion date of every cleaned trip update."""
    rt = silver(spark, tables_dir, "realtime")
    return rt.select("entity_id", "_ingested_at", clock.service_date("_ingested_at").alias("service_date"))


def on_time_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time flag of every bronze stop update."""
    rows = explode_updates(bronze(spark, tables_dir, "realtime"), keep=["entity_id"])
    return rows.select(
        "entity_id",
        "stop_id",
        "actual_delay_seconds",
        punctuality.on_time_flag("actual_delay_seconds").alias("on_time"),
    )


def on_time_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column on-time performance fact."""
    return fact(spark, tables_dir)


def route_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily on-time rollup per route short name."""
    return punctuality.route_daily_performance(fact(spark, tables_dir))


def route_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of daily on-time percentages per route short name."""
    return punctuality.route_dashboard(route_daily_performance(spark, tables_dir))


def publish_on_time(
    spark: SparkSession,
    fact: DataFrame,
    schema: str,
    location: str | None = None,
    rollup: Callable[[DataFrame], DataFrame] = punctuality.route_daily_performance,
) -> dict[str, int]:
    """Overwrite the named fact and its daily rollup together; returns their row counts.

    Both names keep their old rows until both new tables are stored, so readers find
    matching versions, also after a run that broke off. The rollup is computed from
    the stored fact, so the fact is built once.
    """
    with Publication(spark, schema, location) as new:
        new.write("agg_route_daily_performance", rollup(new.write("fact_on_time_performance", fact)))
    return new.rows


def publish_gold(spark: SparkSession, tables_dir: str, schema: str = "gold") -> DataFrame:
    """Write the fact and the rollup as catalog tables; report their row counts."""
    out = scratch(spark, "publish_gold")
    rows = publish_on_time(spark, fact(spark, tables_dir), schema, f"{out}/{schema}")
    return spark.createDataFrame(list(rows.items()), PUBLISH_SCHEMA)


def service_time_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds after service-day midnight of every distinct arrival clock."""
    clocks = bronze(spark, tables_dir, "stop_times").select("arrival_time").distinct()
    return clocks.select("arrival_time", clock.service_time_seconds("arrival_time").alias("seconds"))


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled hour 0-23 of every distinct arrival clock."""
    clocks = bronze(spark, tables_dir, "stop_times").select("arrival_time").distinct()
    secs = clock.service_time_seconds("arrival_time")
    return clocks.select("arrival_time", clock.hour_of_day(secs).alias("hour_of_day"))


def event_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled epoch second of every distinct (service date, arrival clock) of the fact."""
    pairs = fact(spark, tables_dir).select("service_date", "scheduled_arrival_time").distinct()
    secs = clock.service_time_seconds("scheduled_arrival_time")
    return pairs.select(
        "service_date", "scheduled_arrival_time",
        clock.event_epoch("service_date", secs).alias("event_epoch"),
    )


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday number (Sunday 1) of every distinct service date of the fact."""
    days = fact(spark, tables_dir).select("service_date").distinct()
    return days.select("service_date", clock.day_of_week("service_date").alias("day_of_week"))


def stored_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The on-time fact written once to the shared folder and read back.

    The trailing figures read their input twice (per-second sums, then the
    join back), so the fact is built once instead of deduping and joining
    bronze for each read.
    """
    out = scratch(spark, "fact")
    fact(spark, tables_dir).write.parquet(f"{out}/fact_on_time_performance")
    return read_path_table(spark, f"{out}/fact_on_time_performance")


def _trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = stored_fact(spark, tables_dir)
    timed = features.with_schedule_time(stored)
    return features.trailing_route_figures(timed, LOOKBACK_HOURS, tasks=features.tasks_for(stored))


def trailing_avg_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean route delay over the three hours before each fact row."""
    return _trailing(spark, tables_dir).select(
        "trip_id", "route_id", "stop_id", "stop_sequence", "event_epoch", "route_avg_delay_recent"
    )


def trailing_on_time_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time share of the route over the three hours before each fact row."""
    return _trailing(spark, tables_dir).select(
        "trip_id", "route_id", "stop_id", "stop_sequence", "event_epoch",
        "route_pct_on_time_recent",
    )


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-column delay feature table computed from bronze."""
    stored = stored_fact(spark, tables_dir)
    return features.delay_features(stored, LOOKBACK_HOURS, features.tasks_for(stored))


def delay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-column trip delay feature table."""
    return feature_rows(spark, tables_dir)


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows usable for training."""
    return features.training_rows(feature_rows(spark, tables_dir))


def latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the latest service date."""
    return features.latest_day(feature_rows(spark, tables_dir)).select(
        "trip_id", "route_id", "stop_id", "stop_sequence", "service_date", "on_time"
    )


def completed_days(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-03-30", window_days: int = 2
) -> DataFrame:
    """Feature rows of the completed days before ``as_of``."""
    return features.completed_days(feature_rows(spark, tables_dir), as_of, window_days).select(
        "trip_id", "route_id", "stop_id", "stop_sequence", "service_date", "on_time"
    )


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feature rows flagged train or test by scheduled time."""
    rows, _, _ = split_rows(features.training_rows(feature_rows(spark, tables_dir)))
    return rows.select("trip_id", "stop_id", "stop_sequence", "event_epoch", "on_time", "is_test")


def publish_features(spark: SparkSession, tables_dir: str, schema: str = "gold") -> DataFrame:
    """Overwrite ``ml_features_trip_delay`` with the feature table and return it."""
    out = scratch(spark, "publish_features")
    publish_table(spark, feature_rows(spark, tables_dir), schema, "ml_features_trip_delay",
                  location=f"{out}/{schema}")
    return spark.table(f"`{schema}`.`ml_features_trip_delay`")


def stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table written once to the shared folder and read back.

    Jobs that scan the features several times (split, fit, evaluate) read
    this stored copy instead of recomputing the fact.
    """
    out = scratch(spark, "features")
    feature_rows(spark, tables_dir).write.parquet(f"{out}/ml_features_trip_delay")
    return read_path_table(spark, f"{out}/ml_features_trip_delay")


def utc(text: str) -> dt.datetime:
    """A UTC datetime from ``YYYY-MM-DD HH:MM:SS`` text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)

