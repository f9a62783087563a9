"""Stop-level on-time fact, daily route rollup and the dashboard figure.

The fact pairs every stop update of a trip update with the timetable rows of
the same trip and stop, so a loop trip that calls at a stop twice yields
every pairing. Only the arrival delay counts. The service date is the UTC
date the update was ingested, which is what the feed tells us reliably.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.clock import service_date as service_date_of
from punctual.functions.updates import explode_stop_updates
from punctual.settings import INGESTED_AT, ON_TIME_THRESHOLD_SECONDS

FACT_COLUMNS = (
    "service_date",
    "trip_id",
    "route_id",
    "route_short_name",
    "stop_id",
    "stop_sequence",
    "scheduled_arrival_time",
    "actual_delay_seconds",
    "on_time",
    "vehicle_id",
)


def on_time_flag(delay: Column | str, threshold: int = ON_TIME_THRESHOLD_SECONDS) -> Column:
    """True when ``-threshold <= delay <= threshold``; early is late too; null stays null."""
    d = F.col(delay) if isinstance(delay, str) else delay
    return d.between(-threshold, threshold)


def join_schedule(updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Attach ``stop_sequence`` and ``scheduled_arrival_time`` by trip and stop.

    A left join on ``trip_id`` and ``stop_id``: updates without a timetable
    row (or with a null stop) keep one row with nulls. Both sides are large,
    so this is a shuffle join on the pair of keys, which spreads even the
    busiest route over many tasks. A timetable stored in buckets of this pair
    stays where it is. The updates are read once.
    """
    schedule = stop_times.filter(
        F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
    ).select(
        F.col("trip_id").alias("_jt"),
        F.col("stop_id").alias("_js"),
        "stop_sequence",
        F.col("arrival_time").alias("scheduled_arrival_time"),
    )
    # An update with a null key can never match. Its join key is a hash of
    # the row with a match flag of false, so such rows (empty update lists
    # are common) spread over all tasks instead of hashing to one.
    keyed = F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
    salt = F.xxhash64(*[F.col(c) for c in updates.columns]).cast("string")
    left = updates.withColumns(
        {
            "_ut": F.when(keyed, F.col("trip_id")).otherwise(salt),
            "_us": F.when(keyed, F.col("stop_id")).otherwise(salt),
            "_uk": keyed,
        }
    )
    rest = [c for c in updates.columns if c not in ("trip_id", "stop_id")]
    match = (F.col("_ut") == F.col("_jt")) & (F.col("_us") == F.col("_js")) & F.col("_uk")
    return left.join(schedule, match, "left").select(
        "trip_id", "stop_id", *rest, "stop_sequence", "scheduled_arrival_time"
    )


def join_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach ``route_short_name`` by ``route_id``, keeping unknown routes.

    The join strategy is left to Spark, which broadcasts the routes when their
    size in bytes allows it.
    """
    return df.join(routes.select("route_id", "route_short_name"), "route_id", "left")


def on_time_fact(
    realtime: DataFrame,
    stop_times: DataFrame,
    routes: DataFrame,
    threshold: int = ON_TIME_THRESHOLD_SECONDS,
    ingested_col: str = INGESTED_AT,
) -> DataFrame:
    """The ten-column on-time fact from cleaned realtime, stop_times and routes."""
    updates = explode_stop_updates(
        realtime.withColumn("service_date", service_date_of(ingested_col)),
        keep=["service_date", "trip_id", "route_id", "vehicle_id"],
    )
    detail = join_schedule(updates, stop_times)
    detail = join_routes(detail, routes)
    return detail.select(
        "service_date",
        "trip_id",
        "route_id",
        "route_short_name",
        "stop_id",
        "stop_sequence",
        "scheduled_arrival_time",
        "actual_delay_seconds",
        on_time_flag("actual_delay_seconds", threshold).alias("on_time"),
        "vehicle_id",
    )


def route_daily_performance(fact: DataFrame) -> DataFrame:
    """Per service date and route short name: stops, on-time count and share, delays.

    ``total_stop_number`` counts rows with a stop; ``stop_on_time`` is null
    when no row of the group has a known delay; ``pct_on_time`` (0-100) is
    taken over rows with a known flag, so it is not the ratio of the two
    counts. One hash aggregate with a map-side partial step.
    """
    on_time = F.col("on_time")
    return fact.groupBy("service_date", "route_short_name").agg(
        F.count("stop_id").alias("total_stop_number"),
        F.sum(on_time.cast("long")).alias("stop_on_time"),
        (F.avg(on_time.cast("double")) * 100.0).alias("pct_on_time"),
        F.avg("actual_delay_seconds").alias("avg_delay_sec"),
        F.max("actual_delay_seconds").alias("max_delay_sec"),
    )


def route_dashboard(daily: DataFrame) -> DataFrame:
    """Sum of daily on-time percentages per route short name, with the day count.

    The sum can exceed 100; it is the figure the dashboard plots.
    """
    return daily.groupBy("route_short_name").agg(
        F.sum("pct_on_time").alias("sum_pct_on_time"),
        F.count(F.lit(1)).alias("days"),
    )
