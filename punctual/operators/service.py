"""How the timetable ran: delivery, headways, prediction accuracy and timetable versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.clock import service_time_seconds
from punctual.operators.dedupe import dedupe_latest
from punctual.operators.punctuality import on_time_flag
from punctual.settings import INGESTED_AT, RULES, SOURCE_FILE

# The feeds write 64-bit times as text.
ARRIVALS_SCHEMA = (
    "array<struct<stopId:string, scheduleRelationship:string, arrival:struct<time:string, delay:int>>>"
)


def stop_arrivals(realtime: DataFrame, keep: list[str]) -> DataFrame:
    """One row per stop update that names a stop.

    Adds ``stop_id``, ``relationship``, ``arrival_epoch`` and ``arrival_delay``
    to the columns ``keep``. Trip updates without stop updates give no row.
    """
    u = F.explode(F.from_json("stop_time_updates_json", ARRIVALS_SCHEMA))
    return (
        realtime.select(*keep, u.alias("_u"))
        .select(
            *keep,
            F.col("_u.stopId").alias("stop_id"),
            F.col("_u.scheduleRelationship").alias("relationship"),
            F.col("_u.arrival.time").try_cast("long").alias("arrival_epoch"),
            F.col("_u.arrival.delay").alias("arrival_delay"),
        )
        .filter(F.col("stop_id").isNotNull())
    )


def service_day(service_id: Column | str) -> Column:
    """The date that starts a service id (``yyyymmdd``); null when there is none."""
    text = F.substring(service_id, 1, 8)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def dated_trips(trips: DataFrame) -> DataFrame:
    """trip_id, route_id and service_date of the newest row of each trip.

    Trips without an id, a route or a readable date are left out.
    """
    newest = dedupe_latest(trips.filter(F.col("trip_id").isNotNull()), RULES["trips"].key)
    return newest.select(
        "trip_id", "route_id", service_day("service_id").alias("service_date")
    ).filter(F.col("route_id").isNotNull() & F.col("service_date").isNotNull())


def _newest_stop_times(stop_times: DataFrame) -> DataFrame:
    return dedupe_latest(stop_times.filter(F.col("trip_id").isNotNull()), RULES["stop_times"].key)


def service_delivery(trips: DataFrame, stop_times: DataFrame, realtime: DataFrame) -> DataFrame:
    """Per service date and route: trips reported, and stops served, skipped and unreported.

    ``trips`` and ``stop_times`` are bronze tables, ``realtime`` the cleaned one.
    A scheduled stop is served when any update of its trip and stop says
    something other than SKIPPED, skipped when all say SKIPPED, and unreported
    without an update. Stops are counted per trip before trips are counted per
    route, so a busy route is never one task.
    """
    runs = F.coalesce(F.col("relationship") != "SKIPPED", F.lit(True))
    seen = (
        stop_arrivals(realtime, ["trip_id"]).groupBy("trip_id", "stop_id").agg(F.max(runs).alias("_served"))
    )
    stops = (
        _newest_stop_times(stop_times)
        .select("trip_id", "stop_id")
        .join(seen, ["trip_id", "stop_id"], "left")
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("scheduled_stops"),
            F.count_if(F.col("_served")).alias("served_stops"),
            F.count_if(~F.col("_served")).alias("skipped_stops"),
            F.count_if(F.col("_served").isNull()).alias("unreported_stops"),
        )
    )
    reported = realtime.select("trip_id").distinct().withColumn("_reported", F.lit(True))
    figures = ["scheduled_stops", "served_stops", "skipped_stops", "unreported_stops"]
    return (
        dated_trips(trips)
        .join(stops, "trip_id", "left")
        .join(reported, "trip_id", "left")
        .groupBy("service_date", "route_id")
        .agg(
            F.count(F.lit(1)).alias("scheduled_trips"),
            F.count("_reported").alias("reported_trips"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures],
        )
    )


def route_headway_regularity(
    realtime: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Observed against scheduled gaps between successive vehicles, per date, route and stop.

    ``realtime`` is the cleaned table, the others are bronze. A trip's first stop
    has no arrival. ``gap_variation`` is the spread of the difference between
    observed and scheduled gaps as a share of the mean scheduled gap: near 0
    when vehicles keep their distance, high when they bunch.

    Both kinds of arrivals are shuffled once, by date, route and stop; the gaps,
    the pairing and the figures all work inside those groups, each of which
    holds one day of vehicles at one stop.
    """
    number = F.trim("stop_sequence").try_cast("int")
    scheduled = _newest_stop_times(stop_times).select(
        "trip_id",
        "stop_id",
        service_time_seconds("arrival_time").cast("long").alias("_time"),
        number.alias("_nth"),
        F.min(number).over(Window.partitionBy("trip_id")).alias("_first"),
    )
    scheduled = scheduled.filter(
        F.col("_first").isNull() | F.col("_nth").isNull() | (F.col("_nth") > F.col("_first"))
    ).select("trip_id", "stop_id", "_time", "_nth", F.lit(False).alias("_observed"))
    observed = (
        stop_arrivals(realtime, ["trip_id"])
        .select("trip_id", "stop_id", F.col("arrival_epoch").alias("_time"))
        .distinct()
        .select("*", F.lit(None).cast("int").alias("_nth"), F.lit(True).alias("_observed"))
    )
    group = ["service_date", "route_id", "stop_id"]
    arrivals = (
        scheduled.unionByName(observed)
        .filter(F.col("stop_id").isNotNull() & F.col("_time").isNotNull())
        .join(dated_trips(trips), "trip_id")
        .repartition(*group)
    )
    along = Window.partitionBy(*group, "_observed").orderBy("_time", "trip_id", "_nth")
    of_trip = Window.partitionBy(*group, "_observed", "trip_id").orderBy("_time", "_nth")
    gaps = arrivals.select(
        *group,
        "trip_id",
        "_observed",
        (F.col("_time") - F.lag("_time").over(along)).alias("_gap"),
        F.row_number().over(of_trip).alias("_visit"),
    )
    pairs = (
        gaps.groupBy(*group, "trip_id", "_visit")
        .agg(
            F.max(F.when(F.col("_observed"), F.col("_gap"))).alias("_seen"),
            F.max(F.when(~F.col("_observed"), F.col("_gap"))).alias("_plan"),
        )
        .filter(F.col("_seen").isNotNull() & F.col("_plan").isNotNull())
    )
    mean = F.avg("_plan")
    return pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("gaps"),
        mean.alias("mean_scheduled_gap_sec"),
        F.avg("_seen").alias("mean_observed_gap_sec"),
        F.when(mean != 0, F.stddev_pop(F.col("_seen") - F.col("_plan")) / mean).alias("gap_variation"),
    )


def arrival_prediction_accuracy(realtime: DataFrame) -> DataFrame:
    """How far the feed's arrival predictions were off, per route and time ahead.

    Takes every bronze snapshot. A visit is a trip's call at a stop at one
    scheduled time. Its newest entry tells the actual arrival once that lies in
    the past; visits still under way are left out. The entries reported before
    the arrival are its predictions, counted in steps of five minutes ahead.
    Snapshots ingested twice count once.
    """
    entries = (
        stop_arrivals(realtime, ["route_id", "trip_id", "trip_timestamp"])
        .drop("relationship")
        .filter(F.col("arrival_epoch").isNotNull() & F.col("arrival_delay").isNotNull())
        .distinct()
        .withColumn("_scheduled", F.col("arrival_epoch") - F.col("arrival_delay"))
    )
    visit = Window.partitionBy("trip_id", "stop_id", "_scheduled")
    last = F.max(F.struct("trip_timestamp", "arrival_epoch")).over(visit)
    actual, error = F.col("_last.arrival_epoch"), F.col("arrival_epoch") - F.col("_last.arrival_epoch")
    same_flag = on_time_flag("arrival_delay") == on_time_flag(actual - F.col("_scheduled"))
    ahead = F.floor((actual - F.col("trip_timestamp")) / 300) * 5
    return (
        entries.withColumn("_last", last)
        .filter((actual <= F.col("_last.trip_timestamp")) & (F.col("trip_timestamp") < actual))
        .groupBy("route_id", ahead.alias("minutes_ahead"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.avg(error).alias("mean_error_sec"),
            F.avg(F.abs(error)).alias("mean_abs_error_sec"),
            F.avg(same_flag.cast("double")).alias("same_flag_share"),
        )
    )


def timetable_history(stop_times: DataFrame) -> DataFrame:
    """Every version of each scheduled stop, with the time from and to which it held.

    Takes bronze rows. A key (trip and stop sequence) has one row per ingestion;
    successive rows that differ only in lineage are one version, and a value
    that comes back later is a new one. ``valid_to`` is null for the current
    version, also when a later timetable no longer lists the stop.
    """
    keys = list(RULES["stop_times"].key)
    values = [c for c in stop_times.columns if c not in (INGESTED_AT, SOURCE_FILE)]
    by_time = Window.partitionBy(*keys).orderBy(INGESTED_AT)
    row = F.struct(*values)
    changes = (
        dedupe_latest(stop_times, [*keys, INGESTED_AT])
        .withColumn("_changed", ~row.eqNullSafe(F.lag(row).over(by_time)))
        .filter("_changed")
    )
    return changes.select(
        *values,
        F.col(INGESTED_AT).alias("valid_from"),
        F.lead(INGESTED_AT).over(by_time).alias("valid_to"),
    )
