"""Operational reports over the on-time fact and the realtime feeds.

* ``route_hourly_delay_profile``: arrival delay per route and scheduled hour
  of day, the shape behind a review of timetable padding.
* ``stop_lateness_hotspots``: the stops of each route and week with the
  largest share of late arrivals, a top-k list for operations.
* ``alert_route_exposure``: service alerts observed per route and day.
* ``vehicle_position_gaps``: snapshots in which a vehicle's position
  timestamp did not advance past its previous snapshot, a sign of a stalled
  tracker or a stale feed.

Every report is an aggregate with a map-side partial step, or a window over
groups whose size is bounded by the timetable or the snapshot cadence rather
than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.clock import hour_of_day, service_date, service_time_seconds
from punctual.functions.paths import landing_stamp
from punctual.operators.punctuality import join_routes
from punctual.operators.quality import VALID, label_rows
from punctual.settings import ON_TIME_THRESHOLD_SECONDS, SOURCE_FILE, TableRules

DELAY = "actual_delay_seconds"


def route_hourly_delay_profile(fact: DataFrame) -> DataFrame:
    """Per route short name and scheduled hour 0-23: arrivals, delays, on-time share.

    Only fact rows with a timetable match have a scheduled hour, so rows
    without one are left out. ``arrivals`` counts rows with a known delay;
    ``pct_on_time`` (0-100) is taken over the same rows. The unknown route
    (null short name) is a group of its own, as in the daily rollup.
    """
    hour = hour_of_day(service_time_seconds("scheduled_arrival_time"))
    return (
        fact.withColumn("hour_of_day", hour)
        .filter(F.col("hour_of_day").isNotNull())
        .groupBy("route_short_name", "hour_of_day")
        .agg(
            F.count(DELAY).alias("arrivals"),
            F.avg(DELAY).alias("avg_delay_sec"),
            F.max(DELAY).alias("max_delay_sec"),
            (F.avg(F.col("on_time").cast("double")) * 100.0).alias("pct_on_time"),
        )
    )


def week_start(date: Column | str) -> Column:
    """Monday of the ISO week holding ``date``."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_trunc("week", d).cast("date")


def stop_lateness_hotspots(
    fact: DataFrame,
    top_k: int = 10,
    min_arrivals: int = 5,
    threshold: int = ON_TIME_THRESHOLD_SECONDS,
) -> DataFrame:
    """The ``top_k`` stops per route short name and week by share of late arrivals.

    An arrival is late when its delay exceeds ``threshold`` seconds (early
    arrivals are not late). A stop needs at least ``min_arrivals`` arrivals
    with a known delay in the week to be ranked, so a single late train does
    not make a hotspot. Ties rank by more late arrivals, then stop id.

    The rows are first reduced to one per (week, route, stop) with a partial
    aggregate; the ranking window then runs over the stops of one route and
    week, a group no larger than the route's stop list.
    """
    known = fact.filter(F.col("stop_id").isNotNull() & F.col(DELAY).isNotNull())
    per_stop = (
        known.groupBy(
            week_start("service_date").alias("week_start"), "route_short_name", "stop_id"
        )
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(F.col(DELAY) > threshold).alias("late_arrivals"),
            F.avg(DELAY).alias("avg_delay_sec"),
        )
        .filter(F.col("arrivals") >= min_arrivals)
        .withColumn("late_share", F.col("late_arrivals") / F.col("arrivals"))
    )
    order = Window.partitionBy("week_start", "route_short_name").orderBy(
        F.desc("late_share"), F.desc("late_arrivals"), F.asc("stop_id")
    )
    return (
        per_stop.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top_k)
        .select(
            "week_start",
            "route_short_name",
            "rank",
            "stop_id",
            "arrivals",
            "late_arrivals",
            "late_share",
            "avg_delay_sec",
        )
    )


INFORMED_ROUTES = "array<struct<routeId:string>>"


def alert_route_exposure(alerts: DataFrame, routes: DataFrame, rules: TableRules) -> DataFrame:
    """Alerts observed per UTC day and informed route, with the route short name.

    Every bronze observation of an alert that passes the alert rules counts,
    so an alert seen on three days counts on each of them (the cleaned table
    keeps only its newest version). ``alerts`` is the number of distinct
    alerts naming the route that day, ``snapshots`` the number of snapshot
    files they were seen in, and ``first_seen`` / ``last_seen`` bound the times
    at which they were fetched, which the snapshots' paths tell. Informed entities without a route, and malformed entity
    lists, name no route. Routes unknown to the timetable keep a null name.
    """
    status = "_status"
    valid = label_rows(alerts, rules, "_failed", status).filter(F.col(status) == VALID)
    named = valid.select(
        "entity_id",
        SOURCE_FILE,
        landing_stamp(SOURCE_FILE, "fetched_at").alias("_fetched"),
        F.explode(F.from_json("informed_entities_json", INFORMED_ROUTES)).alias("_e"),
    ).select(
        "entity_id", SOURCE_FILE, "_fetched", F.col("_e.routeId").alias("route_id")
    ).filter(F.col("route_id").isNotNull())
    per_day = named.groupBy(service_date("_fetched").alias("service_date"), "route_id").agg(
        F.count_distinct("entity_id").alias("alerts"),
        F.count_distinct(SOURCE_FILE).alias("snapshots"),
        F.min("_fetched").alias("first_seen"),
        F.max("_fetched").alias("last_seen"),
    )
    return join_routes(per_day, routes).select(
        "service_date",
        "route_id",
        "route_short_name",
        "alerts",
        "snapshots",
        "first_seen",
        "last_seen",
    )


def vehicle_position_gaps(vehiclepos: DataFrame) -> DataFrame:
    """Snapshots where a vehicle's position timestamp did not advance.

    A snapshot is one source file. Per vehicle and snapshot the newest
    position timestamp counts, and snapshots of a vehicle are ordered by the
    fetch time in their path, then by file, however late they were ingested. A row is reported when its timestamp
    is not greater than that of the vehicle's previous snapshot; the first
    snapshot of a vehicle has no predecessor and is never reported.
    ``position_age_sec`` is how old the position was when it was fetched.

    The predecessor is found in two bounded steps instead of one window over
    a vehicle's whole history: a window per (vehicle, UTC day) covers all but
    the first snapshot of each day, and that one takes the last snapshot of
    the vehicle's previous active day, from a window over one summary row per
    (vehicle, day). Neither group grows with the data volume: one holds at
    most a day of snapshots, the other one row per day of service.
    """
    snaps = (
        vehiclepos.filter(F.col("vehicle_id").isNotNull() & F.col("vehicle_timestamp").isNotNull())
        .groupBy("vehicle_id", SOURCE_FILE)
        .agg(
            F.max("vehicle_timestamp").alias("vehicle_timestamp"),
        )
        .withColumn("snapshot_at", landing_stamp(SOURCE_FILE, "fetched_at"))
        .withColumn("_day", service_date("snapshot_at"))
    )
    in_day = Window.partitionBy("vehicle_id", "_day").orderBy("snapshot_at", SOURCE_FILE)
    within = snaps.select(
        "*",
        F.lag(SOURCE_FILE).over(in_day).alias("_prev_file"),
        F.lag("vehicle_timestamp").over(in_day).alias("_prev_ts"),
    )
    day_last = snaps.groupBy("vehicle_id", "_day").agg(
        F.max(F.struct("snapshot_at", SOURCE_FILE, "vehicle_timestamp")).alias("_last")
    )
    by_day = Window.partitionBy("vehicle_id").orderBy("_day")
    carried = day_last.select(
        "vehicle_id", "_day", F.lag("_last").over(by_day).alias("_carry")
    )
    first_of_day = F.col("_prev_file").isNull()
    linked = within.join(carried, ["vehicle_id", "_day"], "left").select(
        "vehicle_id",
        F.col(SOURCE_FILE).alias("snapshot_file"),
        "snapshot_at",
        "vehicle_timestamp",
        F.when(first_of_day, F.col("_carry").getField(SOURCE_FILE))
        .otherwise(F.col("_prev_file"))
        .alias("previous_file"),
        F.when(first_of_day, F.col("_carry").getField("vehicle_timestamp"))
        .otherwise(F.col("_prev_ts"))
        .alias("previous_vehicle_timestamp"),
    )
    return linked.filter(
        F.col("vehicle_timestamp") <= F.col("previous_vehicle_timestamp")
    ).withColumn(
        "position_age_sec", F.unix_seconds("snapshot_at") - F.col("vehicle_timestamp")
    )
