"""Final arrivals of all stop visits, by operating day.

A visit is a trip, a stop and the time it was due, so a trip id that is used again on a
later day makes new visits, and a snapshot that is ingested late belongs to the day it tells of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.clock import service_time_seconds
from punctual.operators.dedupe import dedupe_latest
from punctual.operators.punctuality import on_time_flag
from punctual.operators.running import stop_calls
from punctual.settings import RULES

VISIT = ["trip_id", "stop_id", "scheduled_at"]


def last_reports(realtime: DataFrame, event: str = "came") -> DataFrame:
    """The last thing that trip updates say of each visit: ``VISIT`` and the struct ``last``.

    With the event ``left`` both times are those of the departure.
    """
    calls = realtime.select("trip_id", "route_id", "vehicle_id", "trip_timestamp", F.explode(stop_calls()).alias("call"))
    return latest(
        calls.filter(f"call.stop IS NOT NULL AND call.{event} IS NOT NULL").select(
            "trip_id",
            F.col("call.stop").alias("stop_id"),
            F.col(f"call.{event}.due").alias("scheduled_at"),
            F.struct("trip_timestamp", F.col(f"call.{event}.at").alias("arrived_at"), "route_id", "vehicle_id").alias("last"),
        )
    )


def latest(reports: DataFrame) -> DataFrame:
    """The report of each visit with the greatest timestamp, then arrival, route and vehicle."""
    return reports.groupBy(*VISIT).agg(F.max("last").alias("last"))


def with_operating_day(visits: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add the day on whose timetable a visit lies: ``operating_day``.

    Of the clocks at which the newest timetable has the trip at the stop, and of all days, the
    pair that comes nearest to the time due decides, the earlier day in a tie. Visits
    without a timetable get the UTC date of that time.
    """
    clocks = (
        dedupe_latest(stop_times, RULES["stop_times"].key)
        .select("trip_id", "stop_id", service_time_seconds("arrival_time").alias("clock"))
        .dropna()
        .groupBy("trip_id", "stop_id")
        .agg(F.collect_set("clock").alias("clocks"))
    )

    def nearest(clock):
        since = F.col("scheduled_at") - clock
        day = F.floor((since + 43199) / 86400)
        return F.struct(F.abs(since - day * 86400).alias("off"), day.alias("day"))

    day = F.coalesce(F.array_min(F.transform("clocks", nearest))["day"], F.floor(F.col("scheduled_at") / 86400))
    return visits.join(clocks, ["trip_id", "stop_id"], "left").select(
        *visits.columns, F.date_from_unix_date(day.cast("int")).alias("operating_day")
    )


def arrived(visits: DataFrame) -> DataFrame:
    """The visits whose last report is of an arrival, not a prediction."""
    delay = (F.col("last.arrived_at") - F.col("scheduled_at")).cast("int")
    return visits.filter("last.arrived_at <= last.trip_timestamp").select(
        "operating_day",
        "trip_id",
        "last.route_id",
        "stop_id",
        "last.vehicle_id",
        "scheduled_at",
        "last.arrived_at",
        delay.alias("delay_seconds"),
        on_time_flag(delay).alias("on_time"),
    )
