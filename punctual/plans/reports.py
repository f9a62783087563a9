"""Report jobs: delays, lateness, alerts, stalled vehicles, and how the timetable ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.operators import connections, reports, running, service
from punctual.plans.common import bronze, silver
from punctual.plans.gold import fact
from punctual.settings import RULES


def route_hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay and on-time share per route short name and scheduled hour."""
    return reports.route_hourly_delay_profile(fact(spark, tables_dir))


def stop_lateness_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stops per route and week with the largest share of late arrivals."""
    return reports.stop_lateness_hotspots(fact(spark, tables_dir))


def alert_route_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct alerts seen per UTC day and informed route."""
    return reports.alert_route_exposure(
        bronze(spark, tables_dir, "alerts"), silver(spark, tables_dir, "routes"), RULES["alerts"]
    )


def vehicle_position_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle snapshots whose position timestamp did not advance."""
    return reports.vehicle_position_gaps(bronze(spark, tables_dir, "vehiclepos"))


def service_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips reported and stops served, skipped and unreported per day and route."""
    return service.service_delivery(
        bronze(spark, tables_dir, "trips"),
        bronze(spark, tables_dir, "stop_times"),
        silver(spark, tables_dir, "realtime"),
    )


def route_headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against scheduled gaps between vehicles per day, route and stop."""
    return service.route_headway_regularity(
        silver(spark, tables_dir, "realtime"),
        bronze(spark, tables_dir, "trips"),
        bronze(spark, tables_dir, "stop_times"),
    )


def arrival_prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the feed's arrival predictions per route and time ahead."""
    return service.arrival_prediction_accuracy(bronze(spark, tables_dir, "realtime"))


def timetable_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each scheduled stop with its period of validity."""
    return service.timetable_history(bronze(spark, tables_dir, "stop_times"))


def section_running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against scheduled running times between neighbouring stops."""
    return running.section_running_times(silver(spark, tables_dir, "realtime"))


def reactionary_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness that vehicles carry from one trip into the next, per route."""
    return running.reactionary_delay(bronze(spark, tables_dir, "trips"), silver(spark, tables_dir, "realtime"))


def connection_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many planned changes between trains held, per station and pair of routes."""
    return connections.connection_reliability(bronze(spark, tables_dir, "realtime"), bronze(spark, tables_dir, "stops"))
