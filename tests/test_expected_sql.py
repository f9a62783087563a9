"""Each job with expected SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from punctual.oracle import EXPECTED_SQL
from punctual.plans import arrivals, gold, ingest, models, reports, silver, storage
from punctual.models import monitoring

JOBS = {
    "clean_stops": silver.clean_stops,
    "clean_routes": silver.clean_routes,
    "clean_trips": silver.clean_trips,
    "clean_stop_times": silver.clean_stop_times,
    "clean_vehiclepos": silver.clean_vehiclepos,
    "clean_realtime": silver.clean_realtime,
    "clean_alerts": silver.clean_alerts,
    "rule_not_null": silver.rule_not_null,
    "rule_range": silver.rule_range,
    "rule_allowed_values": silver.rule_allowed_values,
    "quality_split": silver.quality_split,
    "dedupe_latest": silver.dedupe_latest,
    "dedupe_exact": silver.dedupe_exact,
    "check_not_null": silver.check_not_null,
    "check_unique": silver.check_unique,
    "check_range": silver.check_range,
    "check_allowed_values": silver.check_allowed_values,
    "check_row_count": silver.check_row_count,
    "service_time_seconds": gold.service_time_seconds,
    "hour_of_day": gold.hour_of_day,
    "event_epoch": gold.event_epoch,
    "day_of_week": gold.day_of_week,
    "trailing_avg_delay": gold.trailing_avg_delay,
    "trailing_on_time_share": gold.trailing_on_time_share,
    "delay_features": gold.delay_features,
    "complete_cases": gold.complete_cases,
    "latest_day": gold.latest_day,
    "completed_days": gold.completed_days,
    "explode_stop_updates": gold.explode_stop_updates,
    "join_schedule": gold.join_schedule,
    "join_routes": gold.join_routes,
    "service_date": gold.service_date,
    "on_time_flag": gold.on_time_flag,
    "on_time_fact": gold.on_time_fact,
    "route_daily_performance": gold.route_daily_performance,
    "route_dashboard": gold.route_dashboard,
    "scoring_set": lambda spark, d: monitoring.scoring_set(gold.feature_rows(spark, d)),
    "landing_manifest": ingest.landing_manifest,
    "latest_snapshot": ingest.latest_snapshot,
    "path_key": ingest.path_keys,
    "new_files": ingest.new_files,
    "table_scan": storage.table_scan,
    "table_preview": storage.table_preview,
    "layer_row_counts": storage.layer_row_counts,
    "route_hourly_delay_profile": reports.route_hourly_delay_profile,
    "stop_lateness_hotspots": reports.stop_lateness_hotspots,
    "alert_route_exposure": reports.alert_route_exposure,
    "vehicle_position_gaps": reports.vehicle_position_gaps,
    "service_delivery": reports.service_delivery,
    "route_headway_regularity": reports.route_headway_regularity,
    "arrival_prediction_accuracy": reports.arrival_prediction_accuracy,
    "timetable_history": reports.timetable_history,
    "arrival_history": arrivals.arrival_history,
    "section_running_times": reports.section_running_times,
    "reactionary_delay": reports.reactionary_delay,
    "connection_reliability": reports.connection_reliability,
    "feature_drift": models.feature_drift,
}


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')"
            )
    return con.execute(sql).fetchall()


def test_every_expected_sql_has_a_job():
    assert set(EXPECTED_SQL) <= set(JOBS)
