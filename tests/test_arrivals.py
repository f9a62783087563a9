"""Arrivals kept by operating day, on trip updates made up here."""

from __future__ import annotations

import datetime as dt
import json

from punctual.plans import arrivals
from punctual.session import run_folder
from tests.conftest import data_dir

REALTIME = "trip_id string, route_id string, vehicle_id string, trip_timestamp long, stop_time_updates_json string"
TIMES = "trip_id string, stop_id string, stop_sequence string, arrival_time string, _ingested_at timestamp, _source_file string"


def _epoch(day: int, hour: int, minute: int = 0) -> int:
    return int(dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc).timestamp())


def _update(trip, at, *stops):
    calls = [{"stopId": s, "arrival": {"time": str(time), "delay": delay}} for s, time, delay in stops]
    return trip, "r", "v", at, json.dumps(calls)


def test_later_runs_add_visits_and_keep_earlier_days(spark):
    times = [("t", "a", "1", "23:50:00"), ("t", "b", "2", "24:10:00"), ("u", "a", "1", None)]
    stop_times = spark.createDataFrame([(*t, dt.datetime(2026, 3, 1), "f") for t in times], TIMES)
    first = [
        _update("t", _epoch(2, 23, 55), ("a", _epoch(2, 23, 52), 120), ("b", _epoch(3, 0, 12), 120)),  # b is a prediction
        _update("u", _epoch(2, 9), ("a", _epoch(2, 8), -400)),
    ]
    second = [
        _update("t", _epoch(3, 0, 20), ("a", _epoch(2, 23, 52), 120), ("b", _epoch(3, 0, 16), 360)),
        _update("t", _epoch(3, 23, 59), ("a", _epoch(3, 23, 50), 0)),  # the trip id is used again
        _update("u", _epoch(2, 7), ("a", _epoch(2, 8), -400)),  # older than what is known
    ]
    location = run_folder(spark, "arrivals-test")
    schema = "arrivals_test_" + location[-6:]
    day2, day3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    early = [(day2, "t", "a", 120, True), (day2, "u", "a", -400, False)]
    late = [(day2, "t", "b", 360, False), (day3, "t", "a", 0, True)]
    for rows, want in ((first, early), (second, early + late), (first, early + late)):
        got = arrivals.update_arrivals(spark, spark.createDataFrame(rows, REALTIME), stop_times, schema, location)
        assert sorted((r.operating_day, r.trip_id, r.stop_id, r.delay_seconds, r.on_time) for r in got.collect()) == sorted(want)
    assert spark.table(f"{schema}.stop_visits").count() == 4


def test_in_parts_or_at_once_the_history_is_the_same(spark):
    tables = data_dir("odd")
    whole = arrivals.arrival_history(spark, tables)
    realtime, stop_times = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("realtime", "stop_times"))
    location = run_folder(spark, "arrivals-test")
    for part in ("crc32(_source_file) % 2 = 0", "crc32(_source_file) % 2 = 1", "true"):
        parts = arrivals.update_arrivals(spark, realtime.filter(part), stop_times, "arrivals_" + location[-6:], location)
    assert whole.count() == whole.select("trip_id", "stop_id", "scheduled_at").distinct().count() > 0
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, parts.collect()))
