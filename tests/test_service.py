"""How the timetable ran: small rows made up for these tests, with outcomes stated by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from punctual.models import monitoring
from punctual.operators import service
from punctual.operators.quality import QualityReportError
from punctual.plans.silver import validate_silver

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TRIPS = "route_id string, service_id string, trip_id string, _ingested_at timestamp, _source_file string"
STOP_TIMES = (
    "trip_id string, arrival_time string, stop_id string, stop_sequence string, "
    "_ingested_at timestamp, _source_file string"
)


def _updates(*stops):
    """Stop updates as the feed writes them: (stop, time, delay, relationship)."""
    return json.dumps([
        {"stopId": s, "arrival": {"time": str(t), "delay": d}} | ({"scheduleRelationship": r} if r else {})
        for s, t, d, r in stops
    ])


def _realtime(spark, rows):
    return spark.createDataFrame(
        rows, "trip_id string, route_id string, trip_timestamp long, stop_time_updates_json string"
    )


def _timetable(spark, times):
    trips = spark.createDataFrame(
        [("R", "20260302.WD", t, T0, "f") for t in sorted({r[0] for r in times})]
        + [("R", "weekdays", "undated", T0, "f"), (None, "20260302", "unrouted", T0, "f")], TRIPS
    )
    return trips, spark.createDataFrame([(*r, T0, "f") for r in times], STOP_TIMES)


def test_delivery_tells_served_skipped_and_unreported_stops(spark):
    trips, times = _timetable(spark, [
        ("a", "08:00:00", "s1", "1"), ("a", "08:10:00", "s2", "2"), ("a", "08:20:00", "s3", "3"),
        ("b", "09:00:00", "s1", "1"),
    ])
    realtime = _realtime(spark, [
        ("a", "R", 1, _updates(("s1", 1, 0, "SKIPPED"), ("s2", 1, 0, "SKIPPED"), ("s2", 1, 0, None))),
        ("b", "R", 1, None),
        ("elsewhere", "R", 1, _updates(("s1", 1, 0, None))),
    ])
    assert service.service_delivery(trips, times, realtime).collect() == [
        Row(service_date=dt.date(2026, 3, 2), route_id="R", scheduled_trips=2, reported_trips=2,
            scheduled_stops=4, served_stops=1, skipped_stops=1, unreported_stops=2)
    ]


def test_headways_pair_observed_with_scheduled_gaps(spark):
    trips, times = _timetable(spark, [
        (t, clock, stop, n) for t, first, clocks in (("a", "07:50:00", "08:00:00"), ("b", "08:00:00", "08:10:00"),
                                                     ("c", "08:10:00", "08:20:00"))
        for clock, stop, n in ((first, "s1", "1"), (clocks, "s2", "10"))
    ])
    # The second vehicle runs 5 minutes late, so it is followed closely by the third.
    realtime = _realtime(spark, [
        ("a", "R", 1, _updates(("s1", 0, 0, None), ("s2", 1000, 0, None), ("s2", 1000, 5, None))),
        ("b", "R", 1, _updates(("s2", 1900, 300, None))),
        ("c", "R", 1, _updates(("s2", 2200, 0, None))),
    ])
    row, = service.route_headway_regularity(realtime, trips, times).collect()
    assert (row.stop_id, row.gaps, row.mean_scheduled_gap_sec, row.mean_observed_gap_sec) == ("s2", 2, 600, 600)
    assert row.gap_variation == pytest.approx(300 / 600)


def test_predictions_count_only_once_the_vehicle_arrived(spark):
    early = ("a", "R", 1000, _updates(("s", 1900, 0, None), ("late", 5000, 0, None)))
    realtime = _realtime(spark, [early, early, ("a", "R", 3000, _updates(("s", 2260, 360, None)))])
    assert [tuple(r) for r in service.arrival_prediction_accuracy(realtime).collect()] == [
        ("R", 20, 1, -360.0, 360.0, 0.0)
    ]


def test_history_keeps_a_value_that_returns_as_a_new_version(spark):
    day = [T0 + dt.timedelta(days=i) for i in range(4)]
    rows = [("a", c, "s", "1", day[i], "f") for i, c in enumerate(["08:00:00", "08:00:00", "08:05:00", "08:00:00"])]
    frame = spark.createDataFrame(rows + rows[:2] + [(None, None, None, None, day[0], "f")], STOP_TIMES)
    got = service.timetable_history(frame).selectExpr(
        "trip_id", "arrival_time", "datediff(valid_from, '2026-03-01')", "datediff(valid_to, '2026-03-01')"
    )
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("a", "08:00:00", 0, 2), ("a", "08:00:00", 3, None), ("a", "08:05:00", 2, 3), (None, None, 0, None)
    ]


def test_feature_drift_bins_follow_training_deciles(spark):
    train = spark.createDataFrame([(float(i), 1.0) for i in range(1, 21)], "x double, y double")
    recent = spark.createDataFrame([(0.5, 1.0), (19.0, 2.0), (100.0, 0.0)], "x double, y double")
    rows = monitoring.feature_drift(train, recent, ("x", "y")).orderBy("feature", "bin").collect()
    x = [r for r in rows if r.feature == "x"]
    assert [r.upper_bound for r in x] == [2.0, 4.0, 6.0, 8.0, 10.0, 12.0, 14.0, 16.0, 18.0, None]
    assert [r.training_rows for r in x] == [2] * 10
    assert [r.recent_rows for r in x] == [1, 0, 0, 0, 0, 0, 0, 0, 0, 2]
    assert [(r.lower_bound, r.upper_bound, r.training_rows, r.recent_rows) for r in rows if r.feature == "y"] == [
        (None, 1.0, 20, 2), (1.0, None, 0, 1)
    ]
    empty = monitoring.feature_drift(train.limit(0), recent, ("x",)).first()
    assert (empty.bin, empty.training_rows, empty.training_share, empty.recent_share) == (1, 0, None, 1.0)


def test_validation_reports_the_other_tables_when_one_is_missing(spark, tmp_path):
    trips = spark.createDataFrame([("R", "20260302", "a", T0, "f")], TRIPS)
    opened = {"routes": lambda: spark.read.parquet(str(tmp_path / "absent")), "trips": lambda: trips.limit(0)}
    with pytest.raises(QualityReportError) as failed:
        validate_silver(spark, {n: (lambda: trips) for n in opened}, opened, str(tmp_path / "report"))
    assert set(failed.value.failures) == {"routes"}
    stored = spark.read.parquet(str(tmp_path / "report"))
    count, = stored.filter("check_name = 'row_count'").collect()
    assert (count.table_name, count.passed, count.bronze_rows, count.silver_rows) == ("trips", False, 1, 0)
    assert stored.filter("check_name != 'row_count' AND NOT passed").isEmpty()
