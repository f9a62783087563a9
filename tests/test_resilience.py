"""Jobs that must carry on: damaged archives, missing tables, new columns, late snapshots."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from punctual.functions.clock import service_time_seconds
from punctual.operators import quality, reports
from punctual.operators.storage import quarantine_append, read_path_table
from punctual.plans import ingest, silver
from punctual.session import run_folder
from punctual.streaming.feeds import start_feed_stream

ARCHIVE = "/landing/gtfs/schedule_archive/run_id=20260302_010000/fetched_at=20260302_010000/{}.zip"
LISTING = "path string, modificationTime timestamp, length long, content binary"


def _zip(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def _archives(spark, **contents: bytes):
    now = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(ARCHIVE.format(n), now, len(c), bytearray(c)) for n, c in contents.items()], LISTING
    )


def test_damaged_member_and_archive_are_quarantined_and_the_rest_ingested(spark):
    good = _zip({"stops.txt": "stop_id,stop_name\r\na,A\r\nb,B\r\n", "trips.txt": "trip_id\r\nt1\r\n"})
    # A byte of the stored member is changed on purpose, so that its checksum fails.
    damaged = good.replace(b"a,A", b"a,X")
    files = _archives(spark, good=good, damaged=damaged, broken=b"no archive")
    dest = run_folder(spark, "ingest-test")
    report = ingest.ingest_timetables(spark, files, [dest], dest).collect()
    assert sorted((os.path.basename(r.path), r.member, r.rows_appended) for r in report) == [
        ("damaged.zip", "trips.txt", 1), ("good.zip", "stops.txt", 2), ("good.zip", "trips.txt", 1)
    ]
    bad = read_path_table(spark, f"{dest}/quarantine_archives").collect()
    assert sorted((os.path.basename(r.path), r.member) for r in bad if r.member) == [("damaged.zip", "stops.txt")]
    assert len(bad) == 2
    ingest.ingest_timetables(spark, files, [dest], dest)
    assert read_path_table(spark, f"{dest}/stops.parquet").count() == 2
    assert read_path_table(spark, f"{dest}/quarantine_archives").count() == 2


def test_no_archives_give_no_rows(spark):
    folder = run_folder(spark, "tables")
    spark.createDataFrame([], LISTING).write.parquet(f"{folder}/timetable_files.parquet")
    assert ingest.csv_scan(spark, folder).count() == 0


def test_missing_table_does_not_stop_the_others(spark):
    folder, out = run_folder(spark, "tables"), run_folder(spark, "silver")
    stops = "stop_id string, stop_name string, stop_lat string, stop_lon string, location_type string, " \
            "parent_station string, wheelchair_boarding string, platform_code string, stop_code string, " \
            "_ingested_at timestamp, _source_file string"
    row = ("a", "A", "1.0", "2.0", "0", None, "1", None, None, dt.datetime(2026, 3, 2), "f")
    spark.createDataFrame([row], stops).write.parquet(f"{folder}/stops.parquet")
    with pytest.raises(quality.QualityReportError) as failed:
        silver.quality_report(spark, folder)
    assert {r.table_name for r in failed.value.report.collect()} == {"stops"}
    with pytest.raises(silver.CleaningFailed):
        silver.clean_all(spark, silver._openers(spark, folder), out)
    assert spark.read.parquet(f"{out}/silver/stops").count() == 1
    assert {r.table_name for r in spark.read.parquet(f"{out}/quality_report").collect()} == {"stops"}


def test_new_files_without_bronze_tables(spark):
    folder = run_folder(spark, "tables")
    path = "/landing/gtfs/realtime/run_id=20260302_010000/fetched_at=20260302_010000/a.pb"
    spark.createDataFrame([(path, None, 1, None)], LISTING).write.parquet(f"{folder}/feed_files.parquet")
    assert [r.path for r in ingest.new_files(spark, folder).collect()] == [path]


def test_quarantine_takes_rows_with_a_new_column(spark):
    path = f"{run_folder(spark, 'quarantine')}/t"
    old, new = spark.createDataFrame([("a",)], "id string"), spark.createDataFrame([("a", None), ("a", "x")], "id string, extra string")
    assert quarantine_append(spark, old, path) == 1
    assert quarantine_append(spark, new, path) == 1
    assert quarantine_append(spark, new, path) == 0
    assert quarantine_append(spark, old, path) == 0


def test_a_quarantine_compares_rows_of_the_same_days(spark):
    path = f"{run_folder(spark, 'quarantine')}/t"
    days = [dt.datetime(2026, 3, d, 12) for d in (2, 3)]
    schema = "a string, b string, v double, _ingested_at timestamp"
    rows = [("x", None, 1.0, days[0]), (None, "x", 1.0, days[0]), ("x", None, float("nan"), days[0]), ("x", None, 1.0, days[1]), ("x", None, 1.0, None)]
    assert quarantine_append(spark, spark.createDataFrame(rows + rows[:2], schema), path) == 5
    assert quarantine_append(spark, spark.createDataFrame(rows[3:], schema), path) == 0
    # A damaged file of another day does no harm, since it is not read.
    for base, _, names in os.walk(path):
        for name in names:
            if "_day=2026-03-03" in base and name.endswith(".parquet"):
                with open(os.path.join(base, name), "r+b") as file:
                    file.seek(4)
                    file.write(b"\xff" * 200)
    assert quarantine_append(spark, spark.createDataFrame([*rows[:3], ("y", None, 1.0, days[0])], schema), path) == 1


def test_huge_clock_is_null(spark):
    df = spark.createDataFrame([("9999999999999999:00:00",), ("25:10:00",)], "t string")
    assert [r[0] for r in df.select(service_time_seconds("t")).collect()] == [None, 90600]


def test_late_ingested_snapshot_is_no_gap(spark):
    file = "/gtfs/vehiclepos/run_id={0}/fetched_at={0}/v.pb"
    rows = [
        ("v", 100, file.format("20260302_100000"), dt.datetime(2026, 3, 3, 9)),  # ingested last
        ("v", 200, file.format("20260302_100500"), dt.datetime(2026, 3, 2, 11)),
        ("v", 200, file.format("20260302_101000"), dt.datetime(2026, 3, 2, 11)),  # has not moved on
    ]
    df = spark.createDataFrame(rows, "vehicle_id string, vehicle_timestamp long, _source_file string, _ingested_at timestamp")
    found = reports.vehicle_position_gaps(df).collect()
    assert [r.snapshot_file for r in found] == [file.format("20260302_101000")]


def test_stream_records_a_damaged_snapshot_once(spark, tmp_path):
    # Made up for this test: a snapshot that is no feed message.
    landed = tmp_path / "landing/gtfs/realtime/run_id=20260401_000000/fetched_at=20260401_000000"
    landed.mkdir(parents=True)
    (landed / "data.pb").write_bytes(b"\xff\xff")
    sink = str(tmp_path / "bronze")
    for _ in range(2):
        start_feed_stream(spark, str(tmp_path / "landing"), sink, str(tmp_path / "log")).awaitTermination()
    row, = spark.read.parquet(f"{sink}/quarantine_files").collect()
    assert row.feed == "realtime" and row.path.endswith("data.pb") and row.error
