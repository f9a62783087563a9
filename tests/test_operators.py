"""Edge cases of the operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import io
import json
import re
import zipfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from punctual.functions import clock
from punctual.functions.numbers import as_number
from punctual.functions.updates import explode_stop_updates
from punctual.models.training import NotEnoughRows, accuracy, chronological_split, holdout_size
from punctual.operators import connections, features, punctuality, quality
from punctual.operators.dedupe import dedupe_latest
from punctual.operators.storage import quarantine_append, read_path_table
from punctual.session import run_folder
from punctual.settings import RULES
from punctual.sources import archives

UTC = dt.timezone.utc


def test_service_clock(spark):
    df = spark.createDataFrame(
        [("25:10:00",), ("8:05:00",), ("08:05",), (None,), (" 07:00:30",), ("x:00:00",)],
        "t string",
    )
    secs = clock.service_time_seconds("t")
    got = df.select("t", secs.alias("s"), clock.hour_of_day(secs).alias("h")).collect()
    assert [(r.s, r.h) for r in got] == [
        (90600, 1), (29100, 8), (None, None), (None, None), (25230, 7), (None, None)
    ]


def test_dates_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2026, 3, 3, 1, 30, tzinfo=UTC)
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(
            clock.service_date("ts").alias("d")
        ).first()
        assert row.d == dt.date(2026, 3, 3)
        e = spark.createDataFrame([(dt.date(2026, 3, 2),)], "d date").select(
            clock.event_epoch("d", F.lit(60)).alias("e"), clock.day_of_week("d").alias("w")
        ).first()
        assert e.e == int(dt.datetime(2026, 3, 2, tzinfo=UTC).timestamp()) + 60
        assert e.w == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers_read_leniently(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (" 01 ",), ("x",), (None,), ("1d",)], "v string")
    assert [r[0] for r in df.select(as_number("v")).collect()] == [1.0, 1.0, 1.0, None, None, None]


def test_on_time_flag_bounds(spark):
    df = spark.createDataFrame([(-301,), (-300,), (0,), (300,), (301,), (None,)], "d int")
    got = [r[0] for r in df.select(punctuality.on_time_flag("d")).collect()]
    assert got == [False, True, True, True, False, None]


def test_explode_keeps_empty_and_bad_arrays(spark):
    rows = [
        ("a", json.dumps([{"stopId": "s1", "arrival": {"delay": 5}}, {"departure": {"delay": 1}}])),
        ("b", "[]"),
        ("c", None),
        ("d", "[not json"),
    ]
    df = spark.createDataFrame(rows, "entity_id string, stop_time_updates_json string")
    got = sorted((tuple(r) for r in explode_stop_updates(df, ["entity_id"]).collect()), key=repr)
    want = [("a", "s1", 5), ("a", None, None), ("b", None, None), ("c", None, None),
            ("d", None, None)]
    assert got == sorted(want, key=repr)


def test_route_daily_example(spark):
    fact = spark.createDataFrame(
        [(dt.date(2026, 3, 2), "T1", "s", d, None if d is None else abs(d) <= 300)
         for d in (0, 600, None)],
        "service_date date, route_short_name string, stop_id string, "
        "actual_delay_seconds int, on_time boolean",
    )
    r = punctuality.route_daily_performance(fact).first()
    assert (r.total_stop_number, r.stop_on_time, r.pct_on_time, r.avg_delay_sec, r.max_delay_sec) == (
        3, 1, 50.0, 300.0, 600
    )
    dash = punctuality.route_dashboard(
        spark.createDataFrame([("T1", 80.0), ("T1", 90.0), ("T2", None)],
                              "route_short_name string, pct_on_time double")
    )
    assert sorted(tuple(x) for x in dash.collect()) == [("T1", 170.0, 2), ("T2", None, 1)]


def _brute_trailing(rows, span):
    out = []
    for route, e, d, f in rows:
        if e is None:
            out.append((None, None))
            continue
        win = [(d2, f2) for r2, e2, d2, f2 in rows if r2 == route and e2 is not None
               and e - span <= e2 <= e - 1]
        ds = [x for x, _ in win if x is not None]
        fs = [1.0 if y else 0.0 for _, y in win if y is not None]
        out.append((sum(ds) / len(ds) if ds else None, sum(fs) / len(fs) if fs else None))
    return out


def test_trailing_figures_match_brute_force(spark):
    span = 10800
    rows = [("R", 0, 10, True), ("R", 0, 20, False), ("R", 10800, 60, True), ("R", 10801, 0, None),
            ("R", None, 5, True), ("Q", 21600, 7, True), ("Q", 21601, None, False),
            ("Q", 32400, 1, True), ("R", 10800, None, True), ("Q", 43000, 3, False)]
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "i int, route_id string, event_epoch long, actual_delay_seconds int, on_time boolean",
    )
    got = {r.i: (r.route_avg_delay_recent, r.route_pct_on_time_recent)
           for r in features.trailing_route_figures(df, 3).collect()}
    want = _brute_trailing(rows, span)
    assert [got[i] for i in range(len(rows))] == want
    assert want[:4] == [(None, None), (None, None), (15.0, 0.5), (60.0, 1.0)]


def test_trailing_figures_null_routes_and_repeated_untimed_rows(spark):
    span = 10800
    rows = [(None, 100, 10, True), (None, 200, 30, False), (None, None, 5, True),
            (None, None, 5, True), ("R", 150, 99, True), ("R", None, 1, False),
            (None, 200, 30, False)]
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "i int, route_id string, event_epoch long, actual_delay_seconds int, on_time boolean",
    )
    out = features.trailing_route_figures(df, 3)
    got = {r.i: (r.route_avg_delay_recent, r.route_pct_on_time_recent) for r in out.collect()}
    assert out.count() == len(rows)
    assert [got[i] for i in range(len(rows))] == _brute_trailing(rows, span)
    assert got[1] == (10.0, 1.0)


def test_trailing_figures_are_summed_in_more_tasks_as_rows_grow(spark, capsys):
    assert [features.tasks_for(spark.range(n)) for n in (0, 100_000, 250_000)] == [1, 1, 3]
    rows = [("RQ"[i % 2], i * 1_801, i % 7 * 100, i % 3 == 0) for i in range(80)]
    df = spark.createDataFrame(rows, "route_id string, event_epoch long, actual_delay_seconds int, on_time boolean")
    out = features.trailing_route_figures(df, 3, tasks=3)
    got = [(r.route_avg_delay_recent, r.route_pct_on_time_recent) for r in out.orderBy("event_epoch").collect()]
    assert got == _brute_trailing(rows, 10800)
    out.explain()
    assert re.search(r"hashpartitioning\(_route#\d+, _block#\d+L, 3\)", capsys.readouterr().out)


def test_trailing_figures_take_one_pass_however_long_the_lookback(spark, capsys):
    span = 168 * 3600
    rows = [("R", i * 50_021 - 300_000, i % 7 * 100 if i % 5 else None, i % 3 == 0 if i % 4 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "route_id string, event_epoch long, actual_delay_seconds int, on_time boolean")
    out = features.trailing_route_figures(df, 168)
    got = [(r.route_avg_delay_recent, r.route_pct_on_time_recent) for r in out.orderBy("event_epoch").collect()]
    assert got == _brute_trailing(rows, span)
    out.explain(True)
    # A frame that begins some seconds back is summed anew for every row.
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", capsys.readouterr().out)
    assert frames and set(frames) == {"unboundedpreceding$()"}


def test_connections_are_found_without_pairing_trains_by_time(spark, capsys):
    # Trip updates made up for the test: every minute a train of A arrives and one of B leaves.
    def update(route, i, event, due):
        call = [{"stopId": "s", event: {"time": str(due), "delay": 0}}]
        return f"{route}{i}", route, "v", 100_000, json.dumps(call)

    rows = [update("A", i, "arrival", i * 60) for i in range(40)] + [update("B", i, "departure", i * 60 + 30) for i in range(40)]
    realtime = spark.createDataFrame(
        rows, "trip_id string, route_id string, vehicle_id string, trip_timestamp long, stop_time_updates_json string"
    )
    stops = spark.createDataFrame(
        [("s", "station", dt.datetime(2026, 3, 1), "f")],
        "stop_id string, parent_station string, _ingested_at timestamp, _source_file string",
    )
    found = connections.connection_reliability(realtime, stops)
    # The last two arrivals are too late for any departure.
    assert [tuple(r) for r in found.collect()] == [("station", "A", "B", 38, 38, 1.0, 150.0)]
    found.explain(True)
    joins = re.findall(r"Join .*", capsys.readouterr().out)
    assert joins and not [j for j in joins if "due" in j]


def test_schedule_join_keeps_null_key_and_repeated_updates(spark):
    updates = spark.createDataFrame(
        [("t1", "s1", 5), ("t1", None, 7), ("t1", None, 7), (None, "s1", 9), (None, None, None),
         (None, None, None), ("t1", "s9", 1), ("t2", "s1", 2)],
        "trip_id string, stop_id string, actual_delay_seconds int",
    )
    stop_times = spark.createDataFrame(
        [("t1", "s1", "1", "08:00:00"), ("t2", "s1", "4", "25:10:00"), (None, "s1", "2", "x"),
         ("t1", None, "3", "y")],
        "trip_id string, stop_id string, stop_sequence string, arrival_time string",
    )
    got = sorted((tuple(r) for r in punctuality.join_schedule(updates, stop_times).collect()),
                 key=repr)
    want = sorted([("t1", "s1", 5, "1", "08:00:00"), ("t1", None, 7, None, None),
                   ("t1", None, 7, None, None), (None, "s1", 9, None, None),
                   (None, None, None, None, None), (None, None, None, None, None),
                   ("t1", "s9", 1, None, None), ("t2", "s1", 2, "4", "25:10:00")], key=repr)
    assert got == want


def test_own_delay_never_changes_own_features(spark):
    base = [("R", 100, 10, True), ("R", 200, 500, False), ("R", 300, 30, True)]
    changed = [("R", 100, 10, True), ("R", 200, -5, True), ("R", 300, 30, True)]
    schema = "route_id string, event_epoch long, actual_delay_seconds int, on_time boolean"

    def figures(rows):
        df = spark.createDataFrame(rows, schema)
        return {r.event_epoch: (r.route_avg_delay_recent, r.route_pct_on_time_recent)
                for r in features.trailing_route_figures(df, 3).collect()}

    assert figures(base)[200] == figures(changed)[200]


@pytest.mark.parametrize("n,k", [(2, 1), (9, 1), (10, 2), (37, 7)])
def test_split_sizes_are_exact(spark, n, k):
    rows = [(f"t{i % 3}", str(i % 4), f"s{i}", (i * 7) % 5, i % 2 == 0) for i in range(n)]
    df = spark.createDataFrame(
        rows, "trip_id string, stop_sequence string, stop_id string, event_epoch long, on_time boolean"
    )
    out, train_n, test_n = chronological_split(df, 0.2, partitions=3)
    got = out.collect()
    assert holdout_size(n) == k and (train_n, test_n) == (n - k, k)
    test = [r for r in got if r.is_test]
    train = [r for r in got if not r.is_test]
    assert len(test) == k and len(got) == n
    assert min(r.event_epoch for r in test) >= max(r.event_epoch for r in train)


def test_split_needs_two_rows(spark):
    df = spark.createDataFrame([("t", "1", "s", 1, True)],
                               "trip_id string, stop_sequence string, stop_id string, "
                               "event_epoch long, on_time boolean")
    with pytest.raises(NotEnoughRows):
        chronological_split(df)


def test_dedupe_tie_break_and_null_keys(spark):
    t = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)
    rows = [
        ("a", "1", "x", t, "f1"), ("a", "1", "y", t, "f2"), ("a", "1", "z", t, "f1"),
        (None, "1", "p", t, "f1"), (None, "1", "q", t, "f1"), ("b", "2", None, t, "f1"),
        ("b", "2", "w", t, "f1"),
    ]
    df = spark.createDataFrame(
        rows, "trip_id string, stop_sequence string, v string, _ingested_at timestamp, "
        "_source_file string"
    )
    got = sorted((tuple(r) for r in dedupe_latest(df, ["trip_id", "stop_sequence"]).collect()),
                 key=repr)
    assert {(r[0], r[2]) for r in got} == {(None, "q"), ("a", "y"), ("b", "w")}
    assert len(got) == 3


def test_quality_labels_and_split_cover_every_row(spark):
    rows = [("1", "A", "10", "20", "0", "1"), ("2", None, "10", "20", "0", "1"),
            ("3", "C", "95", "20", "0", "1"), ("4", "D", "10", "20", "x", "1"),
            ("5", "E", " 10 ", "20", "1.0", "2")]
    df = spark.createDataFrame(
        rows, "stop_id string, stop_name string, stop_lat string, stop_lon string, "
        "location_type string, wheelchair_boarding string"
    )
    labelled = {r.stop_id: (r.status, r.failed_rules)
                for r in quality.label_rows(df, RULES["stops"]).collect()}
    assert labelled == {
        "1": ("valid", []), "2": ("invalid", ["not_null:stop_name"]),
        "3": ("invalid", ["range:stop_lat"]), "4": ("undecided", []), "5": ("valid", []),
    }
    valid, rejected = quality.quality_split(df, RULES["stops"])
    assert valid.count() + rejected.count() + 1 == df.count()


def test_check_unique_counts_null_keys_equal(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), (None, None), (None, None)],
                               "trip_id string, stop_sequence string")
    assert quality.check_unique(df, ["trip_id", "stop_sequence"]).first().duplicates == 2


def test_quarantine_append_is_idempotent(spark):
    path = run_folder(spark, "quarantine-test")
    rows = spark.createDataFrame([("a", None, ["range:x"]), ("b", 1.0, ["range:x"])],
                                 "id string, v double, failed_rules array<string>")
    assert quarantine_append(spark, rows, path) == 2
    assert quarantine_append(spark, rows, path) == 0
    assert read_path_table(spark, path).count() == 2


def test_archive_extract_and_csv_by_header(spark):
    def archive(members: dict[str, str]) -> bytearray:
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for name, text in members.items():
                zf.writestr(name, text)
        return bytearray(buf.getvalue())

    a = archive({"stops.txt": 'stop_id,stop_name\r\n1,"A ""big"" one"\r\n2,\r\n',
                 "agency.txt": "agency_id\r\nX\r\n"})
    b = archive({"stops.txt": "stop_name,stop_id,platform_code\r\n B ,3,2\r\n"})
    files = spark.createDataFrame(
        [("/l/gtfs/schedule_archive/run_id=1/timetable.zip", a),
         ("/l/gtfs/schedule_archive/run_id=2/timetable.zip", b)],
        "path string, content binary",
    )
    out = run_folder(spark, "extract-test")
    members = archives.extract_members(files, out)
    assert sorted((r.member, r.n_lines) for r in members.collect()) == [("stops.txt", 2), ("stops.txt", 3)]
    columns = archives.column_names(members)["stops.txt"]
    assert sorted(columns) == ["platform_code", "stop_id", "stop_name"]
    rows = archives.member_rows(members, columns)
    got = sorted((r.stop_id, r.stop_name, r.platform_code, r._path.split("/")[-2])
                 for r in rows.collect())
    assert got == [("1", 'A "big" one', None, "run_id=1"), ("2", None, None, "run_id=1"),
                   ("3", " B ", "2", "run_id=2")]


def test_accuracy_accepts_any_transformer(spark):
    from pyspark.ml.feature import SQLTransformer

    rule = SQLTransformer(statement="SELECT *, CAST(x >= 0.5 AS DOUBLE) AS prediction FROM __THIS__")
    df = spark.createDataFrame([Row(x=0.9, on_time=True), Row(x=0.1, on_time=True),
                                Row(x=0.2, on_time=False)])
    r = accuracy(rule, df).first()
    assert r.rows_evaluated == 3 and abs(r.accuracy - 2 / 3) < 1e-12
    assert accuracy(rule, df.limit(0)).first().accuracy is None
