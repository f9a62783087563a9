"""The incremental refresh equals a full rebuild and writes only what new files change."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from punctual.operators import features, punctuality
from punctual.operators.cleaning import cleaned
from punctual.operators.storage import read_path_table, replace_partitions
from punctual.plans import ingest, lake
from punctual.session import run_folder, shared_folder
from punctual.settings import BRONZE_TABLES, RULES
from tests.conftest import data_dir

CLOCK = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)


def _rows(df):
    # Compared as text, so that NaN equals itself.
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def _files(folder):
    return {
        os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
        for base, _, names in os.walk(folder) for name in names
    }


def _land(folder, key, content):
    target = os.path.join(folder, key)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as out:
        out.write(content)


def _assert_equals_rebuild(spark, store):
    bronze = {n: spark.read.option("mergeSchema", "true").parquet(f"{store}/bronze/{n}.parquet") for n in BRONZE_TABLES}
    silver = {n: cleaned(df, RULES[n]) for n, df in bronze.items()}
    for name, df in silver.items():
        assert _rows(lake.silver_table(spark, store, name).select(*df.columns)) == _rows(df), name
    fact = punctuality.on_time_fact(silver["realtime"], silver["stop_times"], silver["routes"]).checkpoint()
    for name, want in (
        (lake.FACT, fact),
        (lake.DAILY, punctuality.route_daily_performance(fact)),
        (lake.FEATURES, features.delay_features(fact)),
    ):
        assert _rows(lake.gold_table(spark, store, name).select(*want.columns)) == _rows(want), name


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lake"))
    for name in BRONZE_TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/bronze/{name}.parquet")
    lake.build(spark, folder, CLOCK - dt.timedelta(days=1))
    return folder


def test_refresh_equals_rebuild_and_repeats_nothing(spark, store, tmp_path):
    _assert_equals_rebuild(spark, store)
    landing = str(tmp_path / "landing")
    assert lake.refresh(spark, landing, store, CLOCK) == {}  # nothing landed yet

    for table in ("feed_files", "timetable_files"):
        for r in spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").collect():
            _land(landing, r.path[r.path.index("gtfs/"):], bytes(r.content))
    # Made up for this test: a snapshot and an archive that cannot be read.
    _land(landing, "gtfs/realtime/run_id=20260401_000000/fetched_at=20260401_000000/data.pb", b"\xff\xff")
    _land(landing, "gtfs/schedule_archive/run_id=20260401_000000/timetable.zip", b"no archive")
    before = _files(f"{store}/gold")
    counts = lake.refresh(spark, landing, store, CLOCK)
    assert counts["realtime"] > 0 and counts["stop_times"] > 0
    _assert_equals_rebuild(spark, store)
    after = _files(f"{store}/gold")
    kept = [f for f in before if after.get(f) == before[f] and "service_date=" in f and f.endswith(".parquet")]
    assert kept  # service dates that nothing changed were not written

    everything = _files(store)
    assert lake.refresh(spark, landing, store, CLOCK + dt.timedelta(hours=1)) == {}
    assert _files(store) == everything
    damaged = spark.read.parquet(f"{store}/bronze/quarantine_files").filter(F.col("path").contains("20260401"))
    assert damaged.count() == 1
    assert spark.read.parquet(f"{store}/bronze/quarantine_archives").filter("member IS NULL").count() == 1


def test_the_fact_leaves_the_stored_timetable_in_place(spark, store):
    times = lake.timetable(spark, store)
    want = lake.silver_table(spark, store, "stop_times").select(*times.columns)
    assert _rows(times) == _rows(want)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        silver = [lake.silver_table(spark, store, name) for name in ("realtime", "routes")]
        plans = []
        for stop_times in (times, want):
            fact = punctuality.on_time_fact(silver[0], stop_times, silver[1])
            plans.append(fact._jdf.queryExecution().executedPlan().toString())
        # Every "Exchange" of the timetable's rows hashes its columns, there called _jt and _js.
        assert [plan.count("Exchange hashpartitioning(_jt") for plan in plans] == [0, 1]
        assert [plan.count("Exchange hashpartitioning(_ut") for plan in plans] == [1, 1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_run_that_broke_off_is_completed_by_the_next(spark, store, tmp_path, monkeypatch):
    clock = CLOCK + dt.timedelta(days=1)
    # Made up for this test: the oldest trip updates arrive again, a day later.
    newest = spark.read.parquet(f"{store}/bronze/realtime.parquet").orderBy("_ingested_at", "entity_id").limit(3)
    late = newest.withColumns({"_ingested_at": F.lit(clock).cast("timestamp"), "_source_file": F.lit("late")})
    late.checkpoint().write.mode("append").parquet(f"{store}/bronze/realtime.parquet")
    lake._log(spark, store, clock, "began")
    whole = lake._update_gold

    def broken(*args):
        raise RuntimeError("lost")

    monkeypatch.setattr(lake, "_update_gold", broken)
    with pytest.raises(RuntimeError, match="lost"):
        lake.refresh(spark, str(tmp_path), store, clock + dt.timedelta(hours=1))
    monkeypatch.setattr(lake, "_update_gold", whole)
    lake.refresh(spark, str(tmp_path), store, clock + dt.timedelta(hours=2))
    _assert_equals_rebuild(spark, store)
    assert lake.refresh(spark, str(tmp_path), store, clock + dt.timedelta(hours=3)) == {}


def _snapshots(landing, day, contents):
    for i, content in enumerate(contents):
        stamp = f"{day}_{i:02}0000"
        _land(landing, f"gtfs/realtime/run_id={stamp}/fetched_at={stamp}/data.pb", content)


def test_later_listings_leave_out_old_run_folders(spark, tmp_path, monkeypatch):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "lake")
    found = spark.read.parquet(f"{data_dir('sf0.001')}/feed_files.parquet").filter("path LIKE '%/realtime/%'")
    content = bytes(found.orderBy("path").first().content)
    _snapshots(landing, "20260101", [content])
    n = lake.refresh(spark, landing, store, CLOCK)["realtime"]  # the first run lists everything
    _snapshots(landing, "20260102", [content])
    _snapshots(landing, "20260401", [content])
    read = []
    whole = lake.list_landing
    monkeypatch.setattr(lake, "list_landing", lambda *args: read.append(whole(*args)) or read[-1])
    assert lake.refresh(spark, landing, store, CLOCK + dt.timedelta(hours=1)) == {"realtime": n}
    assert [r.path.split("run_id=")[1][:8] for r in read[0].collect()] == ["20260401"]
    assert lake.refresh(spark, landing, store, CLOCK + dt.timedelta(hours=2), None) == {"realtime": n}


def test_partitions_from_a_checkpoint_are_not_stored_aside_again(spark):
    shared_folder(spark)
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    path = run_folder(spark, "partitions")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "n int, day string").checkpoint()
    before = set(os.listdir(kept))
    replace_partitions(rows, path, "day", {"a", "b", "c", "d"}, staged=True)
    assert set(os.listdir(kept)) == before
    assert _rows(read_path_table(spark, path)) == _rows(rows)


def test_archives_of_bronze_rows_are_read_once_per_file(spark, capsys):
    folder = run_folder(spark, "seen")
    source = "abfss://a@b/gtfs/schedule/run_id=1/google_transit.zip/stops.txt"
    for table in ("stops", "routes"):
        spark.createDataFrame([(source,)] * 3, "_source_file string").write.parquet(f"{folder}/{table}.parquet")
    files = spark.createDataFrame([(f"/landing/gtfs/schedule/run_id={i}/google_transit.zip",) for i in (1, 2)], "path string")
    new = ingest.unseen_archives(spark, files, [folder])
    assert [r.path for r in new.collect()] == ["/landing/gtfs/schedule/run_id=2/google_transit.zip"]
    new.explain(True)
    assert "Aggregate [_source_file" in capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
