"""Drift checks, the model registry, champion / challenger, evolving tables and streams.

Every input is built here from a few made-up rows; models are SQL rules or
small forests, so each check states its expected outcome exactly.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from punctual.models import training
from punctual.models.monitoring import (
    accuracy_drift,
    calibration_table,
    champion_challenger,
    retrain_on_drift,
)
from punctual.models.registry import Champion, ModelRegistry
from punctual.operators.dedupe import dedupe_latest
from punctual.operators.storage import append_evolving, overwrite_snapshot, read_path_table
from punctual.session import run_folder
from punctual.streaming import latest_state

UTC = dt.timezone.utc

FEATURES = (
    "trip_id string, route_id string, stop_id string, stop_sequence string, "
    "service_date date, event_epoch long, hour_of_day int, day_of_week int, "
    "route_avg_delay_recent double, route_pct_on_time_recent double, "
    "actual_delay_seconds long, on_time boolean"
)

# Predicts on time exactly when the route's recent on-time share is at least half.
SHARE_RULE = (
    "SELECT *, CAST(route_pct_on_time_recent >= 0.5 AS DOUBLE) AS prediction FROM __THIS__"
)


def feature_rows(spark, rows):
    """Feature rows from (day, share, on_time) triples, one trip stop each."""
    out = []
    for i, (day, share, on_time) in enumerate(rows):
        d = dt.date(2026, 3, day)
        epoch = int(dt.datetime(2026, 3, day, tzinfo=UTC).timestamp()) + 3600 * (i % 20)
        delay = 30 if on_time else 900
        out.append((f"t{i}", "r1", f"s{i}", str(i), d, epoch, i % 24, 2, 10.0, share,
                    delay, on_time))
    return spark.createDataFrame(out, FEATURES)


def test_drift_window_strict_threshold_and_empty_window(spark):
    rows = [
        (27, 0.9, False),   # before the window
        (28, 0.9, True), (28, 0.9, False), (29, 0.1, False), (29, 0.1, True),
        (29, None, True),   # incomplete features, not evaluated
        (30, 0.1, True),    # the as-of day itself is not completed
    ]
    feats = feature_rows(spark, rows)
    at = dt.datetime(2026, 3, 30, 18, tzinfo=UTC)
    drift = accuracy_drift(feats, SQLTransformer(statement=SHARE_RULE), Champion("1", 0.75),
                           as_of="2026-03-30", checked_at=at).first()
    assert drift.rows_evaluated == 4
    assert drift.current_accuracy == 0.5
    assert drift.accuracy_drop == 0.25 and drift.drift_detected
    assert drift.checked_at.replace(tzinfo=UTC) == at

    small = accuracy_drift(feats, SQLTransformer(statement=SHARE_RULE), Champion("1", 0.5),
                           as_of="2026-03-30").first()
    assert small.accuracy_drop == 0.0 and not small.drift_detected

    empty = accuracy_drift(feats, SQLTransformer(statement=SHARE_RULE), Champion("1", 0.75),
                           as_of="2026-01-01").first()
    assert empty.rows_evaluated == 0
    assert empty.current_accuracy is None and empty.accuracy_drop is None
    assert empty.drift_detected is False


def test_registry_versions_and_alias_moves(spark):
    reg = ModelRegistry(spark, run_folder(spark, "registry"))
    assert reg.champion() is None and reg.next_version() == "1"
    rule = SQLTransformer(statement=SHARE_RULE)
    first = reg.record_run(rule, "rule", None, None, 8, 2, 0.6, ["route_pct_on_time_recent"])
    second = reg.record_run(rule, "rule", None, None, 8, 2, 0.7, ["route_pct_on_time_recent"])
    assert (first["model_version"], second["model_version"]) == ("1", "2")
    reg.set_alias("2")
    reg.set_alias("1")
    assert reg.champion() == Champion("1", 0.6)
    assert reg.runs().count() == 2
    scored = reg.load("1").transform(feature_rows(spark, [(28, 0.9, True)]))
    assert scored.first().prediction == 1.0


def _learnable_features(spark, n=40):
    """Rows whose label follows the share feature, spread over several days."""
    rows = []
    for i in range(n):
        share = (i % 10) / 10.0
        rows.append((20 + i % 10, share, share >= 0.5))
    return feature_rows(spark, rows)


# Made-up champions that ignore the features and read the label directly.
ALWAYS_WRONG = "SELECT *, CAST(NOT on_time AS DOUBLE) AS prediction FROM __THIS__"
ALWAYS_RIGHT = "SELECT *, CAST(on_time AS DOUBLE) AS prediction FROM __THIS__"


def registry_with_champion(spark, statement):
    reg = ModelRegistry(spark, run_folder(spark, "registry"))
    reg.record_run(SQLTransformer(statement=statement), "rule", None, None, 0, 0, 1.0,
                   ["on_time"])
    reg.set_alias("1")
    return reg


def test_retrain_on_drift_promotes_a_better_challenger(spark):
    reg = registry_with_champion(spark, ALWAYS_WRONG)
    feats = _learnable_features(spark)
    log_path = f"{run_folder(spark, 'drift')}/log"
    checked = retrain_on_drift(reg, feats, as_of="2026-03-30", log_path=log_path,
                               retrain=False).first()
    assert checked.drift_detected and checked.current_accuracy == 0.0
    assert checked.retrained is False and checked.challenger_version is None

    outcome = retrain_on_drift(reg, feats, as_of="2026-03-30", log_path=log_path).first()
    assert outcome.retrained and outcome.promoted and outcome.challenger_version == "2"
    assert outcome.challenger_accuracy > 0.0
    assert reg.champion().version == "2" and reg.runs().count() == 2
    log = read_path_table(spark, log_path)
    assert log.count() == 2 and len(log.columns) == 11


def test_no_drift_means_no_retrain(spark):
    reg = registry_with_champion(spark, ALWAYS_RIGHT)
    row = retrain_on_drift(reg, _learnable_features(spark), as_of="2026-03-30").first()
    assert row.current_accuracy == 1.0 and row.drift_detected is False
    assert row.retrained is False and row.promoted is False
    assert reg.runs().count() == 1


def test_challenger_must_be_strictly_better(spark):
    reg = registry_with_champion(spark, ALWAYS_RIGHT)
    result = champion_challenger(reg, _learnable_features(spark), reg.load("1"), reg.champion())
    assert result["champion_accuracy"] == 1.0 and result["promoted"] is False
    assert result["challenger_version"] == "2" and reg.runs().count() == 2
    assert reg.champion().version == "1"


def _brute_calibration(rows, buckets):
    groups = {}
    for p, label in rows:
        if p is None or label is None:
            continue
        b = min(math.floor(p * buckets), buckets - 1)
        groups.setdefault(b, []).append((p, 1.0 if label else 0.0))
    out = {}
    for b, items in groups.items():
        mean_p = sum(p for p, _ in items) / len(items)
        share = sum(y for _, y in items) / len(items)
        out[b] = (b / buckets, (b + 1) / buckets, len(items), mean_p, share, mean_p - share)
    return out


def test_calibration_matches_brute_force(spark):
    rows = [(0.0, False), (0.05, True), (0.3, True), (0.3, False), (0.29999, True), (0.7, True),
            (0.95, True), (1.0, False), (1.0, True), (None, True), (0.5, None), (0.5, False)]
    df = spark.createDataFrame(rows, "probability_on_time double, on_time boolean")
    for buckets in (10, 3, 1):
        got = {r.bucket: (r.lower, r.upper, r.rows, r.mean_predicted, r.observed_on_time, r.gap)
               for r in calibration_table(df, buckets).collect()}
        want = _brute_calibration(rows, buckets)
        assert got.keys() == want.keys()
        for b, w in want.items():
            assert got[b][2] == w[2]
            assert all(abs(g - x) < 1e-12 for g, x in zip(got[b], w))
    assert calibration_table(df.limit(0)).count() == 0


def test_append_evolving_and_overwrite_snapshot(spark):
    path = f"{run_folder(spark, 'tables')}/t"
    append_evolving(spark.createDataFrame([("1", "a")], "id string, v string"), path)
    append_evolving(spark.createDataFrame([("2", "b", 7)], "id string, v string, extra int"),
                    path)
    got = sorted(tuple(r) for r in read_path_table(spark, path).select("id", "v", "extra")
                 .collect())
    assert got == [("1", "a", None), ("2", "b", 7)]
    overwrite_snapshot(spark.createDataFrame([(3.5,)], "w double"), path)
    table = read_path_table(spark, path)
    assert table.columns == ["w"] and [tuple(r) for r in table.collect()] == [(3.5,)]


def test_streamed_latest_state_equals_batch_dedupe(spark):
    schema = ("entity_id string, delay long, _ingested_at timestamp, "
              "_source_file string, batch int")
    t1 = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)
    t2 = dt.datetime(2026, 3, 2, 11, tzinfo=UTC)
    first = [("e1", 10, t1, "f1"), ("e2", 20, t1, "f1"), ("e2", 21, t1, "f2"),
             ("e3", 5, t1, "f1"), ("e3", 5, t1, "f1"), (None, 1, t1, "f1")]
    second = [("e1", 11, t2, "f3"), ("e4", 40, t2, "f3"), ("e2", 19, t1, "f0"),
              (None, 2, t2, "f3")]
    out = run_folder(spark, "stream")
    src, state, ckpt = f"{out}/source", f"{out}/state", f"{out}/checkpoint"
    row_schema = "entity_id string, delay long, _ingested_at timestamp, _source_file string"
    stream_schema = spark.createDataFrame([], schema).schema
    for n, rows in ((1, first), (2, second)):
        spark.createDataFrame(rows, row_schema).write.parquet(f"{src}/batch={n}")
        # The restart takes its files one per micro-batch, the first start all at once.
        latest_state.start_latest_state(
            spark, src, stream_schema, ["entity_id"], state, ckpt,
            max_files_per_trigger=None if n == 1 else 1,
        ).awaitTermination()
    got = latest_state.current_state(spark, state, ["entity_id"]).drop("batch")
    every = spark.read.parquet(src).drop("batch")
    want = dedupe_latest(every, ["entity_id"])
    assert got.count() == 5
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
    assert got.filter(F.col("entity_id") == "e1").first().delay == 11
    assert got.filter(F.col("entity_id") == "e2").first().delay == 21


def test_snapshots_bound_what_reading_the_state_costs(spark):
    row_schema = "entity_id string, delay long, _ingested_at timestamp, _source_file string"
    out = run_folder(spark, "stream")
    src, state, ckpt = f"{out}/source", f"{out}/state", f"{out}/checkpoint"
    for n in range(7):
        at = dt.datetime(2026, 3, 2, 10 + n, tzinfo=UTC)
        rows = [(f"e{i}", 10 * n + i, at, f"f{n}") for i in range(n, n + 4)]
        spark.createDataFrame(rows, row_schema).coalesce(1).write.parquet(f"{src}/batch={n}")
        if n in (2, 6):  # started twice
            latest_state.start_latest_state(
                spark, src, spark.read.parquet(src).schema, ["entity_id"], state, ckpt, max_files_per_trigger=1, period=2
            ).awaitTermination()
    got = latest_state.current_state(spark, state, ["entity_id"])
    want = dedupe_latest(spark.read.parquet(src), ["entity_id"]).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    read = {part for file in got.inputFiles() for part in file.split("/") if part.startswith(("period=", "batch_id="))}
    assert read == {"period=3", "batch_id=6"}


def test_runs_at_the_same_time_get_versions_of_their_own(spark):
    from concurrent.futures import ThreadPoolExecutor

    registry = ModelRegistry(spark, f"{run_folder(spark, 'registry')}/r")
    with ThreadPoolExecutor(8) as pool:
        versions = list(pool.map(lambda _: registry.claim_version(), range(8)))
        list(pool.map(registry.set_alias, versions))
    assert sorted(versions) == [str(n) for n in range(1, 9)]
    assert registry.aliases().select("seq").distinct().count() == 8


def delays(spark, n):
    """Training rows whose trips are late where the route's recent delay is long, but for one in ten."""
    delay = F.xxhash64("id") % 100_000 / 100
    late = (delay > 300) != (F.col("id") % 10 == 0)
    return spark.range(n).select(
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
        (F.col("id") % 7 + 1).cast("int").alias("day_of_week"),
        delay.alias("route_avg_delay_recent"),
        F.lit(0.5).alias("route_pct_on_time_recent"),
        (~late).alias("on_time"),
    )


def test_a_forest_keeps_its_size_in_rows_but_learns_from_all(spark):
    rows = delays(spark, 60_000)
    merged, bins = training.merge_alike(rows, 60_000, 500)
    got = merged.groupBy("on_time").agg(F.sum("weight").alias("n"), F.max("weight").alias("most")).collect()
    assert {r.on_time: r.n for r in got} == {r.on_time: r["count"] for r in rows.groupBy("on_time").count().collect()}
    assert max(r.most for r in got) <= 120
    combinations = bins.transform(rows).select("hour_of_day", "day_of_week", "route_avg_delay_recent_bin", "on_time")
    assert merged.count() <= 500 + combinations.distinct().count()

    for merge_above in (500, 60_000):  # merged, and as they are
        model = training.fit_forest(rows, merge_above=merge_above, num_trees=10)
        scored = training.with_predictions(model, rows)
        assert scored.columns == [*rows.columns, "probability_on_time", "predicted_on_time"]
        assert scored.filter("predicted_on_time = on_time").count() > 0.87 * 60_000


def test_tasks_of_the_time_split_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_TASK", 100)
    rows = spark.range(2_000).select(
        F.col("id").alias("event_epoch"), *[F.col("id").cast("string").alias(c) for c in ("trip_id", "stop_sequence", "stop_id")]
    )
    split, _, _ = training.chronological_split(rows)
    sizes = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 300
