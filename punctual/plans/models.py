"""Model jobs: training, run records, the champion, scoring and drift checks.

The feature table is written once per job to the shared folder and read
back, so the split, the fit and the evaluations scan stored rows instead of
recomputing the fact. The registry of each job run lives in its own folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from punctual.models import monitoring
from punctual.models.backtest import backtest
from punctual.models.registry import ModelRegistry
from punctual.models.training import (
    NotEnoughRows,
    chronological_split,
    fit_forest,
    with_predictions,
)
from punctual.operators.features import training_rows
from punctual.operators.storage import overwrite_snapshot, publish_table, read_path_table
from punctual.plans.common import scratch
from punctual.plans.gold import feature_rows, stored_fact, stored_features, utc

AS_OF = "2026-03-30"
CLOCK = "2026-03-30 18:00:00"


def registry_for(spark: SparkSession, name: str) -> tuple[ModelRegistry, str]:
    """A fresh registry folder for one job run, and the run folder."""
    out = scratch(spark, name)
    return ModelRegistry(spark, f"{out}/registry"), out


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on the training rows; predictions for the test rows."""
    usable = training_rows(stored_features(spark, tables_dir))
    split, _, _ = chronological_split(usable)
    model = fit_forest(split.filter(~F.col("is_test")))
    test = split.filter(F.col("is_test"))
    return with_predictions(model, test).select(
        "trip_id", "stop_id", "stop_sequence", "event_epoch", "on_time",
        "predicted_on_time", "probability_on_time",
    )


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of the forest on its held-out rows, in ten probability buckets.

    The forest is fitted on the earlier rows of the time split and scored on
    the latest fifth, so each bucket compares predictions with outcomes the
    model never saw.
    """
    usable = training_rows(stored_features(spark, tables_dir))
    split, _, _ = chronological_split(usable)
    model = fit_forest(split.filter(~F.col("is_test")))
    scored = with_predictions(model, split.filter(F.col("is_test")))
    return monitoring.calibration_table(scored)


def model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly accuracy of the forest with trailing figures over 3 hours and over a week."""
    return backtest(stored_fact(spark, tables_dir), lookbacks=(3, 168))


def model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train once and return the runs table: one row for the recorded run."""
    registry, _ = registry_for(spark, "model_runs")
    monitoring.train_and_register(registry, stored_features(spark, tables_dir), promote=False)
    return registry.runs().drop("created_at")


def train_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual training: split, fit, record the version and make it champion."""
    registry, _ = registry_for(spark, "train_delay_model")
    run = monitoring.train_and_register(registry, stored_features(spark, tables_dir))
    return spark.createDataFrame(
        [(run["model_version"], run["model_type"], run["num_trees"], run["train_rows"],
          run["test_rows"], run["accuracy"], run["promoted"])],
        "model_version string, model_type string, num_trees int, train_rows long, "
        "test_rows long, accuracy double, promoted boolean",
    )


def champion_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a champion, then resolve the alias: version and baseline accuracy."""
    registry, _ = registry_for(spark, "champion_version")
    monitoring.train_and_register(registry, stored_features(spark, tables_dir))
    return registry.champion_table()


def scoring_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers and complete features of the latest service day."""
    return monitoring.scoring_set(feature_rows(spark, tables_dir))


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the latest day with a freshly trained champion; overwrite predictions."""
    registry, out = registry_for(spark, "batch_score")
    features = stored_features(spark, tables_dir)
    monitoring.train_and_register(registry, features)
    return score_latest_day(registry, features, f"{out}/predicted_delay", utc(CLOCK))


def score_latest_day(registry: ModelRegistry, features: DataFrame, path: str, scored_at):
    """Score the scoring set with the champion and overwrite the predictions table.

    Without a champion or without rows nothing is written and the result is
    empty.
    """
    spark = features.sparkSession
    empty = spark.createDataFrame(
        [],
        "trip_id string, route_id string, stop_id string, stop_sequence string, "
        "service_date date, predicted_on_time boolean, predicted_probability double, "
        "model_version string, scored_at timestamp",
    )
    champion = registry.champion()
    if champion is None:
        return empty
    rows = monitoring.scoring_set(features)
    if rows.isEmpty():
        return empty
    scored = monitoring.batch_score(rows, registry.load(champion.version), champion.version,
                                    scored_at)
    overwrite_snapshot(scored, path)
    return read_path_table(spark, path)


def daily_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift check of a freshly trained champion, appended to the drift log."""
    registry, out = registry_for(spark, "daily_drift_check")
    features = stored_features(spark, tables_dir)
    monitoring.train_and_register(registry, features)
    return monitoring.retrain_on_drift(
        registry, features, AS_OF, checked_at=utc(CLOCK),
        log_path=f"{out}/model_drift_metrics", retrain=False,
    )


def retrain_on_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift check that retrains and may promote a challenger when drift is found."""
    registry, out = registry_for(spark, "retrain_on_drift")
    features = stored_features(spark, tables_dir)
    monitoring.train_and_register(registry, features)
    return monitoring.retrain_on_drift(
        registry, features, AS_OF, checked_at=utc(CLOCK), log_path=f"{out}/model_drift_metrics"
    )


def drift_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drift log after a daily check and a retrain decision: two 11-column rows."""
    registry, out = registry_for(spark, "drift_log")
    features = stored_features(spark, tables_dir)
    monitoring.train_and_register(registry, features)
    log = f"{out}/model_drift_metrics"
    monitoring.retrain_on_drift(registry, features, AS_OF, checked_at=utc(CLOCK), log_path=log,
                                retrain=False)
    monitoring.retrain_on_drift(registry, features, AS_OF, checked_at=utc(CLOCK), log_path=log)
    return read_path_table(spark, log)


def feature_drift(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How the latest completed days spread over the training rows' deciles, per feature."""
    features = stored_features(spark, tables_dir)
    usable = training_rows(features)
    try:
        split, _, _ = chronological_split(usable)
        training = split.filter(~F.col("is_test"))
    except NotEnoughRows:
        training = usable.limit(0)
    return monitoring.feature_drift(training, monitoring.evaluation_rows(features, as_of))


DAILY_RUN_SCHEMA = StructType(
    [
        *monitoring.DRIFT_LOG_SCHEMA.fields[:7],
        StructField("scored_date", DateType()),
        StructField("rows_scored", LongType()),
        StructField("rows_predicted_on_time", LongType()),
    ]
)


def daily_model_run(
    registry: ModelRegistry,
    features: DataFrame,
    schema: str,
    as_of: dt.date | None = None,
    clock: dt.datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Score the latest day and check drift with the registry's current champion.

    Trains nothing. The run sees feature rows up to ``as_of`` (today in UTC by
    default), so a past day can be run again. It overwrites ``<schema>.predicted_delay``
    with the scores, unless there is no row to score, and appends the check to
    ``<schema>.model_drift_metrics``. ``location`` is where a schema that does not
    exist yet keeps its tables. Returns one row: the check, the latest service
    date, the rows scored and those predicted on time; none without a champion.
    """
    spark = registry.spark
    clock = clock or dt.datetime.now(dt.timezone.utc)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    champion = registry.champion()
    if champion is None:
        return spark.createDataFrame([], DAILY_RUN_SCHEMA)
    model = registry.load(champion.version)
    seen = features.filter(F.col("service_date") <= F.lit(as_of))
    day = seen.agg(F.max("service_date")).first()[0]
    scored = on_time = 0
    rows = monitoring.scoring_set(seen.filter(F.col("service_date") == F.lit(day)))
    if not rows.isEmpty():
        scores = monitoring.batch_score(rows, model, champion.version, clock)
        scored = publish_table(spark, scores, schema, "predicted_delay", location)
        on_time = spark.table(f"`{schema}`.predicted_delay").filter("predicted_on_time").count()
    check = monitoring.accuracy_drift(
        seen, model, champion, as_of.isoformat(), checked_at=clock
    ).first()
    log = monitoring.as_log_rows(
        spark.createDataFrame([tuple(check)], StructType(DAILY_RUN_SCHEMA.fields[:7]))
    )
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{where}")
    log.write.mode("append").saveAsTable(f"`{schema}`.model_drift_metrics")
    return spark.createDataFrame([(*check, day, scored, on_time)], DAILY_RUN_SCHEMA)
