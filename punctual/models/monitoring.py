"""Training runs, batch scoring, drift checks and champion / challenger retraining.

Only one-row summaries (counts, accuracies, versions) come back to the
driver; rows are split, fitted on, scored and evaluated by Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from punctual.models.registry import Champion, ModelRegistry
from punctual.models.training import accuracy, chronological_split, fit_forest, with_predictions
from punctual.operators.features import complete_cases, completed_days, latest_day, training_rows
from punctual.session import shared_folder
from punctual.settings import (
    CHAMPION_ALIAS,
    DRIFT_THRESHOLD,
    DRIFT_WINDOW_DAYS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    MAX_DEPTH,
    NUM_TREES,
    SEED,
    TEST_FRACTION,
)

# The drift log: seven columns of the check plus four of a retrain decision.
DRIFT_LOG_SCHEMA = StructType(
    [
        StructField("checked_at", TimestampType()),
        StructField("champion_version", StringType()),
        StructField("baseline_accuracy", DoubleType()),
        StructField("current_accuracy", DoubleType()),
        StructField("accuracy_drop", DoubleType()),
        StructField("drift_detected", BooleanType()),
        StructField("rows_evaluated", LongType()),
        StructField("retrained", BooleanType()),
        StructField("challenger_version", StringType()),
        StructField("challenger_accuracy", DoubleType()),
        StructField("promoted", BooleanType()),
    ]
)

SCORING_COLUMNS = ("trip_id", "route_id", "stop_id", "stop_sequence", "service_date")


def _utc(ts: dt.datetime | None) -> dt.datetime:
    if ts is None:
        return dt.datetime.now(dt.timezone.utc)
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def train_and_register(
    registry: ModelRegistry,
    features: DataFrame,
    test_fraction: float = TEST_FRACTION,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    promote: bool = True,
) -> dict:
    """Split usable feature rows by time, fit the forest, record and (optionally) promote.

    Returns the run row plus ``promoted``. Raises when fewer than two rows
    are usable.
    """
    usable = training_rows(features)
    split, train_n, test_n = chronological_split(usable, test_fraction)
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    model = fit_forest(train, num_trees=num_trees, seed=seed, max_depth=max_depth)
    acc = accuracy(model, test).first()["accuracy"]
    row = registry.record_run(
        model,
        "random_forest",
        num_trees,
        seed,
        train_n,
        test_n,
        acc,
        list(FEATURE_COLUMNS),
    )
    if promote:
        registry.set_alias(row["model_version"])
    return {**row, "promoted": promote, "split": split, "model": model}


def scoring_set(features: DataFrame) -> DataFrame:
    """Identifiers and features of the latest service day, with complete features.

    The day is chosen first, so the result is empty when that day has no
    complete row even if other days have.
    """
    day = latest_day(features)
    cols = list(SCORING_COLUMNS) + list(FEATURE_COLUMNS)
    return complete_cases(day, FEATURE_COLUMNS).select(*cols)


SCORED_COLUMNS = SCORING_COLUMNS + (
    "predicted_on_time",
    "predicted_probability",
    "model_version",
    "scored_at",
)


def batch_score(
    rows: DataFrame, model: Transformer, version: str, scored_at: dt.datetime | None = None
) -> DataFrame:
    """Class, probability of on time, model version and scoring time per row."""
    scored = with_predictions(model, rows)
    return scored.select(
        *SCORING_COLUMNS,
        "predicted_on_time",
        F.col("probability_on_time").alias("predicted_probability"),
        F.lit(version).alias("model_version"),
        F.lit(_utc(scored_at)).cast("timestamp").alias("scored_at"),
    )


def calibration_table(
    scored: DataFrame,
    buckets: int = 10,
    label_col: str = LABEL_COLUMN,
    prob_col: str = "probability_on_time",
) -> DataFrame:
    """Predicted probability of on time against the observed on-time share.

    Bucket ``b`` holds probabilities in ``[b / buckets, (b + 1) / buckets)``,
    the last bucket also holding 1.0. Per bucket: ``rows``, the mean
    predicted probability, the observed share of on-time rows and their
    difference (positive when the model is too optimistic). Rows without a
    label or a probability are left out; empty buckets have no row. One
    aggregate with a map-side partial step, at most ``buckets`` rows out.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    p = F.col(prob_col)
    bucket = F.least(F.floor(p * buckets).cast("int"), F.lit(buckets - 1))
    known = scored.filter(p.isNotNull() & F.col(label_col).isNotNull())
    per_bucket = known.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_predicted"),
        F.avg(F.col(label_col).cast("double")).alias("observed_on_time"),
    )
    return per_bucket.select(
        "bucket",
        (F.col("bucket") / buckets).alias("lower"),
        ((F.col("bucket") + 1) / buckets).alias("upper"),
        "rows",
        "mean_predicted",
        "observed_on_time",
        (F.col("mean_predicted") - F.col("observed_on_time")).alias("gap"),
    )


def evaluation_rows(
    features: DataFrame, as_of: str | None = None, window_days: int = DRIFT_WINDOW_DAYS
) -> DataFrame:
    """Rows of the last completed days with all features and the label."""
    recent = completed_days(features, as_of, window_days)
    return complete_cases(recent, FEATURE_COLUMNS + (LABEL_COLUMN,))


def _feature_values(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per row and feature: ``feature`` and its ``value`` as a double."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    return rows.select(F.inline(F.array(*pairs)))


def _quantile_bounds(counts: DataFrame, parts: int) -> dict[str, list[float]]:
    """Distinct inner quantiles per feature, exact, from rows of feature, value and count.

    The values are range-partitioned and summed within each partition; the totals
    of the partitions before it complete the running count. So no task holds all
    values of a feature, and the driver gets at most ``parts - 1`` values of each.
    """
    shared_folder(counts.sparkSession)
    order = ["feature", "value"]
    ranged = counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("feature", "_part").agg(F.sum("rows").alias("_rows"))
    earlier = Window.partitionBy("feature").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "feature",
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy("feature")).alias("_all"),
    )
    running = F.sum("rows").over(
        Window.partitionBy("_part", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    upto = ranged.withColumn("_running", running).join(totals, ["feature", "_part"])
    upto = upto.withColumn("_upto", F.col("_before") + F.col("_running"))
    below = F.col("_upto") - F.col("rows")
    # How many of the inner quantiles lie at or below a count of rows.
    through, before = (
        F.least(F.floor(n * parts / F.col("_all")), F.lit(parts - 1)) for n in (F.col("_upto"), below)
    )
    bounds = upto.filter(through > before)
    out: dict[str, list[float]] = {}
    for r in bounds.select(*order).orderBy(*order).collect():
        out.setdefault(r["feature"], []).append(r["value"])
    return out


def feature_drift(
    training: DataFrame,
    recent: DataFrame,
    columns: tuple[str, ...] = FEATURE_COLUMNS,
    parts: int = 10,
) -> DataFrame:
    """How recent rows spread over the quantile bins of the training rows, per feature.

    Bounds are the distinct inner quantiles of the training values. A bin excludes
    its lower bound and includes its upper one; the outer bins are open. One row
    per feature and bin, empty bins too, with the count and share of both sets of
    rows (null shares where a set is empty). Without training rows each feature
    has one open bin.
    """
    spark = training.sparkSession
    sets = [
        _feature_values(df, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
        for df in (training, recent)
    ]
    bounds = _quantile_bounds(sets[0], parts)
    edges = []
    for c in columns:
        cuts = [None, *bounds.get(c, []), None]
        edges += [(c, i + 1, low, high) for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    bins = spark.createDataFrame(
        edges, "feature string, bin int, lower_bound double, upper_bound double"
    )
    value = F.col("value")
    inside = (F.col("lower_bound").isNull() | (value > F.col("lower_bound"))) & (
        F.col("upper_bound").isNull() | (value <= F.col("upper_bound"))
    )
    both = sets[0].select("feature", "value", F.col("rows").alias("_t"), F.lit(0).alias("_r")).unionByName(
        sets[1].select("feature", "value", F.lit(0).alias("_t"), F.col("rows").alias("_r"))
    )
    counted = (
        both.join(F.broadcast(bins), "feature")
        .filter(inside)
        .groupBy("feature", "bin")
        .agg(F.sum("_t").alias("_t"), F.sum("_r").alias("_r"))
    )
    whole = Window.partitionBy("feature")
    rows = bins.join(counted, ["feature", "bin"], "left").select(
        *bins.columns,
        F.coalesce("_t", F.lit(0)).alias("training_rows"),
        F.coalesce("_r", F.lit(0)).alias("recent_rows"),
    )
    return rows.select(
        "*",
        *[
            F.try_divide(F.col(f"{s}_rows"), F.sum(f"{s}_rows").over(whole)).alias(f"{s}_share")
            for s in ("training", "recent")
        ],
    )


def accuracy_drift(
    features: DataFrame,
    model: Transformer,
    champion: Champion,
    as_of: str | None = None,
    window_days: int = DRIFT_WINDOW_DAYS,
    threshold: float = DRIFT_THRESHOLD,
    checked_at: dt.datetime | None = None,
) -> DataFrame:
    """One row: champion accuracy over the completed days against its baseline.

    Drift is a strict, unrounded ``baseline - current > threshold``; an empty
    window gives a null accuracy, no drift and 0 rows evaluated.
    """
    rows = evaluation_rows(features, as_of, window_days)
    baseline = F.lit(champion.baseline_accuracy).cast("double")
    drop = baseline - F.col("accuracy")
    return accuracy(model, rows).select(
        F.lit(_utc(checked_at)).cast("timestamp").alias("checked_at"),
        F.lit(champion.version).alias("champion_version"),
        baseline.alias("baseline_accuracy"),
        F.col("accuracy").alias("current_accuracy"),
        drop.alias("accuracy_drop"),
        F.coalesce(drop > F.lit(threshold), F.lit(False)).alias("drift_detected"),
        F.col("rows_evaluated"),
    )


def as_log_rows(check: DataFrame, retrain: dict | None = None) -> DataFrame:
    """The 11-column drift log row of a check, with the retrain outcome if any."""
    retrain = retrain or {}
    return check.select(
        *check.columns,
        F.lit(bool(retrain)).alias("retrained"),
        F.lit(retrain.get("challenger_version")).cast("string").alias("challenger_version"),
        F.lit(retrain.get("challenger_accuracy")).cast("double").alias("challenger_accuracy"),
        F.lit(bool(retrain.get("promoted", False))).alias("promoted"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in DRIFT_LOG_SCHEMA.fields])


def append_drift_log(log_rows: DataFrame, path: str) -> None:
    """Append rows to the drift log table, always with the fixed 11-column schema."""
    log_rows.select(*[F.col(f.name).cast(f.dataType) for f in DRIFT_LOG_SCHEMA.fields]).write.mode(
        "append"
    ).parquet(path)


def champion_challenger(
    registry: ModelRegistry,
    features: DataFrame,
    champion_model: Transformer,
    champion: Champion,
    test_fraction: float = TEST_FRACTION,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    alias: str = CHAMPION_ALIAS,
) -> dict:
    """Train a challenger on a fresh split; promote it only if strictly better.

    Both models are scored on the challenger's test rows in one aggregate.
    The challenger run is recorded either way; the alias moves only on
    promotion.
    """
    run = train_and_register(
        registry, features, test_fraction, num_trees, seed, max_depth, promote=False
    )
    test = run["split"].filter(F.col("is_test"))
    champ = with_predictions(champion_model, test).select(
        (F.col("predicted_on_time") == F.col(LABEL_COLUMN)).cast("double").alias("_hit")
    )
    champ_acc = champ.agg(F.avg("_hit")).first()[0]
    chall_acc = run["accuracy"]
    promoted = chall_acc is not None and (champ_acc is None or chall_acc > champ_acc)
    if promoted:
        registry.set_alias(run["model_version"], alias)
    return {
        "champion_version": champion.version,
        "challenger_version": run["model_version"],
        "test_rows": run["test_rows"],
        "champion_accuracy": champ_acc,
        "challenger_accuracy": chall_acc,
        "promoted": promoted,
    }


CHALLENGE_SCHEMA = StructType(
    [
        StructField("champion_version", StringType()),
        StructField("challenger_version", StringType()),
        StructField("test_rows", LongType()),
        StructField("champion_accuracy", DoubleType()),
        StructField("challenger_accuracy", DoubleType()),
        StructField("promoted", BooleanType()),
    ]
)


def challenge_row(spark: SparkSession, result: dict) -> DataFrame:
    """The champion / challenger outcome as a one-row DataFrame."""
    return spark.createDataFrame(
        [tuple(result[f.name] for f in CHALLENGE_SCHEMA.fields)], CHALLENGE_SCHEMA
    )


def retrain_on_drift(
    registry: ModelRegistry,
    features: DataFrame,
    as_of: str | None = None,
    window_days: int = DRIFT_WINDOW_DAYS,
    threshold: float = DRIFT_THRESHOLD,
    checked_at: dt.datetime | None = None,
    test_fraction: float = TEST_FRACTION,
    alias: str = CHAMPION_ALIAS,
    log_path: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Check drift; on drift (and if ``retrain``) run champion / challenger.

    Returns the 11-column log row, appended to ``log_path`` when given, or
    no row without a champion (nothing is logged then).
    """
    spark = features.sparkSession
    champion = registry.champion(alias)
    if champion is None:
        return spark.createDataFrame([], DRIFT_LOG_SCHEMA)
    model = registry.load(champion.version)
    check_row = accuracy_drift(
        features, model, champion, as_of, window_days, threshold, checked_at
    ).first()
    check = spark.createDataFrame([tuple(check_row)], StructType(DRIFT_LOG_SCHEMA.fields[:7]))
    outcome = None
    if retrain and check_row["drift_detected"]:
        outcome = champion_challenger(
            registry, features, model, champion, test_fraction, alias=alias
        )
    log = as_log_rows(check, outcome)
    if log_path is not None:
        append_drift_log(log, log_path)
    return log
