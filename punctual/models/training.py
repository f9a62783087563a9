"""Chronological split, random forest training and accuracy.

The split is exact and distributed: rows are range-partitioned on the full
sort key (scheduled time first), sorted within partitions and checkpointed to
the shared folder, so a rank is the partition's offset (from the small table
of per-partition counts) plus the row's position in it. No task ever holds
more than one range partition, and the exact test size of
``max(1, floor(n * fraction))`` rows is kept.

A forest only sees in which of its bins a value lies, so above a million training
rows those that are alike to it are merged into weighted ones (:func:`merge_alike`).
The time and memory of a fit then stop growing with the rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.operators.features import ROWS_PER_TASK
from punctual.session import run_folder, shared_folder
from punctual.settings import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    MAX_DEPTH,
    NUM_TREES,
    SEED,
    TEST_FRACTION,
)

MAX_BINS = 32  # bins of a feature's values in the forest
MERGE_ABOVE = 1_000_000  # training rows
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


class NotEnoughRows(ValueError):
    """Raised when fewer than two usable rows are left to split."""


def split_order(df: DataFrame) -> list[Column]:
    """Sort key of the split: time, trip, numeric stop sequence, stop, then the rest."""
    lead = ["event_epoch", "trip_id", "stop_sequence", "stop_id"]
    order = [
        F.col("event_epoch"),
        F.col("trip_id"),
        F.col("stop_sequence").try_cast("long"),
        F.col("stop_sequence"),
        F.col("stop_id"),
    ]
    order += [F.col(c) for c in df.columns if c not in lead]
    return [c.asc_nulls_first() for c in order]


def holdout_size(n: int, test_fraction: float = TEST_FRACTION) -> int:
    """Rows held out of ``n``: ``max(1, floor(n * test_fraction))``."""
    return max(1, int(math.floor(n * test_fraction)))


def chronological_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    partitions: int | None = None,
    flag_col: str = "is_test",
) -> tuple[DataFrame, int, int]:
    """Flag the latest ``max(1, floor(n * test_fraction))`` rows as test.

    Returns ``(rows with flag_col, train_rows, test_rows)``. The returned
    rows are backed by a checkpoint in the shared folder, so later actions
    see the same assignment. Raises :class:`NotEnoughRows` when ``n < 2``.
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = df.count()
    if n < 2:
        raise NotEnoughRows(f"need at least 2 usable rows to split, got {n}")
    k = holdout_size(n, test_fraction)
    order = split_order(df)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(min(partitions, math.ceil(n / 10_000)), math.ceil(n / ROWS_PER_TASK))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint()
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid)
    pid = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = sorted(tuple(r) for r in tagged.groupBy(pid.alias("_pid")).count().collect())
    offsets, running = [], 0
    for p, c in counts:
        offsets.append((int(p), running))
        running += int(c)
    offset_df = spark.createDataFrame(offsets, "_pid long, _offset long")
    pos = F.col("_mid") - F.shiftleft(pid, _POSITION_BITS)
    ranked = tagged.withColumn("_pid", pid).join(F.broadcast(offset_df), "_pid")
    rank = F.col("_offset") + pos + 1
    out = ranked.withColumn(flag_col, rank > (n - k)).drop("_mid", "_pid", "_offset")
    return out, n - k, k


def label_as_double(col: str = LABEL_COLUMN) -> Column:
    """The boolean label as 0.0 / 1.0, declared two-valued for the classifier."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return F.col(col).cast("double").alias("label", metadata=meta)


def forest_pipeline(
    features: tuple[str, ...] = FEATURE_COLUMNS,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    weight_col: str | None = None,
) -> Pipeline:
    """Assembler plus random forest classifier on ``features``.

    Node ids are cached with the training rows (checkpointed every ten
    iterations to the shared folder), so each level's pass reads a row's
    current node instead of walking all trees again; the fitted model is the
    same either way.
    """
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    if weight_col:
        forest.setWeightCol(weight_col)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), forest])


def binned(col: str) -> str:
    """Name of the column that holds the bins of ``col``."""
    return f"{col}_bin"


def merge_alike(
    train: DataFrame, rows: int, most: int, features: tuple[str, ...] = FEATURE_COLUMNS
) -> tuple[DataFrame, Bucketizer | None]:
    """Merge the ``rows`` training rows that a forest cannot tell apart; also gives their bins.

    Features with more than ``MAX_BINS`` values are put into as many bins of about equal size.
    Rows with the same bins, other features and label are merged by up to
    ``rows / most`` (rounded up), and their number is the ``weight``; the weights add up
    to ``rows``. About ``most`` rows come out, plus at most one for each combination. The
    forest's bootstrap then draws merged rows, each with all its weight.
    """
    shared_folder(train.sparkSession)
    values = train.agg(*[F.approx_count_distinct(c).alias(c) for c in features]).first()
    many = [c for c in features if values[c] > MAX_BINS]
    bins = None
    if many:
        shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
        cuts = [sorted(set(q)) for q in train.approxQuantile(many, shares, 0.001)]
        ends = float("inf")
        bins = Bucketizer(
            splitsArray=[[-ends, *c, ends] for c in cuts],
            inputCols=many,
            outputCols=[binned(c) for c in many],
        )
        train = bins.transform(train)
    size = math.ceil(rows / most)
    columns = [binned(c) if c in many else c for c in features] + [LABEL_COLUMN]
    counted = train.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    first = F.explode(F.sequence(F.lit(0), F.col("_rows") - 1, F.lit(size))).alias("_first")
    parts = counted.select(*columns, "_rows", first)
    weight = F.least(F.lit(size), F.col("_rows") - F.col("_first")).cast("double").alias("weight")
    # In a fixed order, since the bootstrap goes by a row's place.
    order = [*columns, "_first"]
    spread = parts.repartition(math.ceil(most / ROWS_PER_TASK) * 2, *order).sortWithinPartitions(*order)
    return spread.select(*columns, weight).checkpoint(), bins


def fit_forest(train: DataFrame, merge_above: int = MERGE_ABOVE, **kwargs) -> PipelineModel:
    """Fit the forest pipeline on training rows (which need the label column).

    More than ``merge_above`` rows are merged first where they are alike to the forest.

    The fitted model is saved to the shared folder and loaded back: the
    loaded copy carries no training summary, which would otherwise tie the
    model to the session and can make its scoring tasks unserialisable.
    """
    spark = train.sparkSession
    shared_folder(spark)
    rows, bins = train.count(), None
    if rows > merge_above:
        features = tuple(kwargs.pop("features", FEATURE_COLUMNS))
        train, bins = merge_alike(train, rows, merge_above, features)
        kwargs["features"] = tuple(binned(c) if binned(c) in train.columns else c for c in features)
        kwargs["weight_col"] = "weight"
    model = forest_pipeline(**kwargs).fit(train.withColumn("label", label_as_double()))
    if bins is not None:
        model = PipelineModel([bins, *model.stages])
    path = run_folder(spark, "forest")
    model.write().save(path)
    return PipelineModel.load(path)


def with_predictions(model: Transformer, df: DataFrame) -> DataFrame:
    """Add ``predicted_on_time`` and ``probability_on_time`` to ``df``.

    A model that outputs class probabilities gives the probability of the
    true class (0.0 when it only knows the false class), and the class is
    true exactly when that exceeds 0.5. A model with only a ``prediction``
    column gives that class, with the probability 1.0 or 0.0.
    """
    scored = model.transform(df)
    if "probability" in scored.columns:
        p = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        scored = scored.withColumn("probability_on_time", p)
        scored = scored.withColumn("predicted_on_time", F.col("probability_on_time") > 0.5)
    else:
        cls = F.col("prediction").cast("double") == 1.0
        scored = scored.withColumn("predicted_on_time", cls)
        scored = scored.withColumn(
            "probability_on_time", F.when(cls, 1.0).when(~cls, 0.0).cast("double")
        )
    bins = [binned(c) for c in FEATURE_COLUMNS]
    return scored.drop("features", "rawPrediction", "probability", "prediction", "label", *bins)


def accuracy(
    model: Transformer, df: DataFrame, label_col: str = LABEL_COLUMN
) -> DataFrame:
    """One row: ``rows_evaluated`` and ``accuracy`` (null when there are no rows)."""
    scored = with_predictions(model, df)
    hit = (F.col("predicted_on_time") == F.col(label_col)).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows_evaluated"),
        F.avg(hit).alias("accuracy"),
    )
