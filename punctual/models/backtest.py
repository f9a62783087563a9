"""Backtesting the delay model: how well it would have predicted each past week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.models.training import accuracy, fit_forest
from punctual.operators.features import delay_features, training_rows
from punctual.session import run_folder, shared_folder
from punctual.settings import LABEL_COLUMN

SCHEMA = (
    "lookback_hours int, week_start date, train_rows long, test_rows long, accuracy double, baseline_accuracy double"
)


def backtest(fact: DataFrame, lookbacks: tuple[int, ...] = (3, 168), **forest) -> DataFrame:
    """Accuracy of the delay model for each week, trained on all weeks before it.

    ``fact`` is the on-time fact; it is read once per lookback, so it should be stored.
    ``lookbacks`` are the hours over which the features' trailing figures reach. Weeks begin on
    Monday; one counts if it has usable rows and so does the time before it.
    ``baseline_accuracy`` is reached by giving every row the label that most training rows have,
    true if both are as frequent. Options go to the forest. No registered model is read or changed.
    """
    spark = fact.sparkSession
    shared_folder(spark)
    rows = []
    for hours in lookbacks:
        folder = run_folder(spark, f"backtest-{hours}")
        week = F.date_trunc("week", "service_date").cast("date")
        training_rows(delay_features(fact, hours)).withColumn("week_start", week).write.parquet(folder)
        usable = spark.read.parquet(folder)
        # One row per week comes back.
        weeks = usable.groupBy("week_start").agg(F.count("*"), F.count_if(LABEL_COLUMN)).orderBy("week_start").collect()
        before = on_time_before = 0
        for start, n, on_time in weeks:
            if before:
                model = fit_forest(usable.filter(F.col("week_start") < F.lit(start)), **forest)
                hits = accuracy(model, usable.filter(F.col("week_start") == F.lit(start))).first()["accuracy"]
                usual = on_time if 2 * on_time_before >= before else n - on_time
                rows.append((hours, start, before, n, hits, usual / n))
            before, on_time_before = before + n, on_time_before + on_time
    return spark.createDataFrame(rows, SCHEMA)
