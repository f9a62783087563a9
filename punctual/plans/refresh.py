"""The hourly refresh: ingest, clean, then rebuild gold and features, in order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators import features, punctuality
from punctual.operators.storage import overwrite_snapshot, read_optional, read_path_table
from punctual.plans.common import bronze, scratch
from punctual.plans.ingest import ingest_feed_files, ingest_timetables
from punctual.plans.silver import clean_all
from punctual.session import table_path
from punctual.settings import BRONZE_TABLES, LOOKBACK_HOURS


def refresh(
    spark: SparkSession,
    landing_tables_dir: str,
    bronze_dirs: list[str],
    out_dir: str,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Run one refresh; returns one row per step with the rows it produced.

    New archives and snapshots of ``landing_tables_dir`` are appended to
    ``<out_dir>/bronze``; bronze is every table of ``bronze_dirs`` plus those
    appends. Silver, quarantine, the gold fact and rollup, and the features
    are rewritten under ``out_dir``, each step reading what the previous one
    stored.
    """
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    appended = f"{out_dir}/bronze"
    steps = []
    sched = ingest_timetables(spark, bronze(spark, landing_tables_dir, "timetable_files"),
                              bronze_dirs + [appended], appended, ingested_at)
    steps.append(("ingest_schedule", sched.agg(F.sum("rows_appended")).first()[0] or 0))
    fed = ingest_feed_files(spark, bronze(spark, landing_tables_dir, "feed_files"),
                            bronze_dirs + [appended], appended, ingested_at)
    steps.append(("ingest_feeds", fed.agg(F.sum("entities")).first()[0] or 0))
    tables = {}
    for name in BRONZE_TABLES:
        parts = [df for d in bronze_dirs + [appended]
                 if (df := read_optional(spark, table_path(d, name))) is not None]
        if parts:
            df = parts[0]
            for p in parts[1:]:
                df = df.unionByName(p, allowMissingColumns=True)
            tables[name] = df
    summary, _ = clean_all(spark, tables, out_dir)
    steps.append(("clean_silver", summary.agg(F.sum("valid_rows")).first()[0] or 0))
    silver = {n: read_path_table(spark, f"{out_dir}/silver/{n}")
              for n in ("realtime", "stop_times", "routes")}
    fact = punctuality.on_time_fact(silver["realtime"], silver["stop_times"], silver["routes"])
    overwrite_snapshot(fact, f"{out_dir}/gold/fact_on_time_performance")
    stored = read_path_table(spark, f"{out_dir}/gold/fact_on_time_performance")
    overwrite_snapshot(punctuality.route_daily_performance(stored),
                       f"{out_dir}/gold/agg_route_daily_performance")
    overwrite_snapshot(features.delay_features(stored, LOOKBACK_HOURS, features.tasks_for(stored)),
                       f"{out_dir}/gold/ml_features_trip_delay")
    for name in ("fact_on_time_performance", "agg_route_daily_performance",
                 "ml_features_trip_delay"):
        steps.append((name, read_path_table(spark, f"{out_dir}/gold/{name}").count()))
    return spark.createDataFrame(steps, "step string, rows long")


def hourly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly entry point over the landed files and bronze tables of ``tables_dir``."""
    out = scratch(spark, "hourly_refresh")
    return refresh(spark, tables_dir, [tables_dir], out)

