"""The lasting table of arrivals, which each run brings up to date with new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators import arrivals
from punctual.operators.storage import path_exists, replace_partitions
from punctual.plans.common import bronze, scratch
from punctual.session import shared_folder

DUE_DAY = "due_day"


def update_arrivals(
    spark: SparkSession, realtime: DataFrame, stop_times: DataFrame, schema: str, location: str
) -> DataFrame:
    """Add what new trip updates report to the table ``<schema>.stop_visits``; returns all arrivals.

    The table keeps the last report of every visit, predictions included, in partitions by
    the UTC day on which the visit was due. Only days that the new snapshots speak of are
    read and written again; updates that were added before change nothing. ``stop_times`` is
    the bronze timetable; ``location`` holds the table's files and stays the same.
    """
    shared_folder(spark)
    path, table = f"{location}/stop_visits", f"`{schema}`.`stop_visits`"
    due_day = F.date_from_unix_date(F.floor(F.col("scheduled_at") / 86400).cast("int"))
    new = arrivals.last_reports(realtime).withColumn(DUE_DAY, due_day).checkpoint()
    days = {r[0] for r in new.select(DUE_DAY).distinct().collect()}
    rows = new.drop(DUE_DAY)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).filter(F.col(DUE_DAY).isin(list(days)))
        rows = arrivals.latest(rows.unionByName(stored.select(*rows.columns)))
    rows = arrivals.with_operating_day(rows, stop_times).withColumn(DUE_DAY, due_day)
    if days:
        replace_partitions(rows, path, DUE_DAY, days)
    elif not path_exists(spark, path):
        rows.write.partitionBy(DUE_DAY).parquet(path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")
    if not spark.catalog.tableExists(table):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet PARTITIONED BY ({DUE_DAY}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    return arrivals.arrived(spark.table(table))


def arrival_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final observed arrival of every stop visit, by operating day."""
    out = scratch(spark, "arrivals")
    return update_arrivals(
        spark, bronze(spark, tables_dir, "realtime"), bronze(spark, tables_dir, "stop_times"),
        "arrivals_" + out.rsplit("-", 1)[-1], out,
    )
