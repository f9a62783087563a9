"""Named tables keep their old rows until new ones are complete; partly ingested files are completed."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from punctual.operators import punctuality, storage
from punctual.plans import gold
from punctual.plans import storage as storage_jobs
from punctual.session import run_folder
from tests.conftest import data_dir


@pytest.fixture
def schema(spark):
    name = "s" + uuid.uuid4().hex[:8]
    storage.publish_table(spark, spark.range(3), name, "t", run_folder(spark, name))
    return name


def _failing(spark):
    # Made up for the test: the plan fails once rows are computed.
    return spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id"))


def test_a_failed_write_leaves_the_old_rows(spark, schema):
    reader = spark.table(f"{schema}.t")
    with pytest.raises(PySparkException, match="lost"):
        storage.publish_table(spark, _failing(spark), schema, "t")
    assert spark.table(f"{schema}.t").count() == 3
    assert storage.publish_table(spark, spark.range(7), schema, "t") == 7
    assert spark.table(f"{schema}.t").count() == 7
    assert reader.count() == 3  # a query that began before still finds its files

    path = f"{run_folder(spark, 'snapshot')}/t"
    storage.overwrite_snapshot(spark.range(3), path)
    with pytest.raises(PySparkException, match="lost"):
        storage.overwrite_snapshot(_failing(spark), path)
    assert spark.read.parquet(path).count() == 3


def test_a_new_schema_replaces_the_old_one(spark, schema):
    assert storage.publish_table(spark, spark.createDataFrame([("a",)], "x string"), schema, "t") == 1
    assert [tuple(r) for r in spark.table(f"{schema}.t").collect()] == [("a",)]
    # Also where the name stands for a table that owns its files.
    spark.range(2).write.saveAsTable(f"{schema}.owned")
    storage.publish_table(spark, spark.createDataFrame([("b",)], "y string"), schema, "owned")
    assert spark.table(f"{schema}.owned").columns == ["y"]


def test_fact_and_rollup_change_together(spark, schema):
    fact = gold.stored_fact(spark, data_dir("sf0.001"))
    part = fact.filter("service_date <= DATE '2026-03-15'")

    def lost(_):
        raise InterruptedError

    def stops():
        fact, daily = (spark.table(f"{schema}.{n}") for n in ("fact_on_time_performance", "agg_route_daily_performance"))
        return fact.agg(F.count("stop_id")).first()[0], daily.agg(F.sum("total_stop_number")).first()[0]

    gold.publish_on_time(spark, part, schema)
    before = stops()
    with pytest.raises(InterruptedError):
        gold.publish_on_time(spark, fact, schema, rollup=lost)
    assert stops() == before == (part.filter("stop_id IS NOT NULL").count(),) * 2
    rows = gold.publish_on_time(spark, fact, schema)
    assert stops() == (fact.filter("stop_id IS NOT NULL").count(),) * 2
    assert rows == {"fact_on_time_performance": fact.count(), "agg_route_daily_performance": punctuality.route_daily_performance(fact).count()}


def test_publishing_jobs_report_their_rows(spark):
    tables = data_dir("sf0.001")
    for _ in range(2):  # a second run replaces the rows
        for row in [*gold.publish_gold(spark, tables).collect(), *storage_jobs.publish_table(spark, tables).collect()]:
            assert spark.table(f"gold.{row.table_name.removeprefix('gold.')}").count() == row.row_count > 0
        features = gold.publish_features(spark, tables)
        assert len(features.columns) == 13 and features.count() > 0
