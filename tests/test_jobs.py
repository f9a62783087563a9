"""Whole jobs on the smallest tables: the hourly refresh and the scores of the latest day."""

from __future__ import annotations

from punctual.models import monitoring
from punctual.plans import gold, models, refresh
from tests.conftest import data_dir


def test_hourly_refresh_reports_its_steps_in_order(spark):
    steps = refresh.hourly_refresh(spark, data_dir("sf0.001")).collect()
    assert [r.step for r in steps] == [
        "ingest_schedule", "ingest_feeds", "clean_silver",
        "fact_on_time_performance", "agg_route_daily_performance", "ml_features_trip_delay",
    ]
    rows = {r.step: r.rows for r in steps}
    assert rows["fact_on_time_performance"] == rows["ml_features_trip_delay"] > 0


def test_every_complete_row_of_the_latest_day_is_scored(spark):
    tables = data_dir("sf0.001")
    scores = models.batch_score(spark, tables)
    assert scores.count() == monitoring.scoring_set(gold.feature_rows(spark, tables)).count() > 0
    assert scores.select("model_version").distinct().count() == 1
