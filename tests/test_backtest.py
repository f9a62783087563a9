"""The weekly backtest of the delay model, on rows made up for the test and on the smallest tables."""

from __future__ import annotations

import datetime as dt

from punctual.models.backtest import backtest
from punctual.operators.features import delay_features, training_rows
from punctual.plans import gold
from tests.conftest import data_dir

FACT = (
    "trip_id string, route_id string, stop_id string, stop_sequence string, service_date date, "
    "scheduled_arrival_time string, actual_delay_seconds int, on_time boolean"
)


def _row(day: int, hour: int, late: bool):
    delay = 900 if late else 0
    return (f"t{day}-{hour}", "R", "s", "1", dt.date(2026, 3, day), f"{hour:02}:00:00", delay, not late)


def test_each_week_is_predicted_from_those_before_it(spark):
    # Trains after 16:00 are late. The second of March is a Monday; the third week has no rows.
    rows = [_row(day, hour, hour >= 16) for day in (2, 8, 9, 23) for hour in range(8, 24)]
    found = backtest(spark.createDataFrame(rows, FACT), lookbacks=(3,), num_trees=5).orderBy("week_start").collect()
    # A day's first train has no trailing figures.
    assert [r.week_start for r in found] == [dt.date(2026, 3, 9), dt.date(2026, 3, 23)]
    assert [(r.train_rows, r.test_rows) for r in found] == [(30, 15), (45, 15)]
    assert [r.baseline_accuracy for r in found] == [8 / 15, 8 / 15]
    assert all(r.accuracy > 0.9 for r in found)
    assert backtest(spark.createDataFrame(rows[:16], FACT)).count() == 0
    assert backtest(spark.createDataFrame([], FACT)).count() == 0


def test_backtest_of_the_stored_fact(spark):
    fact = gold.stored_fact(spark, data_dir("sf0.001"))
    found = backtest(fact, num_trees=20).orderBy("lookback_hours", "week_start").collect()
    for hours in (3, 168):
        own = [r for r in found if r.lookback_hours == hours]
        usable = training_rows(delay_features(fact, hours)).count()
        assert own and own[-1].train_rows + own[-1].test_rows == usable
        assert all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(own, own[1:]))
    own = [r for r in found if r.lookback_hours == 3]
    n = sum(r.test_rows for r in own)
    assert sum(r.accuracy * r.test_rows for r in own) / n >= sum(r.baseline_accuracy * r.test_rows for r in own) / n - 0.05
