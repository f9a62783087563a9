"""Whether planned changes between trains held.

Trains of all routes call at a station's platforms. A passenger who arrives on one route
plans to take the next train of another; the change holds if that train left late enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.operators.arrivals import last_reports
from punctual.operators.dedupe import dedupe_latest
from punctual.settings import RULES

#: Seconds that a change takes at least, and the longest wait that still counts as a connection.
SHORTEST_CHANGE, LONGEST_CHANGE = 120, 900


def stations(stops: DataFrame) -> DataFrame:
    """``stop_id`` and ``station_id`` of all stops that belong to a station, by their newest row."""
    newest = dedupe_latest(stops, RULES["stops"].key)
    return newest.select("stop_id", F.col("parent_station").alias("station_id")).dropna()


def _calls(realtime: DataFrame, event: str, station_of: DataFrame) -> DataFrame:
    """Arrivals or departures by station; ``actual`` is null where only a prediction is known."""
    visits = last_reports(realtime, event).join(station_of, "stop_id", "left")
    happened = F.col("last.arrived_at") <= F.col("last.trip_timestamp")
    return visits.select(
        F.coalesce("station_id", "stop_id").alias("station_id"),
        F.col("last.route_id").alias("route_id"),
        F.col("scheduled_at").alias("due"),
        "trip_id",
        "stop_id",
        F.when(happened, F.col("last.arrived_at")).alias("actual"),
    )


def connection_reliability(
    realtime: DataFrame, stops: DataFrame, shortest: int = SHORTEST_CHANGE, longest: int = LONGEST_CHANGE
) -> DataFrame:
    """Connections and how many of them held, per station and pair of routes.

    Both tables are bronze. Each arrival connects to the first departure of every other
    route that is due ``shortest`` to ``longest`` seconds later at the same station. It held if
    at least ``shortest`` seconds lay between the actual times. Connections of which one
    actual time is unknown don't count.

    Arrivals and departures are read once in the order of the clock, from the latest on, so that
    the work grows with the trains and the routes that they meet, not with the pairs of trains.
    """
    station_of = stations(stops)
    arrivals, departures = (_calls(realtime, event, station_of) for event in ("came", "left"))
    # A departure in reach lies in the arrival's span of the clock or in the one after it.
    span = F.floor(F.col("due") / longest)
    leaving = departures.withColumns(
        {"span": F.explode(F.array(span - 1, span)), "next": F.struct("due", "trip_id", "stop_id", "actual")}
    ).select("station_id", "span", F.col("route_id").alias("to_route_id"), "next", F.col("due").alias("ready"))
    waiting = (
        arrivals.filter("actual IS NOT NULL")
        .select("station_id", span.alias("span"), "route_id", "due", "actual", (F.col("due") + shortest).alias("ready"))
        .join(leaving.select("station_id", "span", "to_route_id").distinct(), ["station_id", "span"])
        .filter("route_id != to_route_id")
    )
    # The default frame: all rows that are as late or later.
    later = Window.partitionBy("station_id", "span", "to_route_id").orderBy(F.desc("ready"))
    changes = waiting.unionByName(leaving, allowMissingColumns=True).withColumn("next", F.min("next").over(later))
    wait = F.col("next.due") - F.col("due")
    changes = changes.filter((wait <= longest) & F.col("next.actual").isNotNull())
    kept = F.count_if(F.col("next.actual") - F.col("actual") >= shortest)
    return changes.groupBy("station_id", F.col("route_id").alias("from_route_id"), "to_route_id").agg(
        F.count("*").alias("connections"),
        kept.alias("kept"),
        (kept / F.count("*")).alias("kept_share"),
        F.avg(wait).alias("mean_planned_sec"),
    )
