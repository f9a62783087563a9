"""Where trains lose time: running times between stops, and lateness carried from trip to trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.operators.dedupe import dedupe_latest
from punctual.settings import ON_TIME_THRESHOLD_SECONDS, RULES

_EVENT = "struct<time:string, delay:int>"
CALLS_SCHEMA = f"array<struct<stopId:string, arrival:{_EVENT}, departure:{_EVENT}>>"


def stop_calls() -> Column:
    """The stop updates in order, each with ``stop``, and ``came`` and ``left`` where time and delay are known."""

    def event(e: Column) -> Column:
        time = e["time"].try_cast("long")
        known = time.isNotNull() & e["delay"].isNotNull()
        return F.when(known, F.struct(time.alias("at"), (time - e["delay"]).alias("due"), e["delay"].alias("delay")))

    return F.transform(
        F.from_json("stop_time_updates_json", CALLS_SCHEMA),
        lambda u: F.struct(u["stopId"].alias("stop"), event(u["arrival"]).alias("came"), event(u["departure"]).alias("left")),
    )


def section_running_times(realtime: DataFrame) -> DataFrame:
    """Observed against scheduled running times per route and pair of neighbouring stops.

    ``realtime`` is the cleaned table. Only arrivals that had happened when the feed was
    written count; later ones are predictions. Nothing bridges a skipped or incomplete
    stop. ``p90_observed_sec`` is the smallest time that nine in ten runs do not exceed. Runs are
    first counted per observed second, so a busy section never lies in one task.
    """
    calls = realtime.select("route_id", "trip_timestamp", stop_calls().alias("calls")).filter(F.size("calls") > 1)
    next_calls = F.slice("calls", F.lit(2), F.size("calls") - 1)
    pairs = calls.select(
        "route_id", "trip_timestamp", F.explode(F.zip_with("calls", next_calls, lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("p")
    )
    runs = pairs.filter(
        F.col("p.a.stop").isNotNull() & F.col("p.a.left").isNotNull() & F.col("p.b.stop").isNotNull()
        & (F.col("p.b.came.at") <= F.col("trip_timestamp"))
    ).select(
        "route_id",
        F.col("p.a.stop").alias("from_stop_id"),
        F.col("p.b.stop").alias("to_stop_id"),
        (F.col("p.b.came.at") - F.col("p.a.left.at")).alias("observed"),
        (F.col("p.b.came.due") - F.col("p.a.left.due")).alias("scheduled"),
    )
    section = ["route_id", "from_stop_id", "to_stop_id"]
    seconds = runs.groupBy(*section, "observed").agg(F.count("*").alias("n"), F.sum("scheduled").alias("scheduled"))
    whole = Window.partitionBy(*section)
    up_to = whole.orderBy("observed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = seconds.withColumns({"up_to": F.sum("n").over(up_to), "all": F.sum("n").over(whole)})
    total, observed, scheduled = F.sum("n"), F.sum(F.col("observed") * F.col("n")), F.sum("scheduled")
    return ranked.groupBy(*section).agg(
        total.alias("runs"),
        (scheduled / total).alias("mean_scheduled_sec"),
        (observed / total).alias("mean_observed_sec"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("all") * 9, F.col("observed"))).alias("p90_observed_sec"),
        ((observed - scheduled) / total).alias("mean_loss_sec"),
    )


def reactionary_delay(trips: DataFrame, realtime: DataFrame, threshold: int = ON_TIME_THRESHOLD_SECONDS) -> DataFrame:
    """How much lateness vehicles carry from one trip into the next, per route of the later trip.

    ``trips`` is the bronze table, ``realtime`` the cleaned one. The trips of a block and
    service follow each other by scheduled start; one that is due to start before the
    previous one ends is no handover. A late start is inherited if the previous trip
    ended late too, else new.
    """
    newest = dedupe_latest(trips.filter(F.col("trip_id").isNotNull()), RULES["trips"].key)
    newest = newest.select("trip_id", "route_id", "service_id", "block_id").dropna()
    calls = dedupe_latest(realtime, ["trip_id"]).select("trip_id", stop_calls().alias("calls"))
    starts = F.filter("calls", lambda c: c["left"].isNotNull())
    arrivals = F.filter("calls", lambda c: c["came"].isNotNull())
    ends = calls.select(
        "trip_id", F.get(starts, F.lit(0))["left"].alias("start"), F.get(arrivals, F.size(arrivals) - 1)["came"].alias("end")
    ).dropna()
    order = Window.partitionBy("service_id", "block_id").orderBy("start.due", "trip_id")
    handed = newest.join(ends, "trip_id").withColumn("before", F.lag("end").over(order))
    handed = handed.filter(F.col("start.due") >= F.col("before.due"))
    late_in, late_out = F.col("before.delay") > threshold, F.col("start.delay") > threshold
    return handed.groupBy("route_id").agg(
        F.count("*").alias("handovers"),
        F.avg(F.col("start.due") - F.col("before.due")).alias("mean_turnaround_sec"),
        F.avg("before.delay").alias("mean_delay_in_sec"),
        F.avg("start.delay").alias("mean_delay_out_sec"),
        F.count_if(late_in & late_out).alias("inherited_late"),
        F.count_if(~late_in & late_out).alias("new_late"),
    )
