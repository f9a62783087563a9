"""Trip delay features: scheduled time, calendar features and trailing route figures.

The trailing figures look back over ``[t - lookback, t - 1 s]`` on the same
route, so a row never sees its own outcome or that of rows at the same
second. They are computed without a window over raw fact rows:

1. fact rows are reduced to one row per (route, scheduled second) holding
   integer sums and counts, a map-side combined aggregate;
2. each second is placed in its lookback-long time block and copied into the
   next block, at the second after which it is out of reach there;
3. per (route, block), the trailing totals are those of the block before plus
   one running sum, to which a second is added and from which its copy is
   taken, and
4. the per-second figures are joined back to the fact rows.

A partition therefore holds at most two lookback spans of one route, however
busy the route is or however many rows share a second, and is summed in one
pass, however long the lookback is. Sums of integers keep the means exact.

These rows are small but take long for their size, so Spark, which sizes tasks by
bytes, gives each task many of them. :func:`tasks_for` gives a number of tasks that
grows with the rows instead.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.clock import day_of_week, event_epoch, hour_of_day, service_time_seconds
from punctual.settings import FEATURE_COLUMNS, LABEL_COLUMN, LOOKBACK_HOURS

FEATURE_TABLE_COLUMNS = (
    "trip_id",
    "route_id",
    "stop_id",
    "stop_sequence",
    "service_date",
    "scheduled_arrival_time",
    "event_epoch",
    "hour_of_day",
    "day_of_week",
    "route_avg_delay_recent",
    "route_pct_on_time_recent",
    "actual_delay_seconds",
    "on_time",
)


ROWS_PER_TASK = 100_000


def tasks_for(stored: DataFrame) -> int:
    """Tasks for the trailing figures of a stored table, so that none takes longer as it grows."""
    return max(1, math.ceil(stored.count() / ROWS_PER_TASK))


def with_schedule_time(fact: DataFrame) -> DataFrame:
    """Add ``event_epoch``, ``hour_of_day`` and ``day_of_week`` to fact rows."""
    secs = service_time_seconds("scheduled_arrival_time")
    return fact.withColumns(
        {
            "event_epoch": event_epoch("service_date", secs),
            "hour_of_day": hour_of_day(secs),
            "day_of_week": day_of_week("service_date"),
        }
    )


def trailing_route_figures(
    df: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    route_col: str = "route_id",
    time_col: str = "event_epoch",
    delay_col: str = "actual_delay_seconds",
    flag_col: str = "on_time",
    tasks: int | None = None,
) -> DataFrame:
    """Add ``route_avg_delay_recent`` and ``route_pct_on_time_recent`` to ``df``.

    Both look back over ``[t - lookback, t - 1]`` seconds on the same route
    (null routes form one route); non-null values only; null when the window
    holds none, and null for rows whose time is null. The on-time figure is
    a share in [0, 1]. ``tasks`` is the number of tasks that sum the blocks; without
    it Spark chooses.
    """
    span = int(lookback_hours) * 3600
    if span <= 0:
        raise ValueError("lookback_hours must be positive")
    r, t = F.col(route_col), F.col(time_col)
    per_second = (
        df.filter(t.isNotNull())
        .groupBy(r.alias("_route"), t.alias("_t"))
        .agg(
            F.coalesce(F.sum(F.col(delay_col).cast("long")), F.lit(0)).alias("_ds"),
            F.count(delay_col).alias("_dn"),
            F.coalesce(F.sum(F.col(flag_col).cast("long")), F.lit(0)).alias("_fs"),
            F.count(flag_col).alias("_fn"),
        )
    )
    copies = per_second.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_t", F.col("_t") + F.col("_copy") * span
    ).withColumn("_block", F.floor(F.col("_t") / span))
    if tasks:
        copies = copies.repartition(tasks, "_route", "_block")
    # A second comes before the copy that ends at it, so the rows before it are the earlier seconds.
    block = Window.partitionBy("_route", "_block").orderBy("_t", "_copy")
    earlier = block.rowsBetween(Window.unboundedPreceding, -1)
    whole = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.col("_copy") == 0

    def total(c: str) -> Column:
        running = F.sum(F.when(own, F.col(c)).otherwise(-F.col(c))).over(earlier)
        before = F.sum(F.when(own, 0).otherwise(F.col(c))).over(whole)
        return F.coalesce(running, F.lit(0)) + before

    trailing = copies.select(
        "_route",
        "_t",
        "_copy",
        total("_ds").alias("_wds"),
        total("_dn").alias("_wdn"),
        total("_fs").alias("_wfs"),
        total("_fn").alias("_wfn"),
    ).filter(own)
    figures = trailing.select(
        "_route",
        "_t",
        F.when(F.col("_wdn") > 0, F.col("_wds") / F.col("_wdn")).alias("route_avg_delay_recent"),
        F.when(F.col("_wfn") > 0, F.col("_wfs") / F.col("_wfn")).alias(
            "route_pct_on_time_recent"
        ),
    )
    # A row without a time never matches: its join key is a hash of the row
    # with a match flag of false, so such rows spread over all tasks instead
    # of piling up in the one that null keys hash to, and ``df`` is read only
    # by the aggregate above and this join.
    timed = t.isNotNull()
    salt = F.xxhash64(*[F.col(c) for c in df.columns])
    keyed = df.withColumns(
        {"_jt": F.when(timed, t).otherwise(salt), "_jk": timed}
    )
    figures = figures.withColumn("_fk", F.lit(True))
    cond = (
        r.eqNullSafe(F.col("_route"))
        & (F.col("_jt") == F.col("_t"))
        & (F.col("_jk") == F.col("_fk"))
    )
    return keyed.join(figures, cond, "left").drop("_route", "_t", "_jt", "_jk", "_fk")


def delay_features(
    fact: DataFrame, lookback_hours: int = LOOKBACK_HOURS, tasks: int | None = None
) -> DataFrame:
    """The 13-column feature table, one row per fact row."""
    timed = with_schedule_time(fact)
    return trailing_route_figures(timed, lookback_hours, tasks=tasks).select(*FEATURE_TABLE_COLUMNS)


def complete_cases(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows with a non-null value in every listed column (NaN is kept)."""
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


TRAINING_COLUMNS = FEATURE_COLUMNS + ("actual_delay_seconds", LABEL_COLUMN)


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows usable for training: four features, the delay and the label."""
    return complete_cases(features, TRAINING_COLUMNS)


def latest_day(df: DataFrame, date_col: str = "service_date") -> DataFrame:
    """Rows on the greatest non-null date, chosen before any other filtering.

    A left-semi join against the one-row maximum keeps it a single plan.
    """
    top = df.agg(F.max(date_col).alias("_latest"))
    return df.join(F.broadcast(top), F.col(date_col) == F.col("_latest"), "left_semi")


def completed_days(
    df: DataFrame,
    as_of: Column | str | None = None,
    window_days: int = 2,
    date_col: str = "service_date",
) -> DataFrame:
    """Rows with ``as_of - window_days <= date < as_of``; ``as_of`` defaults to today in UTC."""
    if as_of is None:
        day = F.to_date(F.lit(dt.datetime.now(dt.timezone.utc).date().isoformat()))
    elif isinstance(as_of, str):
        day = F.to_date(F.lit(as_of))
    else:
        day = as_of
    d = F.col(date_col)
    return df.filter((d >= F.date_sub(day, window_days)) & (d < day))
