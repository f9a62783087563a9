"""Stop-time updates of a trip update, kept in bronze as a JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only the fields the fact needs are parsed; the rest of each object is skipped.
STOP_UPDATE_SCHEMA = "array<struct<stopId:string, arrival:struct<delay:int>>>"


def explode_stop_updates(realtime: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``stop_time_updates_json``.

    Adds ``stop_id`` (the element's ``stopId``) and ``actual_delay_seconds``
    (its ``arrival.delay``). A null, empty or unparseable array gives one row
    whose two new columns are null, so no trip update disappears.
    ``keep`` lists the realtime columns carried along (default: all).
    """
    cols = keep if keep is not None else realtime.columns
    u = F.explode_outer(F.from_json(F.col("stop_time_updates_json"), STOP_UPDATE_SCHEMA))
    return realtime.select(*cols, u.alias("_u")).select(
        *cols,
        F.col("_u.stopId").alias("stop_id"),
        F.col("_u.arrival.delay").alias("actual_delay_seconds"),
    )
