"""Default parameters and the quality rules of the seven bronze tables.

Every operator takes these as arguments; the values here are the defaults a
deployment uses unless it overrides them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Stop arrivals within this many seconds of schedule, either way, are on time.
ON_TIME_THRESHOLD_SECONDS = 300
# Trailing window of the route features, in hours.
LOOKBACK_HOURS = 3
# Share of usable feature rows, latest by scheduled time, held out for testing.
TEST_FRACTION = 0.2
# Completed days the drift check evaluates, and the accuracy drop that counts as drift.
DRIFT_WINDOW_DAYS = 2
DRIFT_THRESHOLD = 0.05
# Random forest size and seed.
NUM_TREES = 100
SEED = 42
MAX_DEPTH = 8
FEATURE_COLUMNS = (
    "hour_of_day",
    "day_of_week",
    "route_avg_delay_recent",
    "route_pct_on_time_recent",
)
LABEL_COLUMN = "on_time"
CHAMPION_ALIAS = "champion"

# Lineage columns every bronze row carries.
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"

TIMETABLE_TABLES = ("stops", "routes", "trips", "stop_times")
FEED_TABLES = ("vehiclepos", "realtime", "alerts")
BRONZE_TABLES = TIMETABLE_TABLES + FEED_TABLES


@dataclass(frozen=True)
class TableRules:
    """Quality rules of one table.

    ``not_null`` lists required columns; ``ranges`` maps a column to an
    inclusive ``(low, high)`` interval; ``allowed`` maps a column to the
    numbers it may hold. Text values are read as numbers before the range and
    allowed-value rules compare them. ``key`` is the unique key that the
    newest-row dedupe keeps one row for; an empty key means exact dedupe.
    """

    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    allowed: dict[str, tuple[float, ...]] = field(default_factory=dict)


# Quality rules per bronze table: unique key, required columns, numeric ranges
# and allowed codes, as the timetable and feed specifications define them.
RULES: dict[str, TableRules] = {
    "stops": TableRules(
        key=("stop_id",),
        not_null=("stop_id", "stop_name", "stop_lat", "stop_lon"),
        ranges={"stop_lat": (-90.0, 90.0), "stop_lon": (-180.0, 180.0)},
        allowed={
            "location_type": (0, 1, 2, 3, 4, 5, 6, 7, 8),
            "wheelchair_boarding": (0, 1, 2),
        },
    ),
    "routes": TableRules(
        key=("route_id",),
        not_null=("route_id", "route_type"),
        allowed={"route_type": (0, 1, 2, 3, 4, 5, 6, 7)},
    ),
    "trips": TableRules(
        key=("trip_id",),
        not_null=("route_id", "service_id", "trip_id"),
        allowed={"direction_id": (0, 1), "wheelchair_accessible": (0, 1, 2)},
    ),
    "stop_times": TableRules(
        key=("trip_id", "stop_sequence"),
        not_null=("trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"),
        allowed={"pickup_type": (0, 1, 2, 3), "drop_off_type": (0, 1, 2, 3)},
    ),
    "vehiclepos": TableRules(
        key=("trip_id", "vehicle_timestamp"),
        not_null=("entity_id", "trip_id", "vehicle_timestamp"),
        ranges={
            "latitude": (-90.0, 90.0),
            "longitude": (-180.0, 180.0),
            "bearing": (0.0, 360.0),
        },
    ),
    "realtime": TableRules(
        key=("entity_id",),
        not_null=("entity_id", "trip_id"),
    ),
    "alerts": TableRules(
        key=("entity_id",),
        not_null=("entity_id", "cause", "effect"),
        allowed={
            "cause": (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12),
            "effect": (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11),
        },
    ),
}
