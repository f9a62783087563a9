"""Column expressions: clocks, dates, lenient numbers, landing paths, stop updates."""

from punctual.functions.clock import (
    day_of_week,
    event_epoch,
    hour_of_day,
    service_date,
    service_time_seconds,
)
from punctual.functions.numbers import as_number
from punctual.functions.paths import feed_of, file_name_of, landing_stamp, path_key

__all__ = [
    "as_number",
    "day_of_week",
    "event_epoch",
    "feed_of",
    "file_name_of",
    "hour_of_day",
    "landing_stamp",
    "path_key",
    "service_date",
    "service_time_seconds",
]
