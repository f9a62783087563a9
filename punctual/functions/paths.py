"""Landing paths.

Snapshots land at ``.../gtfs/<feed>/run_id=<yyyyMMdd_HHmmss>/fetched_at=<same>/<file>``.
The feed, the run and fetch stamps and the file name are all read from the
path, so a listing never has to open a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_key(path: Column | str) -> Column:
    """The path from its first ``gtfs/`` on, or the whole path without one.

    Absolute and relative spellings of one landed file share this key.
    """
    p = _col(path)
    pos = F.instr(p, "gtfs/")
    return F.when(pos > 0, p.substr(pos, F.length(p))).otherwise(p)


def feed_of(path: Column | str) -> Column:
    """The path segment right after the first ``gtfs/``; null without one."""
    p = _col(path)
    seg = F.regexp_extract(p, r"gtfs/([^/]+)", 1)
    return F.when(F.instr(p, "gtfs/") > 0, seg)


def file_name_of(path: Column | str) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def landing_stamp(path: Column | str, name: str) -> Column:
    """Timestamp of a ``name=yyyyMMdd_HHmmss`` path segment, read in UTC."""
    text = F.regexp_extract(_col(path), rf"(?:^|/){name}=([0-9]{{8}}_[0-9]{{6}})(?:/|$)", 1)
    return F.when(
        text != "",
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX")),
    )
