"""A lake kept up to date from a landing folder, touching only what new files change.

Below the lake's folder:

* ``bronze/<table>.parquet``: every ingested row;
* ``ingested_files``: the ledger of the landed files that bronze holds;
* ``newest/<table>``: the newest row per key with its rule status, by ingestion day;
  the valid ones are silver, see :func:`silver_table`;
* ``quarantine/<table>``: rejected rows, each once;
* ``timetable/<time>-<buckets>``: the cleaned stop times as the fact joins them, in buckets by
  trip and stop, so that only a changed timetable is shuffled; the last one counts;
* ``gold/<table>``: fact, daily rollup and features, by service date;
* ``refreshes``: the steps of each run, so that a run that broke off is completed by the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.clock import service_date
from punctual.functions.paths import feed_of
from punctual.operators import features, punctuality
from punctual.operators.cleaning import FAILED_RULES
from punctual.operators.dedupe import dedupe_latest
from punctual.operators.quality import INVALID, VALID, label_rows
from punctual.operators.storage import (
    null_safe_all,
    paths_like,
    quarantine_append,
    read_buckets,
    read_optional,
    replace_partitions,
    write_buckets,
)
from punctual.plans.ingest import archive_of, ingest_feed_files, ingest_timetables
from punctual.session import shared_folder, table_path
from punctual.settings import (
    BRONZE_TABLES,
    FEED_TABLES,
    INGESTED_AT,
    LOOKBACK_HOURS,
    RULES,
    SOURCE_FILE,
    TIMETABLE_TABLES,
)
from punctual.sources.landing import list_landing, with_content
from punctual.sources.ledger import FileLedger

FACT, DAILY, FEATURES = "fact_on_time_performance", "agg_route_daily_performance", "ml_features_trip_delay"
DAY, STATUS = "_day", "_status"
# What the fact shows of each table: a change of anything else leaves it as it is.
SHOWN = {
    "realtime": [DAY, "trip_id", "route_id", "vehicle_id", "stop_time_updates_json"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence", "arrival_time"],
    "routes": ["route_id", "route_short_name"],
}


def _on_days(column: str, days: set) -> Column:
    """True on the given days; a set may hold None."""
    known = F.col(column).isin([d for d in days if d is not None])
    return F.col(column).isNull() | known if None in days else known


def _days(rows: DataFrame, column: str) -> set:
    return {r[0] for r in rows.select(column).distinct().collect()}


def _stored(spark: SparkSession, path: str, day: str) -> DataFrame | None:
    table = read_optional(spark, path)
    return table if table is None else table.withColumn(day, F.col(day).cast("date"))


def silver_table(spark: SparkSession, lake: str, name: str) -> DataFrame | None:
    """The cleaned rows of a table of the lake, with their ingestion day as ``_day``."""
    newest = _stored(spark, f"{lake}/newest/{name}", DAY)
    return newest if newest is None else newest.filter(F.col(STATUS) == VALID).drop(STATUS, FAILED_RULES)


def gold_table(spark: SparkSession, lake: str, name: str) -> DataFrame | None:
    """A gold table of the lake."""
    return _stored(spark, f"{lake}/gold/{name}", "service_date")


def timetable(spark: SparkSession, lake: str) -> DataFrame | None:
    """The cleaned stop times in buckets by trip and stop."""
    stored = paths_like(spark, f"{lake}/timetable/*/_SUCCESS")
    if not stored:
        return None
    name = max(path.split("/")[-2] for path in stored)
    return read_buckets(spark, f"{lake}/timetable/{name}", ["trip_id", "stop_id"], int(name.rsplit("-", 1)[1]))


def _store_timetable(spark: SparkSession, lake: str) -> None:
    rows = silver_table(spark, lake, "stop_times")
    if rows is not None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
        write_buckets(
            rows.select(*SHOWN["stop_times"]), f"{lake}/timetable/{now}-{buckets}", ["trip_id", "stop_id"], buckets
        )


def _log(spark: SparkSession, lake: str, clock: dt.datetime, step: str, days=(None,)) -> None:
    rows = [(clock, step, day) for day in days]
    spark.createDataFrame(rows, "clock timestamp, step string, day date").coalesce(1).write.mode(
        "append"
    ).parquet(f"{lake}/refreshes")


def _unfinished(spark: SparkSession, lake: str) -> DataFrame | None:
    """Log rows of runs that began and did not end."""
    log = read_optional(spark, f"{lake}/refreshes")
    if log is None:
        return None
    done = log.filter("step = 'done'").select("clock").distinct()
    return log.join(done, "clock", "left_anti")


def _merge(spark: SparkSession, lake: str, name: str, incoming: DataFrame):
    """The rows to write, their days and the differences that the fact may show.

    An incoming row counts when it is newer than the stored one of its key. Days
    to write are those of such rows and of the rows that they replace.
    """
    keys = list(RULES[name].key)
    fresh = dedupe_latest(incoming, keys)
    stored = _stored(spark, f"{lake}/newest/{name}", DAY)
    if stored is None:
        changed = label_rows(fresh, RULES[name], FAILED_RULES, STATUS)
        replaced = None
    else:
        same_key = null_safe_all(stored, fresh, keys)
        rivals = stored.join(fresh, same_key, "left_semi").drop(DAY, STATUS, FAILED_RULES)
        both = rivals.withColumn("_kept", F.lit(True)).unionByName(
            fresh.withColumn("_kept", F.lit(False)), allowMissingColumns=True
        )
        winners = dedupe_latest(both, keys).filter("NOT _kept").drop("_kept")
        changed = label_rows(winners, RULES[name], FAILED_RULES, STATUS)
    changed = changed.withColumn(DAY, service_date(INGESTED_AT)).checkpoint()
    days = _days(changed, DAY)
    rows = changed
    if stored is not None:
        same_key = null_safe_all(stored, changed, keys)
        replaced = stored.join(changed, same_key, "left_semi").checkpoint()
        days |= _days(replaced, DAY)
        untouched = stored.filter(_on_days(DAY, days)).join(changed, same_key, "left_anti")
        rows = untouched.unionByName(changed, allowMissingColumns=True)
    differing = None
    if name in SHOWN:
        now, before = (
            None if df is None else df.filter(F.col(STATUS) == VALID).select(*SHOWN[name])
            for df in (changed, replaced)
        )
        differing = now
        if before is not None:
            differing = now.exceptAll(before).unionByName(before.exceptAll(now)).checkpoint()
    return rows, days, changed, differing


def _spans(fact: DataFrame) -> dict:
    """First and last scheduled second of each service date."""
    timed = features.with_schedule_time(fact)
    rows = timed.groupBy("service_date").agg(F.min("event_epoch"), F.max("event_epoch")).collect()
    return {day: (low, high) for day, low, high in rows if low is not None}


def _near(spans: dict, low: int, high: int) -> set:
    return {day for day, (first, last) in spans.items() if first <= high and last >= low}


def update_tables(
    spark: SparkSession, lake: str, incoming: dict[str, DataFrame], clock: dt.datetime, owed: dict
) -> None:
    """Bring silver, quarantine and gold in line with new bronze rows.

    ``owed`` holds the service dates that a broken-off run still has to write, and
    whether it may have left the timetable behind.
    """
    shared_folder(spark)
    fact_days = set(owed.get("fact", ()))
    merged = {name: _merge(spark, lake, name, rows) for name, rows in incoming.items()}
    if "realtime" in merged:
        fact_days |= _days(merged["realtime"][3], DAY)
    # A changed timetable or route shows on the days of the trips that use it, as they were stored;
    # days of newly stored trips are listed already.
    trips = silver_table(spark, lake, "realtime")
    if trips is not None:
        if gold_table(spark, lake, FACT) is None:
            fact_days |= _days(trips, DAY)
        for name, key in (("stop_times", "trip_id"), ("routes", "route_id")):
            if name in merged:
                fact_days |= _days(trips.join(merged[name][3], key, "left_semi"), DAY)
    if fact_days:
        _log(spark, lake, clock, "fact", fact_days)
    for name, (rows, days, changed, _) in merged.items():
        replace_partitions(rows, f"{lake}/newest/{name}", DAY, days, staged=rows is changed)
        rejected = changed.filter(F.col(STATUS) == INVALID).drop(STATUS, DAY)
        quarantine_append(spark, rejected, f"{lake}/quarantine/{name}")
    changed_times = "stop_times" in merged and not merged["stop_times"][3].isEmpty()
    if changed_times or owed.get("timetable") or timetable(spark, lake) is None:
        _store_timetable(spark, lake)
    _update_gold(spark, lake, clock, fact_days, set(owed.get("features", ())))


def _update_gold(
    spark: SparkSession, lake: str, clock: dt.datetime, fact_days: set, feature_days: set
) -> None:
    realtime, routes = (silver_table(spark, lake, name) for name in ("realtime", "routes"))
    stop_times = timetable(spark, lake)
    if not (fact_days or feature_days) or any(table is None for table in (realtime, stop_times, routes)):
        return
    stored = gold_table(spark, lake, FACT)
    before = {} if stored is None else _spans(stored.filter(_on_days("service_date", fact_days)))
    fact = punctuality.on_time_fact(
        realtime.filter(_on_days(DAY, fact_days)), stop_times, routes
    ).checkpoint()
    after = _spans(fact)
    others = {} if stored is None else _spans(stored.filter(~_on_days("service_date", fact_days)))
    spans, lookback = others | after, LOOKBACK_HOURS * 3600
    # Trailing figures reach over midnight, so the features of a neighbouring date may change too.
    feature_days = feature_days | fact_days
    for low, high in [*before.values(), *after.values()]:
        feature_days |= _near(spans, low, high + lookback)
    _log(spark, lake, clock, "features", feature_days)
    replace_partitions(fact, f"{lake}/gold/{FACT}", "service_date", fact_days, staged=True)
    daily = punctuality.route_daily_performance(fact)
    replace_partitions(daily, f"{lake}/gold/{DAILY}", "service_date", fact_days)
    needed = set(feature_days)
    for day in feature_days & spans.keys():
        needed |= _near(spans, spans[day][0] - lookback, spans[day][1])
    seen = gold_table(spark, lake, FACT).filter(_on_days("service_date", needed))
    rows = features.delay_features(seen, LOOKBACK_HOURS, features.tasks_for(seen))
    replace_partitions(rows.filter(_on_days("service_date", feature_days)),
                       f"{lake}/gold/{FEATURES}", "service_date", feature_days)


def build(spark: SparkSession, lake: str, clock: dt.datetime | None = None) -> None:
    """Build silver and gold of a lake from the bronze tables in its folder."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    tables = {name: read_optional(spark, table_path(f"{lake}/bronze", name)) for name in BRONZE_TABLES}
    _log(spark, lake, clock, "began")
    update_tables(spark, lake, {n: df for n, df in tables.items() if df is not None}, clock, {})
    _log(spark, lake, clock, "done")


def _ledger(spark: SparkSession, lake: str) -> FileLedger:
    """The lake's ledger of ingested files, begun from its bronze tables where it has none."""
    ledger = FileLedger(spark, f"{lake}/ingested_files")
    if not ledger.exists():
        ledger.record(spark.createDataFrame([], "path string"))
        for name in BRONZE_TABLES:
            table = read_optional(spark, table_path(f"{lake}/bronze", name))
            if table is not None:
                source = archive_of() if name in TIMETABLE_TABLES else F.col(SOURCE_FILE)
                ledger.record(table.select(source.alias("path")))
    return ledger


def _listed(spark: SparkSession, lake: str, landing: str) -> dt.datetime | None:
    """The time of the last finished run that listed ``landing``."""
    log = read_optional(spark, f"{lake}/refreshes")
    if log is None:
        return None
    done = log.filter("step = 'done'").select("clock").distinct()
    listed = log.filter(F.col("step") == f"listed {landing}").join(done, "clock", "left_semi")
    last = listed.agg(F.unix_seconds(F.max("clock"))).first()[0]
    return None if last is None else dt.datetime.fromtimestamp(last, dt.timezone.utc)


def _ingested(spark: SparkSession, lake: str, name: str, clocks: list, since: dt.datetime | None) -> DataFrame | None:
    """The bronze rows of a table with the ingestion times ``clocks``.

    With ``since``, only files written after it are opened, whatever else the table holds.
    """
    path, newest = table_path(f"{lake}/bronze", name), _stored(spark, f"{lake}/newest/{name}", DAY)
    if since is None or newest is None:
        table = read_optional(spark, path)
    else:
        recent = spark.read.options(mergeSchema="true", timeZone="UTC", modifiedAfter=since.strftime("%Y-%m-%dT%H:%M:%S"))
        # Columns that the new files lack are null, as in a read of the whole table.
        known = newest.drop(DAY, STATUS, FAILED_RULES).limit(0)
        table = recent.parquet(path).unionByName(known, allowMissingColumns=True)
    return None if table is None else table.filter(F.col(INGESTED_AT).isin(clocks))


def refresh(
    spark: SparkSession,
    landing: str,
    lake: str,
    clock: dt.datetime | None = None,
    look_back: dt.timedelta | None = dt.timedelta(days=2),
) -> dict[str, int]:
    """Ingest what newly landed below ``<landing>/gtfs`` and update what it changes.

    The first run lists the whole landing folder. Later ones list only run folders that are
    at most ``look_back`` older than the last run that changed the lake, or all with None.
    Files are new if the lake's ledger does not hold them; no bronze table is read to find them.
    Absent feeds are fine. New rows carry ``clock`` (now by default) as their
    ingestion time. Damaged files and archive members are recorded once, beside the
    bronze tables, and stop nothing; files that gave no row are not opened again.
    Returns the new rows per bronze table; without any, no table is written.

    A run that broke off is completed by the next: files that it had not recorded are
    read again, and only those of their rows that bronze lacks are appended.
    """
    shared_folder(spark)
    now = dt.datetime.now(dt.timezone.utc)
    clock = clock or now
    bronze, ledger = f"{lake}/bronze", _ledger(spark, lake)
    last = _listed(spark, lake, landing) if look_back is not None else None
    files = list_landing(spark, f"{landing}/gtfs", last and last - look_back, max(clock, now))
    fresh = ledger.unrecorded(files.select("path")).checkpoint()
    snapshots = fresh.filter(feed_of("path").isin(*FEED_TABLES))
    archives = fresh.filter(F.col("path").endswith(".zip") & ~F.coalesce(feed_of("path").isin(*FEED_TABLES), F.lit(False)))
    unfinished = _unfinished(spark, lake)
    open_rows = [] if unfinished is None else unfinished.collect()
    broken = {r["clock"] for r in open_rows}
    landed = not snapshots.isEmpty(), not archives.isEmpty()
    if not any(landed) and not open_rows:
        return {}
    _log(spark, lake, clock, "began")
    _log(spark, lake, clock, f"listed {landing}")
    touched = set(BRONZE_TABLES) if open_rows else set()
    if landed[1]:
        report = ingest_timetables(spark, with_content(archives), [], bronze, clock, broken)
        touched |= {r[0] for r in report.select("table_name").distinct().collect()}
        ledger.record(archives)
    if landed[0]:
        report = ingest_feed_files(spark, with_content(snapshots), [], bronze, clock, broken)
        touched |= {r[0] for r in report.filter("status = 'ok'").select("feed").distinct().collect()}
        ledger.record(snapshots)

    clocks = [clock, *{r["clock"] for r in open_rows}]
    # An hour makes up for clocks that differ between machines.
    since = None if open_rows else now - dt.timedelta(hours=1)
    incoming, counts = {}, {}
    for name in (n for n in BRONZE_TABLES if n in touched):
        rows = _ingested(spark, lake, name, clocks, since)
        if rows is not None and (n := rows.count()):
            incoming[name], counts[name] = rows, n
    owed = {step: {r["day"] for r in open_rows if r["step"] == step} for step in ("fact", "features")}
    owed["timetable"] = bool(open_rows)
    update_tables(spark, lake, incoming, clock, owed)
    for each in clocks:
        _log(spark, lake, each, "done")
    return counts
