"""Table reads and writes: path and catalog tables, appends, overwrites, quarantine.

Parquet is the storage format. Path tables are folders of Parquet files;
appends add files and readers merge schemas, so later batches may add
columns. Overwrites replace a folder's files and schema. Named tables are
written to fresh folders, and their catalog entries switched when all is stored.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from punctual.functions.clock import service_date
from punctual.settings import INGESTED_AT


def _hadoop(spark: SparkSession, path: str):
    """A path as Hadoop's type, and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (checked through Hadoop)."""
    hpath, fs = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match a glob pattern."""
    hpath, fs = _hadoop(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(hpath) or []]


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if it is there already, so one caller alone gets True."""
    hpath, fs = _hadoop(spark, path)
    fs.mkdirs(hpath.getParent())
    if fs.getScheme() == "file":  # Hadoop's local files have no exclusive creation
        try:
            os.close(os.open(hpath.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError as exc:
        if fs.exists(hpath):
            return False
        raise exc
    return True


def read_path_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read a Parquet path table, merging the schemas of its files."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """A path table, or None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    return read_path_table(spark, path)


def table_scan(spark: SparkSession, path_or_name: str) -> DataFrame:
    """Read a table by path (anything with a ``/``) or by catalog name."""
    if "/" in path_or_name:
        return read_path_table(spark, path_or_name)
    return spark.table(path_or_name)


def append_evolving(df: DataFrame, path: str) -> None:
    """Append ``df`` to a path table; new columns are accepted on read."""
    df.write.mode("append").parquet(path)


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace the rows and schema of a path table.

    Where there is a table already, the new rows are computed and stored aside first, so a
    plan that fails leaves it as it was, and ``df`` may read the table itself. Readers that
    must never find it half written need a named table, see :class:`Publication`.
    """
    if path_exists(df.sparkSession, path):
        df = df.checkpoint()
    df.write.mode("overwrite").parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: set, staged: bool = False
) -> None:
    """Replace the partitions ``values`` of a path table with ``rows``; others stay unwritten.

    ``rows`` holds rows of those partitions only and may be read from the table
    itself. A partition left without rows is overwritten with none. The rows are stored
    aside first, unless they are ``staged`` in a checkpoint already.
    """
    if not values:
        return
    rows = rows if staged else rows.checkpoint()
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    if filled:
        rows.hint("rebalance", F.col(column)).write.partitionBy(column).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path)
    for value in values - filled:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={name}")


def write_buckets(rows: DataFrame, folder: str, columns: list[str], buckets: int) -> None:
    """Store ``rows`` in a fresh ``folder`` in ``buckets`` by ``columns``, for joins that leave them in place."""
    table = _bucket_table(folder)
    rows.repartition(buckets, *columns).write.bucketBy(buckets, *columns).sortBy(*columns).option(
        "path", folder
    ).saveAsTable(table)


def read_buckets(spark: SparkSession, folder: str, columns: list[str], buckets: int) -> DataFrame:
    """Rows that ``write_buckets`` has stored, also in an earlier session.

    Spark keeps the layout of buckets in its catalog, so the folder gets an entry there.
    """
    table = _bucket_table(folder)
    if not spark.catalog.tableExists(table):
        fields = spark.read.parquet(folder).schema
        listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        keys = ", ".join(f"`{c}`" for c in columns)
        spark.sql(
            f"CREATE TABLE {table} ({listed}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )
    return spark.table(table)


def _bucket_table(folder: str) -> str:
    return "default.buckets_" + hashlib.sha256(folder.encode()).hexdigest()[:16]


PUBLISH_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("row_count", LongType())]
)


class Publication:
    """A new version of one or more named tables, which readers see once all of it is stored.

    ``write`` stores a table's rows in a fresh folder. When the ``with`` block ends, the
    catalog entries are pointed at the new folders, one quick catalog call for each table;
    if the block raises, none is, and every name keeps its old rows. Old folders are
    left as they are, so that queries which still read them can finish.

    The schema is created if absent, with its tables below ``location``.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark, self.schema = spark, schema
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{where}")
        root = spark.catalog.getDatabase(schema).locationUri.rstrip("/")
        self.folder = f"{root}/versions/{uuid.uuid4().hex}"
        self.rows: dict[str, int] = {}

    def __enter__(self) -> Publication:
        return self

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store the rows of table ``name``, count them into ``rows``, and return them as stored."""
        obs = Observation(f"publish_{self.schema}_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.folder}/{name}")
        self.rows[name] = int(obs.get["rows"])
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            for name in self.rows:
                self._switch(name, f"{self.folder}/{name}")

    def _switch(self, name: str, folder: str) -> None:
        spark, table = self.spark, f"`{self.schema}`.`{name}`"
        if spark.catalog.tableExists(table):
            if spark.table(table).schema == spark.read.parquet(folder).schema:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                spark.catalog.refreshTable(table)
                return
            # Only the entry goes: renamed, a table that owns its files keeps them.
            if spark.catalog.getTable(table).tableType == "MANAGED":
                old = f"`{self.schema}`.`{name}_before_{uuid.uuid4().hex[:8]}`"
                spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
            else:
                spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    schema: str,
    name: str,
    location: str | None = None,
) -> int:
    """Create ``schema`` if absent, overwrite ``schema.name`` and return its row count.

    The count is observed while the rows are written, so the data is passed
    over once. ``location`` is where a newly created schema keeps its tables. Until the
    new rows are complete, readers find the old ones.
    """
    with Publication(spark, schema, location) as new:
        new.write(name, df)
    return new.rows[name]


def null_safe_all(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """True when both sides agree in every listed column, nulls equal."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


#: Columns that a quarantine has beside those of its rows.
ROW_HASH, ROW_DAY = "_row_hash", "_day"


def quarantine_append(spark: SparkSession, rejected: DataFrame, path: str) -> int:
    """Append the rows of ``rejected`` not already in the quarantine at ``path``.

    Rows equal in every column, nulls equal, count as present, so a rerun
    over the same bronze adds nothing. Each row is stored with a 128-bit hash of its
    values, by ingestion day (null for rows without ingestion time): a rerun reads the
    hashes of its own days only. A column that is null does not count in the hash, so
    tables may gain columns. The new rows are staged in a checkpoint before the
    append so the write never reads the files it adds.
    Returns the number of rows appended; nothing is written when it is 0.
    """
    values = sorted(rejected.columns)
    # A value is hashed with its column's name, so that it counts for that column only.
    named = [F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), F.col(c))) for c in values]
    day = service_date(INGESTED_AT) if INGESTED_AT in values else F.lit(None).cast("date")
    fresh = rejected.withColumns(
        {ROW_HASH: F.array(F.xxhash64(F.lit(0), *named), F.xxhash64(F.lit(1), *named)), ROW_DAY: day}
    ).dropDuplicates([ROW_HASH])
    if path_exists(spark, path):
        fresh = fresh.checkpoint()
        days = [r[0] for r in fresh.select(ROW_DAY).distinct().collect()]
        here = F.col(ROW_DAY).isin([d for d in days if d is not None])
        if None in days:
            here = here | F.col(ROW_DAY).isNull()
        # With its schema given, Spark opens no file of other days.
        existing = spark.read.schema(f"{ROW_HASH} array<long>, {ROW_DAY} date").parquet(path)
        fresh = fresh.join(existing.filter(here).select(ROW_HASH), ROW_HASH, "left_anti")
    fresh = fresh.checkpoint()
    n = fresh.count()
    if n:
        fresh.hint("rebalance", F.col(ROW_DAY)).write.partitionBy(ROW_DAY).mode("append").parquet(path)
    return n


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a quarantine as they were rejected."""
    return read_path_table(spark, path).drop(ROW_HASH, ROW_DAY)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, duplicates kept, missing columns null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def layer_row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table of a layer: its name and row count, in one job."""
    if not tables:
        return spark.createDataFrame([], PUBLISH_SCHEMA)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(df: DataFrame, lead: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows ordered by ``lead`` then the other columns, nulls first.

    A top-k: each task keeps its best ``n`` rows before the final merge.
    """
    rest = [c for c in df.columns if c not in lead]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in lead + rest]).limit(n)
