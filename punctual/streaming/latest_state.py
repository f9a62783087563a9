"""Current row per key of a streamed bronze table.

The stream keeps one state row per key, the newest version by ingestion
time, then source file, then the other columns (the batch dedupe's order),
with no expiry. In update mode each micro-batch emits only the keys it
changed; they are written to ``<out>/changes/period=<p>/batch_id=<n>`` (overwriting
only that batch's folder, so a replayed batch is idempotent).

Every ``PERIOD`` batches, the changes are folded into a snapshot of all keys in
``<out>/snapshots/period=<p>``, the state before that period's first batch. The current
state is the last snapshot and the changes since, so the cost of reading it follows the
number of keys, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from punctual.operators.dedupe import dedupe_latest
from punctual.operators.storage import path_exists, paths_like

#: Micro-batches between two snapshots.
PERIOD = 20


def start_latest_state(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    keys: list[str],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    period: int = PERIOD,
) -> StreamingQuery:
    """Stream Parquet files of ``source_dir`` into per-key state; returns the query.

    ``max_files_per_trigger`` caps the files of one micro-batch (no cap by
    default, so a start with ``available_now`` takes what has arrived in as
    few batches as Spark plans). ``period`` is the number of batches between two
    snapshots; it must stay the same as long as ``checkpoint_dir`` is used.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    state = dedupe_latest(stream, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        now, first = divmod(batch_id, period)
        snapshot = f"{out_dir}/snapshots/period={now}"
        if now and not first and not path_exists(spark, f"{snapshot}/_SUCCESS"):
            current_state(batch.sparkSession, out_dir, keys).write.mode("overwrite").parquet(snapshot)
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/period={now}/batch_id={batch_id}")

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_state(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The state now: each key's row from the latest batch that changed it."""
    complete = paths_like(spark, f"{out_dir}/snapshots/period=*/_SUCCESS")
    last = max((int(path.split("/")[-2].removeprefix("period=")) for path in complete), default=0)
    parts = []
    if last:
        parts.append(spark.read.parquet(f"{out_dir}/snapshots/period={last}").withColumn("batch_id", F.lit(-1)))
    if not last or path_exists(spark, f"{out_dir}/changes/period={last}"):
        parts.append(spark.read.parquet(f"{out_dir}/changes/period={last}"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("_row")
    )
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in cols])
