"""Shuffling documents into shards of equal length, in two passes.

The first pass scatters rows evenly over buckets that fit in memory, which is
one exchange; the second shuffles each bucket and cuts the sequence of buckets
into shards. Only built-in functions touch the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.session import read_table

#: Bytes of text in a bucket.
BUCKET_BYTES = 8 << 20


def into_shards(docs: DataFrame, n_shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` in random order, with ``shard`` and ``slot``.

    Shards are numbered from 0 and differ by one row at most; slots count from 0
    within a shard. Rows are told apart by ``doc_id`` and ``text``, which may be
    null, empty, very long or repeated; every row comes out once. Columns called
    ``shard`` or ``slot`` are replaced, all others pass through, whatever their
    names. An empty table gives an empty table. Runs with the same seed, input
    and settings agree.

    A bucket is shuffled as one array by Spark's ``shuffle``, a Fisher-Yates
    permutation. It is filled in a fixed order first, since rows arrive from an
    exchange in any order.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_buckets = max(1, math.ceil((n_bytes or 0) / bucket_bytes), math.ceil(n_rows / 100_000))
    bucket = F.pmod(draw, F.lit(n_buckets))
    # One row per bucket: where its rows begin in the whole sequence.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy(bucket.alias("bucket")).count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    scattered = docs.select(
        bucket.alias("bucket"), draw.alias("draw"), F.struct(*(docs[c] for c in columns)).alias("row")
    )
    filled = (
        scattered.repartition("bucket")
        .sortWithinPartitions("bucket", "draw")
        .groupBy("bucket")
        .agg(F.collect_list("row").alias("rows"))
    )
    shuffled = filled.join(starts, "bucket").select(
        "start", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row")
    )
    place = F.col("start") + F.col("place")
    placed = shuffled.select("row", place.alias("place"), F.expr(f"(start + place) * {n_shards} div {max(n_rows, 1)}").alias("shard"))
    first = F.expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 17) -> None:
    """Write the shards as Parquet, a folder ``shard=N`` for each."""
    into_shards(docs, n_shards, seed).write.partitionBy("shard").parquet(path)


def sharded_documents(spark, tables_dir: str) -> DataFrame:
    """All documents in 24 shards, with sizes and checksums of their texts."""
    placed = into_shards(read_table(spark, tables_dir, "documents"), n_shards=24)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
