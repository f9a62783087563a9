"""Newest-row-per-key and exact-duplicate removal.

Bronze tables are append-only, so a key can have many versions. The newest
wins: the greatest ingestion time, then the greatest source file, then the
greatest remaining columns in table order with nulls lowest, which makes the
winner deterministic even among files of one ingestion run.

The winner is found with ``max`` over a struct whose leading fields are the
ordering columns. That is an ordinary aggregate with a map-side partial step:
each task reduces its rows to one per key before the shuffle, so a key holding
a large share of the table never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.settings import INGESTED_AT, SOURCE_FILE


def dedupe_latest(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    order: tuple[str, ...] = (INGESTED_AT, SOURCE_FILE),
) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, then by the other columns.

    Null key values group together. Exact repeats collapse to one row. Columns
    and their order are unchanged.
    """
    if not keys:
        return dedupe_exact(df)
    lead = [c for c in order if c in df.columns]
    rest = [c for c in df.columns if c not in lead]
    packed = F.struct(*[F.col(c) for c in lead + rest])
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.max(packed).alias("_newest"))
        .select(*[F.col("_newest").getField(c).alias(c) for c in df.columns])
    )


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop rows identical in every column (lineage included); nulls are equal."""
    return df.dropDuplicates()
