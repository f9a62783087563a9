"""Documents dealt into chunks that one task can hold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk.
CHUNK_BYTES = 16 << 20


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``chunk``, ``doc_id`` and ``text`` of every row, about ``chunk_bytes`` of text to a chunk.

    A task that holds a chunk can ask once for each of its distinct words or
    passages, so that a word found everywhere costs one row per chunk and not
    one per occurrence. The chunk of a row depends on its id and text only.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / chunk_bytes))
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")
    return docs.select(chunk.alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"), "text")
