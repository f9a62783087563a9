"""Drawing the documents that look most like a target text collection.

Every document is weighed by its words and word pairs, hashed into buckets: a bucket
that is more common in the target than in the corpus has a positive gain. Noise from
the document's id turns the highest scores into a weighted draw without replacement. The
cutoff is found without sorting the corpus: a quantile sketch names a bracket of scores,
exact counts on both sides confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.session import read_table, run_folder, ship_package

#: Buckets that words and word pairs are hashed into.
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Relative accuracy of the quantile sketch: one part in so many.
ACCURACY = 10_000
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20

# Lower-case letters and digits stay, capitals become small, bytes beyond ASCII stay; all else parts words.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of about ``PIECE`` bytes; no word is cut."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def text_features(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """Piece by piece, the number of words, and the buckets of all words and neighbouring pairs."""
    last = None
    for words in _pieces((text or b"").translate(_LOWER)):
        pairs = itertools.pairwise(words if last is None else [last, *words])
        found = [crc32(word) for word in words]
        found += [crc32(second, crc32(b" ", crc32(first))) for first, second in pairs]
        last = words[-1] if words else last
        yield len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in column ``text`` of all rows."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in text_features(text.as_py()):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of target and corpus."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def noise(doc_id: str | Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a document's id alone; a null id counts as empty text."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` (mean gain) and ``score`` (with noise) of each row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, len(batch)), np.int64)
            for i, text in enumerate(batch.column("text")):
                for words, buckets in text_features(text.as_py()):
                    rows[:, i] += words, len(buckets), gains[buckets].sum()
            words, features, total = rows
            weight = np.where(features > 0, total // np.maximum(features, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    weighed = rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + noise("doc_id", seed))


def _places(rows: DataFrame, folder: str, partitions: int) -> DataFrame:
    """Number the rows from 1, highest score first, ties by id; no task holds more than a range of them."""
    spark = rows.sparkSession
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("weight"), F.col("n_features")]
    rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")
    ).write.parquet(folder)
    stored = spark.read.parquet(folder)
    sizes = sorted(tuple(r) for r in stored.groupBy("part").count().collect())  # one row per partition
    before = itertools.accumulate((n for _, n in sizes), initial=0)
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part int, before long")
    place = F.col("at") - F.shiftleft(F.col("part").cast("long"), 33) + F.col("before") + 1
    return stored.join(F.broadcast(starts), "part").select(*rows.columns, place.alias("place"))


def _bracket(scores: DataFrame, wanted: int, n: int, accuracy: int) -> tuple[int, int, int]:
    """Scores ``low`` to ``high`` that hold the cutoff, and how many rows lie above ``high``.

    The sketch only proposes them; exact counts of the rows outside decide.
    """
    margin = 1.0 / accuracy
    while True:
        share = 1 - wanted / n
        low, high = scores.agg(
            F.percentile_approx("score", [max(0.0, share - margin), min(1.0, share + margin)], accuracy)
        ).first()[0]
        above, below = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < wanted <= n - below:
            return low, high, above
        margin *= 8


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = LEAST_WORDS, accuracy: int = ACCURACY
) -> DataFrame:
    """Draw ``percent`` of the documents, those likest to column ``text`` of ``target`` first.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (from
    1, null for documents that are not drawn), one row per input row. Only documents with
    ``least_words`` words or more are counted and drawn; the number drawn is rounded
    down. Ties go to the smaller id, null ids last. Null texts have no words. Repeated
    rows each count. An empty target or corpus is allowed.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "resampling")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weigh(docs, gains, seed).write.parquet(f"{folder}/weighed")
    weighed = spark.read.parquet(f"{folder}/weighed")
    fit = F.col("n_words") >= least_words
    n = weighed.where(fit).count()
    wanted = percent * n // 100
    rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return weighed.select("*", rank)
    low, high, above = _bracket(weighed.where(fit), wanted, n, accuracy)
    score = F.col("score")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The bracket alone decides who else is drawn; the rows above it are put in order for their ranks.
    top = _places(weighed.where(fit & (score > high)), f"{folder}/above", partitions).withColumnRenamed("place", "rank")
    place = F.col("place") + above
    middle = _places(weighed.where(fit & score.between(low, high)), f"{folder}/bracket", partitions)
    middle = middle.select(*weighed.columns, F.when(place <= wanted, place).alias("rank"))
    return top.unionByName(middle).unionByName(weighed.where(~fit | (score < low)).select("*", rank))


def benchmark_like_documents(spark, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn for their likeness to the benchmark texts."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
