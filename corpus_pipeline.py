"""From raw documents to the shards of a training corpus, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the
columns of ``documents``; the last adds each row's shard and slot. ``tables_dir`` also
holds the ``labels`` and ``benchmark`` tables. Rows are told apart by ``doc_id`` and
``text``: ids may be null or shared, and rows alike in both stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import decontamination, mixture, near_duplicates, quality, shards
from punctual.session import read_table, run_folder


def _under_own_ids(docs: DataFrame) -> DataFrame:
    """The documents with an id made of id and text, which is never null."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for those ``dropped``, given by ids of their own."""
    gone = dropped.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, F.xxhash64(docs["doc_id"], docs["text"]) == gone["gone"], "left_anti")


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.train(docs, quality.bad_labels(read_table(spark, tables_dir, "labels")))
    return _without(docs, quality.judge(_under_own_ids(docs), model).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    found = near_duplicates.near_duplicates(_under_own_ids(docs), shingle=5, percent=80)
    return _without(docs, found.where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return _without(docs, decontamination.contaminated(_under_own_ids(docs), read_table(spark, tables_dir, "benchmark")))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mixture.draw_mixture(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the corpus in random order, cut into 24 shards of equal length."""
    return shards.into_shards(docs, n_shards=24)


STAGES = [
    ("quality", drop_bad_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_by_source),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
