"""The ledger of ingested files: which landed files a lake has taken in.

A run records a file once its rows are in bronze, or once it proved to have none. What
is new is then found by comparing a listing with the ledger, which has one short row per
file, instead of with the source files of all bronze rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.paths import path_key
from punctual.operators.storage import read_optional


class FileLedger:
    """The ledger stored at ``path``; files are known by the part of their path from ``gtfs/`` on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        """Whether a ledger has been begun here."""
        return read_optional(self.spark, self.path) is not None

    def record(self, files: DataFrame) -> None:
        """Note the files in column ``path`` as ingested; noting one again does no harm."""
        files.select(path_key("path").alias("file")).distinct().write.mode("append").parquet(self.path)

    def unrecorded(self, files: DataFrame) -> DataFrame:
        """The rows of ``files`` whose ``path`` the ledger does not hold."""
        known = read_optional(self.spark, self.path)
        if known is None:
            return files
        known = known.select(F.col("file").alias("_file"))
        return files.join(known, path_key(files["path"]) == known["_file"], "left_anti")
