"""Shared pieces of the jobs: reading a folder of bronze tables and scratch space.

Every job function takes ``(spark, tables_dir)``: ``tables_dir`` is a folder
holding one Parquet table per bronze table (``stops.parquet`` and so on) and
the two landing listings (``feed_files.parquet``, ``timetable_files.parquet``).
Whatever a job writes goes to a fresh folder under the cluster's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.operators.cleaning import cleaned
from punctual.session import read_table, run_folder
from punctual.settings import RULES


def bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A bronze (or landing listing) table of ``tables_dir``."""
    return read_table(spark, tables_dir, name)


def silver(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The cleaned rows of a bronze table, computed from bronze."""
    return cleaned(bronze(spark, tables_dir, name), RULES[name])


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` in the shared folder."""
    return run_folder(spark, name)
