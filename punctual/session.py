"""Session helpers: shared scratch folders, table loading, shipping the package."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can read and write it, so it is where jobs cut lineage and
    keep intermediate tables. On a cluster a session without the setting is
    an error, since a machine-local folder breaks as soon as a task runs
    elsewhere; a local-mode session gets a fresh folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A local-mode session runs on one machine, so a fresh local folder is shared.
        folder = tempfile.mkdtemp(prefix="punctual-")
        spark.sparkContext.setCheckpointDir(folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    # One spelling for local folders: Spark, pyarrow and Python all take a plain path.
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/punctual-runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    The package is zipped once per application on the machine that holds the
    session and handed to ``addPyFile``; Spark serves it to the executors from
    there, whatever file system the shared folder is on.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="punctual-code-"), "punctual.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def file_system(folder: str):
    """The pyarrow file system of a folder, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
