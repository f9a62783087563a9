"""A model registry kept as tables: runs, aliases and saved pipeline models.

Versions are increasing integers written as text. Each training run appends
one row to the runs table and saves its model under ``models/<version>``;
an alias such as ``champion`` is moved by appending a row to the alias
table, and the newest row per alias wins. Everything lives in one folder the
whole cluster can reach, so any job can resolve the champion. Versions and alias
moves are numbered by creating a file that must not exist yet, so that jobs which
run at the same time never get the same number. Each row is written to a folder of its
own, since two appends to one folder at the same time can remove each other's files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from punctual.operators.storage import claim
from punctual.settings import CHAMPION_ALIAS

RUNS_SCHEMA = StructType(
    [
        StructField("model_version", StringType()),
        StructField("model_type", StringType()),
        StructField("num_trees", IntegerType()),
        StructField("seed", IntegerType()),
        StructField("train_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("accuracy", DoubleType()),
        StructField("input_columns", ArrayType(StringType())),
        StructField("created_at", TimestampType()),
    ]
)

ALIAS_SCHEMA = StructType(
    [
        StructField("alias", StringType()),
        StructField("model_version", StringType()),
        StructField("set_at", TimestampType()),
        StructField("seq", LongType()),
    ]
)


@dataclass(frozen=True)
class Champion:
    """The version an alias points to and that version's own test accuracy."""

    version: str
    baseline_accuracy: float | None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class ModelRegistry:
    """Runs, aliases and models of one model name under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def runs_path(self) -> str:
        return f"{self.folder}/runs"

    @property
    def aliases_path(self) -> str:
        return f"{self.folder}/aliases"

    def model_path(self, version: str) -> str:
        return f"{self.folder}/models/{version}"

    def _read(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def runs(self) -> DataFrame:
        """Every recorded training run."""
        return self._read(self.runs_path, RUNS_SCHEMA)

    def aliases(self) -> DataFrame:
        """Every alias move, oldest first by sequence."""
        return self._read(self.aliases_path, ALIAS_SCHEMA)

    def _claim(self, kind: str, above: int) -> int:
        """The smallest number over ``above`` that no job has claimed, now claimed by this one."""
        number = above + 1
        while not claim(self.spark, f"{self.folder}/claims/{kind}-{number}"):
            number += 1
        return number

    def next_version(self) -> str:
        """One more than the greatest recorded version; ``'1'`` for an empty registry."""
        top = self.runs().agg(F.max(F.col("model_version").try_cast("long"))).first()[0]
        return str((top or 0) + 1)

    def claim_version(self) -> str:
        """The next version that no other job has claimed; this one alone may record it."""
        return str(self._claim("version", int(self.next_version()) - 1))

    def record_run(
        self,
        model: Transformer,
        model_type: str,
        num_trees: int | None,
        seed: int | None,
        train_rows: int,
        test_rows: int,
        accuracy: float | None,
        input_columns: list[str],
        version: str | None = None,
    ) -> dict:
        """Save ``model`` under a new version and append its run row; returns the row."""
        version = version or self.claim_version()
        if not isinstance(model, PipelineModel):
            model = PipelineModel(stages=[model])
        model.write().overwrite().save(self.model_path(version))
        row = {
            "model_version": version,
            "model_type": model_type,
            "num_trees": num_trees,
            "seed": seed,
            "train_rows": int(train_rows),
            "test_rows": int(test_rows),
            "accuracy": None if accuracy is None else float(accuracy),
            "input_columns": list(input_columns),
            "created_at": _now(),
        }
        self.spark.createDataFrame([row], RUNS_SCHEMA).write.mode("append").parquet(
            f"{self.runs_path}/{version}"
        )
        return row

    def set_alias(self, version: str, alias: str = CHAMPION_ALIAS) -> None:
        """Point ``alias`` at ``version``."""
        seq = self._claim("alias", self.aliases().agg(F.max("seq")).first()[0] or 0)
        row = {"alias": alias, "model_version": version, "set_at": _now(), "seq": seq}
        self.spark.createDataFrame([row], ALIAS_SCHEMA).write.mode("append").parquet(
            f"{self.aliases_path}/{seq}"
        )

    def champion_table(self, alias: str = CHAMPION_ALIAS) -> DataFrame:
        """Zero or one row: alias, model_version, baseline_accuracy."""
        current = (
            self.aliases()
            .filter(F.col("alias") == alias)
            .groupBy("alias")
            .agg(F.max_by("model_version", "seq").alias("model_version"))
        )
        runs = self.runs().select("model_version", F.col("accuracy").alias("baseline_accuracy"))
        return current.join(runs, "model_version", "left").select(
            "alias", "model_version", "baseline_accuracy"
        )

    def champion(self, alias: str = CHAMPION_ALIAS) -> Champion | None:
        """The champion version and its baseline accuracy, or None without one."""
        row = self.champion_table(alias).first()
        if row is None:
            return None
        return Champion(row["model_version"], row["baseline_accuracy"])

    def load(self, version: str) -> PipelineModel:
        """The saved model of ``version``."""
        return PipelineModel.load(self.model_path(version))
