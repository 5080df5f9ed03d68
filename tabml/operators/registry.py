"""A registry of model versions, one of which is in production.

Versions and production marks are two logs that only grow.  A stop in the middle of
a write therefore loses nothing, and moving the mark is one small append.  One
process at a time may write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.sources.tables import read_or_empty, write_table

VERSIONS = "model_version int, path string, details map<string,string>, registered_at timestamp"
MARKS = "mark int, model_version int, marked_at timestamp"


class ModelRegistry:
    """Saved models and their settings under ``root``, a folder that all executors see."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/registry/versions", VERSIONS)

    def _marks(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/registry/production", MARKS)

    def _append(self, table: str, row: tuple, schema: str) -> None:
        rows = self.spark.createDataFrame([row], schema.rsplit(", ", 1)[0])
        at = schema.rsplit(", ", 1)[1].split()[0]
        write_table(rows.withColumn(at, F.current_timestamp()), f"{self.root}/registry/{table}", mode="append")

    def register(self, model: PipelineModel, details: Mapping[str, object]) -> int:
        """Save ``model`` with its settings and metrics as the next version; returns its number."""
        version = (self._versions().agg(F.max("model_version")).first()[0] or 0) + 1
        path = f"{self.root}/models/v{version}"
        # Only a registration that was stopped before its log entry can have left a model here.
        model.write().overwrite().save(path)
        self._append("versions", (version, path, {k: str(v) for k, v in details.items()}), VERSIONS)
        return version

    def promote(self, version: int) -> None:
        """Put ``version`` into production in the place of the one that is there."""
        if self._versions().where(F.col("model_version") == version).isEmpty():
            raise ValueError(f"model version {version} is not in the registry")
        last = self._marks().agg(F.max("mark")).first()[0] or 0
        self._append("production", (last + 1, version), MARKS)

    def production_version(self) -> int | None:
        """The version in production, None before the first promotion."""
        return self._marks().agg(F.max_by("model_version", "mark")).first()[0]

    def versions(self) -> DataFrame:
        """All versions with their ``stage``: Production, Archived (was in production) or None."""
        once = self._marks().select("model_version", F.lit(True).alias("_marked")).distinct()
        stage = (
            F.when(F.col("model_version") == F.lit(self.production_version()).cast("int"), "Production")
            .when(F.col("_marked"), "Archived")
            .otherwise("None")
        )
        return self._versions().join(once, "model_version", "left").withColumn("stage", stage).drop("_marked")

    def load(self, version: int) -> PipelineModel:
        row = self._versions().where(F.col("model_version") == version).first()
        if row is None:
            raise ValueError(f"model version {version} is not in the registry")
        return PipelineModel.load(row.path)

    def load_production(self) -> tuple[int, PipelineModel]:
        """The version in production and its model."""
        version = self.production_version()
        if version is None:
            raise ValueError("no model version is in production")
        return version, self.load(version)
