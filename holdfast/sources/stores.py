"""Persist train/test splits and fitted models between runs.

Both stores write their manifest last. Partial output left without a manifest by an interrupted job is ignored.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast import files
from holdfast.features.stage import chain
from holdfast.sources.report_folder import ReportFolder
from holdfast.sources.tables import READ_ERRORS

log = logging.getLogger(__name__)

MANIFEST = "manifest"


class StoreError(RuntimeError):
    """Raised when a requested split or model is missing or unreadable."""


@dataclass(frozen=True)
class SplitStore:
    """Stores train and test rows, with features and labels, as Parquet partitioned by ``split``."""

    spark: SparkSession
    folder: str

    def save(self, splits_df: DataFrame, details: dict | None = None) -> None:
        """Overwrite the stored splits and record ``details`` as metadata in the manifest."""
        splits_df.write.parquet(self._sets, mode="overwrite", partitionBy="split")
        manifest = {
            "schema": splits_df.schema.jsonValue(),
            "rows": self._sizes(splits_df.schema),
            "details": details or {},
        }
        ReportFolder(self.spark, self.folder).write_json(MANIFEST, manifest)

    def load(self, split: str | None = None) -> DataFrame:
        """Load both splits, or only the named one using partition pruning."""
        splits_df = self._read(StructType.fromJson(self._manifest()["schema"]))
        return (
            splits_df
            if split is None
            else splits_df.filter(splits_df["split"] == split)
        )

    def details(self) -> dict:
        """Return the metadata saved with the splits."""
        return self._manifest()["details"]

    def is_complete(self) -> bool:
        """Return whether the last write committed and the Parquet row counts still match the manifest."""
        try:
            manifest = self._manifest()
            is_committed = files.exists(self.spark, f"{self._sets}/_SUCCESS")
            return (
                is_committed
                and self._sizes(StructType.fromJson(manifest["schema"]))
                == manifest["rows"]
            )
        except (StoreError, *READ_ERRORS) as error:
            log.info(
                "The sets in %s cannot be used: %s",
                self.folder,
                str(error).partition("\n")[0],
            )
            return False

    def load_or_build(self, build_splits: Callable[[], DataFrame]) -> DataFrame:
        """Load the splits, building and saving them first if they are missing, unreadable or incomplete."""
        if not self.is_complete():
            self.save(build_splits())
        return self.load()

    @property
    def _sets(self) -> str:
        return f"{self.folder}/sets"

    def _manifest(self) -> dict:
        manifest = ReportFolder(self.spark, self.folder).read_json(MANIFEST)
        if manifest is None:
            raise StoreError(f"No train and test sets are saved in {self.folder}.")
        return manifest

    def _read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._sets)

    def _sizes(self, schema: StructType) -> dict[str, int]:
        return {
            str(split): row_count
            for split, row_count in self._read(schema)
            .groupBy("split")
            .count()
            .collect()
        }


@dataclass(frozen=True, order=True)
class StoredModel:
    """Metadata for a saved model version."""

    saved_at: str
    name: str
    folder: str


@dataclass(frozen=True)
class ModelStore:
    """Append-only store of fitted pipelines, versioned by name and timestamp."""

    spark: SparkSession
    folder: str

    def save(self, name: str, model: Transformer) -> StoredModel:
        """Save a new model version. Include the preprocessing stages so the loaded model can score raw rows."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
            raise ValueError(
                f"A model name consists of letters, digits, '_' and '-', unlike {name!r}."
            )
        now = datetime.now(timezone.utc)
        version_path = (
            f"{self.folder}/{name}/{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        )
        stored_model = StoredModel(
            now.isoformat(timespec="microseconds"), name, version_path
        )
        chain(model).write().session(self.spark).save(f"{version_path}/model")
        ReportFolder(self.spark, version_path).write_json(
            MANIFEST, {"name": name, "saved_at": stored_model.saved_at}
        )
        return stored_model

    def versions(self) -> list[StoredModel]:
        """Return all committed versions, oldest first."""
        folders = [
            path.rpartition("/")[0]
            for path in files.glob_paths(
                self.spark, f"{self.folder}/*/*/{MANIFEST}.json"
            )
        ]
        try:
            return sorted(
                StoredModel(folder=f, **ReportFolder(self.spark, f).read_json(MANIFEST))
                for f in folders
            )
        except READ_ERRORS as error:
            raise StoreError(
                f"A manifest in the model store {self.folder} is unreadable."
            ) from error

    def latest(self, name: str | None = None) -> StoredModel:
        """Return the latest version of the named model, or across all models if ``name`` is None."""
        versions = [
            version for version in self.versions() if name in (None, version.name)
        ]
        if not versions:
            raise StoreError(
                f"The store {self.folder} holds no model"
                + (f" named {name!r}." if name else ".")
            )
        return versions[-1]

    def load(self, name_or_version: str | StoredModel | None = None) -> PipelineModel:
        """Load a specific version, the latest version of a named model, or by default the latest overall."""
        version = (
            name_or_version
            if isinstance(name_or_version, StoredModel)
            else self.latest(name_or_version)
        )
        try:
            return PipelineModel.load(f"{version.folder}/model")
        except READ_ERRORS as error:
            raise StoreError(
                f"The model {version.name!r} in {version.folder} is unreadable."
            ) from error
