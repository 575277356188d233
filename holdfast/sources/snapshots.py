"""Upsert a change feed of new and updated rows into a versioned customer table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit

from holdfast import files
from holdfast.functions.sql import quote
from holdfast.operators.columns import KEY, LABEL, normalise_label
from holdfast.workspace import materialise

DELIVERY_KEY = "delivery_id"

# Orders the records for a key by recency. Nulls sort first, so a null timestamp or delivery ID counts as oldest.
RECENCY_ORDER = f"struct(created_at, {DELIVERY_KEY})"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that stores each version in a new numbered folder.

    Readers see the latest committed version, so interrupted writes are safe. Old versions are left to
    the storage retention policy because readers may still be using them.
    """

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        success_markers = files.glob_paths(self.spark, f"{self.folder}/v*/_SUCCESS")
        return sorted(int(marker.split("/")[-2][1:]) for marker in success_markers)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or the latest earlier than ``before``. Return None if there is none."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        return self.spark.read.parquet(self._path(versions[-1])) if versions else None

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``version`` (the next one by default), unless it is already committed."""
        committed_versions = self.versions()
        if version is None:
            version = max(committed_versions, default=-1) + 1
        if version not in committed_versions:
            self._writer(df).parquet(self._path(version), mode="overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:010d}"


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A versioned table in which each version contains only the buckets it rewrites.

    Ranges of ``keys_per_run`` consecutive keys share a bucket, so inserts affect few buckets. Each bucket is read
    from the latest version that contains it, so retention policies must keep that copy regardless of age.
    """

    keys_per_run: int = 1 << 20
    buckets: int = 1024

    @property
    def bucket(self) -> str:
        """SQL expression for a row's bucket ID."""
        return f"pmod({KEY} div {self.keys_per_run}, {self.buckets})"

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read the latest version of each bucket, optionally only ``buckets``. Return None if there are none."""
        latest_path_by_bucket = {
            int(folder.rpartition("=")[2]): folder
            for version in self.versions()
            if before is None or version < before
            for folder in files.glob_paths(
                self.spark, f"{self._path(version)}/key_bucket=*"
            )
        }
        selected_paths = [
            folder
            for bucket, folder in latest_path_by_bucket.items()
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.parquet(*selected_paths) if selected_paths else None

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = df.withColumn("key_bucket", expr(self.bucket)).hint(
            "rebalance", "key_bucket"
        )
        return rebalanced_df.write.partitionBy("key_bucket").option(
            "partitionOverwriteMode", "static"
        )


def merge_snapshots(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest record for each key across the stored table and the updates.

    The merge is idempotent and independent of how the updates are batched. The comparison reads only the
    stored table's key and ordering columns, and each task deduplicates its updates by key before the
    shuffle.
    """
    if DELIVERY_KEY not in stored_df.columns:
        stored_df = stored_df.withColumn(DELIVERY_KEY, lit(None).cast("bigint"))
    if missing_columns := [
        name for name in stored_df.columns if name not in updates_df.columns
    ]:
        raise ValueError(
            f"The feed lacks these columns of the stored table: {', '.join(missing_columns)}."
        )
    updates_df = normalise_label(updates_df, LABEL).selectExpr(
        *map(quote, stored_df.columns)
    )
    if type_mismatches := sorted(
        name
        for name, _ in set(updates_df.dtypes) - set(stored_df.dtypes)
        if name != LABEL
    ):
        raise ValueError(
            f"The feed and the stored table differ in the type of: {', '.join(type_mismatches)}."
        )

    ranked_df = updates_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {KEY} ORDER BY {RECENCY_ORDER} DESC) AS _age",
    )
    upserts_df = materialise(
        ranked_df.filter("_age = 1")
        .join(stored_df.selectExpr(KEY, f"{RECENCY_ORDER} AS _held"), KEY, "left")
        .filter(f"_held IS NULL OR {RECENCY_ORDER} > _held")
        .drop("_age", "_held")
    )
    return stored_df.join(upserts_df.select(KEY), KEY, "left_anti").unionByName(
        upserts_df
    )


def upsert(
    base_df: DataFrame, updates_df: DataFrame, target: BucketedTable
) -> DataFrame:
    """Upsert a batch into ``target``, initialising it from ``base_df`` if needed, and return the updated table.

    After the first batch, only buckets containing the batch's keys are read and rewritten.
    """
    if target.versions():
        affected_buckets = {
            bucket
            for (bucket,) in updates_df.selectExpr(target.bucket).distinct().collect()
        }
        base_df = target.read(buckets=affected_buckets) or base_df.limit(0)
    merged_df = merge_snapshots(base_df, updates_df)
    target.publish(merged_df)
    return target.read() or merged_df
