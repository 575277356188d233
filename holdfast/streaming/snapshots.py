"""Streaming jobs that consume the subscriber snapshot feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from holdfast.features.scaling import FEATURES_COL, FeatureVector, build_feature_vector
from holdfast.functions.labels import predicted_class
from holdfast.functions.sql import finite_array, literal, aliased_columns, quote
from holdfast.operators.columns import KEY, LABEL, filter_labelled, normalise_label
from holdfast.operators.quantiles import quantile_selector, describe_columns
from holdfast.sources.report_folder import ReportFolder
from holdfast.sources.saved_models import SavedModels
from holdfast.sources.snapshots import DELIVERY_KEY
from holdfast.streaming.plumbing import (
    StreamFolder,
    deduplicate_stream,
    deduplicate_within_batches,
)

STATE_BUCKETS = 256

_NULL_TIMESTAMP = -(2**62)
_EXCLUDED_LABEL = -1
_STATE_SCHEMA = "versions binary"
_DELTA_SCHEMA = "segment string, row_count bigint, churned bigint"


def score_snapshots(
    feed: DataFrame, saved_models: SavedModels, folder: StreamFolder
) -> StreamingQuery:
    """Append one score per delivery. The latest model is pinned on the first run and reused across restarts."""
    settings = ReportFolder(folder.spark, folder.path)
    if settings.read_json("model") is None:
        settings.write_json("model", {"name": saved_models.latest()})
    model_name = settings.read_json("model")["name"]
    loaded = saved_models.load([model_name])
    scores = loaded.models[model_name].transform(loaded.with_features(feed))
    predictions = scores.selectExpr(
        DELIVERY_KEY,
        KEY,
        "created_at",
        f"{literal(model_name)} AS model",
        "probability",
        f"{predicted_class()} AS prediction",
    )
    return folder.append(deduplicate_stream(predictions, [DELIVERY_KEY]))


def scale_snapshots(
    feed: DataFrame, customers: DataFrame, columns: Sequence[str], folder: StreamFolder
) -> StreamingQuery:
    """Append each delivery's ``measures``, imputed and standardised using statistics from the labelled customers.

    The fitted parameters are saved on the first run and reused afterwards. A column with no training values is null.
    """
    settings = ReportFolder(folder.spark, folder.path)
    if settings.read_json("scaling") is None:
        distributions = describe_columns(
            filter_labelled(customers), columns, quantile_selector(0.5)
        )
        vector = build_feature_vector(dict(zip(columns, distributions)))
        settings.write_json(
            "scaling",
            {
                "vector": asdict(vector),
                "is_fitted": [d.count > 0 for d in distributions],
            },
        )
    scaling = settings.read_json("scaling")
    vector = FeatureVector(**scaling["vector"])
    scaled = vector.transform(feed).selectExpr(
        DELIVERY_KEY,
        KEY,
        f"size(filter({finite_array(vector.columns)}, value -> value IS NULL)) AS filled_count",
        f"zip_with({FEATURES_COL}, {literal(scaling['is_fitted'])}, (x, is_fitted) -> if(is_fitted, x, NULL)) AS measures",
    )
    return folder.append(deduplicate_stream(scaled, [DELIVERY_KEY]))


def track_churn_rate(
    feed: DataFrame,
    group_col: str,
    folder: StreamFolder,
    num_buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Maintain the churn rate per ``group_col`` value, counting only each subscriber's latest version.

    The state stores those versions in ``num_buckets`` Arrow tables, hash-partitioned by subscriber key. An update
    emits a retraction and an addition. A batch rewrites only the affected buckets, so allow about one bucket
    per 10,000 subscribers. The bucket count is fixed on the first run.
    """
    settings = ReportFolder(folder.spark, folder.path)
    if settings.read_json("state") is None:
        settings.write_json("state", {"buckets": num_buckets})
    versions = normalise_label(feed, LABEL).selectExpr(
        KEY,
        f"coalesce(unix_micros(created_at), {_NULL_TIMESTAMP}) AS created",
        DELIVERY_KEY,
        f"coalesce(string({quote(group_col)}), '') AS segment",
        f"if({quote(group_col)} IS NOT NULL AND {LABEL} IN (0, 1), {LABEL}, {_EXCLUDED_LABEL}) AS label",
    )
    deltas = (
        deduplicate_within_batches(versions, [KEY], newest_by=["created", DELIVERY_KEY])
        .selectExpr(
            f"pmod(xxhash64({KEY}), {settings.read_json('state')['buckets']}) AS bucket",
            "*",
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            _upsert_latest_versions,
            _DELTA_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def merge_deltas(batch_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
        counts = batch_df.withColumnRenamed("segment", group_col)
        return (
            (
                counts
                if previous_df is None
                else counts.unionByName(previous_df.drop("churn_rate"))
            )
            .groupBy(quote(group_col))
            .agg(*aliased_columns(row_count="sum(row_count)", churned="sum(churned)"))
            .where("row_count > 0")
            .selectExpr("*", "churned / row_count AS churn_rate")
        )

    return folder.keep_current(deltas, "append", merge_deltas)


def _upsert_latest_versions(
    bucket: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored = (
        [pa.ipc.deserialize_pandas(bytes(state.get[0]), use_threads=False)]
        if state.exists
        else []
    )
    versions = pd.concat([*stored, *arrivals], ignore_index=True).drop(columns="bucket")
    was_current = np.arange(len(versions)) < sum(map(len, stored))

    # Break ties in favour of the stored version by sorting it last, so that a duplicate is a no-op.
    order = np.lexsort(
        (was_current, versions[DELIVERY_KEY], versions["created"], versions[KEY])
    )
    sorted_keys = versions[KEY].to_numpy()[order]
    is_current = np.empty(len(order), bool)
    is_current[order] = np.append(sorted_keys[1:] != sorted_keys[:-1], True)
    delta = is_current.astype(int) - was_current
    if not delta.any():
        return
    state.update(
        (
            pa.ipc.serialize_pandas(
                versions[is_current], nthreads=1, preserve_index=False
            ).to_pybytes(),
        )
    )

    labels, (codes, segments) = versions["label"].to_numpy(), pd.factorize(
        versions["segment"]
    )
    row_count, churned = (
        np.bincount(codes, delta * mask).astype(int)
        for mask in (labels != _EXCLUDED_LABEL, labels == 1)
    )
    yield pd.DataFrame(
        {"segment": segments, "row_count": row_count, "churned": churned}
    )
