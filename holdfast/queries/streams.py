"""Streaming queries that process all available data in the snapshot feed or score log, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import monitoring
from holdfast.queries.inputs import SUBSCRIBERS
from holdfast.sources.tables import table_path
from holdfast.workspace import make_scratch_path


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score per delivered snapshot, using the latest saved model."""
    feed_path = table_path(data_dir, "snapshot_feed")
    return monitoring.score_feed(
        spark, feed_path, data_dir, make_scratch_path(spark, "stream")
    )


def stream_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise each delivered snapshot's measures using statistics from labelled subscribers."""
    feed_path = table_path(data_dir, "snapshot_feed")
    subscribers_path = table_path(data_dir, SUBSCRIBERS)
    return monitoring.scale_feed(
        spark, feed_path, subscribers_path, make_scratch_path(spark, "stream")
    )


def stream_churn_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per tariff from the latest snapshot of each SIM line."""
    return monitoring.watch_tariffs(
        spark, table_path(data_dir, "snapshot_feed"), make_scratch_path(spark, "stream")
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily confusion matrix counts, accuracy and Brier score."""
    score_log_path = table_path(data_dir, "model_scores")
    subscribers_path = table_path(data_dir, SUBSCRIBERS)
    return monitoring.watch_models(
        spark, score_log_path, subscribers_path, make_scratch_path(spark, "stream")
    )
