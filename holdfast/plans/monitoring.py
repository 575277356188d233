"""Path-based entry points for streaming jobs. Each resumes from its ``job_folder`` and returns its output so far.

Without a trigger ``interval``, a job processes the available files and terminates. With one, such as
'1 minute', it runs until stopped. In both modes it checkpoints after each batch of up to ``files_per_batch`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import schemas
from holdfast.sources.saved_models import SavedModels
from holdfast.sources.tables import load_customers
from holdfast.streaming import scores, snapshots
from holdfast.streaming.plumbing import FILES_PER_BATCH, StreamFolder, read_stream


def score_feed(
    spark: SparkSession,
    feed_path: str,
    model_folder: str,
    job_folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming snapshot once with the latest saved model."""
    folder = StreamFolder(spark, job_folder, interval)
    feed = read_stream(spark, feed_path, schemas.SNAPSHOT_FEED, files_per_batch)
    snapshots.score_snapshots(
        feed, SavedModels(spark, model_folder), folder
    ).awaitTermination()
    return folder.appended()


def scale_feed(
    spark: SparkSession,
    feed_path: str,
    data_path: str,
    job_folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Impute and standardise each incoming snapshot using statistics from the labelled customers."""
    folder = StreamFolder(spark, job_folder, interval)
    feed = read_stream(spark, feed_path, schemas.SNAPSHOT_FEED, files_per_batch)
    snapshots.scale_snapshots(
        feed, load_customers(spark, data_path), schemas.MEASURES, folder
    ).awaitTermination()
    return folder.appended()


def watch_tariffs(
    spark: SparkSession,
    feed_path: str,
    job_folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_buckets: int = snapshots.STATE_BUCKETS,
) -> DataFrame:
    """Track the churn rate per tariff using the latest snapshot of each subscriber."""
    folder = StreamFolder(spark, job_folder, interval)
    feed = read_stream(spark, feed_path, schemas.SNAPSHOT_FEED, files_per_batch)
    snapshots.track_churn_rate(feed, "tariff", folder, state_buckets).awaitTermination()
    return folder.current()


def watch_models(
    spark: SparkSession,
    log_path: str,
    data_path: str,
    job_folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each model's daily confusion counts, accuracy and Brier score as scores are logged."""
    folder = StreamFolder(spark, job_folder, interval)
    score_log = read_stream(spark, log_path, schemas.MODEL_SCORES, files_per_batch)
    scores.track_model_metrics(
        score_log, load_customers(spark, data_path), folder
    ).awaitTermination()
    return folder.current()
