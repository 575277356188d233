"""Batch job that scores a table with all saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.features.scaling import FEATURES_COL
from holdfast.functions.labels import predicted_class
from holdfast.models.scoring import long_scores, side_by_side_scorer
from holdfast.operators.columns import KEY
from holdfast.sources.report_folder import ReportFolder
from holdfast.sources.saved_models import SavedModels
from holdfast.sources.tables import read_table


def score_table(
    spark: SparkSession, model_folder: str, data_path: str, output_folder: str
) -> DataFrame:
    """Score every row with every saved model in one scan, and write the scores to a table."""
    loaded = SavedModels(spark, model_folder).load()
    features_df = loaded.with_features(
        read_table(spark, data_path, spread=True)
    ).select(KEY, FEATURES_COL)
    scores = long_scores(
        side_by_side_scorer(loaded.models).transform(features_df),
        list(loaded.models),
        KEY,
    )
    predictions = scores.selectExpr(
        "model", KEY, "probability", f"{predicted_class()} AS prediction"
    )
    return ReportFolder(spark, output_folder).write_table("scores", predictions)
