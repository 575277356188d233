"""Streaming jobs that consume the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.labels import predicted_class
from holdfast.functions.sql import aliased_columns
from holdfast.operators.columns import KEY
from holdfast.operators.evaluation import confusion_aggregates, join_labels
from holdfast.streaming.plumbing import StreamFolder, deduplicate_stream

_UTC_DATE = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"


def track_model_metrics(
    score_log: DataFrame, customers: DataFrame, folder: StreamFolder
) -> StreamingQuery:
    """Maintain confusion counts, accuracy and Brier score per model and UTC day, including late-arriving scores."""
    scores = score_log.selectExpr(
        "model", KEY, "probability", f"{_UTC_DATE} AS scored_on"
    )
    valid_scores = scores.filter("probability BETWEEN 0 AND 1")
    daily_metrics = (
        join_labels(deduplicate_stream(valid_scores, ["model", KEY]), customers)
        .groupBy("model", "scored_on")
        .agg(
            *aliased_columns(
                **confusion_aggregates(),
                accuracy=f"avg(int({predicted_class()} = label))",
                brier_score="avg(pow(probability - label, 2))",
            )
        )
    )
    return folder.keep_current(
        daily_metrics, "complete", lambda batch_df, previous_df: batch_df
    )
