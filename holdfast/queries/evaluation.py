"""Evaluation, comparison and ensemble queries for the models in the scoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import evaluation, revenue, significance, voting
from holdfast.operators.evaluation import (
    CLASS_METRICS,
    PROBABILITY_METRICS,
    evaluate,
    filter_valid_scores,
    join_labels,
)
from holdfast.queries.inputs import ACCOUNT, MONTHLY_VALUE, load_subscribers
from holdfast.sources.tables import load_table
from holdfast.workspace import materialise


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(load_table(spark, data_dir, "model_scores"))


def _load_labelled_scores(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return join_labels(
        _load_valid_scores(spark, data_dir), load_subscribers(spark, data_dir), *keep
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and the metrics derived from it."""
    return evaluation.confusion_metrics(_load_labelled_scores(spark, data_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return evaluation.per_class_report(_load_labelled_scores(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return evaluation.roc_points(_load_labelled_scores(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve, for choosing a campaign targeting threshold."""
    return evaluation.precision_recall_points(_load_labelled_scores(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed churn rates in ten probability bins."""
    return evaluation.calibration_bins(_load_labelled_scores(spark, data_dir))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, PR AUC, Brier score and log loss."""
    return evaluate(_load_labelled_scores(spark, data_dir)).select(
        "model", "row_count", *PROBABILITY_METRICS
    )


def metrics_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine metrics per model in long format (model, metric, value), for comparison charts."""
    metrics = evaluate(_load_labelled_scores(spark, data_dir))
    return evaluation.unpivot_metrics(
        metrics, [*CLASS_METRICS, *PROBABILITY_METRICS, "calibration_error"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC from quantile sketches, without sorting the scoring log."""
    return evaluation.approximate_roc_auc(_load_labelled_scores(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by ROC AUC, with a grade and their lift over the logistic regression baseline."""
    return evaluation.leaderboard(evaluate(_load_labelled_scores(spark, data_dir)))


def model_quality_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and calibration metrics per model and tariff."""
    scores = _load_labelled_scores(spark, data_dir, "tariff").filter(
        "tariff IS NOT NULL"
    )
    output_columns = (
        "row_count",
        "churn_rate",
        "mean_probability",
        "brier_score",
        "roc_auc",
    )
    return evaluate(scores, ["model", "tariff"]).select(
        "model", "tariff", *output_columns
    )


def mcnemar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test on each pair of models to compare their accuracy on the same subscribers."""
    return significance.mcnemar_test(_load_labelled_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant difference, using bootstrapped ROC AUC and McNemar's test."""
    return significance.compare_models(_load_labelled_scores(spark, data_dir))


def model_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise prediction diversity, which indicates the potential gain from ensembling."""
    return voting.model_diversity(_load_valid_scores(spark, data_dir)).drop(
        *(f"pair_mean_{m}" for m in voting.DIVERSITY_MEASURES)
    )


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all models' churn probabilities per subscriber by unweighted and ROC-AUC-weighted soft voting."""
    scores = materialise(_load_valid_scores(spark, data_dir))
    weights = voting.auc_weights(
        evaluate(join_labels(scores, load_subscribers(spark, data_dir)))
    )
    return voting.with_vote_predictions(voting.votes(scores, weights))


def ensemble_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the two voting ensembles alongside their base models."""
    output_columns = (
        "row_count",
        *CLASS_METRICS,
        "roc_auc",
        "log_loss",
        "auc_rank",
        "is_best",
    )
    return voting.compare_votes(_load_labelled_scores(spark, data_dir)).select(
        "model", "is_ensemble", *output_columns
    )


def account_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billing accounts by the annual revenue at risk from subscriber churn."""
    return revenue.revenue_at_risk(
        load_subscribers(spark, data_dir),
        _load_valid_scores(spark, data_dir),
        ACCOUNT,
        MONTHLY_VALUE,
    )
