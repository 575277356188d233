"""Evaluation metrics for churn models.

All operators read a scores table ``(model, row_id, label, probability)`` and group by model, so one
job evaluates any number of models. Tied scores are aggregated before sorting, and the sort is
range-partitioned, so curves and AUCs are exact however many rows a model has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, first

from holdfast.functions.labels import predicted_class
from holdfast.functions.sql import literal, aliased_columns, quote, safe_divide
from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.operators.ordering import with_running_totals

BY_MODEL = ("model",)
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CLASS_METRICS = ("accuracy", "precision", "recall", "f1")
PROBABILITY_METRICS = ("roc_auc", "pr_auc", "brier_score", "log_loss")

CALIBRATION_BINS = 10
BASELINE_MODEL = "logistic_regression"
GOOD_AUC_THRESHOLD = 0.75
SKETCH_POINTS = 500

# (predicted class, actual class) for each confusion matrix cell.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def filter_valid_scores(scoring_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter a batch or streaming scoring log to probabilities in [0, 1] and deduplicate it."""
    return (
        scoring_log.filter("probability BETWEEN 0 AND 1")
        .select("model", KEY, "probability", *extra_columns)
        .distinct()
    )


def join_labels(
    scores: DataFrame, customers: DataFrame, *extra_columns: str, label: str = LABEL
) -> DataFrame:
    """Inner-join scores to labelled customers, adding ``label`` and the customers' ``extra_columns``."""
    return scores.join(
        filter_labelled(customers, label).selectExpr(
            KEY, f"int({quote(label)}) AS label", *extra_columns
        ),
        KEY,
    )


def confusion_aggregates() -> dict[str, str]:
    """Return SQL aggregates that compute the four confusion matrix counts from scores."""
    pred_sql = predicted_class()
    return {
        name: f"count_if({pred_sql} = {pred} AND label = {actual})"
        for name, (pred, actual) in _CONFUSION_CELLS.items()
    }


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add classification metrics derived from confusion matrix counts. A zero denominator gives 0."""
    return counts.selectExpr(
        "*",
        f"{safe_divide('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
        f"{safe_divide('tp', 'tp + fp')} AS precision",
        f"{safe_divide('tp', 'tp + fn')} AS recall",
        f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1",
        f"{safe_divide('tn', 'tn + fp')} AS specificity",
        "(recall + specificity) / 2 AS balanced_accuracy",
    )


def confusion_metrics(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute confusion matrix counts and classification metrics, predicting churn above 0.5."""
    return with_class_metrics(
        scores.groupBy(*by).agg(*aliased_columns(**confusion_aggregates()))
    )


def per_class_report(scores: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support for each class, with macro and weighted averages."""
    metrics = ("precision", "recall", "f1")
    churned_exprs = dict(zip(metrics, metrics))
    retained_exprs = dict(
        zip(
            metrics,
            (
                safe_divide("tn", "tn + fn"),
                "specificity",
                safe_divide("2 * tn", "2 * tn + fp + fn"),
            ),
        )
    )
    total = "(tp + fp + fn + tn)"
    report_rows = {
        "0": (retained_exprs, "tn + fp"),
        "1": (churned_exprs, "tp + fn"),
        "macro avg": ({m: f"({retained_exprs[m]} + {m}) / 2" for m in metrics}, total),
        "weighted avg": (
            {
                m: f"({retained_exprs[m]} * (tn + fp) + {m} * (tp + fn)) / {total}"
                for m in metrics
            },
            total,
        ),
    }
    row_exprs = (
        f"{literal(name)}, {', '.join(exprs.values())}, {support}"
        for name, (exprs, support) in report_rows.items()
    )
    stack_sql = f"stack({len(report_rows)}, {', '.join(row_exprs)}) AS (report_line, {', '.join(metrics)}, support)"
    return confusion_metrics(scores).selectExpr("model", stack_sql)


def threshold_sweep(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return one row per distinct probability, numbered in descending order as ``point_no``.

    ``churned`` and ``retained`` count the rows with that probability. ``hits`` and ``alarms`` count the
    true and false positives at or above it; ``hits_total`` and ``alarms_total`` are the class sizes.
    """
    class_aggs = aliased_columns(
        churned="count_if(label = 1)", retained="count_if(label = 0)"
    )
    counts = scores.groupBy(*by, "probability").agg(*class_aggs)
    return with_running_totals(
        counts,
        by,
        [desc("probability")],
        point_no="1",
        hits="churned",
        alarms="retained",
    )


def roc_points(scores: DataFrame) -> DataFrame:
    """Return the full ROC curve, with point 0 at the origin. A rate is null if its class is absent."""
    return _build_curve(
        scores,
        fpr=("0D", "try_divide(alarms, alarms_total)"),
        tpr=("0D", "try_divide(hits, hits_total)"),
    )


def precision_recall_points(scores: DataFrame) -> DataFrame:
    """Return the full precision-recall curve. Point 0 has no positive predictions."""
    return _build_curve(
        scores,
        flagged_rows=("0L", "hits + alarms"),
        precision=("1D", "hits / (hits + alarms)"),
        recall=("0D", "try_divide(hits, hits_total)"),
    )


def _build_curve(scores: DataFrame, **coordinates: tuple[str, str]) -> DataFrame:
    """Build a curve from coordinates given as (SQL for the starting point, SQL for each threshold)."""
    columns = {
        "point_no": ("0L", "point_no"),
        "threshold": ("NULL", "probability"),
        **coordinates,
    }
    return (
        threshold_sweep(scores)
        .selectExpr(
            "*",
            "explode(if(point_no = 1, array(true, false), array(false))) AS is_start",
        )
        .selectExpr(
            "model",
            *(
                f"if(is_start, {start}, {expr}) AS {name}"
                for name, (start, expr) in columns.items()
            ),
        )
    )


def _calibration_bin_sql(num_bins: int) -> str:
    return (
        " + ".join(
            f"int(probability > {literal(edge / num_bins)})"
            for edge in range(1, num_bins)
        )
        or "int(0)"
    )


def calibration_bins(scores: DataFrame, num_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Return mean probability and churn rate per equal-width, right-closed bin, with the unweighted calibration error."""
    return (
        scores.groupBy("model", *aliased_columns(bin=_calibration_bin_sql(num_bins)))
        .agg(
            *aliased_columns(
                row_count="count(*)",
                mean_probability="avg(probability)",
                churn_rate="avg(label)",
            )
        )
        .selectExpr(
            "*",
            "avg(abs(churn_rate - mean_probability)) OVER (PARTITION BY model) AS calibration_error",
        )
    )


def evaluate(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute all metrics for each group in a single pass over the scores.

    ``roc_auc`` gives ties half credit and is null if only one class is present. ``pr_auc`` uses the
    trapezoidal rule, not average precision. ``log_loss`` clips probabilities to a minimum of 1e-15.
    """
    count_cols = {1: "churned", 0: "retained"}
    previous_precision_sql = (
        "coalesce(try_divide(hits - churned, hits + alarms - churned - retained), 1D)"
    )
    sum_exprs = {
        **{
            name: f"if({predicted_class()} = {pred}, {count_cols[actual]}, 0)"
            for name, (pred, actual) in _CONFUSION_CELLS.items()
        },
        "row_count": "churned + retained",
        "expected": "(churned + retained) * probability",
        "wins": "retained * (hits - churned / 2)",
        "precisions": f"churned * (hits / (hits + alarms) + {previous_precision_sql}) / 2",
        "squares": "churned * pow(1 - probability, 2) + retained * pow(probability, 2)",
        "surprise": "-churned * ln(greatest(probability, 1e-15)) - retained * ln(greatest(1 - probability, 1e-15))",
    }
    grouped_by_bin = threshold_sweep(scores, by).groupBy(
        *by, *aliased_columns(bin=_calibration_bin_sql(CALIBRATION_BINS))
    )
    totals = (
        grouped_by_bin.agg(
            *aliased_columns(
                **{name: f"sum({expr})" for name, expr in sum_exprs.items()}
            )
        )
        .groupBy(*by)
        .agg(
            *aliased_columns(**{name: f"sum({name})" for name in sum_exprs}),
            *aliased_columns(
                calibration_error="avg(abs(tp + fn - expected) / row_count)"
            ),
        )
    )
    return with_class_metrics(
        totals.selectExpr(
            *by,
            "row_count",
            *CONFUSION_COLUMNS,
            "(tp + fn) / row_count AS churn_rate",
            "expected / row_count AS mean_probability",
            "try_divide(wins, double(tp + fn) * (fp + tn)) AS roc_auc",
            "try_divide(precisions, tp + fn) AS pr_auc",
            "squares / row_count AS brier_score",
            "surprise / row_count AS log_loss",
            "calibration_error",
        )
    )


def approximate_roc_auc(
    scores: DataFrame, num_points: int = SKETCH_POINTS
) -> DataFrame:
    """Estimate ROC AUC from one fixed-size quantile sketch per model and class, without sorting the scores.

    Each class is summarised by ``num_points`` evenly spaced quantiles, so the error is at most
    1.2 / num_points for any score distribution.
    """
    midpoints_sql = literal((np.arange(num_points) + 0.5) / num_points)
    positives_above_sql = (
        "sum(churned) OVER (PARTITION BY model ORDER BY probability DESC) - churned / 2"
    )
    return (
        scores.groupBy("model", "label")
        .agg(
            *aliased_columns(
                size="count(*)",
                sketch=f"percentile_approx(probability, {midpoints_sql}, {10 * num_points})",
            )
        )
        .selectExpr("model", "label", "size", "explode(sketch) AS probability")
        .repartition("model")
        .groupBy("model", "probability")
        .agg(
            *aliased_columns(
                churned="sum(label)",
                retained="sum(1 - label)",
                churned_rows="max(label * size)",
                retained_rows="max((1 - label) * size)",
            )
        )
        .selectExpr("*", f"retained * ({positives_above_sql}) AS wins")
        .groupBy("model")
        .agg(
            *aliased_columns(
                churned_rows="max(churned_rows)",
                retained_rows="max(retained_rows)",
                auc_estimate="try_divide(sum(wins), sum(churned) * sum(retained))",
            )
        )
    )


def grade_sql(roc_auc: str) -> str:
    """Return SQL that grades a model's ROC AUC as GOOD or FAIR."""
    return f"if({roc_auc} > {literal(GOOD_AUC_THRESHOLD)}, 'GOOD', 'FAIR')"


def lift_pct_sql(roc_auc: str, baseline: str) -> str:
    """Return SQL for the percentage lift over the baseline ROC AUC, or 0 if the baseline is null or not positive."""
    return f"if({baseline} > 0, try_divide(100 * ({roc_auc} - {baseline}), {baseline}), 0D)"


def leaderboard(metrics: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Rank models by ROC AUC, returning one row per model with its grade and lift over the baseline."""
    return metrics.selectExpr(
        "model",
        "roc_auc",
        "row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model) AS auc_rank",
        f"max(if(model = {literal(baseline)}, roc_auc, NULL)) OVER () AS baseline",
    ).selectExpr(
        "* EXCEPT (baseline)",
        "auc_rank = 1 AS is_best",
        f"{lift_pct_sql('roc_auc', 'baseline')} AS lift_pct",
        f"{grade_sql('roc_auc')} AS grade",
    )


def unpivot_metrics(metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Unpivot the given metrics to one ``(model, metric, value)`` row per model and metric."""
    return metrics.unpivot("model", list(metric_names), "metric", "value")


def pivot_metrics(long_df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pivot metrics to one row per model, reversing ``unpivot_metrics``."""
    return (
        long_df.groupBy("model").pivot("metric", list(metric_names)).agg(first("value"))
    )
