"""Test evaluation metrics against hand-computed values and brute-force references."""

from __future__ import annotations

import numpy as np
import pytest
from holdfast.operators.evaluation import (
    approximate_roc_auc,
    evaluate,
    unpivot_metrics,
    pivot_metrics,
    with_class_metrics,
)
from holdfast.operators.frames import union_all
from tests.builders import column, frame, roc_auc


def make_scores_df(spark, labels, **probabilities):
    model_dfs = (
        frame(spark, label=labels, probability=scores, model=[name] * len(labels))
        for name, scores in probabilities.items()
    )
    return union_all(model_dfs).filter("NOT isnan(probability)")


@pytest.fixture(scope="module")
def worked_example(spark):
    return make_scores_df(
        spark,
        [1, 1, 0, 1, 0, 0, 1, 0],
        a=[0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.2, 0.1],
        b=[0.7, 0.6, 0.2, 0.9, 0.4, 0.1, 0.55, 0.3],
    )


def test_metrics_match_hand_computed_values(worked_example):
    metrics_df = evaluate(worked_example)
    a, b = sorted(metrics_df.collect())
    assert (a.tp, a.fp, a.fn, a.tn, b.roc_auc) == (3, 1, 1, 3, 1)
    actual = (a.roc_auc, a.pr_auc, a.brier_score, a.log_loss, a.calibration_error)
    assert actual == pytest.approx(
        (0.71875, 0.769345, 0.23, 0.651674, 0.357143), abs=1e-6
    )
    names = ["f1", "roc_auc"]
    assert sorted(
        pivot_metrics(unpivot_metrics(metrics_df, names), names).collect()
    ) == [("a", 0.75, 0.71875), ("b", 1, 1)]


def test_class_metrics_from_known_confusion_matrix(spark):
    row = with_class_metrics(
        frame(spark, tp=[1908], fp=[801], fn=[873], tn=[9712])
    ).first()
    expected = pytest.approx((0.8741, 0.7043, 0.6861, 0.6951), abs=5e-5)
    assert (row.accuracy, row.precision, row.recall, row.f1) == expected


def test_approximate_auc_is_accurate_for_tied_or_clustered_scores(spark):
    rng = np.random.default_rng(17)
    labels = (rng.random(4000) < 0.2).astype(int)
    signal = rng.normal(labels)
    scores_by_model = {
        "crowded": 0.5 + 1e-12 * signal,
        "tiny": np.exp(signal - 50),
        "tied": (signal > 0.5) * 1.0,
    }
    scores_df = make_scores_df(
        spark, labels, **scores_by_model, lonely=np.where(labels == 1, 0.5, np.nan)
    )
    estimates = {row.model: row for row in approximate_roc_auc(scores_df).collect()}
    for name, probabilities in scores_by_model.items():
        assert estimates[name].auc_estimate == pytest.approx(
            roc_auc(labels, probabilities), abs=0.003
        )
    assert tuple(estimates["lonely"]) == ("lonely", labels.sum(), 0, None)
