"""Test classifiers against optimality conditions, brute-force references and held-out data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from holdfast.models import boosting, histograms
from holdfast.models.binning import bin_edges
from holdfast.models.boosting import Boosting
from holdfast.models.linear import Logistic
from holdfast.models.mllib import NeuralNetwork, RandomForest, SparkLearner
from holdfast.models.training import FitSpec, Learner, TrainingSet, fit_all
from holdfast.operators import blocks
from tests.builders import column, frame, roc_auc

FEATURE_NAMES = ["a", "b", "c", "constant"]


def sample(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels where churn increases with a and |b|, which a linear model cannot capture."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=(num_rows, 3)), np.zeros(num_rows)])
    return x, (
        rng.logistic(size=num_rows) < 1.5 * x[:, 0] + 2.5 * x[:, 1] ** 2 - 3
    ).astype(int)


X, Y = sample(700, seed=14)
UNSEEN_X, UNSEEN_Y = sample(500, seed=15)
FOLD_IDS = np.arange(len(Y)) % 3


@pytest.fixture(scope="module")
def training(spark) -> Iterator[TrainingSet]:
    with TrainingSet(
        frame(spark, features=X, churn=Y, fold=FOLD_IDS), FEATURE_NAMES
    ) as dataset:
        yield dataset


@pytest.fixture(scope="module")
def unseen(spark):
    return frame(spark, features=UNSEEN_X, churn=UNSEEN_Y)


def test_logistic_fits_satisfy_optimality_conditions(training):
    specs = [
        FitSpec(Logistic(0.05, penalty), fold)
        for penalty in ("l2", "l1", "elasticnet", "none")
        for fold in (-1, 1)
    ]
    for spec, model in zip(specs, Logistic.fit_together(training, specs)):
        problem = spec.learner.problem(4, spec.held_out)
        train_mask = FOLD_IDS != spec.held_out
        weights = np.array(model.coefficients)
        residuals = (
            1 / (1 + np.exp(-X[train_mask] @ weights - model.intercept)) - Y[train_mask]
        )
        gradient = X[train_mask].T @ residuals + problem.l2 * weights
        violation_if_zero = np.abs(gradient) - problem.l1
        violation_if_nonzero = np.abs(gradient + problem.l1 * np.sign(weights))
        kkt_violation = np.where(
            np.abs(weights) < 1e-6, violation_if_zero, violation_if_nonzero
        )
        assert abs(residuals.sum()) < 1e-2 and kkt_violation.max() < 1e-2


def test_logistic_matches_mllib_estimator(training, unseen):
    reference = SparkLearner(
        LogisticRegression(regParam=1 / len(Y), standardization=False, tol=1e-10)
    )
    actual, reference = (
        column(learner.fit(training).transform(unseen), "probability")
        for learner in (Logistic(), reference)
    )
    assert actual == pytest.approx(reference, abs=1e-5)


def reference_leafwise_boosting(
    params: Boosting, edges: list[np.ndarray], train_mask: np.ndarray
) -> np.ndarray:
    """Compute training log-odds by evaluating every candidate split of every leaf directly on the unbinned rows."""
    x, y = X[train_mask], Y[train_mask]
    margin = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(params.trees):
        probability = 1 / (1 + np.exp(-margin))
        gradient, hessian = probability - y, probability * (1 - probability)
        weight, l2 = (
            (hessian, params.l2) if params.second_order else (np.ones(len(y)), 0)
        )
        leaves = [(np.arange(len(y)), 0)]
        while len(leaves) < (params.max_leaves or np.inf):
            splits = []
            for leaf_idx, (rows, depth) in enumerate(leaves):
                for goes_left in (
                    x[rows, feature_idx] <= cut
                    for feature_idx, cuts in enumerate(edges)
                    for cut in cuts
                ):
                    child_rows = rows[goes_left], rows[~goes_left]
                    if (
                        depth < params.max_depth
                        and min(map(len, child_rows)) >= params.min_leaf_rows
                    ):
                        left, right, parent = (
                            gradient[r].sum() ** 2 / (weight[r].sum() + l2)
                            for r in (*child_rows, rows)
                        )
                        splits.append(
                            (
                                left + right - parent,
                                leaf_idx,
                                [(child, depth + 1) for child in child_rows],
                            )
                        )
            gain, leaf_idx, children = max(
                splits, key=lambda split: round(split[0], 7), default=(0, 0, [])
            )
            if gain <= 1e-9:
                break
            leaves[leaf_idx : leaf_idx + 1] = children
        for rows, _ in leaves:
            margin[rows] -= (
                params.learning_rate
                * gradient[rows].sum()
                / (hessian[rows].sum() + params.l2)
            )
    return margin


@pytest.mark.parametrize(
    "by_model", [False, True], ids=["divided by row", "divided by model"]
)
def test_batch_fitted_boosters_match_brute_force(training, monkeypatch, by_model):
    monkeypatch.setattr(boosting, "divides_by_model", lambda *_: by_model)
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 4)
    monkeypatch.setattr(boosting, "NODES_PER_PASS", 2)
    monkeypatch.setattr(histograms, "UPDATES_PER_CHECKPOINT", 2)
    first_order = Boosting(trees=4, learning_rate=0.5, max_depth=2, min_leaf_rows=15)
    newton = replace(first_order, max_depth=3, second_order=True, l2=1.0)
    leafwise = replace(
        first_order, trees=3, max_depth=6, second_order=True, max_leaves=7
    )
    specs = [FitSpec(first_order), FitSpec(newton, 2), FitSpec(leafwise, 0)]
    edges = bin_edges(training)
    for spec, model in zip(specs, Boosting.fit_together(training, specs)):
        train_mask = FOLD_IDS != spec.held_out
        expected = reference_leafwise_boosting(spec.learner, edges, train_mask)
        assert model.scorer.raw_output(X[train_mask]) == pytest.approx(
            expected, abs=1e-5
        )

    nodes = model.scorer.node_table(training.spark).toPandas()
    assert (nodes.groupby("tree_no").is_leaf.sum() == 7).all()
    assert (nodes.gain > 0).equals(~nodes.is_leaf) and nodes.cover.min() >= 15


def test_subsampled_boosting_is_independent_of_partitioning(
    spark, training, monkeypatch
):
    learner = Boosting(
        trees=2, max_depth=2, subsample=0.6, feature_share=0.5, second_order=True
    )
    baseline = learner.fit(training).scorer
    monkeypatch.setattr(blocks, "MAX_TASK_ROWS", 80)
    monkeypatch.setattr(blocks, "RESULTS_PER_MERGE", 3)
    with TrainingSet(
        frame(spark, features=X, churn=Y).repartition(5), FEATURE_NAMES
    ) as repartitioned:
        refitted = learner.fit(repartitioned).scorer
    assert np.array_equal(baseline.value, refitted.value) and np.array_equal(
        baseline.threshold, refitted.threshold
    )
    assert baseline.cover[baseline.roots] / len(Y) == pytest.approx(
        [0.6, 0.6], abs=0.06
    )


def test_boosting_is_deterministic_after_cache_eviction(spark, training, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 2)
    learner = Boosting(trees=3, max_depth=2, subsample=0.7)
    baseline = learner.fit(training).scorer
    original_histograms = histograms.BinnedRows.histograms

    def evict_cache_and_compute_histograms(binned_rows, requests):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_histograms(binned_rows, requests)

    monkeypatch.setattr(
        histograms.BinnedRows, "histograms", evict_cache_and_compute_histograms
    )
    assert np.array_equal(learner.fit(training).scorer.value, baseline.value)


def test_boosting_splits_on_rare_low_value(spark):
    is_active = np.arange(200) >= 3
    with TrainingSet(
        frame(spark, features=is_active[:, None] * 1.0, churn=1 - is_active),
        ["is_active"],
    ) as dataset:
        assert list(Boosting(trees=1).fit(dataset).scorer.cover) == [200, 3, 197]


def test_boosting_isolates_top_percentile_of_large_table_with_outliers(spark):
    x = np.append(np.random.default_rng(0).random(60_000), [-1e12, 1e300])
    with TrainingSet(
        frame(spark, features=x[:, None], churn=(x > 0.99) * 1), ["x"]
    ) as dataset:
        ensemble = Boosting(trees=1, max_depth=2).fit(dataset).scorer
        edges = bin_edges(dataset, 255)[0]
    half_bin_width = (np.sin(5 * np.pi / 128) ** 2 - np.sin(4 * np.pi / 128) ** 2) / 2
    assert (
        np.mean((ensemble.raw_output(x[:, None]) > 0) != (x > 0.99))
        < half_bin_width
        < 0.003
    )
    assert edges == pytest.approx(
        np.quantile(x, np.sin(np.arange(1, 255) * np.pi / 510) ** 2), abs=0.002
    )


def test_final_network_is_fitted_on_full_training_set(training, monkeypatch):
    calls = []
    original_fit = MultilayerPerceptronClassifier._fit

    def record_fit(estimator, df):
        calls.append(
            (
                df.count(),
                estimator.getMaxIter(),
                estimator.isSet("initialWeights"),
                original_fit(estimator, df),
            )
        )
        return calls[-1][-1]

    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", record_fit)
    model = (
        NeuralNetwork(hidden_layers=(4,), max_iterations=6, stint=4).fit(training).model
    )
    assert calls[0][0] < len(Y) and calls[-1] in [
        (len(Y), 4, False, model),
        (len(Y), 6, False, model),
    ]


def test_forest_predictions_match_after_conversion_to_tree_ensemble(
    spark, training, unseen
):
    forest = RandomForest(trees=5, max_depth=4).fit(training)
    expected = column(forest.transform(unseen), "probability")
    assert forest.as_trees(spark, FEATURE_NAMES).scorer.raw_output(
        UNSEEN_X
    ) == pytest.approx(expected)
    importances = dict(zip(FEATURE_NAMES, forest.importances()))
    assert importances["b"] > importances["c"] >= importances["constant"] == 0


@dataclass(frozen=True)
class FailingLearner(Learner):
    def fit(self, training, held_out=-1):
        raise ArithmeticError("made to fail")


def test_fit_all_continues_after_failure_only_with_keep_going(training):
    specs = [
        FitSpec(FailingLearner()),
        FitSpec(Logistic(penalty="unknown")),
        FitSpec(Logistic()),
    ]
    results = fit_all(training, specs, keep_going=True)
    assert [results[spec].error for spec in specs] == [
        "ArithmeticError: made to fail",
        "KeyError: 'unknown'",
        None,
    ]
    with pytest.raises(ArithmeticError):
        fit_all(training, specs[:1])
