"""Test that memory, disk and network usage stay bounded as tables and models grow, without changing results."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from holdfast import files, workspace
from holdfast.explain import partners
from holdfast.models import binning, boosting, histograms, mllib, newton
from holdfast.models.boosting import Boosting
from holdfast.models.linear import LinearModel
from holdfast.models.training import FitSpec, Learner, TrainingSet
from holdfast.operators import blocks
from holdfast.plans import explanation
from holdfast.sources import tables
from holdfast.sources.report_folder import ReportFolder
from tests.builders import column, frame, roc_auc

FEATURE_NAMES = ["a", "b", "c"]
X = np.random.default_rng(1).normal(size=(400, 3))
Y = (np.random.default_rng(2).logistic(size=400) < 2 * X[:, 0] + X[:, 1] ** 2).astype(
    int
)


@pytest.fixture(scope="module")
def training(spark) -> Iterator[TrainingSet]:
    with TrainingSet(
        frame(spark, features=X, churn=Y, fold=np.arange(400) % 2), FEATURE_NAMES
    ) as training_set:
        yield training_set


def record_results(monkeypatch, target: object, name: str) -> list:
    """Patch a function with a spy and return the list that records its return values."""
    results, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        results.append(result)
        return result

    monkeypatch.setattr(target, name, spy)
    return results


def test_histogram_bytes_per_pass_are_bounded_across_models(training, monkeypatch):
    fit_specs = [
        FitSpec(Boosting(trees=1, max_depth=3, min_leaf_rows=rows))
        for rows in (1, 5, 20)
    ]
    expected = Boosting.fit_together(training, fit_specs)
    monkeypatch.setattr(boosting, "divides_by_model", lambda *_: False)
    monkeypatch.setattr(boosting, "BYTES_PER_PASS", 10_000, raising=False)
    pass_results = record_results(monkeypatch, histograms.BinnedRows, "histograms")
    for model, expected_model in zip(
        Boosting.fit_together(training, fit_specs), expected, strict=True
    ):
        assert np.array_equal(model.scorer.value, expected_model.scorer.value)
    assert (
        max(
            sum(histogram.nbytes for histogram in result.values())
            for result in pass_results
        )
        <= 10_000
    )


def test_temporary_table_cleanup_deletes_only_its_own_files(spark):
    pattern = f"{workspace.get_shared_dir(spark)}/rdd-*"
    paths_before = set(files.glob_paths(spark, pattern))
    materialised_df = workspace.materialise(spark.range(10).repartition(3))
    with workspace.temporaries() as store:
        assert (
            store(materialised_df).count()
            == store(materialised_df.repartition(2)).count()
            == 10
        )
    assert (
        len(set(files.glob_paths(spark, pattern)) - paths_before) == 1
        and materialised_df.count() == 10
    )


def test_explanation_does_not_retain_full_shapley_table(spark, training, tmp_path):
    context = explanation._ExplanationContext(
        "boosted",
        Boosting(trees=1).fit(training),
        frame(spark, features=X, churn=Y),
        FEATURE_NAMES,
    )
    pattern = f"{workspace.get_shared_dir(spark)}/rdd-*"
    paths_before = set(files.glob_paths(spark, pattern))
    importance_df = explanation._write_shapley_values(
        ReportFolder(spark, str(tmp_path)), context, ["a"]
    )
    assert len(set(files.glob_paths(spark, pattern)) - paths_before) == 1
    assert (
        max(importance_df.collect(), key=lambda row: row.mean_abs_shapley).feature
        == "a"
    )


@dataclass(frozen=True)
class SpyLearner(Learner):
    """Test double that invokes a callback and returns a fixed model instead of training."""

    look: Callable[[], None]

    def fit(self, training, held_out=-1):
        self.look()
        return LinearModel([1.0], 0.0)


def test_separate_fits_on_large_table_run_sequentially(training, monkeypatch):
    monkeypatch.setattr(workspace, "CONCURRENT_ROWS", 500, raising=False)
    events = []

    def record_fit():
        events.append("begin")
        time.sleep(0.2)
        events.append("end")

    SpyLearner.fit_together(
        training, [FitSpec(SpyLearner(record_fit), fold) for fold in (-1, 0, 1)]
    )
    assert events == ["begin", "end"] * 3


@pytest.mark.parametrize("rows", [4_000_000, 30_000_000, 10**9])
def test_task_input_size_is_bounded_for_wide_rows(spark, rows):
    assert 2048 * rows / blocks.task_count(spark, rows) < 300e6


def test_trials_on_same_fold_prepare_rows_once(monkeypatch):
    block = blocks.Block(features=X, label=Y, fold=np.arange(400) % 2)
    weights = np.array([[900.0, 0, -1, 0.5]])
    problems = [
        newton.OptimisationProblem(3, fold, l2=l2)
        for fold in (0, 1)
        for l2 in (0.1, 1, 10)
    ]
    expected = [
        np.logaddexp(0, -problem.signed_rows(block) @ weights[0]).sum()
        for problem in problems
    ]
    prepared = record_results(monkeypatch, newton.OptimisationProblem, "signed_rows")
    losses = newton._evaluate_problems(
        block,
        newton.OptimisationProblem.losses,
        [(problem, weights) for problem in problems],
    )
    assert (
        np.concatenate(losses) == pytest.approx(expected, rel=1e-12)
        and len(prepared) == 2
    )


def test_neural_network_uses_blockwise_training_on_large_table(
    spark, training, monkeypatch
):
    monkeypatch.setattr(mllib, "MAX_MLLIB_NETWORK_ROWS", 100)
    model = mllib.NeuralNetwork(hidden_layers=(6, 4), max_iterations=16, stint=8).fit(
        training
    )
    scores = column(model.transform(frame(spark, features=X)), "probability")
    assert model.sizes == [3, 6, 4, 1] and roc_auc(Y, scores) > roc_auc(Y, X[:, 0])


def test_each_sample_chunk_stays_in_one_partition(spark, monkeypatch):
    monkeypatch.setattr(partners, "PAIRS_PER_TASK", 20)
    centred_df = spark.range(200).selectExpr(
        "id AS sample_id", "'a' AS feature", "id div 5 AS chunk"
    )
    joined_df = partners._join_sample_entries(
        centred_df,
        spark.range(200).selectExpr("id AS sample_id", "array(1, 2) AS entries"),
        1,
    )
    assert (
        joined_df.selectExpr("chunk", "spark_partition_id()").distinct().count() == 40
    )
    assert joined_df.rdd.getNumPartitions() >= 20


def test_rereading_small_table_does_not_repeat_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "_BYTES_WORTH_A_TASK", 100)
    spark.range(500).write.parquet(path := str(tmp_path / "table"))
    df = tables.read_parquet(spark, path, spread=True, reread=True)
    df.explain()
    assert "Exchange" not in capsys.readouterr().out and df.distinct().count() == 500


def test_deep_trees_on_small_table_are_parallelised_by_model(training, monkeypatch):
    monkeypatch.setattr(boosting, "task_count", lambda *_: 12)
    monkeypatch.setattr(training, "names", list(map(str, range(73))))
    assert boosting.divides_by_model(training, [Boosting(max_depth=12)] * 10)
    assert not boosting.divides_by_model(training, [Boosting(max_depth=3)] * 10)
    monkeypatch.setattr(training, "fold_sizes", {0: 10**7})
    assert not boosting.divides_by_model(training, [Boosting(max_depth=12)] * 10)


def test_large_partial_sums_are_merged_before_collect(training, monkeypatch):
    collected = record_results(monkeypatch, RDD, "collect")
    [total] = training.blocks.sums(
        lambda block: [np.full(1 << 18, len(block.label))], result_bytes=8 << 18
    )
    assert (total == len(Y)).all() and list(map(len, collected)) == [1]


def test_histogram_sums_for_skewed_bin_are_exact_in_one_pass(monkeypatch):
    rng = np.random.default_rng(7)
    row_indices = np.arange(50_000)
    bins = (rng.random((len(row_indices), 1)) < 0.001).astype(np.uint8)
    derivatives = histograms.derivatives(
        rng.normal(0, 0.1, len(row_indices)), row_indices % 2
    )
    expected = [np.bincount(bins[:, 0], weights) for weights in (*derivatives, None)]
    bincount_results = record_results(monkeypatch, np, "bincount")
    request = histograms.HistogramRequest(
        -1, 1.0, 0, np.arange(1), 2, None, np.zeros(1, int), None
    )
    assert (
        np.array_equal(
            request.sum_by_cell(bins, *derivatives, [row_indices])[:, 0], expected
        )
        and not bincount_results
    )


def test_data_parallel_training_stores_trees_compressed(training, monkeypatch):
    monkeypatch.setattr(boosting, "divides_by_model", lambda *_: False)
    compressed_trees = record_results(monkeypatch, boosting, "_grow_by_row")
    model = Boosting(trees=1, max_depth=10).fit(training)
    assert (
        len(bytes(compressed_trees[0][0][0]))
        < 0.7 * model.node_count * boosting._NODE_DTYPE.itemsize
    )


def test_bin_edge_counts_are_merged_on_executors(training, monkeypatch):
    expected = binning.bin_edges(training)
    monkeypatch.setattr(blocks, "MAX_UNMERGED_BYTES", 1)
    collected = record_results(monkeypatch, RDD, "collect")
    assert all(map(np.array_equal, binning.bin_edges(training), expected))
    assert set(map(len, collected)) == {1}
