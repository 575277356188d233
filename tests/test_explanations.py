"""Test Shapley values, permutation importance and partial dependence against their definitions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest
from holdfast.explain.dependence import partial_dependence
from holdfast.features.stage import chain
from holdfast.models.linear import ClampedLinearModel, LinearTerm
from holdfast.models.trees import TreeModel, TreeEnsemble
from tests.builders import column, frame, roc_auc

FEATURE_NAMES = ["a", "b", "c", "d", "unused"]
LINEAR_MODEL = ClampedLinearModel(
    [LinearTerm(0, -1.0, 2.0, 0.2, 0.8, 1.5), LinearTerm(2, -9.0, 9.0, 0.0, 1.0, -0.7)],
    -0.5,
)


def make_random_tree_nodes(num_trees: int = 4, depth: int = 4) -> pd.DataFrame:
    """Build a node table of unbalanced trees with repeated splits on a feature. The last tree is a single leaf."""
    rng, rows = np.random.default_rng(18), []

    def build_subtree(tree_id: int, node_id: int, level: int) -> int:
        is_leaf = (
            level == depth
            or tree_id == num_trees - 1
            or (level > 1 and rng.random() < 0.2)
        )
        if is_leaf:
            cover = int(rng.integers(1, 50))
            split = ("", -1, -1, rng.normal())
        else:
            cover = sum(
                build_subtree(tree_id, 2 * node_id + offset, level + 1)
                for offset in (1, 2)
            )
            split = (
                rng.choice(FEATURE_NAMES[:4]),
                2 * node_id + 1,
                2 * node_id + 2,
                0.0,
            )
        rows.append(
            (
                tree_id,
                node_id,
                is_leaf,
                round(rng.normal(0, 0.6), 1),
                rng.random() < 0.5,
                1.0,
                cover,
                *split,
            )
        )
        return cover

    for tree_id in range(num_trees):
        build_subtree(tree_id, 0, 0)
    columns = "tree_no node_no is_leaf threshold missing_left gain cover feature left_no right_no leaf_value"
    return pd.DataFrame(rows, columns=columns.split())


NODES = make_random_tree_nodes()
NODES_BY_ID = {(node.tree_no, node.node_no): node for node in NODES.itertuples()}
BOOSTED_MODEL = TreeEnsemble.from_nodes(
    NODES, FEATURE_NAMES, intercept=-1.0, averaged=False
)


def make_random_points(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(19)
    return np.where(
        rng.random((num_rows, 5)) < 0.1, np.nan, rng.normal(size=(num_rows, 5)).round(1)
    )


def make_features_df(spark, x: np.ndarray, **extra_cols):
    return frame(
        spark,
        features=[[None if np.isnan(value) else value for value in row] for row in x],
        **extra_cols,
    )


def compute_coalition_value(row: np.ndarray, coalition: set[int]) -> float:
    def evaluate_subtree(tree_id: int, node_id: int) -> float:
        node = NODES_BY_ID[tree_id, node_id]
        if node.is_leaf:
            return node.leaf_value
        if (feature_idx := FEATURE_NAMES.index(node.feature)) in coalition:
            goes_left = (
                node.missing_left
                if np.isnan(row[feature_idx])
                else row[feature_idx] <= node.threshold
            )
            return evaluate_subtree(
                tree_id, node.left_no if goes_left else node.right_no
            )
        children = (node.left_no, node.right_no)
        return (
            sum(
                NODES_BY_ID[tree_id, child].cover * evaluate_subtree(tree_id, child)
                for child in children
            )
            / node.cover
        )

    return sum(evaluate_subtree(tree_id, 0) for tree_id in NODES.tree_no.unique())


def compute_shapley_index(
    value_fn: Callable[[set[int]], float], group: set[int], num_players: int = 5
) -> float:
    """Compute the Shapley value of one player, or the interaction index of two, by summing over all coalitions."""
    others = set(range(num_players)) - group
    return sum(
        (-1) ** (len(group) - subset_size)
        * value_fn({*coalition, *subset})
        / ((len(others) + 1) * comb(len(others), size))
        for size in range(len(others) + 1)
        for coalition in combinations(others, size)
        for subset_size in range(len(group) + 1)
        for subset in combinations(group, subset_size)
    )


@pytest.mark.parametrize(
    "wrap", [lambda model: model, chain], ids=["rescored in tasks", "any transformer"]
)
def test_partial_dependence_equals_mean_probability_with_feature_fixed(spark, wrap):
    x = make_random_points(200)
    x[:, 1], x[:, 3] = np.sign(x[:, 1]), np.nan
    target_features = ["a", "b", "d", "unused"]
    curves = partial_dependence(
        make_features_df(spark, x),
        wrap(TreeModel(BOOSTED_MODEL)),
        FEATURE_NAMES,
        target_features,
        points=10,
    )
    curves = curves.toPandas().sort_values(["feature", "point_no"])
    grids = {name: list(group.grid_value) for name, group in curves.groupby("feature")}
    assert grids["a"] == pytest.approx(
        np.linspace(*np.nanquantile(x[:, 0], [0.05, 0.95]), 10)
    )
    assert grids["b"] == [-1, 0, 1] and "d" not in grids
    for name, _, grid_value, actual in curves.itertuples(index=False):
        x_fixed = np.where(np.array(FEATURE_NAMES) == name, grid_value, x)
        assert actual == pytest.approx(
            BOOSTED_MODEL.probability(BOOSTED_MODEL.raw_output(x_fixed)).mean()
        )
