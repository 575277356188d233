"""Common representation of fitted decision trees for boosted, random forest and imported models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.features.scaling import FEATURES_COL
from holdfast.features.stage import Stage
from holdfast.functions.batches import logistic, apply_matrix_udf, row_slices

MAX_MODEL_NODES = 5_000_000


def collect_nodes(df: DataFrame) -> pd.DataFrame:
    """Collect model nodes or terms to the driver, raising if there are too many to send to every task."""
    table = df.limit(MAX_MODEL_NODES + 1).toArrow()
    if len(table) > MAX_MODEL_NODES:
        raise ValueError(
            f"Models of more than {MAX_MODEL_NODES} nodes are too large to send to every task."
        )
    return table.to_pandas()


class PathCondition(NamedTuple):
    """A decision path's constraint on one feature: the value is in (low, high], or is missing if ``takes_missing``.

    ``cover_share`` is the fraction of training rows that pass the path's splits on this feature.
    """

    low: float = -np.inf
    high: float = np.inf
    takes_missing: bool = True
    cover_share: float = 1.0

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values that satisfy the condition, treating NaN as missing."""
        if self.takes_missing:
            return ~((values <= self.low) | (values > self.high))
        return (values > self.low) & (values <= self.high)


class Leaf(NamedTuple):
    """A leaf's contribution to the raw output and its path conditions, keyed by feature index."""

    value: float
    conditions: dict[int, PathCondition]


@dataclass(frozen=True)
class TreeEnsemble:
    """Tree ensemble stored as flat node arrays. A leaf has feature index (``place``) -1 and is its own child.

    If ``averaged``, the raw output is the mean leaf value, which is a probability. Otherwise it is the
    intercept plus the sum of the leaf values, in log-odds.
    """

    names: list[str]
    intercept: float
    averaged: bool
    roots: np.ndarray
    place: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(
        cls, nodes: pd.DataFrame, names: Sequence[str], intercept: float, averaged: bool
    ) -> TreeEnsemble:
        """Build an ensemble from a ``tree_nodes`` table. ``names`` lists the entries of ``features`` in order."""
        nodes = nodes.sort_values(["tree_no", "node_no"])
        is_leaf = nodes.is_leaf.to_numpy(bool)
        index = pd.MultiIndex.from_arrays([nodes.tree_no, nodes.node_no])
        children = [
            index.get_indexer(
                pd.MultiIndex.from_arrays(
                    [nodes.tree_no, np.where(is_leaf, nodes.node_no, nodes[child_col])]
                )
            )
            for child_col in ("left_no", "right_no")
        ]
        return cls(
            list(names),
            intercept,
            averaged,
            roots=np.flatnonzero(nodes.node_no == 0),
            place=np.where(is_leaf, -1, pd.Index(names).get_indexer(nodes.feature)),
            threshold=nodes.threshold.to_numpy(float),
            missing_left=nodes.missing_left.to_numpy(bool),
            children=np.column_stack(children),
            value=nodes.leaf_value.to_numpy(float),
            gain=nodes.gain.to_numpy(float),
            cover=nodes.cover.to_numpy(np.int64),
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame with the ``tree_nodes`` schema, including split gain and node cover."""
        tree_ids = (
            np.searchsorted(self.roots, np.arange(len(self.place)), side="right") - 1
        )
        is_leaf = self.place < 0
        left, right = np.where(
            is_leaf, -1, self.children.T - self.roots[tree_ids]
        ).astype(np.int32)
        columns = {
            "tree_no": tree_ids.astype(np.int32),
            "node_no": (np.arange(len(tree_ids)) - self.roots[tree_ids]).astype(
                np.int32
            ),
            "is_leaf": is_leaf,
            "feature": np.array([*self.names, ""], dtype=object)[self.place],
            "threshold": self.threshold,
            "missing_left": self.missing_left,
            "left_no": left,
            "right_no": right,
            "leaf_value": self.value,
            "gain": self.gain,
            "cover": self.cover,
        }
        return spark.createDataFrame(pa.table(columns))

    @property
    def used(self) -> list[int]:
        """Indices of the features used in at least one split."""
        return np.unique(self.place[self.place >= 0]).tolist()

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total gain."""
        is_split = self.place >= 0
        gains = np.bincount(self.place[is_split], self.gain[is_split], len(self.names))
        return gains / (gains.sum() or 1.0)

    def raw_output(self, matrix: np.ndarray) -> np.ndarray:
        """Return the raw output for each row. Traversal is vectorised across all trees, one level at a time."""
        sums = np.zeros(len(matrix))
        children = self.children.ravel()
        for row_slice in row_slices(len(matrix), len(self.roots), cells=1 << 15):
            flat_values = matrix[row_slice].ravel()
            row_offsets = (
                np.arange(row_slice.stop - row_slice.start)[:, None] * matrix.shape[1]
            )
            node = np.tile(self.roots, (len(row_offsets), 1))
            while (feature_index := self.place[node]).max(initial=-1) >= 0:
                value = flat_values[row_offsets + feature_index]
                goes_right = value > self.threshold[node]
                if (is_missing := np.isnan(value)).any():
                    goes_right[is_missing] = ~self.missing_left[node[is_missing]]
                node = children[2 * node + goes_right]
            sums[row_slice] = self.value[node].sum(axis=1)
        return sums / len(self.roots) if self.averaged else self.intercept + sums

    def probability(self, raw_output: np.ndarray) -> np.ndarray:
        """Convert raw outputs to churn probabilities."""
        return raw_output if self.averaged else logistic(raw_output)

    @cached_property
    def leaves(self) -> list[Leaf]:
        """All leaves with their decision path conditions."""
        scale = 1 / len(self.roots) if self.averaged else 1.0
        leaves = []
        stack = [(root, {}) for root in self.roots.tolist()]
        while stack:
            node, conditions = stack.pop()
            feature_index = int(self.place[node])
            if feature_index < 0:
                leaves.append(Leaf(scale * self.value[node], conditions))
                continue
            low, high, takes_missing, cover_share = conditions.get(
                feature_index, PathCondition()
            )
            threshold = self.threshold[node]
            missing_left = bool(self.missing_left[node])
            branches = (
                (low, min(high, threshold), missing_left),
                (max(low, threshold), high, not missing_left),
            )
            for child, (child_low, child_high, child_takes_missing) in zip(
                self.children[node].tolist(), branches
            ):
                child_share = cover_share * self.cover[child] / self.cover[node]
                child_condition = PathCondition(
                    child_low,
                    child_high,
                    takes_missing and child_takes_missing,
                    child_share,
                )
                stack.append((child, conditions | {feature_index: child_condition}))
        return leaves

    def changes(
        self, matrix: np.ndarray, feature_index: int, replacements: np.ndarray
    ) -> np.ndarray:
        """Return each row's change in raw output when the feature is set to each value in its ``replacements`` row.

        Only leaves below a split on the feature are affected, and the output is constant between consecutive
        thresholds. Each row's output is therefore computed once per threshold bin and then looked up.
        """
        thresholds = np.unique(self.threshold[self.place == feature_index])
        bin_values = np.append(thresholds, [np.inf, np.nan])
        leaves = [leaf for leaf in self.leaves if feature_index in leaf.conditions]
        reachable = np.ones((len(leaves), len(matrix)), dtype=bool)
        for leaf_index, leaf in enumerate(leaves):
            for other_feature, condition in leaf.conditions.items():
                if other_feature != feature_index:
                    reachable[leaf_index] &= condition.holds(matrix[:, other_feature])
        contributions = np.array(
            [
                leaf.value * leaf.conditions[feature_index].holds(bin_values)
                for leaf in leaves
            ]
        )
        output_by_bin = reachable.T.astype(float) @ contributions.reshape(
            len(leaves), len(bin_values)
        )
        new_bins, current_bins = (
            np.searchsorted(bin_values, values)
            for values in (replacements, matrix[:, [feature_index]])
        )
        return np.take_along_axis(output_by_bin, new_bins, axis=1) - np.take_along_axis(
            output_by_bin, current_bins, axis=1
        )


@dataclass(eq=False)
class TreeModel(Stage):
    """Scores rows in Arrow batches using ``scorer``. Persisted as a Parquet table of nodes."""

    scorer: TreeEnsemble

    @property
    def node_count(self) -> int:
        """Total number of nodes across all trees."""
        return len(self.scorer.place)

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total gain."""
        return self.scorer.importances()

    def _transform(self, df: DataFrame) -> DataFrame:
        ensemble = self.scorer
        probability = apply_matrix_udf(
            lambda matrix: ensemble.probability(ensemble.raw_output(matrix)),
            FEATURES_COL,
        )
        return df.withColumn("probability", probability)

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        self.scorer.node_table(spark).coalesce(1).write.parquet(f"{folder}/nodes")
        return {
            "names": self.scorer.names,
            "intercept": self.scorer.intercept,
            "averaged": self.scorer.averaged,
        }

    @classmethod
    def from_state(cls, spark: SparkSession, folder: str, state: dict) -> TreeModel:
        return cls(
            TreeEnsemble.from_nodes(
                collect_nodes(spark.read.parquet(f"{folder}/nodes")), **state
            )
        )
