"""Quantile binning: compute candidate split thresholds for boosted trees from exact counts of all training rows."""

from __future__ import annotations

import numpy as np

from holdfast.models.training import TrainingSet
from holdfast.operators.blocks import Block

DEFAULT_BINS = 64
MAX_BINS = 255

_CUTS_PER_PASS = 1024
_MAX_PASSES = 12


def bin_edges(training: TrainingSet, bins: int = DEFAULT_BINS) -> list[np.ndarray]:
    """Compute up to ``bins - 1`` quantiles per feature to use as candidate split thresholds.

    A value equal to an edge falls in the lower bin. Quantiles are denser at both ends of the distribution so
    that a tree can isolate a thin tail. They are refined over several passes that count the rows between cut
    points, so the result does not depend on partitioning.
    """
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"The number of bins must be from 2 to {MAX_BINS}.")
    boundary_ranks = training.size() * np.sin(np.linspace(0, np.pi / 2, bins + 1)) ** 2
    target_ranks = boundary_ranks[1:-1]
    rank_tolerance = np.gradient(boundary_ranks)[1:-1] / 16
    cuts = [np.empty(0)] * len(training.names)
    for _ in range(_MAX_PASSES):
        result_bytes = sum(24 * (len(feature_cuts) + 1) for feature_cuts in cuts)
        interval_stats = training.blocks.reduce(
            lambda block: _interval_stats(block, cuts),
            _merge_interval_stats,
            result_bytes,
        )
        quantile_intervals = [
            stats[:, np.searchsorted(np.cumsum(stats[0]), target_ranks)]
            for stats in interval_stats
        ]
        needs_refinement = [
            (count > rank_tolerance) & (low < high)
            for count, low, high in quantile_intervals
        ]
        if not np.any(needs_refinement):
            break
        cuts = list(map(_refine_cuts, quantile_intervals, needs_refinement))
    return [_deduplicate_edges(high) for _, _, high in quantile_intervals]


def _interval_stats(block: Block, cuts: list[np.ndarray]) -> list[np.ndarray]:
    """Return each feature's count, min and max per right-closed interval, including the one above the last cut."""
    stats = []
    for feature_cuts, column in zip(cuts, block.features.T):
        values = np.sort(column)
        offsets = np.concatenate(
            [[0], np.searchsorted(values, feature_cuts, side="right"), [len(values)]]
        )
        counts = np.diff(offsets)
        low, high = values.take([offsets[:-1], offsets[1:] - 1], mode="clip")
        stats.append(
            np.array(
                [counts, np.where(counts, low, np.inf), np.where(counts, high, -np.inf)]
            )
        )
    return stats


def _merge_interval_stats(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.array([a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])])
        for a, b in zip(left, right)
    ]


def _refine_cuts(holding: np.ndarray, is_crowded: np.ndarray) -> np.ndarray:
    """Return cut points that bracket each quantile's interval and evenly subdivide those with too many rows."""
    _, low, high = holding
    starts = np.unique(low[is_crowded])
    ends = np.unique(high[is_crowded])
    fractions = np.linspace(0, 1, _CUTS_PER_PASS // max(len(starts), 1))[:, None]
    interpolated_cuts = starts * (1 - fractions) + ends * fractions
    return np.unique(
        np.concatenate([np.nextafter(low, -np.inf), high, interpolated_cuts.ravel()])
    )


def _deduplicate_edges(quantiles: np.ndarray) -> np.ndarray:
    """Deduplicate quantiles, giving each repeated value its own bin so that rare lower values can be split off."""
    values, counts = np.unique(quantiles, return_counts=True)
    return np.union1d(values, np.nextafter(values[counts > 1], -np.inf))
