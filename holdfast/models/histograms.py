"""Executor-side boosting operations: bin the features once, then aggregate derivatives by node, feature and bin."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from holdfast.functions.batches import logistic, row_slices
from holdfast.functions.randomness import uniform
from holdfast.models.training import TrainingSet
from holdfast.operators.blocks import Block

UPDATES_PER_CHECKPOINT = 10

# Derivatives and leaf values are rounded to multiples of this step so that their sums are exact. This makes
# training deterministic regardless of partitioning and task completion order.
QUANTIZATION_STEP = 2.0**-24

# A chunk's Hessian sum is always below this value, so the sum and the row count can be packed losslessly
# into one accumulator.
_ROWS_PER_CHUNK = 16_384
_CELLS_PER_CHUNK = 1 << 16


class BinnedTrees(NamedTuple):
    """Decision trees over binned features.

    A row goes to node ``left``, or to ``left + 1`` if its bin for feature ``place`` exceeds ``last_bin``.
    """

    roots: np.ndarray
    place: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def descend(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree."""
        row_offsets = np.arange(len(bins))[:, None] * bins.shape[1]
        flat_bins = bins.ravel()
        node = np.tile(self.roots, (len(bins), 1))
        for _ in range(self.depth):
            node = self.left[node] + (
                flat_bins[row_offsets + self.place[node]] > self.last_bin[node]
            )
        return node

    def output(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        return self.value[self.descend(bins)].sum(axis=1)


def concat_trees(trees: Sequence[BinnedTrees]) -> BinnedTrees | None:
    """Concatenate single trees so they can be traversed together. Return None if there are no trees."""
    if not trees:
        return None
    roots = np.cumsum([0, *(len(tree.place) for tree in trees[:-1])])
    reindexed = [
        (tree.place, tree.last_bin, tree.left + root, tree.value)
        for tree, root in zip(trees, roots)
    ]
    return BinnedTrees(
        roots, *map(np.concatenate, zip(*reindexed)), max(tree.depth for tree in trees)
    )


class HistogramRequest(NamedTuple):
    """A request for the histograms that one model needs to grow its current ``tree``.

    ``slots`` maps each node to its histogram index, or to -1 if it is not requested. ``recent`` holds the
    finished trees that are not yet included in the blocks' margins.
    """

    held_out: int
    subsample: float
    draw: int
    places: np.ndarray
    bins: int
    tree: BinnedTrees
    slots: np.ndarray
    recent: BinnedTrees | None

    @property
    def answer_bytes(self) -> int:
        """The size of the requested histograms in bytes."""
        return 24 * int(self.slots.max() + 1) * len(self.places) * self.bins

    def uses(self, block: Block) -> np.ndarray:
        """Return a mask of the tree's training rows, after excluding the held-out fold and subsampling."""
        is_used = block.fold != self.held_out
        if self.subsample < 1:
            is_used &= uniform(block.hash, self.draw) < self.subsample
        return is_used

    def histograms(self, block: Block, margins: np.ndarray) -> np.ndarray:
        """Compute gradient sums, Hessian sums and row counts, each indexed by slot and cell.

        A cell is a (feature, bin) pair. Cells are ordered by feature, then by bin.
        """
        row_slots = self.slots[self.tree.descend(block.bins)[:, 0]]
        rows = np.flatnonzero(self.uses(block) & (row_slots >= 0))
        rows = rows[np.argsort(row_slots[rows], kind="stable")]
        bins = block.bins[rows]
        grad_hess = derivatives(
            margins[rows] + (self.recent.output(bins) if self.recent else 0.0),
            block.label[rows],
        )
        rows_by_slot = np.split(
            np.arange(len(rows)),
            np.searchsorted(row_slots[rows], np.arange(self.slots.max()) + 1),
        )
        return self.sum_by_cell(bins, *grad_hess, rows_by_slot)

    def sum_by_cell(
        self,
        bins: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        rows_by_slot: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Compute ``histograms`` from precomputed derivatives; ``rows_by_slot`` lists each slot's row indices.

        A row's gradient, Hessian and count are packed into one complex number, so each of its cells is updated once.
        """
        n_features = len(self.places)
        sums = np.zeros((3, len(rows_by_slot), n_features * self.bins))
        feature_offsets = np.arange(n_features) * self.bins
        for (gradients, hessians, counts), slot_rows in zip(
            sums.swapaxes(0, 1), rows_by_slot
        ):
            for start in range(0, len(slot_rows), _ROWS_PER_CHUNK):
                rows = slot_rows[start : start + _ROWS_PER_CHUNK]
                packed_stats = gradient[rows] + 1j * (hessian[rows] + _ROWS_PER_CHUNK)
                packed_sums = np.zeros(len(counts), complex)
                for batch in row_slices(len(rows), n_features, _CELLS_PER_CHUNK):
                    batch_bins = bins.take(rows[batch], axis=0)
                    cells = (
                        batch_bins
                        if n_features == bins.shape[1]
                        else batch_bins.take(self.places, axis=1)
                    ) + feature_offsets
                    np.add.at(
                        packed_sums,
                        cells.ravel(),
                        packed_stats[batch].repeat(n_features),
                    )
                chunk_counts = np.floor(packed_sums.imag / _ROWS_PER_CHUNK)
                gradients += packed_sums.real
                hessians += packed_sums.imag - chunk_counts * _ROWS_PER_CHUNK
                counts += chunk_counts
        return sums


def derivatives(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantised gradient and Hessian of the log loss for each row."""
    probability = logistic(margins)
    return quantise(probability - labels), np.maximum(
        quantise(probability * (1 - probability)), QUANTIZATION_STEP
    )


def quantise(values: np.ndarray | float) -> np.ndarray:
    """Round values to the nearest multiple of ``QUANTIZATION_STEP``."""
    return np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


def compute_bin_indices(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return the bin index of each feature value as a uint8."""
    return np.column_stack(
        [
            np.searchsorted(feature_edges, column).astype(np.uint8)
            for feature_edges, column in zip(edges, features.T)
        ]
    )


def bin_block(block: Block, edges: list[np.ndarray]) -> Block:
    """Return a block with the features replaced by their uint8 bin indices."""
    return Block(
        bins=compute_bin_indices(block.features, edges),
        label=block.label,
        fold=block.fold,
        hash=block.hash,
    )


class BinnedRows:
    """Binned training rows (one byte per feature) with the current margins of each active model."""

    def __init__(
        self,
        training: TrainingSet,
        edges: list[np.ndarray],
        starts: Mapping[int, float],
    ):
        def init_block(block: Block) -> Block:
            margins = {
                model_id: np.full(len(block.label), base_margin)
                for model_id, base_margin in starts.items()
            }
            return Block(**vars(bin_block(block, edges)), margins=margins)

        self._generations = [
            training.blocks.derive(init_block, checkpoint=True, compact=True)
        ]
        self._updates = 0

    def histograms(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, np.ndarray]:
        """Compute the requested histograms for all models in a single pass."""
        sums = self._generations[-1].sums(
            lambda block: [
                request.histograms(block, block.margins[model_id])
                for model_id, request in requests.items()
            ],
            sum(request.answer_bytes for request in requests.values()),
        )
        while len(self._generations) > 1:
            self._generations.pop(0).release()
        return dict(zip(requests, sums))

    def add_trees(self, recent: Mapping[int, BinnedTrees | None]) -> None:
        """Add the finished trees' outputs to the given models' margins, and drop the margins of all other models."""

        def update_margins(block: Block) -> Block:
            margins = {
                model_id: block.margins[model_id]
                + (trees.output(block.bins) if trees else 0.0)
                for model_id, trees in recent.items()
            }
            return Block(**{**vars(block), "margins": margins})

        self._updates += 1
        self._generations.append(
            self._generations[-1].derive(
                update_margins, self._updates % UPDATES_PER_CHECKPOINT == 0
            )
        )

    def __enter__(self) -> BinnedRows:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for blocks in self._generations:
            blocks.release()
