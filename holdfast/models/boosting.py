"""Gradient-boosted trees with log loss: first-order, second-order (Newton) and leaf-wise variants.

MLlib supports only first-order boosting and fits one model at a time. Here each tree level takes one
distributed histogram aggregation pass, shared by all models in a run (families, folds or trials). Only the
histograms leave the executors, and their size is independent of the row count.

In a hyperparameter search on a small table, the models can outnumber the data-parallel tasks, or the histograms
of a pass can be larger than the data. Training is then model-parallel instead. Both modes produce the same trees.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from holdfast.features.scaling import FEATURES_COL
from holdfast.functions.batches import logistic
from holdfast.models.binning import DEFAULT_BINS, MAX_BINS, bin_edges
from holdfast.models.histograms import (
    BinnedRows,
    HistogramRequest,
    BinnedTrees,
    bin_block,
    compute_bin_indices,
    derivatives,
    concat_trees,
    quantise,
)
from holdfast.models.training import FitSpec, Learner, RemoteModels, TrainingSet
from holdfast.models.trees import TreeModel, TreeEnsemble
from holdfast.operators.blocks import (
    Block,
    TaskResults,
    serialise_compressed,
    restored,
    task_count,
)
from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.operators.frames import MAX_BROADCAST_BYTES

NODES_PER_PASS = 128
BYTES_PER_PASS = 32 << 20
PASSES_PER_UPDATE = 30

# ``sums`` holds a node's gradient sum, Hessian sum and row count. For a node with a split, ``place`` is the
# feature index and the children are at ``left`` and ``left + 1``.
_NODE_DTYPE = np.dtype(
    [
        ("sums", float, 3),
        ("gain", float),
        ("depth", "i2"),
        ("place", "i4"),
        ("last_bin", "u1"),
        ("left", "i4"),
    ]
)


@dataclass(frozen=True)
class Boosting(Learner):
    """Histogram-based gradient boosting learner.

    A leaf's value is -G / (H + l2), where G and H are the node's gradient and Hessian sums. Splits maximise
    the gain in G^2 / (H + l2) if ``second_order`` is set, and otherwise in G^2 / rows, which is equivalent to
    fitting a regression tree to the residuals. With ``max_leaves``, the leaf with the highest gain is always
    split first. Each feature is discretised into at most ``bins`` bins (up to 255), whose edges are the
    candidate split thresholds.
    """

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    min_leaf_hessian: float = 1e-3
    min_gain: float = 0.0
    l2: float = 0.0
    subsample: float = 1.0
    feature_share: float = 1.0
    second_order: bool = False
    bins: int = DEFAULT_BINS

    @classmethod
    def fit_together(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> list[TreeModel]:
        return list(cls.fit_lazily(training, fits))

    @classmethod
    def fit_lazily(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> Iterator[TreeModel]:
        boosters = _create_boosters(training, fits)
        edges = {}
        trained_trees = {}
        for bins in {booster.settings.bins for booster in boosters}:
            group = [booster for booster in boosters if booster.settings.bins == bins]
            train_fn = (
                _train_model_parallel
                if divides_by_model(training, [member.settings for member in group])
                else _grow_by_row
            )
            edges[bins] = bin_edges(training, bins)
            trained_trees[bins] = iter(train_fn(training, edges[bins], group))
        for booster in boosters:
            yield booster.model(
                next(trained_trees[booster.settings.bins]),
                training.names,
                edges[booster.settings.bins],
            )

    @classmethod
    @contextmanager
    def fit_remotely(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> Iterator[RemoteModels | None]:
        learners = [fit.learner for fit in fits]
        if len({learner.bins for learner in learners}) > 1 or not divides_by_model(
            training, learners
        ):
            yield None
            return
        boosters = _create_boosters(training, fits)
        edges = bin_edges(training, learners[0].bins)
        with _train_in_tasks(training, edges, boosters) as trained_trees:
            yield RemoteModels(
                node_counts=trained_trees.each(
                    lambda trees: sum(len(restored(tree)) for tree in trees)
                ),
                score=lambda df, model_ids: _score_boosters(
                    df,
                    trained_trees,
                    edges,
                    {model_id: boosters[model_id] for model_id in model_ids},
                ),
                fetch=lambda model_id: boosters[model_id].model(
                    trained_trees.fetch(model_id), training.names, edges
                ),
            )


def divides_by_model(training: TrainingSet, learners: Sequence[Boosting]) -> bool:
    """Return whether to use model-parallel training.

    The binned data must be small enough to broadcast, and doing so must either increase parallelism or avoid
    large histogram aggregations.
    """
    n_rows = training.size()
    n_features = len(training.names)
    if n_rows * (n_features + 16) > MAX_BROADCAST_BYTES:
        return False
    peak_bins_per_feature = sum(
        min(
            2 ** (learner.max_depth - 2), learner.max_leaves or math.inf, NODES_PER_PASS
        )
        * learner.bins
        for learner in learners
    )
    return (
        len(learners) > task_count(training.spark, n_rows)
        or 24 * peak_bins_per_feature * n_features > BYTES_PER_PASS // 2
    )


def _create_boosters(training: TrainingSet, fits: Sequence[FitSpec]) -> list[_Booster]:
    held_out_folds = [fit.held_out for fit in fits]
    class_counts = training.blocks.sums(
        lambda block: [
            np.bincount(block.label[block.fold != fold], minlength=2)
            for fold in held_out_folds
        ]
    )
    return [
        _Booster(fit, counts, len(training.names), training.seed)
        for fit, counts in zip(fits, class_counts)
    ]


def _grow_by_row(
    training: TrainingSet, edges: list[np.ndarray], boosters: list[_Booster]
) -> Iterable[list]:
    active = dict(enumerate(boosters))
    with BinnedRows(
        training,
        edges,
        {model_id: booster.start for model_id, booster in active.items()},
    ) as binned_rows:
        for n_passes in count(1):
            for requests in _batch_requests(
                {model_id: booster.request() for model_id, booster in active.items()}
            ):
                for model_id, histograms in binned_rows.histograms(requests).items():
                    active[model_id].grow(histograms)
            active = {
                model_id: booster
                for model_id, booster in active.items()
                if not booster.is_done
            }
            if not active:
                return [booster.finished for booster in boosters]
            if n_passes % PASSES_PER_UPDATE == 0:
                binned_rows.add_trees(
                    {
                        model_id: booster.take_recent()
                        for model_id, booster in active.items()
                    }
                )


def _batch_requests(
    requests: dict[int, HistogramRequest],
) -> Iterator[dict[int, HistogramRequest]]:
    """Yield batches of requests whose histograms fit in ``BYTES_PER_PASS``, regardless of the number of models."""
    batch: dict[int, HistogramRequest] = {}
    for model_id, request in requests.items():
        if (
            batch
            and sum(req.answer_bytes for req in (request, *batch.values()))
            > BYTES_PER_PASS
        ):
            yield batch
            batch = {}
        batch[model_id] = request
    yield batch


def _train_model_parallel(
    training: TrainingSet, edges: list[np.ndarray], boosters: list[_Booster]
) -> Iterable[list]:
    with _train_in_tasks(training, edges, boosters) as trained_trees:
        return trained_trees.each(list)


@contextmanager
def _train_in_tasks(
    training: TrainingSet, edges: list[np.ndarray], boosters: list[_Booster]
) -> Iterator[TaskResults]:
    """Train each booster in its own task and yield the compressed trees as task results."""

    def train_booster(rows: Block, model_id: int) -> list[bytes]:
        booster = boosters[model_id]
        margins = np.full(len(rows.label), booster.start)
        while not booster.is_done:
            margins += _grow_tree(booster, rows, margins).output(rows.bins)
        return booster.finished

    with (
        training.blocks.derive(lambda block: bin_block(block, edges)) as binned_blocks,
        binned_blocks.to_each_of(len(boosters), train_booster) as trained_trees,
    ):
        yield trained_trees


def _score_boosters(
    df: DataFrame,
    trained_trees: TaskResults,
    edges: list[np.ndarray],
    boosters: dict[int, _Booster],
) -> DataFrame:
    """Score the labelled rows with each of the given boosters, decompressing one tree at a time."""

    def score_block(model_id: int, trees: list[bytes], block: Block) -> Iterator[tuple]:
        if booster := boosters.get(model_id):
            bins = compute_bin_indices(block.features, edges)
            margins = np.full(len(block.label), booster.start)
            for nodes in map(restored, trees):
                margins += booster.routes(nodes, nodes["left"] > 0).output(bins)
            yield str(model_id), block.key.tolist(), block.label.tolist(), logistic(
                margins
            ).tolist()

    labelled_df = filter_labelled(df).selectExpr(
        f"bigint({KEY}) AS key", FEATURES_COL, f"int({LABEL}) AS label"
    )
    schema = f"model string, {KEY} array<bigint>, label array<int>, probability array<double>"
    return trained_trees.against(labelled_df, score_block, schema).selectExpr(
        "model", f"inline(arrays_zip({KEY}, label, probability))"
    )


def _grow_tree(booster: _Booster, rows: Block, margins: np.ndarray) -> BinnedTrees:
    """Grow the booster's next tree, partitioning row indices at each split to avoid re-traversing from the root."""
    grad_hess = derivatives(margins, rows.label)
    rows_by_node = {0: np.flatnonzero(booster.request().uses(rows))}
    while not booster.recent:
        request = booster.request()
        for parent in booster.parents.tolist():
            parent_rows = rows_by_node.pop(parent)
            left = int(request.tree.left[parent])
            goes_right = (
                rows.bins[:, request.tree.place[parent]][parent_rows]
                > request.tree.last_bin[parent]
            )
            rows_by_node[left], rows_by_node[left + 1] = (
                parent_rows[~goes_right],
                parent_rows[goes_right],
            )
        requested_nodes = sorted(
            np.flatnonzero(request.slots >= 0).tolist(), key=request.slots.item
        )
        booster.grow(
            request.sum_by_cell(
                rows.bins, *grad_hess, [rows_by_node[node] for node in requested_nodes]
            )
        )
    return booster.take_recent()


class _Booster:
    """Training state for one model. Requests histograms and uses them to choose splits and build trees.

    Only non-empty histogram cells are cached, so small nodes use little memory regardless of the bin count.
    Finished trees are stored compressed.
    """

    def __init__(self, fit: FitSpec, class_counts: np.ndarray, width: int, seed: int):
        self.settings: Boosting = fit.learner
        self.held_out = fit.held_out
        self.width = width
        self.seed = seed
        self.start = float(
            quantise(math.log(max(class_counts[1], 0.5) / max(class_counts[0], 0.5)))
        )
        self.finished: list[bytes] = []
        self.recent: list[BinnedTrees] = []
        self._begin_tree()

    @property
    def is_done(self) -> bool:
        return len(self.finished) >= self.settings.trees

    def take_recent(self) -> BinnedTrees | None:
        """Return and clear the finished trees that are not yet included in the cached margins."""
        recent, self.recent = concat_trees(self.recent), []
        return recent

    def request(self) -> HistogramRequest:
        """Build the next histogram request.

        Only the smaller child of each split is aggregated; its sibling is derived by histogram subtraction.
        """
        requested_nodes = self._children_by_size()[0] if len(self.parents) else [0]
        slots = np.full(len(self.nodes), -1)
        slots[requested_nodes] = np.arange(len(requested_nodes))
        return HistogramRequest(
            held_out=self.held_out,
            subsample=self.settings.subsample,
            draw=len(self.finished),
            places=self.places,
            bins=self.settings.bins,
            tree=self.routes(self.nodes, self.is_applied),
            slots=slots,
            recent=concat_trees(self.recent),
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Grow the current tree from the histograms for ``request``, and start the next tree once it is complete."""
        if len(self.parents):
            cells, parent_sums = zip(*map(self.unexamined.pop, self.parents.tolist()))
            slots = np.repeat(np.arange(len(cells)), list(map(len, cells)))
            cells = np.concatenate(cells)
            smaller_child_sums = histograms.reshape(3, -1).take(
                slots * histograms.shape[2] + cells, axis=1
            )
            for children, sums in zip(
                self._children_by_size(),
                (smaller_child_sums, np.hstack(parent_sums) - smaller_child_sums),
            ):
                self._find_splits(children, slots, cells, sums)
        else:
            self.nodes["sums"][0] = histograms[:, 0, : self.settings.bins].sum(axis=1)
            cells = np.arange(histograms.shape[2])
            self._find_splits(
                np.zeros(1, int), np.zeros_like(cells), cells, histograms[:, 0]
            )

        self._choose_splits()
        if not len(self.parents):
            self.recent.append(self.routes(self.nodes, self.is_applied))
            self.finished.append(serialise_compressed(self._applied_nodes()))
            self._begin_tree()

    def model(
        self, compressed_trees: list[bytes], names: list[str], edges: list[np.ndarray]
    ) -> TreeModel:
        """Build a model from the finished trees, converting bin indices back to feature thresholds."""
        node_counts = [len(restored(tree)) for tree in compressed_trees]
        nodes = np.concatenate(list(map(restored, compressed_trees)))
        roots = np.cumsum([0, *node_counts[:-1]])
        is_leaf = nodes["left"] == 0
        edge_offsets = np.cumsum([0, *map(len, edges)])
        children = (nodes["left"] + np.repeat(roots, node_counts))[:, None] + [0, 1]
        ensemble = TreeEnsemble(
            names,
            self.start,
            averaged=False,
            roots=roots,
            place=np.where(is_leaf, -1, nodes["place"].astype(int)),
            threshold=np.where(
                is_leaf,
                0.0,
                np.concatenate(edges)[edge_offsets[nodes["place"]] + nodes["last_bin"]],
            ),
            missing_left=np.zeros(len(nodes), bool),
            children=np.where(
                is_leaf[:, None], np.arange(len(nodes))[:, None], children
            ),
            value=np.where(is_leaf, self._values(nodes), 0.0),
            gain=np.where(is_leaf, 0.0, nodes["gain"]),
            cover=nodes["sums"][:, 2].astype(np.int64),
        )
        return TreeModel(ensemble)

    def _begin_tree(self) -> None:
        shuffled_features = np.random.default_rng(
            [self.seed, len(self.finished)]
        ).permutation(self.width)
        self.places = np.sort(
            shuffled_features[: max(1, round(self.settings.feature_share * self.width))]
        )
        self.nodes = np.zeros(1, _NODE_DTYPE)
        self.unexamined: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._choose_splits()

    def _children_by_size(self) -> tuple[np.ndarray, np.ndarray]:
        left = self.nodes["left"][self.parents]
        row_counts = self.nodes["sums"][:, 2]
        right_is_smaller = row_counts[left + 1] < row_counts[left]
        return left + right_is_smaller, left + ~right_is_smaller

    def _find_splits(
        self,
        node_ids: np.ndarray,
        slots: np.ndarray,
        cells: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        """Record each node's best valid split. ``cells[i]`` and ``sums[:, i]`` belong to ``node_ids[slots[i]]``."""
        settings = self.settings
        totals = self.nodes["sums"][node_ids].T
        min_rows_to_split = max(2 * settings.min_leaf_rows, settings.min_split_rows)
        eligible = np.flatnonzero(
            (sums[2] > 0) & (totals[2] >= min_rows_to_split)[slots]
        )
        if not len(eligible):
            return
        slots = slots[eligible]
        cells = cells[eligible]
        sums = sums.take(eligible, axis=1)

        # Each feature's cells sum to the node total, so subtracting it resets the cumulative sum between features.
        left = sums.copy()
        feature_ends = np.flatnonzero(
            np.diff(slots * len(self.places) + cells // settings.bins)
        )
        left[:, feature_ends + 1] -= totals[:, slots[feature_ends]]
        np.cumsum(left, axis=1, out=left)
        right = totals.take(slots, axis=1) - left

        def score_node(stats: np.ndarray) -> np.ndarray:
            return stats[0] ** 2 / np.maximum(
                stats[1] + settings.l2 if settings.second_order else stats[2], 1e-30
            )

        min_child_stats = np.minimum(left[1:], right[1:])
        is_valid = (min_child_stats[0] >= settings.min_leaf_hessian) & (
            min_child_stats[1] >= settings.min_leaf_rows
        )
        gains = np.where(
            is_valid,
            score_node(left) + score_node(right) - score_node(totals)[slots],
            -1.0,
        )
        offsets = np.searchsorted(slots, np.arange(len(node_ids) + 1))
        best = np.array(
            [
                start + gains[start:end].argmax()
                for start, end in zip(offsets, offsets[1:])
                if start < end
            ]
        )
        best = best[gains[best] > max(settings.min_gain, 1e-12)]

        split_nodes = node_ids[slots[best]]
        children = np.zeros((len(best), 2), _NODE_DTYPE)
        feature, self.nodes["last_bin"][split_nodes] = np.divmod(
            cells[best], settings.bins
        )
        self.nodes["place"][split_nodes], self.nodes["gain"][split_nodes] = (
            self.places[feature],
            gains[best],
        )
        self.nodes["left"][split_nodes] = len(self.nodes) + 2 * np.arange(len(best))
        children["sums"] = np.stack([left[:, best].T, right[:, best].T], axis=1)
        children["depth"] = self.nodes["depth"][split_nodes, None] + 1
        self.nodes = np.concatenate([self.nodes, children.ravel()])

        has_splittable_child = (
            (children["depth"] < settings.max_depth)
            & (children["sums"][..., 2] >= min_rows_to_split)
        ).any(axis=1)
        for node, slot in zip(
            split_nodes[has_splittable_child].tolist(),
            slots[best[has_splittable_child]],
        ):
            node_slice = slice(offsets[slot], offsets[slot + 1])
            self.unexamined[node] = cells[node_slice], sums[:, node_slice]

    def _choose_splits(self) -> None:
        """Apply candidate splits best-first up to the leaf limit, and select the nodes to expand next.

        A split excluded by the leaf limit can never be selected later, because new candidates can only lower its
        rank. Expanding all applied splits in one pass therefore gives the same tree as splitting one leaf per pass.
        """
        self.is_applied = self.nodes["left"] > 0
        if self.is_applied.sum() >= (self.settings.max_leaves or math.inf):
            left_children = self.nodes["left"].tolist()
            gains = self.nodes["gain"].tolist()
            candidates = [(0.0, 0)]
            self.is_applied[:] = False
            for _ in range(self.settings.max_leaves - 1):
                node = heapq.heappop(candidates)[1]
                self.is_applied[node] = True
                for child in filter(
                    left_children.__getitem__,
                    (left_children[node], left_children[node] + 1),
                ):
                    heapq.heappush(candidates, (-gains[child], child))

        # Expand the deepest nodes first to bound the number of cached parent histograms.
        pending_nodes = np.array(
            [node for node in self.unexamined if self.is_applied[node]], int
        )
        self.parents = pending_nodes[
            np.argsort(-self.nodes["depth"][pending_nodes], kind="stable")[
                :NODES_PER_PASS
            ]
        ]

    def routes(self, nodes: np.ndarray, is_applied: np.ndarray) -> BinnedTrees:
        """Convert ``nodes`` to a binned tree, treating nodes without an applied split as leaves."""
        last_bin = np.where(is_applied, nodes["last_bin"], MAX_BINS)
        left = np.where(is_applied, nodes["left"], np.arange(len(nodes)))
        depth = int(nodes["depth"][is_applied].max(initial=-1)) + 1
        return BinnedTrees(
            np.zeros(1, int),
            nodes["place"].astype(int),
            last_bin,
            left,
            self._values(nodes),
            depth,
        )

    def _values(self, nodes: np.ndarray) -> np.ndarray:
        gradient, hessian, _ = nodes["sums"].T
        return quantise(
            -self.settings.learning_rate
            * gradient
            / np.maximum(hessian + self.settings.l2, 1e-12)
        )

    def _applied_nodes(self) -> np.ndarray:
        """Return the tree's nodes with unapplied splits pruned."""
        left_children = self.nodes["left"] * self.is_applied
        retained_ids = np.union1d(left_children, left_children[self.is_applied] + 1)
        nodes = self.nodes[retained_ids]
        nodes["left"] = np.searchsorted(retained_ids, left_children[retained_ids])
        return nodes
