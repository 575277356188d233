"""A NumPy implementation of a linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.functions.batches import logistic, to_vector
from holdfast.llm.adam import Adam
from holdfast.llm.words import concat_ranges

_CHAINS_PER_STEP = 128


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF that scores a label sequence as the feature ``weights`` of its positive items plus its ``transitions``.

    ``transitions`` is indexed by the type of link from the previous item, the previous label and the current label.
    Every chain starts from an implicit negative label.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to the negative label."""
        weights = self.weights
        neg_score = 0.0
        pos_score = -np.inf
        backpointers = []
        for names, link in zip(features, links, strict=True):
            (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions[link]
            to_neg = (neg_score + neg_to_neg, pos_score + pos_to_neg)
            to_pos = (neg_score + neg_to_pos, pos_score + pos_to_pos)
            backpointers.append((to_neg[1] > to_neg[0], to_pos[1] > to_pos[0]))
            neg_score = max(to_neg)
            pos_score = max(to_pos) + sum([weights.get(name, 0.0) for name in names])
        labels = [pos_score > neg_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def fit_crf(
    chains: pa.Table, n_link_types: int, epochs: int = 12, l2_penalty: float = 1e-3
) -> LinearChainCrf:
    """Fit a CRF by regularised maximum likelihood on rows holding lists of ``features``, ``links`` and ``labels``."""
    names = pa.array(
        sorted(
            pc.list_flatten(chains["features"], recursive=True).unique().to_pylist()
        ),
        pa.string(),
    )
    batches = [
        ChainBatch(chains.slice(start, _CHAINS_PER_STEP), names)
        for start in range(0, len(chains), _CHAINS_PER_STEP)
    ]
    params = {
        "weights": np.zeros(len(names)),
        "transitions": np.zeros((n_link_types, 2, 2)),
    }
    optimiser = Adam(params, dict.fromkeys(params, 0.15))
    n_steps = max(100, epochs * len(batches))
    for step in range(n_steps if batches else 0):
        gradients = batches[step % len(batches)].gradients(**params)
        optimiser.step(
            {name: gradients[name] + l2_penalty * params[name] for name in params},
            1 - step / n_steps,
        )
    return LinearChainCrf(
        dict(zip(names.to_pylist(), params["weights"].tolist())),
        params["transitions"].tolist(),
    )


class ChainBatch:
    """A mini-batch of labelled chains, stored as flat arrays for a vectorised forward-backward pass."""

    def __init__(self, chains: pa.Table, names: pa.Array):
        items = pc.list_flatten(chains["features"]).combine_chunks()
        self.features = to_vector(pc.index_in(items.flatten(), names))
        self.item_of_feature = to_vector(pc.list_parent_indices(items))
        self.links, self.labels = (
            to_vector(pc.list_flatten(chains[name])).astype(int)
            for name in ("links", "labels")
        )
        lengths = to_vector(pc.list_value_length(chains["labels"]))
        self.places = concat_ranges(0, lengths), np.repeat(
            np.arange(len(lengths)), lengths
        )
        self.shape = lengths.max(initial=0), len(lengths)

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean negative log-likelihood: expected minus observed counts."""
        probs = logistic(
            np.bincount(self.item_of_feature, weights[self.features], len(self.labels))
        )
        potentials = np.ones((*self.shape, 2, 2))
        potentials[self.places] = (
            np.exp(transitions)[self.links]
            * np.column_stack([1 - probs, probs])[:, None]
        )

        forward, backward = np.ones((2, self.shape[0] + 1, self.shape[1], 2))
        forward[0, :, 1] = 0
        for step in range(self.shape[0]):
            forward[step + 1] = _normalise_rows(
                np.einsum("ci,cij->cj", forward[step], potentials[step])
            )
            backward[-step - 2] = _normalise_rows(
                np.einsum("cij,cj->ci", potentials[-step - 1], backward[-step - 1])
            )
        pair_marginals = (
            forward[:-1, :, :, None] * potentials * backward[1:, :, None]
        )[self.places]
        residuals = _normalise_rows(pair_marginals.reshape(-1, 4))
        prev_labels = np.where(self.places[0] > 0, np.roll(self.labels, 1), 0)
        residuals[np.arange(len(residuals)), 2 * prev_labels + self.labels] -= 1
        residuals /= self.shape[1]

        grad_transitions = np.column_stack(
            [
                np.bincount(self.links, column, len(transitions))
                for column in residuals.T
            ]
        )
        grad_weights = np.bincount(
            self.features,
            (residuals[:, 1] + residuals[:, 3])[self.item_of_feature],
            len(weights),
        )
        return {
            "weights": grad_weights,
            "transitions": grad_transitions.reshape(-1, 2, 2),
        }


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
