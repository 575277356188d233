"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Every bit prefix has its own context tree, in which a child
extends its parent's context by one earlier byte. A node's weighted probability is half its own
Krichevsky-Trofimov (KT) estimate plus half the product of its children's, so the root mixes all depths.

An n-gram packs a byte and its context into a little-endian integer: oldest byte lowest, predicted byte highest.
A node key stores the bit prefix above the context, so dropping the key's lowest byte gives the parent's key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.batches import to_vector
from holdfast.llm.additive import count_keys
from holdfast.llm.tasks import Texts, broadcast_model
from holdfast.llm.words import lengths_to_offsets, sliding_uint64_view, run_starts

GRAMS_PER_SHARD = 50_000

# This byte never occurs in UTF-8, so it is safe to use as initial context padding and as the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"
_SHARDED_DEPTH = 2
_NODE_COLUMNS = ("node", "zeros", "ones", "log_children")


class ContextTreeModel:
    """A context-tree weighting model trained on every byte of the corpus, with contexts of up to ``depth`` bytes.

    Used with ``score_texts``, it adds ``score`` (log10 probability) and ``bits_per_byte`` (code length per byte),
    both counting the end-of-text marker as one byte. Scoring does not update the counts, so texts are scored
    independently. With no training data, every byte costs eight bits. ``as_words`` first lowercases A-Z and
    normalises whitespace to single spaces, which makes scores comparable with those of a word-level model.

    Subtrees are sharded across the cluster by the last two bytes of context. Only the two levels above
    them, at most 257 x 255 nodes, are collected to the driver and broadcast.
    """

    def __init__(
        self,
        train: DataFrame,
        depth: int = 4,
        as_words: bool = True,
        grams_per_shard: int = GRAMS_PER_SHARD,
    ):
        if not _SHARDED_DEPTH <= depth <= 6:
            raise ValueError(f"depth must be from {_SHARDED_DEPTH} to 6.")
        self.depth = depth
        self.keys_of = partial(_extract_ngrams, depth=depth, as_words=as_words)
        self.counts = count_keys(train, self.keys_of)
        self._n_shards = (
            self.counts.count() // grams_per_shard
            + train.sparkSession.sparkContext.defaultParallelism
        )
        self._trunk = broadcast_model(train.sparkSession, self._weigh_trunk())

    def with_values(self, keys: DataFrame) -> DataFrame:
        """Add ``value``, the log10 probability of each n-gram's last byte given its context, even for unseen n-grams."""
        depth, top_levels = self.depth, self._trunk

        def score_shard(shard: pa.Table) -> pa.Table:
            ngrams, counts, uses = (
                to_vector(shard[name]) for name in ("key", "count", "uses")
            )
            query_idx = np.flatnonzero(uses)
            train_idx = np.flatnonzero(counts)
            query_idx = query_idx[np.argsort(ngrams[query_idx])]
            probs = np.ones(len(query_idx))
            for bit in range(8):
                levels = _compute_subtree_weights(
                    ngrams[train_idx], counts[train_idx], depth, bit
                )
                probs *= _predict(
                    [*levels, *top_levels.value],
                    *_bit_decisions(ngrams[query_idx], depth, bit),
                )
            return pa.table(
                {
                    "key": ngrams[query_idx],
                    "uses": uses[query_idx],
                    "value": np.log10(probs),
                }
            )

        combined = self.counts.unionByName(keys, allowMissingColumns=True).fillna(0)
        return self._per_shard(
            combined, score_shard, "key long, uses long, value double"
        )

    def columns(
        self, n_keys: Column, n_valued: Column, total: Column
    ) -> dict[str, Column]:
        """Build the ``score`` and ``bits_per_byte`` output columns."""
        return {"score": total, "bits_per_byte": -total * math.log2(10) / n_keys}

    def _weigh_trunk(self) -> list[_TreeLevel]:
        depth = self.depth

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            ngrams = to_vector(shard["key"])
            counts = to_vector(shard["count"])
            bit_sums = [
                _compute_subtree_weights(ngrams, counts, depth, bit)[-1].sum_by_parent()
                for bit in range(8)
            ]
            return pa.table(
                [np.concatenate(column) for column in zip(*bit_sums, strict=True)],
                list(_NODE_COLUMNS),
            )

        partial_sums = self._per_shard(
            self.counts,
            aggregate_shard,
            "node long, zeros double, ones double, log_children double",
        )
        nodes = (
            partial_sums.groupBy("node")
            .sum(*_NODE_COLUMNS[1:])
            .toArrow()
            .sort_by("node")
        )
        depth_one_level = _TreeLevel.weigh(*map(to_vector, nodes.columns))
        return [depth_one_level, _TreeLevel.weigh(*depth_one_level.sum_by_parent())]

    def _per_shard(
        self, ngrams: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        last_two_bytes = f"shiftright(key, {8 * (self.depth - _SHARDED_DEPTH)}) & 65535"
        sharded = ngrams.withColumn(
            "shard", expr(f"pmod(xxhash64({last_two_bytes}), {self._n_shards})")
        )
        return sharded.groupBy("shard").applyInArrow(func, schema)


@dataclass(frozen=True)
class _TreeLevel:
    """The sorted nodes at one depth. ``own_share`` is the posterior weight of each node's own KT estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> _TreeLevel:
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(
            nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def sum_by_parent(self) -> tuple[np.ndarray, ...]:
        parents = self.nodes >> 8
        starts = run_starts(parents)
        return parents[starts], *(
            np.add.reduceat(values, starts)
            for values in (self.zeros, self.ones, self.log_weighted)
        )


def _compute_subtree_weights(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, bit: int
) -> list[_TreeLevel]:
    """Build the tree levels for one bit position, from the leaves up to the two-byte contexts."""
    leaves, is_one = _bit_decisions(ngrams, depth, bit)
    nodes, leaf_indices = np.unique(leaves, return_inverse=True)
    zeros, ones = (
        np.bincount(leaf_indices, counts * outcome, len(nodes))
        for outcome in (~is_one, is_one)
    )
    levels = [_TreeLevel.weigh(nodes, zeros, ones, None)]
    for _ in range(depth - _SHARDED_DEPTH):
        levels.append(_TreeLevel.weigh(*levels[-1].sum_by_parent()))
    return levels


def _predict(
    levels: list[_TreeLevel], nodes: np.ndarray, is_one: np.ndarray
) -> np.ndarray:
    """Return each decision's probability: the factor by which observing it would scale the root's weighted probability."""
    probs = np.full(len(nodes), 0.5)
    for level in levels:
        if len(level.nodes):
            idx = np.minimum(np.searchsorted(level.nodes, nodes), len(level.nodes) - 1)
            zeros, ones = level.zeros[idx], level.ones[idx]
            kt_estimate = (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)
            kt_weight = level.own_share[idx] * (level.nodes[idx] == nodes)
            probs = kt_weight * kt_estimate + (1 - kt_weight) * probs
        nodes = nodes >> 8
    return probs


def _bit_decisions(
    ngrams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and bit value at position ``bit`` (0 is most significant) of each n-gram's last byte."""
    byte = ngrams >> 8 * depth
    context = ngrams & (1 << 8 * depth) - 1
    prefix = (256 + byte) >> (8 - bit)
    return (prefix << 8 * depth) | context, (byte >> (7 - bit)) & 1 == 1


def _extract_ngrams(
    texts: Texts, depth: int, as_words: bool
) -> tuple[np.ndarray, np.ndarray]:
    if as_words:
        texts = [b" ".join(text.lower().split()) for text in texts]
    windows = [
        sliding_uint64_view(
            _BOUNDARY_BYTE * depth + text + _BOUNDARY_BYTE * (8 - depth)
        )
        for text in texts
    ]
    ngrams = np.concatenate(windows).view(np.int64) & (1 << 8 * (depth + 1)) - 1
    return ngrams, lengths_to_offsets([len(text) + 1 for text in texts])


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques.tolist()])[codes]
