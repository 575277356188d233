"""Quality classifier that ranks documents with a Bradley-Terry model and thresholds the ranking at a quantile.

A document's strength is a linear function of its text features. The model prefers one document to another
with probability sigmoid(difference in strength), so it is fitted by logistic regression on feature differences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr

from holdfast.functions.batches import (
    from_matrix,
    logistic,
    row_slices,
    to_matrix,
    to_vector,
)
from holdfast.functions.sql import literal, sigmoid
from holdfast.llm.labelled import LabelSample, sample_by_hash
from holdfast.llm.tasks import add_columns, passthrough_columns
from holdfast.llm.text_features import (
    N_SHAPE_FEATURES,
    N_WORD_BUCKETS,
    extract_text_features,
)
from holdfast.operators.frames import create_local_df
from holdfast.operators.quantiles import quantile_selector, describe_columns
from holdfast.workspace import materialise

MAX_PAIRS = 40_000
DOCUMENTS_PER_CLASS = 10_000

_KNOT_QUANTILES = (0, 0.02, 0.25, 0.5, 0.75, 0.9, 0.97, 1)
_L2_PENALTY = 1e-3
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with piecewise-linear encoding of shape features.

    Each shape feature expands to one 0-to-1 ramp per pair of adjacent ``knots``. ``weights`` holds the coefficients
    of the expanded features.
    """

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the strength of each ``extract_text_features`` row. Identical rows get exactly equal strengths."""
        return (_expand_features(features, self.knots) * self.weights).sum(axis=1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_fraction: float | None = None,
    cutoff: float = 0.3,
    docs_per_class: int = DOCUMENTS_PER_CLASS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``; 1 is good) and add ``strength``, ``score`` and ``predicted``.

    Training pairs use at most ``docs_per_class`` documents per label. All documents are ranked, and the bottom
    ``drop_fraction`` are rejected. This defaults to the fraction of the corpus whose calibrated probability of
    being good is below ``cutoff``. If either class is missing, all documents tie and are accepted.

    Null text is scored as empty text, rows with a null id are unlabelled, and duplicate rows are preserved.
    Input columns with the same name as an output column are replaced.
    """
    sample = LabelSample.draw(docs, labels, docs_per_class)
    training_data = _collect_features(sample.select_from(docs.select("doc_id", "text")))
    ranker = _fit(*training_data, _sample_pairs(sample, MAX_PAIRS))
    ranked = materialise(rank_documents(docs, ranker, keep))
    slope, intercept = (
        _calibrate(ranker, *training_data, sample)
        if sample.has_both_labels
        else (1.0, math.inf)
    )
    if drop_fraction is None:
        is_low_quality = f"{sigmoid(f'{literal(slope)} * strength + {literal(intercept)}')} < {literal(cutoff)}"
        drop_fraction = (
            ranked.agg(avg(expr(is_low_quality).cast("int"))).first()[0] or 0.0
        )
    return threshold_at_quantile(ranked, drop_fraction, cutoff, slope)


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on a hash sample of at most ``max_pairs`` pairwise preferences (``winner_id``, ``loser_id``).

    Pairs that reference a missing document are ignored. If no pairs remain, every strength is 0.
    """
    pairs_df = preferences.selectExpr(
        "bigint(winner_id) AS winner", "bigint(loser_id) AS loser"
    ).dropna()
    pairs = np.array(
        sample_by_hash(pairs_df, max_pairs, "winner", "loser").collect(), np.int64
    ).reshape(-1, 2)
    ids_df = create_local_df(
        docs.sparkSession, np.unique(pairs)[:, None].tolist(), "doc_id long"
    )
    return _fit(
        *_collect_features(docs.join(broadcast(ids_df), "doc_id", "left_semi")), pairs
    )


def rank_documents(
    docs: DataFrame, ranker: Ranker, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add each document's ``strength``, without a shuffle."""
    return add_columns(
        docs,
        lambda texts: [ranker.strengths(extract_text_features(texts))],
        "strength double",
        keep,
    )


def threshold_at_quantile(
    ranked: DataFrame, drop_fraction: float, cutoff: float = 0.3, slope: float = 1.0
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 for strengths at or above the exact ``drop_fraction`` quantile.

    The score is a sigmoid of the strength, with the given ``slope`` in log-odds, and equals ``cutoff`` at the quantile.
    All documents tied at the quantile are accepted.
    """
    threshold = (
        describe_columns(ranked, ["strength"], quantile_selector(drop_fraction))[
            0
        ].quantile(drop_fraction)
        or 0.0
    )
    margin = f"strength - {literal(threshold)}"
    raw_score = sigmoid(
        f"{literal(slope)} * ({margin}) + {literal(math.log(cutoff / (1 - cutoff)))}"
    )
    max_rejected_score = literal(math.nextafter(cutoff, 0))
    score = f"if({margin} >= 0, greatest({raw_score}, {literal(cutoff)}), least({raw_score}, {max_rejected_score}))"
    passthrough = passthrough_columns(ranked, None, ["score", "predicted"])
    return ranked.selectExpr(
        *passthrough, f"{score} AS score", f"int({margin} >= 0) AS predicted"
    )


def _collect_features(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample to the driver, returning its sorted ids and one feature row per id."""
    rows = add_columns(
        docs,
        lambda texts: [from_matrix(extract_text_features(texts))],
        "features array<float>",
        ["doc_id"],
    )
    table = (
        rows.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return to_vector(table["doc_id"]), to_matrix(table["features"]).reshape(
        -1, N_SHAPE_FEATURES + N_WORD_BUCKETS
    )


def _sample_pairs(sample: LabelSample, max_pairs: int) -> np.ndarray:
    """Sample (positive id, negative id) pairs: about ten per sampled document, capped at ``max_pairs``."""
    negative_ids, positive_ids = sample.ids
    n_pairs = (
        min(max_pairs, 10 * (len(negative_ids) + len(positive_ids)))
        if sample.has_both_labels
        else 0
    )
    rng = np.random.default_rng(0)
    return np.column_stack(
        [
            rng.choice(np.array(ids, np.int64), n_pairs)
            for ids in (positive_ids, negative_ids)
        ]
    )


def _fit(ids: np.ndarray, features: np.ndarray, pairs: np.ndarray) -> Ranker:
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    shape_features = (
        features[:, :N_SHAPE_FEATURES] if len(ids) else np.zeros((1, N_SHAPE_FEATURES))
    )
    knots = np.quantile(shape_features, _KNOT_QUANTILES, axis=0).astype(np.float32)
    expanded = _expand_features(features, knots)

    def iter_differences() -> Iterator[tuple[np.ndarray, float, float]]:
        for batch in row_slices(len(winners), expanded.shape[1]):
            yield expanded[winners[batch]] - expanded[losers[batch]], 1.0, 1 / len(
                winners
            )

    return Ranker(
        knots,
        _fit_logistic_regression(iter_differences, expanded.shape[1], _L2_PENALTY),
    )


def _calibrate(
    ranker: Ranker, ids: np.ndarray, features: np.ndarray, sample: LabelSample
) -> tuple[float, float]:
    """Return the slope and intercept that map strength to the log-odds of label 1.

    Uses Platt scaling, with the sample reweighted to the true class proportions.
    """
    labels = np.isin(ids, sample.ids[1]).astype(int)
    sample_counts = np.bincount(labels)
    total_counts = np.array(sample.totals)
    design_matrix = np.column_stack([ranker.strengths(features), np.ones(len(ids))])
    targets = np.array([1, sample_counts[1] + 1]) / (sample_counts + 2)
    batch = (
        design_matrix,
        targets[labels],
        (total_counts / total_counts.sum() / sample_counts)[labels],
    )
    slope, intercept = _fit_logistic_regression(lambda: iter([batch]), 2, 1e-9)
    return max(slope, 1e-3), intercept


def _fit_logistic_regression(
    iter_batches: Callable[[], Iterator[tuple]], n_features: int, l2_penalty: float
) -> np.ndarray:
    """Minimise L2-regularised logistic loss over batches of (features, targets, sample weights) by Newton's method."""
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(n_features)
        for features, targets, sample_weights in iter_batches():
            probs = logistic(features @ weights)
            gradient += (sample_weights * (probs - targets)) @ features
            scaled = (
                features
                * np.sqrt(sample_weights * probs * (1 - probs)).astype(features.dtype)[
                    :, None
                ]
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if step @ gradient < 1e-9:
            break
    return weights


def _expand_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    scaled = (features[:, None, :N_SHAPE_FEATURES] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-3
    )
    ramps = np.clip(scaled, 0, 1).reshape(len(features), knots[:-1].size)
    return np.hstack([ramps, features[:, N_SHAPE_FEATURES:]])
