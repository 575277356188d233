"""Training sets and utilities for fitting multiple models on them concurrently."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from holdfast.features.scaling import FEATURES_COL
from holdfast.functions.randomness import DEFAULT_SEED, row_hash
from holdfast.functions.sql import quote
from holdfast.operators.blocks import RowBlocks, repartition_evenly
from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.workspace import Store, map_concurrently, materialise

log = logging.getLogger(__name__)

NO_FOLD = -1


class TrainingSet:
    """Labelled rows of a preprocessed DataFrame, repartitioned and materialised once for reuse across fits.

    ``frame`` has the columns ``row_id``, ``features``, ``label`` and ``fold`` (0 if the input has no fold column).
    ``names`` lists the feature names in ``features`` order. Use as a context manager to release the cache on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        names: Sequence[str],
        label: str = LABEL,
        seed: int = DEFAULT_SEED,
        store: Store = materialise,
    ):
        fold_expr = "fold" if "fold" in df.columns else "0 AS fold"
        labelled_df = filter_labelled(df, label).selectExpr(
            KEY, FEATURES_COL, f"int({quote(label)}) AS label", fold_expr
        )
        self.fold_sizes: dict[int, int] = dict(
            labelled_df.groupBy("fold").count().collect()
        )
        if not self.fold_sizes:
            raise ValueError("There are no labelled rows to train on.")
        self.spark = df.sparkSession
        self.names = list(names)
        self.seed = seed
        self.frame = repartition_evenly(labelled_df, self.size(), store)
        self._blocks: RowBlocks | None = None
        self._lock = threading.Lock()

    def size(self, held_out: int = NO_FOLD) -> int:
        """Return the row count, excluding the held-out fold."""
        return sum(
            row_count for fold, row_count in self.fold_sizes.items() if fold != held_out
        )

    def rows(self, held_out: int = NO_FOLD) -> DataFrame:
        """Return the training rows, excluding the held-out fold."""
        return self.frame.filter(f"fold <> {held_out}")

    def sample(self, approx_rows: int, salt: str) -> DataFrame:
        """Sample about ``approx_rows`` rows, or all if there are fewer, adding a pseudo-random ``shuffle`` column."""
        hashed_df = self.frame.selectExpr(
            "*", f"{row_hash(KEY, self.seed, salt)} AS shuffle"
        )
        return hashed_df.filter(f"pmod(shuffle, {self.size()}) < {approx_rows}")

    @property
    def blocks(self) -> RowBlocks:
        """Cached NumPy blocks with ``features``, ``label``, ``fold`` and a pseudo-random ``hash``, built lazily."""
        with self._lock:
            if self._blocks is None:
                hash_expr = f"{row_hash(KEY, self.seed, 'training')} AS hash"
                self._blocks = RowBlocks.of(
                    self.frame.selectExpr(FEATURES_COL, "label", "fold", hash_expr)
                )
            return self._blocks

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._blocks is not None:
            self._blocks.release()


class Learner:
    """Base class for a classification algorithm and its hyperparameters.

    Subclasses are frozen dataclasses that override ``fit`` or ``fit_together``.
    """

    # Maximum number of this learner's models that a hyperparameter search may hold at once.
    most_at_once = 64

    def fit(self, training: TrainingSet, held_out: int = NO_FOLD) -> Transformer:
        """Fit a single model, excluding the held-out fold."""
        return self.fit_together(training, [FitSpec(self, held_out)])[0]

    @classmethod
    def fit_together(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> list[Transformer]:
        """Fit a batch of models of this learner type."""
        return map_concurrently(
            training.spark,
            lambda fit: fit.learner.fit(training, fit.held_out),
            fits,
            training.size(),
        )

    @classmethod
    def fit_lazily(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> Iterable[Transformer]:
        """Like ``fit_together``, but for one model at a time, so large models can stay in compact form until needed."""
        return cls.fit_together(training, fits)

    @classmethod
    def fit_remotely(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> AbstractContextManager[RemoteModels | None]:
        """Fit models that stay on the executors for the duration of a ``with`` block. Yields None if unsupported."""
        return nullcontext()


@dataclass(frozen=True)
class RemoteModels:
    """Handle to models stored on the executors, indexed from 0.

    ``score`` returns the scores table for the selected models on a preprocessed DataFrame.
    """

    node_counts: list[int]
    score: Callable[[DataFrame, Collection[int]], DataFrame]
    fetch: Callable[[int], Transformer]


@dataclass(frozen=True)
class FitSpec:
    """Specification of a single fit: the learner and the fold to hold out."""

    learner: Learner
    held_out: int = NO_FOLD


@dataclass(frozen=True)
class FitResult:
    """The fitted model or error from a fit. Fits run in the same batch report the batch's elapsed time."""

    model: Transformer | None
    seconds: float
    error: str | None = None


def fit_all(
    training: TrainingSet, fits: Iterable[FitSpec], keep_going: bool = False
) -> dict[FitSpec, FitResult]:
    """Run all fits, grouped by learner type, with the groups running concurrently.

    With ``keep_going``, a failing learner's error is recorded in its results and the other learners continue.
    """
    fits_by_type: dict[type, list[FitSpec]] = {}
    for fit in dict.fromkeys(fits):
        fits_by_type.setdefault(type(fit.learner), []).append(fit)

    def fit_group(group: list[FitSpec]) -> dict[FitSpec, FitResult]:
        start_time = time.monotonic()
        try:
            models = type(group[0].learner).fit_together(training, group)
        except Exception as error:
            if not keep_going:
                raise
            # One failing learner fails the whole batch, so retry the learners separately to isolate it.
            first_learner_fits = [
                fit for fit in group if fit.learner == group[0].learner
            ]
            if len(first_learner_fits) < len(group):
                return fit_group(first_learner_fits) | fit_group(
                    [fit for fit in group if fit not in first_learner_fits]
                )
            log.exception("Fitting %s failed.", group[0].learner)
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            return dict.fromkeys(
                group, FitResult(None, time.monotonic() - start_time, message)
            )
        return {
            fit: FitResult(model, time.monotonic() - start_time)
            for fit, model in zip(group, models)
        }

    group_results = map_concurrently(training.spark, fit_group, fits_by_type.values())
    return {fit: result for results in group_results for fit, result in results.items()}


def fit_models(
    training: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, Transformer]:
    """Fit each learner on the full training set and return the models by name."""
    results = fit_all(training, map(FitSpec, learners.values()))
    return {name: results[FitSpec(learner)].model for name, learner in learners.items()}
