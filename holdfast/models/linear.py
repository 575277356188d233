"""Logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.features.scaling import FEATURES_COL
from holdfast.features.stage import Stage
from holdfast.functions.batches import logistic
from holdfast.functions.sql import literal, sigmoid, total
from holdfast.models import newton
from holdfast.models.training import FitSpec, Learner, TrainingSet

# The L1 and the L2 share of each penalty.
PENALTIES = {
    "l1": (1.0, 0.0),
    "l2": (0.0, 1.0),
    "elasticnet": (0.5, 0.5),
    "none": (0.0, 0.0),
}


@dataclass(eq=False)
class LinearModel(Stage):
    """Log-odds that are linear in ``features``."""

    coefficients: list[float]
    intercept: float

    def _transform(self, df: DataFrame) -> DataFrame:
        terms = [
            f"{literal(weight)} * get({FEATURES_COL}, {place})"
            for place, weight in enumerate(self.coefficients)
        ]
        return df.withColumn(
            "probability", expr(sigmoid(total([literal(self.intercept), *terms])))
        )


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises the summed log loss plus the penalty divided by ``inverse_strength``."""

    inverse_strength: float = 1.0
    penalty: str = "l2"
    max_iterations: int = 1000

    def problem(self, width: int, held_out: int) -> newton.OptimisationProblem:
        """What the solver is to minimise."""
        l1, l2 = (part / self.inverse_strength for part in PENALTIES[self.penalty])
        return newton.OptimisationProblem(width, held_out, l1, l2, self.max_iterations)

    @classmethod
    def fit_together(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> list[LinearModel]:
        problems = [
            fit.learner.problem(len(training.names), fit.held_out) for fit in fits
        ]
        return [
            LinearModel(w[:-1].tolist(), float(w[-1]))
            for w in newton.solve(training.blocks, problems)
        ]


class LinearTerm(NamedTuple):
    """The entry at ``place`` of ``features``, clamped, standardised and weighted. A missing one adds 0."""

    place: int
    low_cap: float
    high_cap: float
    center: float
    spread: float
    coefficient: float

    def sql(self) -> str:
        """The term as an expression."""
        value = f"get({FEATURES_COL}, {self.place})"
        low, high, center, spread, coefficient = map(literal, self[1:])
        clamped = f"least(greatest({value}, {low}), {high})"
        return f"if({value} IS NULL, 0D, {coefficient} * ({clamped} - {center}) / {spread})"

    def of(self, values: np.ndarray) -> np.ndarray:
        """The term for given values, NaN standing for missing."""
        amounts = (
            self.coefficient
            * (np.clip(values, self.low_cap, self.high_cap) - self.center)
            / self.spread
        )
        return np.where(np.isnan(values), 0.0, amounts)


@dataclass(frozen=True)
class LinearScorer:
    """A clamped linear model in the form that tasks use to score many variations of a row."""

    by_place: dict[int, LinearTerm]
    intercept: float

    @property
    def used(self) -> list[int]:
        """The places of ``features`` that the model reads."""
        return sorted(self.by_place)

    def raw_output(self, matrix: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        start = np.full(len(matrix), self.intercept)
        return sum(
            (term.of(matrix[:, place]) for place, term in self.by_place.items()), start
        )

    def probability(self, raw_output: np.ndarray) -> np.ndarray:
        """Churn probabilities from raw outputs."""
        return logistic(raw_output)

    def changes(
        self, matrix: np.ndarray, place: int, replacements: np.ndarray
    ) -> np.ndarray:
        """How each row's raw output changes when one feature takes each value in its row of ``replacements``."""
        term = self.by_place.get(place, LinearTerm(place, 0.0, 0.0, 0.0, 1.0, 0.0))
        return term.of(replacements) - term.of(matrix[:, [place]])


@dataclass(eq=False)
class ClampedLinearModel(Stage):
    """A linear model that carries its own capping and scaling, and so reads raw values."""

    terms: list[LinearTerm]
    intercept: float

    def __post_init__(self) -> None:
        super().__post_init__()
        self.terms = [LinearTerm(*term) for term in self.terms]

    @classmethod
    def from_terms(
        cls, terms: pd.DataFrame, columns: Sequence[str], intercept: float
    ) -> ClampedLinearModel:
        """The model in a ``linear_terms`` table, for a ``features`` array made of ``columns``."""
        rows = terms[["feature", *LinearTerm._fields[1:]]].itertuples(index=False)
        return cls(
            sorted(
                LinearTerm(columns.index(name), *numbers) for name, *numbers in rows
            ),
            intercept,
        )

    @property
    def scorer(self) -> LinearScorer:
        """The model for use inside tasks."""
        return LinearScorer({term.place: term for term in self.terms}, self.intercept)

    def _transform(self, df: DataFrame) -> DataFrame:
        log_odds = total(
            [literal(self.intercept), *(term.sql() for term in self.terms)]
        )
        return df.withColumn("probability", expr(sigmoid(log_odds)))
