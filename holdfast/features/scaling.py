"""Numeric scaling and assembly of the feature vector used as model input."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.features.categories import (
    fit_target_encoding,
    category_level_expr,
    build_encoding_lookup,
    with_target_encoding,
)
from holdfast.features.imputation import most_frequent_values
from holdfast.features.stage import Projection, Stage
from holdfast.functions.sql import array, double_array, finite_or_null, literal, quote
from holdfast.operators.frames import SkewAwareLookup
from holdfast.operators.quantiles import (
    Distribution,
    quantile_selector,
    describe_columns,
    column_constant_sql,
)

FEATURES_COL = "features"
MAX_ONE_HOT_LEVELS = 16


def standardisation(found: Distribution) -> tuple[float | None, float]:
    """Return a column's mean and population standard deviation. A constant column is centred with a scale of 1."""
    return (
        (found.mean, math.sqrt(found.variance) or 1.0)
        if found.varies
        else (found.minimum, 1.0)
    )


def _build_scaler(
    scaling_params: Mapping[str, tuple[float | None, float]],
) -> Projection:
    return Projection(
        {
            name: f"({finite_or_null(quote(name))} - {literal(offset)}) / {literal(scale)}"
            for name, (offset, scale) in scaling_params.items()
        }
    )


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Projection:
    """Fit a scaler to zero mean and unit population variance. Missing values are ignored and output as null."""
    return _build_scaler(
        dict(zip(columns, map(standardisation, describe_columns(df, columns))))
    )


def fit_minmax_scaler(df: DataFrame, columns: Sequence[str]) -> Projection:
    """Fit a min-max scaler to [0, 1]. Out-of-range values are not clipped, and a constant column maps to 0."""
    distributions = zip(columns, describe_columns(df, columns))
    return _build_scaler(
        {
            name: (d.minimum, d.maximum - d.minimum if d.varies else 1.0)
            for name, d in distributions
        }
    )


@dataclass(eq=False)
class FeatureVector(Stage):
    """Assembles the ``features`` array: imputed and scaled numeric columns, followed by encoded categorical columns.

    Columns in ``levels`` are one-hot encoded, and columns in ``rated`` are target encoded using the ``rates``
    table. A null category is imputed with the mode, which is the column's first entry in ``levels`` or its
    value in ``rated``. Levels not seen during fitting are encoded as all zeros.
    """

    columns: list[str]
    fills: list[float]
    origins: list[float]
    units: list[float]
    levels: dict[str, list[str]] = field(default_factory=dict)
    rated: dict[str, str] = field(default_factory=dict)
    rates: DataFrame | None = None

    @property
    def names(self) -> list[str]:
        """The feature name of each array element."""
        one_hot_names = (
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels
        )
        return [*self.columns, *one_hot_names, *self.rated]

    @property
    def sources(self) -> list[str]:
        """The source column of each array element."""
        return [
            *self.columns,
            *(name for name, levels in self.levels.items() for _ in levels),
            *self.rated,
        ]

    @cached_property
    def _lookups(self) -> dict[str, SkewAwareLookup]:
        return {name: build_encoding_lookup(self.rates, name) for name in self.rated}

    def _transform(self, df: DataFrame) -> DataFrame:
        fill, offset, scale = (
            column_constant_sql(values, position="i")
            for values in (self.fills, self.origins, self.units)
        )
        raw_expr = double_array(self.columns)
        scaled_expr = f"transform({raw_expr}, (x, i) -> (coalesce({finite_or_null('x')}, {fill}) - {offset}) / {scale})"
        one_hot_exprs = [
            f"double({category_level_expr(name, levels[0])} = {literal(level)})"
            for name, levels in self.levels.items()
            for level in levels
        ]
        df = df.withColumn(
            FEATURES_COL,
            expr(
                f"concat({scaled_expr}, {array(one_hot_exprs)})"
                if one_hot_exprs
                else scaled_expr
            ),
        )
        for name, mode in self.rated.items():
            df = with_target_encoding(
                df, self._lookups[name], category_level_expr(name, mode), FEATURES_COL
            )
        return df

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        if self.rated:
            self.rates.write.parquet(f"{folder}/rates")
        return asdict(replace(self, rates=None))

    @classmethod
    def from_state(cls, spark: SparkSession, folder: str, state: dict) -> FeatureVector:
        return cls(
            **state
            | {
                "rates": (
                    spark.read.parquet(f"{folder}/rates")
                    if state.get("rated")
                    else None
                )
            }
        )


def build_feature_vector(
    distributions: Mapping[str, Distribution], standardise: bool = True
) -> FeatureVector:
    """Build a stage that imputes medians, then optionally standardises. A column with no values is filled with 0."""
    column_stats = distributions.values()
    scaling_params = [
        standardisation(d.median_filled()) if standardise and d.count else (0.0, 1.0)
        for d in column_stats
    ]
    return FeatureVector(
        columns=list(distributions),
        fills=[d.median if d.count else 0.0 for d in column_stats],
        origins=[offset for offset, _ in scaling_params],
        units=[scale for _, scale in scaling_params],
    )


def fit_feature_vector(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    standardise: bool = True,
    max_one_hot_levels: int = MAX_ONE_HOT_LEVELS,
) -> FeatureVector:
    """Fit the default preprocessing for model input. Imputation and standardisation share the same scans.

    No categorical level is dropped: columns with at most ``max_one_hot_levels`` levels are one-hot encoded, and
    the rest are target encoded. This keeps the vector size bounded as the table grows.
    """
    vector = build_feature_vector(
        dict(zip(numeric, describe_columns(df, numeric, quantile_selector(0.5)))),
        standardise,
    )
    top_levels = most_frequent_values(df, categorical, max_one_hot_levels + 1)
    vector.levels = {
        name: levels
        for name, levels in top_levels.items()
        if len(levels) <= max_one_hot_levels
    }
    vector.rated = {
        name: levels[0]
        for name, levels in top_levels.items()
        if len(levels) > max_one_hot_levels
    }
    vector.rates = fit_target_encoding(df, vector.rated) if vector.rated else None
    return vector
