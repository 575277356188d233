"""Partial dependence: the mean probability when every row is given the same value of one feature."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from holdfast.features.scaling import FEATURES_COL
from holdfast.functions.batches import to_matrix
from holdfast.functions.sql import array, aliased_columns
from holdfast.models.linear import ClampedLinearModel, LinearScorer
from holdfast.models.trees import TreeModel, TreeEnsemble
from holdfast.operators.columns import KEY
from holdfast.operators.frames import create_local_df
from holdfast.operators.quantiles import (
    quantile_selector,
    cells,
    describe_columns,
    column_constant_sql,
)
from holdfast.workspace import run_concurrently

DEFAULT_GRID_POINTS = 100
GRID_QUANTILE_RANGE = (0.05, 0.95)


def partial_dependence(
    df: DataFrame,
    model: Transformer,
    names: Sequence[str],
    varied: Sequence[str],
    points: int = DEFAULT_GRID_POINTS,
) -> DataFrame:
    """Per ``varied`` feature and grid point: the grid value and the mean probability over all rows.

    The grid is the feature's distinct values if there are fewer than ``points``, and otherwise evenly
    spaced from its 5th to its 95th percentile. ``names`` names the entries of ``features``.
    """
    places = [names.index(name) for name in varied]
    grids = {
        place: grid
        for place, grid in zip(places, _build_grids(df, places, points))
        if len(grid)
    }
    settings = [
        (place, number, float(value))
        for place, grid in grids.items()
        for number, value in enumerate(grid)
    ]
    if isinstance(model, (TreeModel, ClampedLinearModel)):
        means = _rescore_incrementally(df, model.scorer, grids)
    else:
        means = _rescore_with_transform(df, model, len(names), settings)
    labels = create_local_df(
        df.sparkSession,
        [
            (setting, names[place], number, value)
            for setting, (place, number, value) in enumerate(settings)
        ],
        "setting bigint, feature string, point_no int, grid_value double",
    )
    return labels.join(means, "setting").drop("setting")


def _build_grids(df: DataFrame, places: list[int], points: int) -> list[np.ndarray]:
    columns = [f"entry_{place}" for place in places]
    entries = df.selectExpr(
        *(
            f"get({FEATURES_COL}, {place}) AS {name}"
            for place, name in zip(places, columns)
        )
    )
    lowest = (
        cells(entries, columns)
        .filter("value IS NOT NULL")
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY position ORDER BY value) AS number"
        )
        .filter(f"number <= {points}")
    )
    distributions, few = run_concurrently(
        df.sparkSession,
        lambda: describe_columns(
            entries, columns, quantile_selector(*GRID_QUANTILE_RANGE)
        ),
        lowest.collect,
    )
    distinct = [
        np.sort([row.value for row in few if row.position == position])
        for position in range(len(places))
    ]
    return [
        (
            values
            if len(values) < points
            else np.linspace(*map(found.quantile, GRID_QUANTILE_RANGE), points)
        )
        for values, found in zip(distinct, distributions)
    ]


def _rescore_incrementally(
    df: DataFrame, scorer: TreeEnsemble | LinearScorer, grids: dict[int, np.ndarray]
) -> DataFrame:
    """Score each row once, and add only what the varied feature changes."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch[0])
            raw = scorer.raw_output(matrix)[:, None]
            sums = np.zeros(0)
            for place, grid in grids.items():
                sums = np.append(
                    sums,
                    scorer.probability(
                        raw + scorer.changes(matrix, place, grid[None])
                    ).sum(axis=0),
                )
            row_counts = np.full(len(sums), len(matrix))
            yield pa.record_batch(
                {"setting": np.arange(len(sums)), "total": sums, "rows": row_counts}
            )

    partial = df.select(FEATURES_COL).mapInArrow(
        add_up, "setting bigint, total double, rows bigint"
    )
    return partial.groupBy("setting").agg(
        *aliased_columns(mean_probability="sum(total) / sum(rows)")
    )


def _rescore_with_transform(
    df: DataFrame, model: Transformer, width: int, settings: list[tuple]
) -> DataFrame:
    """Score a copy of each row per setting, averaging in the stage that makes the copies."""
    place = column_constant_sql([place for place, _, _ in settings], "INT", "setting")
    value = column_constant_sql(
        [value for _, _, value in settings], "DOUBLE", "setting"
    )
    varied = array(
        f"if(place = {j}, value, get({FEATURES_COL}, {j}))" for j in range(width)
    )
    copies = (
        df.selectExpr(
            KEY,
            FEATURES_COL,
            f"explode(sequence(0, {max(len(settings) - 1, 0)})) AS setting",
        )
        .selectExpr("*", f"{place} AS place", f"{value} AS value")
        .selectExpr(
            "setting",
            f"xxhash64({KEY}, setting) AS {KEY}",
            f"{varied} AS {FEATURES_COL}",
        )
    )
    return (
        model.transform(copies)
        .groupBy("setting")
        .agg(*aliased_columns(mean_probability="avg(probability)"))
    )
