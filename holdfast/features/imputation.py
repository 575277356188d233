"""Median and mode imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.features.stage import Projection
from holdfast.functions.sql import array, literal, aliased_columns, quote
from holdfast.operators.columns import column_kinds
from holdfast.operators.quantiles import (
    quantile_selector,
    describe_columns,
    median_imputation_sql,
)
from holdfast.workspace import run_concurrently


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], top_n: int = 1
) -> dict[str, list[str]]:
    """Return up to ``top_n`` non-null values of each string or boolean column, as strings, most frequent first.

    Ties are broken by ascending value: strings by code point, and false before true.
    """
    top_values: dict[str, list[str]] = {name: [] for name in columns}
    if not columns:
        return top_values
    ranked_df = (
        df.selectExpr(
            f"posexplode({array(f'string({quote(name)})' for name in columns)}) AS (position, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY position ORDER BY copies DESC, value) AS place",
        )
        .filter(f"place <= {top_n}")
    )
    for row in sorted(ranked_df.collect(), key=lambda row: row.place):
        top_values[columns[row.position]].append(row.value)
    return top_values


def fit_imputer(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
) -> Projection:
    """Fit an imputer that fills numeric columns with their exact median and categorical columns with their mode.

    A column with no observed values stays null.
    """
    distributions, top_values = run_concurrently(
        df.sparkSession,
        lambda: describe_columns(df, numeric, quantile_selector(0.5)),
        lambda: most_frequent_values(df, categorical),
    )
    expressions = median_imputation_sql(numeric, distributions)
    kinds = column_kinds(df)
    for name, values in top_values.items():
        if values:
            mode = values[0] == "true" if kinds[name] == "boolean" else values[0]
            expressions[name] = f"coalesce({quote(name)}, {literal(mode)})"
    return Projection(expressions)
