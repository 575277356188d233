"""Helpers for building Spark SQL expression strings.

Customer tables are wide. An expression string is sent to the JVM in a single Py4J call, whereas the
same expression built from ``Column`` objects takes dozens of calls per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python or NumPy scalar, or a nested sequence of them, as an exact SQL literal."""
    if isinstance(value, (np.generic, np.ndarray)):
        value = value.tolist()
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return array(map(literal, value))


def array(items: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(items)})"


def total(terms: Sequence[str]) -> str:
    """Return SQL that sums the terms as a balanced tree, to avoid deep recursion in the query planner."""
    if len(terms) <= 2:
        return f"({' + '.join(terms) or '0D'})"
    return f"({total(terms[: len(terms) // 2])} + {total(terms[len(terms) // 2 :])})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword argument name."""
    return [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def finite_or_null(expr: str) -> str:
    """Return SQL that casts to double and maps NaN and infinities to null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def double_array(columns: Iterable[str]) -> str:
    """Return SQL that packs numeric columns into an array of doubles."""
    return f"CAST({array(map(quote, columns))} AS ARRAY<DOUBLE>)"


def literal_array(values: Iterable, sql_type: str) -> str:
    """Return SQL for an array literal that keeps its element type even if it is empty or all null."""
    return f"CAST({literal(values)} AS ARRAY<{sql_type}>)"


def finite_array(columns: Iterable[str]) -> str:
    """Return SQL that packs numeric columns into an array of doubles, with non-finite values replaced by null."""
    elements = [finite_or_null(quote(name)) for name in columns]
    return array(elements) if elements else double_array([])


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Return SQL that converts log-odds to a probability."""
    return f"1D / (1D + exp(-({log_odds})))"


def correlation(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation of two non-null columns, or null if either is constant."""
    return (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}),"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def chi_square_p_value(statistic: str) -> str:
    """Return SQL for the p-value of a chi-square statistic with one degree of freedom.

    This equals erfc(sqrt(statistic / 2)), but Spark has no erfc. It is approximated with a power series for
    small statistics and a continued fraction for large ones, both accurate to about 13 digits.
    """
    x = f"sqrt({statistic} / 2D)"
    power_series = f"aggregate(sequence(60, 1), 1D, (rest, k) -> 1D + rest * {statistic} / (2 * k + 1))"
    continued_fraction = (
        f"aggregate(sequence(120, 1), {x}, (rest, k) -> {x} + k / 2D / rest)"
    )
    gaussian_term = f"exp(-{statistic} / 2D) / sqrt(pi())"
    return f"if({statistic} < 8, 1D - 2D * {x} * {gaussian_term} * {power_series}, {gaussian_term} / {continued_fraction})"
