"""Target encoding of high-cardinality categorical columns, using the churn rate of each level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.functions.randomness import DEFAULT_SEED, row_hash
from holdfast.functions.sql import array, literal, aliased_columns, quote
from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.operators.frames import SkewAwareLookup
from holdfast.workspace import materialise

TARGET_ENCODING_FOLDS = 5
SMOOTHING_ROWS = 20

_FOLD_EXPR = (
    f"int(pmod({row_hash(KEY, DEFAULT_SEED, 'level rates')}, {TARGET_ENCODING_FOLDS}))"
)


def category_level_expr(name: str, mode: str) -> str:
    """Return SQL that casts a categorical column to string and fills nulls with its mode."""
    return f"coalesce(string({quote(name)}), {literal(mode)})"


def fit_target_encoding(
    df: DataFrame, modes: Mapping[str, str], label: str = LABEL
) -> DataFrame:
    """Return one row per column ``name`` and ``level``, with its row count (``copies``) and per-fold ``rates``.

    Rates are computed out of fold to prevent target leakage. Each is the level's churn rate minus the global rate,
    smoothed with a prior weight of ``SMOOTHING_ROWS`` rows and divided by a quarter of the label's standard deviation.
    """
    labelled_df = filter_labelled(df, label)
    global_rate = labelled_df.selectExpr(f"avg({quote(label)})").first()[0] or 0.0
    scale = (global_rate * (1 - global_rate)) ** 0.5 / 4 or 1.0
    stack_args = ", ".join(
        f"{literal(name)}, {category_level_expr(name, mode)}"
        for name, mode in modes.items()
    )
    unpivoted_df = labelled_df.selectExpr(
        f"stack({len(modes)}, {stack_args}) AS (name, level)",
        f"{_FOLD_EXPR} AS fold",
        f"{quote(label)} = 1 AS churned",
    )
    rate_exprs = (
        f"(count_if(fold <> {fold} AND churned) - {literal(global_rate)} * count_if(fold <> {fold}))"
        f" / (count_if(fold <> {fold}) + {SMOOTHING_ROWS}) / {literal(scale)}"
        for fold in range(TARGET_ENCODING_FOLDS)
    )
    return materialise(
        unpivoted_df.groupBy("name", "level").agg(
            *aliased_columns(copies="count(*)", rates=array(rate_exprs))
        )
    )


def build_encoding_lookup(rates_df: DataFrame, name: str) -> SkewAwareLookup:
    """Build one column's lookup for ``with_target_encoding`` from the output of ``fit_target_encoding``."""
    lookup_df = rates_df.filter(f"name = {literal(name)}").selectExpr(
        "level AS _level", "copies AS _copies", "rates AS _rates"
    )
    return SkewAwareLookup(lookup_df, ["_level"], "_copies", "128 + length(_level)")


def with_target_encoding(
    df: DataFrame, lookup: SkewAwareLookup, level_expr: str, array_col: str
) -> DataFrame:
    """Append the target encoding of ``level_expr`` to ``array_col``. Unseen levels get 0, the global average."""
    append_expr = f"array_append({array_col}, coalesce(get(_rates, {_FOLD_EXPR}), 0D)) AS {array_col}"
    joined_df = lookup.join(df.selectExpr("*", f"{level_expr} AS _level"), "left")
    return joined_df.selectExpr(
        *(append_expr if name == array_col else quote(name) for name in df.columns)
    )
