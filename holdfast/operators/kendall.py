"""Exact Kendall's tau-b without pairwise row comparisons.

Two columns are aggregated to weighted points (x, y), and both axes are split into range buckets (the
``strip`` columns). Two points share an x bucket, share only a y bucket, or share neither. The first two
cases are counted within each bucket. The third depends only on the bucket IDs, which reduces it to the
same problem on a much smaller grid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.batches import to_vector
from holdfast.functions.sql import array, aliased_columns
from holdfast.operators.frames import SkewAwareLookup, create_local_df, union_all
from holdfast.operators.ordering import with_range_buckets
from holdfast.operators.pairs import column_pairs, name_pairs
from holdfast.operators.quantiles import (
    quantile_selector,
    describe_columns,
    median_imputation_sql,
)
from holdfast.workspace import materialise

MIN_STRIP_POINTS = 8192
MAX_GRID_POINTS = 1_000_000

# The number of row pairs overflows a 64-bit integer at about four billion rows.
_COUNT_TYPE = "DECIMAL(38, 0)"


def kendall_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute tau-b and the concordant and discordant counts for each unordered pair of median-imputed columns.

    A count that overflows a bigint is returned as null; the correlation is unaffected.
    """
    columns = sorted(columns)
    distributions = describe_columns(df, columns, quantile_selector(0.5))
    imputed_exprs = median_imputation_sql(columns, distributions)
    points = materialise(
        column_pairs(
            df.selectExpr(f"{array(imputed_exprs.values())} AS values"), len(columns)
        )
        .groupBy("pair", "x", "y")
        .agg(*aliased_columns(weight="count(*)"))
    )
    pair_counts = (
        union_all(
            _partition_into_range_buckets(points, most_points=distributions[0].rows)
        )
        .groupBy("pair", "kind", "strip")
        .applyInArrow(
            _count_bucket_pairs,
            f"pair int, concordant {_COUNT_TYPE}, discordant {_COUNT_TYPE}",
        )
        .groupBy("pair")
        .agg(
            *aliased_columns(concordant="sum(concordant)", discordant="sum(discordant)")
        )
    )
    denominators = (
        _aggregate_axis_values(points)
        .selectExpr("pair", "axis", "CAST(weight AS DECIMAL(18, 0)) AS weight")
        .groupBy("pair", "axis")
        .agg(
            *aliased_columns(
                pairs="double(sum(weight) * sum(weight) - sum(weight * weight)) / 2"
            )
        )
        .groupBy("pair")
        .agg(*aliased_columns(untied="sqrt(min(pairs) * max(pairs))"))
    )
    feature_pairs = [
        (pair_id, *pair) for pair_id, pair in enumerate(name_pairs(columns))
    ]
    return (
        create_local_df(
            df.sparkSession,
            feature_pairs,
            "pair int, feature_a string, feature_b string",
        )
        .join(pair_counts.join(denominators, "pair"), "pair", "left")
        .selectExpr(
            "feature_a",
            "feature_b",
            "try_cast(coalesce(concordant, 0) AS BIGINT) AS concordant",
            "try_cast(coalesce(discordant, 0) AS BIGINT) AS discordant",
            "try_divide(double(concordant - discordant), untied) AS correlation",
        )
    )


def _aggregate_axis_values(points: DataFrame) -> DataFrame:
    axis_values = points.selectExpr(
        "pair", "weight", "posexplode(array(x, y)) AS (axis, value)"
    )
    return axis_values.groupBy("pair", "axis", "value").agg(
        *aliased_columns(points="count(*)", weight="sum(weight)")
    )


def _partition_into_range_buckets(
    points: DataFrame, most_points: int
) -> list[DataFrame]:
    """Split points into groups of bounded size so that each untied row pair is counted exactly once."""
    groups: list[DataFrame] = []

    def add_group(df: DataFrame, strip: str, x: str) -> None:
        kind_sql = f"{len(groups)} AS kind"
        groups.append(
            df.selectExpr(
                "pair",
                kind_sql,
                f"bigint({strip}) AS strip",
                f"double({x}) AS x",
                "y",
                "weight",
            )
        )

    while not groups or most_points > MAX_GRID_POINTS:
        bucket_size = max(MIN_STRIP_POINTS, 8 * math.isqrt(most_points))
        buckets = with_range_buckets(
            _aggregate_axis_values(points).drop("weight"),
            ["pair", "axis"],
            "value",
            "points",
            bucket_size,
        )
        lookup = SkewAwareLookup(buckets, ["pair", "axis", "value"], weight="points")
        for axis, name in enumerate("xy"):
            joined = lookup.join(
                points.selectExpr("*", f"{axis} AS axis", f"{name} AS value")
            )
            points = joined.selectExpr(*points.columns, f"strip AS {name}_strip")
        # Odd buckets contain only ties. In y buckets, replace x with its bucket ID so pairs already counted become ties.
        add_group(points.filter("x_strip % 2 = 0"), "x_strip", x="x")
        add_group(points.filter("y_strip % 2 = 0"), "y_strip", x="x_strip")

        grid = points.groupBy(
            "pair", *aliased_columns(x="double(x_strip)", y="double(y_strip)")
        )
        points = grid.agg(*aliased_columns(weight="sum(weight)"))
        most_points = (2 * (most_points // bucket_size) + 2) ** 2
        if most_points > MAX_GRID_POINTS:
            points = materialise(points)
    add_group(points, "0", x="x")
    return groups


def _count_bucket_pairs(strip: pa.Table) -> pa.Table:
    x, y, weight = (to_vector(strip[name]) for name in ("x", "y", "weight"))
    counts = {
        "concordant": _count_concordant_pairs(x, y, weight),
        "discordant": _count_concordant_pairs(x, -y, weight),
    }
    decimal_counts = {
        name: pa.array([Decimal(count)], pa.decimal128(38, 0))
        for name, count in counts.items()
    }
    return pa.table({"pair": strip["pair"][:1], **decimal_counts})


def _count_concordant_pairs(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> int:
    """Return the weighted count of pairs in which both x and y strictly increase.

    With the points sorted by x, each pair is counted at the most significant bit where its y ranks differ.
    """
    order = np.lexsort((-y, x))
    rank = np.unique(y, return_inverse=True)[1][order]
    weight = weight[order].astype(object if weight.sum() >= 2**31 else np.int64)
    total = 0
    for bit in reversed(range(int(rank.max()).bit_length())):
        prefix = rank >> (bit + 1)
        is_bit_set = (rank >> bit) % 2 == 1
        unset_weight_cumsum = np.append(0, np.cumsum(np.where(is_bit_set, 0, weight)))
        unset_weight_in_prefix = (
            unset_weight_cumsum[:-1]
            - unset_weight_cumsum[np.searchsorted(prefix, prefix)]
        )
        total += int((weight * unset_weight_in_prefix)[is_bit_set].sum())
        order = np.argsort(rank >> bit, kind="stable")
        rank, weight = rank[order], weight[order]
    return total
