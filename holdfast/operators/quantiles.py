"""Exact quantiles of many columns at once, without sorting.

Spark's built-in ``percentile`` gathers all distinct values of a column in one task. Instead, an initial
scan buckets the values by magnitude and records each bucket's count, minimum and maximum. This
resolves a rank if it is the first or last in its bucket, or if the bucket has only one distinct
value. For the remaining ranks, each further scan splits the containing bucket into at least a thousand
sub-buckets. Columns of amounts or counts need one or two scans at any table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.functions.sql import (
    literal_array,
    double_array,
    finite_or_null,
    literal,
    aliased_columns,
    quote,
)
from holdfast.operators.frames import create_local_df

# The initial scan buckets by the 256th root, which spreads values like a logarithm but is much cheaper
# on the JVM. Each bucket is about 3% wide, and 2^18 buckets cover the full range of doubles.
_INITIAL_BUCKET_SQL = (
    f"int(signum(value) * 8192 * {'sqrt(' * 8}abs(double(value)){')' * 8})"
)

REFINEMENT_BUCKETS = 1_000_000
MAX_INLINE_RANGES = 12


@dataclass
class Distribution:
    """Summary statistics for one column. Statistics are None if all values are missing."""

    rows: int = 0
    count: int = 0
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    variance: float | None = None
    ordered: dict[int, float] = field(default_factory=dict)

    @property
    def missing(self) -> int:
        return self.rows - self.count

    @property
    def varies(self) -> bool:
        return self.count > 0 and self.minimum < self.maximum

    @property
    def sample_deviation(self) -> float | None:
        if self.count < 2:
            return None
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.varies
            else 0.0
        )

    @property
    def median(self) -> float | None:
        return self.quantile(0.5)

    def quantile(self, q: float) -> float | None:
        """Return the quantile, interpolating linearly between the two adjacent order statistics."""
        if not self.count:
            return None
        position = quantile_position(self.count, q)
        low = self.ordered[math.floor(position)]
        high = self.ordered[math.ceil(position)]
        fraction = position % 1
        return (
            (low + high) / 2
            if fraction == Fraction(1, 2)
            else low + (high - low) * float(fraction)
        )

    def nearest(self, q: float) -> float | None:
        """Return the order statistic nearest to the quantile, choosing the higher one on a tie."""
        return self.ordered[nearest_position(self.count, q)] if self.count else None

    def median_filled(self) -> Distribution:
        """Return the column's range, mean and variance after median imputation."""
        if not self.count or not self.missing:
            return self
        valid_ratio = self.count / self.rows
        delta = self.median - self.mean
        mean = self.mean + (1 - valid_ratio) * delta
        variance = valid_ratio * (self.variance + (1 - valid_ratio) * delta * delta)
        return Distribution(
            self.rows, self.rows, self.minimum, self.maximum, mean, variance
        )


PositionSelector = Callable[[Distribution], Iterable[int]]


def quantile_position(count: int, q: float) -> Fraction:
    """Return a quantile's zero-based position, as a Fraction so that 0.6 of 5 is exactly 3."""
    return (count - 1) * Fraction(q).limit_denominator(10**6)


def nearest_position(count: int, q: float) -> int:
    """Return a quantile's position rounded half up to an integer."""
    return math.floor(quantile_position(count, q) + Fraction(1, 2))


def quantile_selector(*quantiles: float) -> PositionSelector:
    """Return a selector for the ranks that ``describe_series`` must resolve for these quantiles."""
    return lambda dist: [
        round_fn(quantile_position(dist.count, q))
        for q in quantiles
        for round_fn in (math.floor, math.ceil)
    ]


def cells(df: DataFrame, columns: Sequence[str], *extra_exprs: str) -> DataFrame:
    """Unpivot to one row per cell, with ``extra_exprs``, the column's ``position`` and its ``value``.

    Missing values (null, NaN, infinite) are returned as null.
    """
    long_df = df.selectExpr(
        *extra_exprs, f"posexplode({double_array(columns)}) AS (position, value)"
    )
    return long_df.withColumn("value", expr(finite_or_null("value")))


def column_constant_sql(
    values: Sequence, sql_type: str = "DOUBLE", position: str = "position"
) -> str:
    """Return SQL that looks up a per-column constant in ``values`` by ``position``."""
    return f"get({literal_array(values, sql_type)}, int({position}))"


def column_name(columns: Sequence[str], position: str = "position") -> str:
    """Return SQL for the name of the column at ``position``."""
    return column_constant_sql(columns, "STRING", position)


def describe_columns(
    df: DataFrame, columns: Sequence[str], selector: PositionSelector | None = None
) -> list[Distribution]:
    """Compute each numeric column's distribution, in the order given. Later scans skip resolved columns."""

    def get_values(series_ids: Collection[int]) -> DataFrame:
        sorted_ids = sorted(series_ids)
        long_df = cells(df, [columns[position] for position in sorted_ids])
        return long_df.selectExpr(
            f"{column_constant_sql(sorted_ids, 'INT')} AS series", "value"
        )

    return describe_series(get_values, len(columns), selector)


def median_imputation_sql(
    columns: Sequence[str], distributions: Iterable[Distribution]
) -> dict[str, str]:
    """Return SQL for each column that imputes missing values with its median, if it has one."""
    medians = (literal(dist.median) for dist in distributions)
    return {
        name: f"coalesce({finite_or_null(quote(name))}, {median})"
        for name, median in zip(columns, medians)
    }


def describe_series(
    get_values: Callable[[Collection[int]], DataFrame],
    series_count: int,
    selector: PositionSelector | None = None,
) -> list[Distribution]:
    """Compute the distribution of each series. Series IDs start at 0.

    ``get_values`` returns ``(series, value)`` rows covering at least the requested series.
    ``selector`` returns the zero-based ranks of the order statistics to compute for a series.
    """
    values = get_values(range(series_count))
    bucket_sql = _INITIAL_BUCKET_SQL if selector else "value IS NULL"
    buckets = _collect_bucket_stats(
        values, "series", bucket_sql, mean="avg(value)", variance="var_pop(value)"
    )

    distributions = [Distribution() for _ in range(series_count)]
    searches: list[_SearchRange] = []
    for series, stats in buckets.groupby("series"):
        non_null_stats = stats[stats.low.notna()]
        dist = distributions[series] = _merge_bucket_stats(
            int(stats.rows.sum()), non_null_stats
        )
        if selector and dist.count:
            ranks = {rank for rank in selector(dist) if 0 <= rank < dist.count}
            searches += _refine_search_range(
                _SearchRange(int(series), 0, dist.minimum, dist.maximum, ranks),
                non_null_stats,
                dist,
            )

    while searches:
        in_range_df = _filter_to_search_ranges(
            get_values({search.series for search in searches}), searches
        )
        sub_bucket_sql = f"int((value - low) / (high - low) * {max(REFINEMENT_BUCKETS // len(searches), 1000)})"
        buckets = _collect_bucket_stats(in_range_df, "search", sub_bucket_sql)
        searches = [
            subrange
            for search_id, stats in buckets.groupby("search")
            for subrange in _refine_search_range(
                searches[search_id], stats, distributions[searches[search_id].series]
            )
        ]
    return distributions


@dataclass
class _SearchRange:
    """A value range containing unresolved ranks (``places``) of a series. ``before`` counts the values below it."""

    series: int
    before: int
    low: float
    high: float
    places: set[int]


def _filter_to_search_ranges(
    values: DataFrame, searches: list[_SearchRange]
) -> DataFrame:
    """Keep the values within a search range, adding its ID (``search``) and its ``low`` and ``high`` bounds."""
    ranges = [
        (search_id, search.series, search.low, search.high)
        for search_id, search in enumerate(searches)
    ]
    if len(ranges) <= MAX_INLINE_RANGES:
        when_clauses = " ".join(
            f"WHEN series = {series} AND value BETWEEN {literal(low)} AND {literal(high)}"
            f" THEN struct({search_id} AS search, {literal(low)} AS low, {literal(high)} AS high)"
            for search_id, series, low, high in ranges
        )
        return (
            values.selectExpr("value", f"CASE {when_clauses} END AS hit")
            .where("hit IS NOT NULL")
            .select("value", "hit.*")
        )
    value_type = dict(values.dtypes)["value"]
    ranges_df = create_local_df(
        values.sparkSession,
        ranges,
        f"search int, series int, low {value_type}, high {value_type}",
    )
    return values.join(broadcast(ranges_df), "series").where(
        "value BETWEEN low AND high"
    )


def _collect_bucket_stats(
    values: DataFrame, key: str, bucket_sql: str, **extra_aggs: str
) -> pd.DataFrame:
    aggs = aliased_columns(
        rows="count(*)", low="min(value)", high="max(value)", **extra_aggs
    )
    table = (
        values.groupBy(key, *aliased_columns(bucket=bucket_sql)).agg(*aggs).toArrow()
    )
    return table.sort_by("bucket").to_pandas()


def _merge_bucket_stats(row_count: int, buckets: pd.DataFrame) -> Distribution:
    if buckets.empty:
        return Distribution(row_count)
    mean = float(np.average(buckets["mean"], weights=buckets.rows))
    variance = float(
        np.average(
            buckets.variance + (buckets["mean"] - mean) ** 2, weights=buckets.rows
        )
    )
    minimum = buckets.low.iloc[0].item()
    maximum = buckets.high.iloc[-1].item()
    return Distribution(
        row_count, int(buckets.rows.sum()), minimum, maximum, mean, variance
    )


def _refine_search_range(
    search: _SearchRange, buckets: pd.DataFrame, dist: Distribution
) -> list[_SearchRange]:
    """Store resolved order statistics in ``dist`` and return narrower ranges for the unresolved ranks."""
    sizes, lows, highs = (buckets[name].to_numpy() for name in ("rows", "low", "high"))
    start_ranks = search.before + np.cumsum(sizes) - sizes
    subranges: dict[int, _SearchRange] = {}
    for rank in search.places:
        index = int(np.searchsorted(start_ranks, rank, side="right")) - 1
        start_rank = int(start_ranks[index])
        low = lows[index].item()
        high = highs[index].item()
        if rank == start_rank or low == high:
            dist.ordered[rank] = low
        elif rank == start_rank + sizes[index] - 1:
            dist.ordered[rank] = high
        else:
            subranges.setdefault(
                index, _SearchRange(search.series, start_rank, low, high, set())
            ).places.add(rank)
    return list(subranges.values())
