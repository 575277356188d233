"""Exact-size splits, folds and samples, plus bootstrap resampling.

Rows are ordered pseudo-randomly by a hash of their key. Only the hash values at the split boundaries are
computed; each row is then assigned by comparison, so the table itself is never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.batches import row_slices, to_vector
from holdfast.functions.randomness import DEFAULT_SEED, bootstrap_counts, row_hash
from holdfast.functions.sql import aliased_columns, quote
from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.operators.quantiles import PositionSelector, describe_series

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.25
NUM_FOLDS = 5
BOOTSTRAP_REPLICATES = 1000


def held_out(
    df: DataFrame,
    fraction: float,
    salt: str,
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
    stratified: bool = True,
) -> str:
    """Return a SQL predicate that is true for exactly ceil(fraction * n) of the n labelled rows.

    It is null for unlabelled rows. When stratified, class quotas are allocated by the largest remainder method.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, not {fraction}."
        )
    exact_fraction = Fraction(fraction).limit_denominator(10**6)

    def allocate_quotas(sizes: list[int]) -> list[list[int]]:
        total = sum(sizes)
        holdout_size = math.ceil(exact_fraction * total)
        base_quotas = [holdout_size * size // total for size in sizes]
        by_remainder = sorted(
            range(len(sizes)),
            key=lambda stratum: -(holdout_size * sizes[stratum] % total),
        )
        rounded_up_strata = by_remainder[: holdout_size - sum(base_quotas)]
        return [
            [quota + (stratum in rounded_up_strata)]
            for stratum, quota in enumerate(base_quotas)
        ]

    stratum_sql = f"if({quote(label)} IN (0, 1), {f'int({quote(label)})' if stratified else 0}, NULL)"
    selector = _boundary_selector(
        lambda size: [math.floor(exact_fraction * size)], margin=2
    )
    return f"{_split_index_sql(df, stratum_sql, row_hash(KEY, seed, salt), selector, allocate_quotas)} = 0"


def train_test_split(
    df: DataFrame,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    stratified: bool = True,
) -> DataFrame:
    """Add ``split``: 'test' for ceil(test_share * n) labelled rows, 'train' for the rest, null if unlabelled."""
    is_test = held_out(df, test_share, "test", label, seed, stratified)
    return df.withColumn(
        "split",
        expr(f"CASE {is_test} WHEN true THEN 'test' WHEN false THEN 'train' END"),
    )


def stratified_folds(
    df: DataFrame,
    label: str = LABEL,
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labelled row a ``fold``. Fold sizes differ by at most one, per class and overall."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}.")

    def compute_boundaries(sizes: list[int]) -> list[list[int]]:
        # Distribute each class's remainder round-robin, continuing from where the previous class stopped.
        return [
            list(
                accumulate(
                    size // num_folds + ((fold - offset) % num_folds < size % num_folds)
                    for fold in range(num_folds - 1)
                )
            )
            for size, offset in zip(sizes, accumulate(sizes, initial=0))
        ]

    stratum_sql = f"if({quote(label)} IN (0, 1), int({quote(label)}), NULL)"
    selector = _boundary_selector(
        lambda size: [size // num_folds * fold for fold in range(1, num_folds)],
        margin=num_folds,
    )
    return df.withColumn(
        "fold",
        expr(
            _split_index_sql(
                df,
                stratum_sql,
                row_hash(KEY, seed, "fold"),
                selector,
                compute_boundaries,
            )
        ),
    )


def sample_rows(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, salt: str = "sample"
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    split_index = _split_index_sql(
        df,
        "0",
        row_hash(KEY, seed, salt),
        lambda _: [size],
        lambda sizes: [[size] for _ in sizes],
    )
    return df.filter(f"{split_index} = 0")


def bootstrap_rates(
    df: DataFrame,
    label: str = LABEL,
    num_replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the size and churn rate of each bootstrap resample of the labelled rows.

    The resamples are never materialised: each task aggregates its partition's draw counts for all replicates.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        draw_counts, distinct_counts, churn_counts = np.zeros(
            (3, num_replicates), dtype=np.int64
        )
        for batch in batches:
            hashes = to_vector(batch["hash"])
            is_churned = to_vector(batch["has_left"])
            for row_slice in row_slices(len(hashes), num_replicates):
                counts = bootstrap_counts(hashes[row_slice], slice(0, num_replicates))
                draw_counts += counts.sum(axis=0, dtype=np.int32)
                distinct_counts += np.count_nonzero(counts, axis=0)
                churn_counts += counts[is_churned[row_slice]].sum(
                    axis=0, dtype=np.int32
                )
        replicate_ids = np.arange(1, num_replicates + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "replicate": replicate_ids,
                "draws": draw_counts,
                "drawn_rows": distinct_counts,
                "churned": churn_counts,
            }
        )

    return (
        filter_labelled(df, label)
        .selectExpr(
            f"{row_hash(KEY, seed, 'bootstrap')} AS hash",
            f"{quote(label)} = 1 AS has_left",
        )
        .mapInArrow(
            aggregate_partition,
            "replicate int, draws bigint, drawn_rows bigint, churned bigint",
        )
        .groupBy("replicate")
        .agg(
            *aliased_columns(
                draw_count="sum(draws)",
                distinct_rows="sum(drawn_rows)",
                churn_rate="try_divide(sum(churned), sum(draws))",
            )
        )
    )


def _boundary_selector(
    estimate_boundaries: Callable[[int], list[int]], margin: int
) -> PositionSelector:
    """Select positions within ``margin`` of each estimated boundary, as the exact one depends on the other strata."""
    return lambda stats: [
        boundary + offset
        for boundary in estimate_boundaries(stats.count)
        for offset in range(-margin, margin + 1)
    ]


def _split_index_sql(
    df: DataFrame,
    stratum_sql: str,
    hash_sql: str,
    selector: PositionSelector,
    compute_boundaries: Callable[[list[int]], list[list[int]]],
) -> str:
    """Return SQL for each row's split index, given per-stratum boundaries as cumulative row counts."""
    hashes = df.selectExpr(f"{stratum_sql} AS series", f"{hash_sql} AS value").filter(
        "series IS NOT NULL"
    )
    strata = {
        stratum: stats
        for stratum, stats in enumerate(describe_series(lambda _: hashes, 2, selector))
        if stats.count
    }
    cases = []
    for (stratum, stats), boundaries in zip(
        strata.items(), compute_boundaries([stats.count for stats in strata.values()])
    ):
        comparisons = [
            f"int({hash_sql} >= {stats.ordered[boundary]})"
            for boundary in boundaries
            if boundary < stats.count
        ]
        cases.append(f"WHEN {stratum} THEN {' + '.join(comparisons) or 0}")
    return f"CASE {stratum_sql} {' '.join(cases)} END" if cases else "int(NULL)"
