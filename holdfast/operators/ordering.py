"""Distributed ranks and running totals for groups of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.batches import to_vector
from holdfast.functions.sql import aliased_columns, quote
from holdfast.operators.frames import MAX_COLLECTED_ROWS
from holdfast.workspace import materialise


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    **sum_exprs: str,
) -> DataFrame:
    """Add a running total ``name`` and a group total ``name_total`` for each ``name=expr``.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned in a single
    shuffle, and each task offsets its cumulative sums by the subtotals of preceding partitions. The partitions
    are checkpointed because their bounds are sampled and must not change between the two uses.
    ``order`` must be unique within a group, and the expressions must evaluate to integers.
    """
    group_key_sql = f"struct({', '.join(map(quote, groups))})" if groups else "0"
    sorted_df = df.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    partitioned_df = materialise(
        sorted_df.selectExpr("*", "spark_partition_id() AS _range")
    ).selectExpr(
        "*",
        f"{group_key_sql} AS _group",
        *(f"bigint({expr}) AS {name}" for name, expr in sum_exprs.items()),
    )
    subtotals = partitioned_df.groupBy("_group", "_range").agg(
        *aliased_columns(**{name: f"sum({name})" for name in sum_exprs})
    )
    offsets = subtotals.selectExpr(
        "_group",
        "_range",
        "monotonically_increasing_id() AS _run",
        *(
            f"sum({name}) OVER (PARTITION BY _group ORDER BY _range) - {name} AS _before_{name}"
            for name in sum_exprs
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in sum_exprs
        ),
    )
    offsets = materialise(offsets)
    if offsets.count() <= MAX_COLLECTED_ROWS:
        joined = partitioned_df.join(broadcast(offsets), ["_group", "_range"])
    else:
        joined = partitioned_df.join(
            offsets.hint("merge"), ["_group", "_range"]
        ).repartition("_run")
        joined = joined.sortWithinPartitions("_run", *order)
    joined = joined.drop("_group", "_range")
    names = list(sum_exprs)
    running_totals = joined.mapInArrow(
        lambda batches: _cumsum_by_run(batches, names), joined.schema
    )
    return running_totals.selectExpr(
        *map(quote, df.columns), *names, *(f"{name}_total" for name in names)
    )


def _cumsum_by_run(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Replace the named columns with running totals. Rows of a ``_run`` are contiguous but may span batches."""
    last_run_id, carry = None, dict.fromkeys(names, 0)
    for batch in filter(len, batches):
        run_ids = to_vector(batch["_run"])
        run_starts = np.flatnonzero(np.append(True, run_ids[1:] != run_ids[:-1]))
        for name in names:
            values = to_vector(batch[name])
            sums = np.cumsum(values)
            sums -= np.repeat(
                (sums - values)[run_starts], np.diff(run_starts, append=len(run_ids))
            )
            sums[run_ids == last_run_id] += carry[name]
            carry[name], field_index = sums[-1], batch.schema.get_field_index(name)
            batch = batch.set_column(
                field_index, name, pa.array(sums + to_vector(batch[f"_before_{name}"]))
            )
        last_run_id = run_ids[-1]
        yield batch


def with_rank(
    df: DataFrame, name: str, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add a bigint column ``name`` with consecutive row numbers, starting at 1 in each group."""
    return with_running_totals(df, groups, order, **{name: "1"}).drop(f"{name}_total")


def with_range_buckets(
    counts: DataFrame, groups: Sequence[str], value: str, copies: str, size: int
) -> DataFrame:
    """Assign each group's distinct values to contiguous range buckets, with ascending IDs in ``strip``.

    In an even bucket, the frequencies in ``copies`` sum to less than ``size``. An odd bucket holds a single
    value of any frequency; its rows are tied, so they do not need to be processed in the same task.
    """
    running_totals = with_running_totals(counts, groups, [value], _through=copies)
    start_sql = f"((_through - {copies}) div {size})"
    end_sql = f"(_through div {size})"
    return running_totals.selectExpr(
        *map(quote, counts.columns),
        f"2 * {start_sql} + int({end_sql} > {start_sql}) AS strip",
    )
