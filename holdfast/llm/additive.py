"""Language models that score a text by summing over its keys, such as words or byte n-grams.

Each model is a lookup table that grows with the corpus. A bounded set of the most frequent keys (the head)
is broadcast, and the remaining keys of each text (the tail) are joined to the table. This avoids shuffling
the texts, keeps hot keys out of the join, and gives the same result as the full model at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
)

from holdfast.functions.batches import row_slices, to_list_array, to_vector
from holdfast.llm.tasks import (
    Texts,
    add_columns,
    passthrough_columns,
    map_text_partitions,
    broadcast_model,
)
from holdfast.llm.words import segment_sum
from holdfast.operators.frames import SkewAwareLookup
from holdfast.workspace import materialise

MAX_BROADCAST_KEYS = 1 << 19

KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

_MAX_BUFFERED_KEYS = 1 << 20


class AdditiveModel(Protocol):
    """``counts`` holds the training ``count`` per ``key``. ``keys_of`` returns a batch's keys and per-text offsets."""

    counts: DataFrame
    keys_of: KeyExtractor

    def with_values(self, keys: DataFrame) -> DataFrame:
        """Add a ``value`` column to distinct (``key``, ``uses``) rows. It is null for keys with no value."""

    def columns(
        self, n_keys: Column, n_valued: Column, total: Column
    ) -> dict[str, Column]:
        """Build the output columns from a text's key count, non-null value count and sum of values."""


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` across all texts, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[Texts]) -> Iterator[tuple]:
        buffer: list[pd.Series] = []
        for texts in batches:
            buffer.append(pd.Series(extract_keys(texts)[0]).value_counts(sort=False))
            if sum(map(len, buffer[1:])) > _MAX_BUFFERED_KEYS // 2:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_KEYS:
                    yield from _iter_count_batches(buffer.pop())
        if buffer:
            yield from _iter_count_batches(_merge_counts(buffer))

    partial_counts = map_text_partitions(docs, count_partition, "key long, count long")
    return materialise(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def score_texts(
    docs: DataFrame,
    models: Sequence[AdditiveModel],
    keep: Sequence[str] | None = None,
    head_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add each model's output columns in one pass over the texts, broadcasting at most ``head_keys`` keys per model.

    Null text is scored as empty. Duplicate rows are preserved, no ID column is required, and input columns
    that share a name with an output column are overwritten.
    """
    broadcast_heads = broadcast_model(
        docs.sparkSession,
        [
            (model.keys_of, *_collect_frequent_keys(model, head_keys))
            for model in models
        ],
    )

    def sum_head_values(texts: Texts) -> list:
        columns = []
        for extract_keys, index, values in broadcast_heads.value:
            keys, offsets = extract_keys(texts)
            positions = index.get_indexer(keys)
            is_tail = positions < 0
            tail_keys = to_list_array(keys[is_tail], segment_sum(is_tail, offsets))
            columns += [
                np.diff(offsets),
                segment_sum(values[positions], offsets),
                tail_keys,
            ]
        return columns

    outputs: dict[str, Column] = {}
    for i, model in enumerate(models):
        n_valued = expr(f"n_keys_{i} - size(tail_{i}) + coalesce(n_valued_{i}, 0)")
        outputs |= model.columns(
            col(f"n_keys_{i}"), n_valued, expr(f"head_{i} + coalesce(rest_{i}, 0)")
        )
    passthrough = passthrough_columns(docs, keep, outputs)
    aliases = [f"kept_{i}" for i in range(len(passthrough))]
    schema = ", ".join(
        f"n_keys_{i} long, head_{i} double, tail_{i} array<long>"
        for i in range(len(models))
    )
    head_scores = add_columns(
        docs.select("text", *passthrough).toDF("text", *aliases),
        sum_head_values,
        schema,
        aliases,
    )
    scored = head_scores = materialise(
        head_scores.withColumn("row", monotonically_increasing_id())
    )
    for i, model in enumerate(models):
        tail_scores = _sum_tail_values(
            head_scores.select("row", explode(f"tail_{i}").alias("key")), model
        )
        scored = scored.join(
            tail_scores.toDF("row", f"n_valued_{i}", f"rest_{i}").hint("merge"),
            "row",
            "left",
        )
    restored_columns = [
        expr(f"{alias} AS {name}")
        for alias, name in zip(aliases, passthrough, strict=True)
    ]
    return scored.select(
        *restored_columns, *(column.alias(name) for name, column in outputs.items())
    )


def _collect_frequent_keys(
    model: AdditiveModel, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect the most frequent keys and their values, taking as many whole frequency bands as fit in ``limit``.

    A zero is appended to the values so that a lookup miss (index -1) contributes nothing.
    """
    banded = model.counts.withColumn("band", floor(4 * log2("count")))
    band_sizes = sorted(banded.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in band_sizes])
    selected_bands = [
        band
        for (band, _), size in zip(band_sizes, cumulative_sizes, strict=True)
        if size <= limit
    ]
    frequent_keys = banded.where(col("band").isin(selected_bands)).selectExpr(
        "key", "count AS uses"
    )
    head = model.with_values(frequent_keys).select("key", "value").toArrow()
    return pd.Index(to_vector(head["key"])), np.append(to_vector(head["value"]), 0.0)


def _sum_tail_values(tail_keys: DataFrame, model: AdditiveModel) -> DataFrame:
    key_counts = tail_keys.groupBy("key").agg(count("*").alias("uses"))
    lookup = SkewAwareLookup(
        model.with_values(key_counts), ["key"], "uses", max_bytes=0
    )
    return lookup.join(tail_keys).groupBy("row").agg(count("value"), F.sum("value"))


def _merge_counts(counts: list[pd.Series]) -> pd.Series:
    return pd.concat(counts).groupby(level=0, sort=False).sum()


def _iter_count_batches(counts: pd.Series) -> Iterator[tuple]:
    keys = counts.index.to_numpy()
    values = counts.to_numpy()
    return (
        (keys[batch_slice], values[batch_slice])
        for batch_slice in row_slices(len(keys), 1, 1 << 16)
    )
