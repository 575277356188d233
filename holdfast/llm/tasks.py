"""Helpers for running NumPy code over a text column in batches of bounded byte size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.batches import row_slices, to_vector
from holdfast.functions.sql import quote
from holdfast.llm.words import lengths_to_offsets, run_starts
from holdfast.workspace import materialise

SLICE_BYTES = 1 << 20
MAX_BROADCAST_IDS = 500_000
ROWS_PER_TASK = 50_000

Texts = list[bytes]


def text_bytes(column: str = "text") -> Column:
    """Encode a column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def passthrough_columns(
    docs: DataFrame, keep: Sequence[str] | None, output_cols: Iterable[str]
) -> list[str]:
    """Return the quoted names of the ``keep`` columns (all if None), excluding those replaced by an output column."""
    replaced = {name.lower() for name in output_cols}
    return [
        quote(name)
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in replaced
    ]


def add_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[Column] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus the ``schema`` columns that ``compute`` produces for each batch of texts.

    ``inputs`` overrides the columns passed to ``compute``. The first must be binary and non-null.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough = passthrough_columns(docs, keep, added_schema.names)
    input_cols = [text_bytes()] if inputs is None else inputs
    n_inputs = len(input_cols)
    aliases = [f"c{i}" for i in range(len(input_cols) + len(passthrough))]
    output_schema = StructType([*docs.select(*passthrough).schema, *added_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            values = compute(
                *(column.to_pylist() for column in batch.columns[:n_inputs])
            )
            columns = [
                pa.array(column, arrow_type)
                for column, arrow_type in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[n_inputs:], *columns], output_schema.names
            )

    return (
        docs.select(*input_cols, *passthrough)
        .toDF(*aliases)
        .mapInArrow(process_partition, output_schema)
    )


def map_text_partitions(
    docs: DataFrame, func: Callable[[Iterator[Texts]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to the text batches of each partition. It yields each output batch as a sequence of columns."""
    texts = docs.select(text_bytes().alias("text"))
    return map_row_partitions(
        texts,
        lambda batches: func(batch.column(0).to_pylist() for batch in batches),
        schema,
    )


def map_row_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``map_text_partitions``, but pass whole record batches. The first column must be binary and non-null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_slice_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def sum_over_texts(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, Texts], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all texts into a fixed-shape array, which ``accumulate`` adds to in place for each batch.

    The per-partition arrays are summed in chunks on the executors, so only the total is collected to the driver.
    """

    def compute_partial_sums(text_batches: Iterator[Texts]) -> Iterator[tuple]:
        total = np.zeros(shape)
        for texts in text_batches:
            accumulate(total, texts)
        for chunk in row_slices(total.size, 1, 1 << 15):
            if (values := total.ravel()[chunk]).any():
                yield [chunk.start], [values.tobytes()]

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["values"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_py())
        for start, values in sums.items():
            yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    schema = "start long, values binary"
    result = np.zeros(shape)
    chunks = (
        map_text_partitions(docs, compute_partial_sums, schema)
        .repartition("start")
        .mapInArrow(merge_partial_sums, schema)
    )
    for start, values in chunks.collect():
        result.ravel()[start : start + len(values) // 8] = np.frombuffer(values)
    return result


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Each worker deserialises it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleWrapper(model))


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and coalesce it to a partition count that suits its row count.

    Link and candidate tables are much smaller than the corpus, but come out of a shuffle with just as many partitions.
    """
    checkpointed = materialise(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(parallelism, checkpointed.coalesce(parallelism).count() // ROWS_PER_TASK)
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Checkpoint a narrow numeric table and hint a broadcast join if it has few rows, otherwise a sort-merge join."""
    ids = checkpoint_and_coalesce(ids)
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("merge")


class _PickleWrapper:
    """Wrapper that serialises ``content`` with cloudpickle and unpickles to ``content`` itself.

    Broadcasts use plain pickle, which would not ship this library's class definitions to the executors.
    """

    def __init__(self, content: object):
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.content),)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` bytes in their first column."""
    for batch in batches:
        offsets = lengths_to_offsets(to_vector(pc.binary_length(batch.column(0))))[:-1]
        for start, end in pairwise([*run_starts(offsets // SLICE_BYTES), len(batch)]):
            yield batch.slice(start, end - start)
