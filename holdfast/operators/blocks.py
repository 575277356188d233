"""DataFrames cached as NumPy blocks, for iterative fits that aggregate over all rows hundreds of times.

This is the package's only use of RDDs. These passes give Catalyst nothing to optimise, query planning
would take longer than execution, and the results are dense arrays that can be summed without exploding
them into one row per element. Blocks stay on the executors, and lost blocks are recomputed from lineage.
"""

from __future__ import annotations

import functools
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.batches import to_matrix, to_vector
from holdfast.operators.columns import KEY
from holdfast.workspace import Store, materialise

Block = SimpleNamespace
Result = TypeVar("Result")

MIN_TASK_ROWS = 8_000
# Forests and kernel models each cache about 2 KB per row, and a task reads all of its rows on every pass.
MAX_TASK_ROWS = 125_000
# Number of partitions to merge into one once rows have shrunk to a few hundred bytes.
TASKS_PER_COMPACT_TASK = 6
RESULTS_PER_MERGE = 32
MAX_UNMERGED_BYTES = 2 << 20


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core, provided partitions are neither too small nor too large."""
    cores = spark.sparkContext.defaultParallelism
    return _round_up_to_full_waves(
        max(2, min(cores, rows // MIN_TASK_ROWS), math.ceil(rows / MAX_TASK_ROWS)),
        cores,
    )


def repartition_evenly(
    df: DataFrame, rows: int, store: Store = materialise
) -> DataFrame:
    """Repartition evenly by key and checkpoint. Partition contents and row order depend only on the keys."""
    return store(
        df.repartition(task_count(df.sparkSession, rows), KEY).sortWithinPartitions(KEY)
    )


class RowBlocks:
    """Cached RDD of blocks, each with one array attribute per column. Use as a context manager to unpersist on exit."""

    def __init__(self, blocks: RDD):
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    @classmethod
    def of(cls, df: DataFrame) -> RowBlocks:
        """Create blocks from a DataFrame of numeric and array columns."""
        return cls(_to_block_rdd(df))

    def derive(
        self,
        func: Callable[[Block], Block],
        checkpoint: bool = False,
        compact: bool = False,
    ) -> RowBlocks:
        """Map ``func`` over the blocks and cache the result. ``checkpoint`` truncates the lineage on the first pass.

        Set ``compact`` when the new blocks are much smaller, to merge them into fewer partitions.
        """
        blocks = self._blocks.map(func)
        derived = RowBlocks(_compact_partitions(blocks) if compact else blocks)
        if checkpoint:
            derived._blocks.checkpoint()
        return derived

    def reduce(
        self,
        func: Callable[[Block], Result],
        merge: Callable[[Result, Result], Result],
        result_bytes: int = 0,
    ) -> Result:
        """Apply ``func`` to every block in one pass and tree-reduce the results in a deterministic order.

        ``result_bytes`` is the estimated size of each task's result. If collecting them all would overload
        the driver, they are fully merged on the executors first.
        """

        def reduce_partition(
            number: int, blocks: Iterator[Block]
        ) -> Iterator[tuple[int, bytes]]:
            results = map(func, blocks)
            for first in results:
                yield number, serialise_compressed(
                    functools.reduce(merge, results, first)
                )

        def merge_partials(partials: Iterable[tuple[int, bytes]]) -> Result:
            return functools.reduce(
                merge, (restored(payload) for _, payload in sorted(partials))
            )

        partials, fan_in = (
            self._blocks.mapPartitionsWithIndex(reduce_partition),
            RESULTS_PER_MERGE,
        )
        num_partials = num_partitions = self._blocks.getNumPartitions()
        while num_partials > (
            fan_in if num_partials * result_bytes <= MAX_UNMERGED_BYTES else 1
        ):
            num_partials = math.ceil(num_partials / fan_in)
            groups = partials.groupBy(
                lambda pair: pair[0] // fan_in, num_partials, partitionFunc=int
            )
            partials = groups.mapValues(
                lambda group: serialise_compressed(merge_partials(group))
            )
        result = merge_partials(partials.collect())
        if num_partials < num_partitions:
            partials.cleanShuffleDependencies()
        return result

    def sums(self, func: Callable[[Block], list], result_bytes: int = 0) -> list:
        """Compute the element-wise sum of the lists of arrays that ``func`` returns for each block, in one pass."""
        return self.reduce(
            func, lambda left, right: list(map(operator.add, left, right)), result_bytes
        )

    @contextmanager
    def to_each_of(
        self, num_tasks: int, func: Callable[[Block, int], object]
    ) -> Iterator[TaskResults]:
        """Broadcast all rows as a single block and call ``func(block, task_index)`` in each of ``num_tasks`` tasks.

        The caller must ensure the data is small enough to collect and broadcast. Results are persisted on
        executor disks until the ``with`` block exits.
        """
        sc = self._blocks.context
        broadcast_block = sc.broadcast(_concat_blocks(self._blocks.collect()))
        results = sc.parallelize(range(num_tasks), num_tasks).map(
            lambda number: (number, func(broadcast_block.value, number))
        )
        try:
            yield TaskResults(results.persist(StorageLevel.DISK_ONLY))
        finally:
            results.unpersist()
            broadcast_block.destroy()

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


class TaskResults:
    """Distributed results keyed by task index, which together may be too large to fit in one process."""

    def __init__(self, indexed_results: RDD):
        self._numbered = indexed_results

    def each(self, func: Callable[[object], Result]) -> list[Result]:
        """Apply ``func`` to every result and collect the outputs in task order. The outputs should be small."""
        return self._numbered.values().map(func).collect()

    def fetch(self, number: int) -> object:
        """Fetch a single task's result to the driver."""
        return self._numbered.context.runJob(self._numbered.values(), list, [number])[0]

    def against(
        self, df: DataFrame, func: Callable[[int, object, Block], Iterable], schema: str
    ) -> DataFrame:
        """Cross join the results with the partitions of ``df`` and return the rows from ``func(index, result, block)``."""
        blocks = _to_block_rdd(df).glom().filter(len).map(_concat_blocks)
        rows = self._numbered.cartesian(blocks).flatMap(
            lambda pair: func(*pair[0], pair[1])
        )
        return df.sparkSession.createDataFrame(rows, schema, verifySchema=False)


def serialise_compressed(value: object) -> bytes:
    """Pickle and zstd-compress a value, prefixed with its uncompressed length. Deserialise with ``restored``."""
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def restored(data: bytes) -> object:
    """Decompress and unpickle a value produced by ``serialise_compressed``."""
    return pickle.loads(
        pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8]), "zstd")
    )


def _round_up_to_full_waves(num_tasks: int, cores: int) -> int:
    return num_tasks if num_tasks <= cores else cores * math.ceil(num_tasks / cores)


def _compact_partitions(blocks: RDD) -> RDD:
    cores = blocks.context.defaultParallelism
    current_partitions = blocks.getNumPartitions()
    target_partitions = _round_up_to_full_waves(
        max(cores, current_partitions // TASKS_PER_COMPACT_TASK), cores
    )
    if target_partitions >= current_partitions:
        return blocks
    keyed_blocks = blocks.mapPartitionsWithIndex(
        lambda index, partition: (
            ((index, i), block) for i, block in enumerate(partition)
        )
    )
    return keyed_blocks.repartitionAndSortWithinPartitions(
        target_partitions, operator.itemgetter(0)
    ).values()


def _to_block_rdd(df: DataFrame) -> RDD:
    return df.mapInArrow(_serialise_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _concat_blocks(blocks: list[Block]) -> Block:
    return Block(
        **{
            name: np.concatenate([getattr(block, name) for block in blocks])
            for name in vars(blocks[0])
        }
    )


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = zip(batch.schema.names, batch.columns)
        block = Block(
            **{
                name: to_matrix(c) if pa.types.is_list(c.type) else to_vector(c)
                for name, c in columns
            }
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})
