"""Helpers for checkpointing intermediate results and running independent jobs concurrently."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from holdfast import files

Item = TypeVar("Item")
Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
CONCURRENT_ROWS = 2_000_000


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Without the setting it lies under ``hadoop.tmp.dir`` on the session's default file system. A cluster
    whose default file system is each machine's own disk must name a folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            checkpoint_dir = f"{files.temporary_area(spark)}/holdfast"
            if checkpoint_dir.startswith("file:") and not re.fullmatch(
                r"local(\[.*\])?", sc.master
            ):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and truncate its lineage.

    Upstream shuffle files are removed immediately; Spark would otherwise keep them until JVM garbage collection.
    """
    get_shared_dir(df.sparkSession)
    df_copy = df.select("*")
    checkpointed_df = df_copy.checkpoint()
    df_copy.rdd.cleanShuffleDependencies()
    return checkpointed_df


@contextmanager
def temporaries() -> Iterator[Store]:
    """Yield a ``materialise`` variant whose checkpoints are deleted on exit and must not be read afterwards."""
    with ExitStack() as cleanup_stack:

        def materialise_temporary(df: DataFrame) -> DataFrame:
            checkpointed_df = materialise(df)
            checkpoint_file = (
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile()
            )
            if checkpoint_file.isDefined():
                fs, path = files.resolve_path(df.sparkSession, checkpoint_file.get())
                cleanup_stack.callback(fs.delete, path, True)
            return checkpointed_df

        yield materialise_temporary


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    rows_each: int = 1,
) -> list[Result]:
    """Run ``job`` on each item concurrently, so that one job's stragglers do not leave the cluster idle.

    If each job holds its own copy of ``rows_each`` rows, concurrency is capped to fit ``CONCURRENT_ROWS`` (minimum 1).
    """
    with ThreadPoolExecutor(
        min(MAX_CONCURRENT_JOBS, CONCURRENT_ROWS // max(rows_each, 1)) or 1
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
