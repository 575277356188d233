"""Sources, sinks and deduplication shared by the streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast import files
from holdfast.sources.snapshots import VersionedTable

FILES_PER_BATCH = 1_000


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the given schema.

    A backlog is processed in micro-batches of bounded size, with a checkpoint after each.
    """
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so bracket the last character to form a glob.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_within_batches(
    stream: DataFrame, keys: Sequence[str], newest_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key within each Arrow batch: the latest by ``newest_by``, or an arbitrary row if omitted.

    Stateful operators have no map-side combine, so without this all duplicates of a hot key would reach one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = (
                batch.sort_by([(name, "ascending") for name in newest_by])
                if newest_by
                else batch
            )
            indexed = pa.table(ordered.select(list(keys))).append_column(
                "place", pa.array(np.arange(len(ordered)))
            )
            last_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("place", "max")]
            )
            yield ordered.take(last_indices["place_max"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates however late they arrive. There is no watermark, so the state retains every key ever seen."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


@dataclass(frozen=True)
class StreamFolder:
    """The checkpoint and output location of one streaming job.

    With a trigger ``interval`` such as '1 minute', the job runs until it is stopped. Without one, it processes
    the available data and exits, to be restarted by a scheduler.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    def current(self) -> DataFrame:
        """Read the latest result published by ``keep_current``."""
        result = VersionedTable(self.spark, f"{self.path}/current").read()
        if result is None:
            raise FileNotFoundError(
                f"The job in {self.path} has no result, as no input has arrived yet."
            )
        return result

    def appended(self) -> DataFrame:
        """Read all rows written by ``append``."""
        return self.spark.read.parquet(f"{self.path}/rows")

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Start appending the stream to Parquet. The file sink's log makes each batch visible exactly once."""
        return self._start(
            stream.writeStream.format("parquet").option("path", f"{self.path}/rows")
        )

    def keep_current(
        self,
        stream: DataFrame,
        output_mode: str,
        merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
    ) -> StreamingQuery:
        """Start publishing ``merge_fn(batch_df, previous_df)`` as a new table version after each micro-batch.

        The batch ID is the version number, so replaying a batch after a restart is idempotent.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = VersionedTable(batch_df.sparkSession, f"{self.path}/current")
            if batch_id in table.versions():
                # Stateful operators commit their state only if the batch is consumed.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                table.publish(merge_fn(batch_df, table.read(before=batch_id)), batch_id)

        return self._start(
            stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )
