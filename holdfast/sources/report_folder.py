"""Output folder for the results of a run."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.operators.frames import collect_bounded

_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}


@dataclass(frozen=True)
class ReportFolder:
    """Writes summaries atomically as single files, and row-level results as tables."""

    spark: SparkSession
    path: str

    def write_table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a DataFrame of any size in parallel, overwriting existing output, and read it back."""
        options = _FORMAT_OPTIONS.get(file_format, {})
        df.write.save(f"{self.path}/{name}", file_format, mode="overwrite", **options)
        return self.spark.read.load(
            f"{self.path}/{name}", file_format, df.schema, **options
        )

    def write_summary(self, name: str, df: DataFrame) -> None:
        """Collect a bounded-size result to the driver and write it to ``name.csv``, preserving row order."""
        self.write_csv(
            name, df.columns, collect_bounded(df, f"lines in the summary {name}")
        )

    def write_csv(
        self, name: str, header: Sequence[str], rows: Iterable[Sequence]
    ) -> None:
        """Write the header and rows to ``name.csv``."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
        files.write_text(self.spark, f"{self.path}/{name}.csv", buffer.getvalue())

    def write_json(self, name: str, content: object) -> None:
        """Write ``content`` to ``name.json``."""
        files.write_text(
            self.spark,
            f"{self.path}/{name}.json",
            json.dumps(content, indent=2, ensure_ascii=False),
        )

    def read_json(self, name: str) -> dict | list | None:
        """Return the parsed content of ``name.json``, or None if the file does not exist."""
        path = f"{self.path}/{name}.json"
        return (
            json.loads(files.read_bytes(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )
