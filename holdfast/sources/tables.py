"""Load customer tables from Parquet, CSV or ARFF."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.functions.sql import quote
from holdfast.operators.columns import (
    KEY,
    LABEL,
    columns_of_kind,
    find_label_column,
    normalise_label,
)
from holdfast.operators.frames import collect_bounded, replace_columns
from holdfast.sources.arff import parse_arff
from holdfast.sources.lines import find_common_folder, read_lines
from holdfast.sources.report_folder import ReportFolder
from holdfast.workspace import materialise

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "arff")
REJECTED_RECORDS = "rejected_records"

# Exceptions raised by Spark and the file system for missing or corrupt input.
READ_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError, KeyError)

_BYTES_WORTH_A_TASK = 256 << 10
_TARGET_BYTES_PER_TASK = 16 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{folder}/{name}.parquet"


def load_table(
    spark: SparkSession,
    folder: str,
    name: str,
    spread: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Load the named Parquet table from a data folder."""
    return read_parquet(spark, table_path(folder, name), spread, reread)


def read_parquet(
    spark: SparkSession, path: str, spread: bool = False, reread: bool = False
) -> DataFrame:
    """Read a Parquet file or folder.

    Use ``spread`` for CPU-intensive jobs: it repartitions tables too small to give every core an input
    split. Larger tables are not shuffled.
    ``reread`` materialises the repartitioned table to avoid repeating the shuffle on every pass.
    """
    df = spark.read.parquet(path)
    if not spread:
        return df
    size_bytes = files.size_in_bytes(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _BYTES_WORTH_A_TASK + 1)
    needs_repartition = (
        num_partitions > 1 and size_bytes < num_cores * _TARGET_BYTES_PER_TASK
    )
    if not needs_repartition:
        return df
    repartitioned_df = df.repartition(
        num_partitions, quote(KEY if KEY in df.columns else df.columns[0])
    )
    return materialise(repartitioned_df) if reread else repartitioned_df


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the extension, falling back to a file's leading bytes or a folder's first file."""
    extension = path.rstrip("/").rpartition(".")[2].lower()
    if extension in FORMATS:
        return extension
    if not files.is_file(spark, path):
        if (first_file := next(files.list_files_recursive(spark, path), None)) is None:
            raise FileNotFoundError(f"There is no data at {path}.")
        return detect_format(spark, first_file)
    leading_bytes = files.read_bytes(spark, path, 1 << 16)
    if leading_bytes.startswith(b"PAR1"):
        return "parquet"
    return "arff" if re.search(rb"(?im)^\s*@relation", leading_bytes) else "csv"


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a common header, inferring the schema unless one is given.

    Spark cannot split files in ``multiLine`` mode, so it is enabled only for files with a line break
    inside a quoted field.
    """
    quote_count_sql = "length(value) - length(replace(value, '\"'))"
    lines_df = spark.read.text(path)
    multiline_files_df = (
        lines_df.filter(f"({quote_count_sql}) % 2 = 1")
        .select("_metadata.file_path")
        .distinct()
    )
    multiline_paths = {
        files.qualify_path(spark, unquote(file))
        for (file,) in collect_bounded(multiline_files_df, "files with line breaks")
    }
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
        "inferSchema": not schema,
    }
    splittable_paths = (
        {files.qualify_path(spark, unquote(file)) for file in lines_df.inputFiles()}
        - multiline_paths
        if multiline_paths
        else None
    )
    if not splittable_paths:
        return spark.read.csv(path, schema, multiLine=bool(multiline_paths), **options)
    splittable_df, multiline_df = (
        spark.read.option("basePath", find_common_folder(spark, [path])).csv(
            sorted(path_group), schema, multiLine=is_multiline, **options
        )
        for path_group, is_multiline in (
            (splittable_paths, False),
            (multiline_paths, True),
        )
    )
    # Cast conflicting types to string unless both are numeric, matching schema inference over all files.
    numeric_columns = set.intersection(
        *(
            set(columns_of_kind(df, "integer", "float"))
            for df in (splittable_df, multiline_df)
        )
    )
    type_mismatches = {
        name for name, _ in set(splittable_df.dtypes) - set(multiline_df.dtypes)
    }
    string_casts = {
        name: f"string({quote(name)})" for name in type_mismatches - numeric_columns
    }
    return replace_columns(splittable_df, string_casts).unionByName(
        replace_columns(multiline_df, string_casts)
    )


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    spread: bool = False,
    reports: ReportFolder | None = None,
) -> DataFrame:
    """Read the table at ``path``, adding a unique ``row_id`` if it has none.

    ARFF records that fail schema validation are dropped and listed in ``reports`` as ``rejected_records``.
    """
    file_format = file_format or detect_format(spark, path)
    if file_format == "arff":
        export = parse_arff(read_lines(spark, path))
        rejected_df = (
            reports.write_table(REJECTED_RECORDS, export.rejected())
            if reports
            else export.rejected()
        )
        if rejected_count := rejected_df.count():
            log.warning(
                "%d records of %s do not fit their header and were left out.",
                rejected_count,
                path,
            )
        return export.typed_table(with_key=True).drop("file_name", "line_no")
    if file_format not in FORMATS:
        raise ValueError(f"The format must be one of {FORMATS}, not {file_format!r}.")
    df = (
        read_csv(spark, path)
        if file_format == "csv"
        else read_parquet(spark, path, spread)
    )
    if KEY in df.columns:
        return df
    return materialise(df.selectExpr(f"monotonically_increasing_id() AS {KEY}", "*"))


def load_first_readable(
    paths: str | Sequence[str], loader: Callable[[str], DataFrame]
) -> DataFrame:
    """Try ``loader`` on each candidate path in order and return the first successful result."""
    failures = []
    for path in [paths] if isinstance(paths, str) else paths:
        try:
            return loader(path)
        except READ_ERRORS as error:
            failures.append(f"{path}: {error}".splitlines()[0])
    raise FileNotFoundError(
        "No candidate path could be loaded.\n" + "\n".join(failures)
    )


def load_customers(
    spark: SparkSession,
    paths: str | Sequence[str],
    label: str | None = None,
    spread: bool = False,
    reports: ReportFolder | None = None,
) -> DataFrame:
    """Load a customer table with the ``row_id`` key and integer ``churn`` label that all jobs expect."""
    df = load_first_readable(
        paths, lambda path: read_table(spark, path, spread=spread, reports=reports)
    )
    label = find_label_column(df.columns, label)
    if label.lower() != LABEL:
        df = df.drop(LABEL)
    return normalise_label(df.withColumnRenamed(label, LABEL), LABEL)
