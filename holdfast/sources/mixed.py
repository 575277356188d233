"""Per-file churn rates for exports of mixed or unknown format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.functions.labels import parse_label
from holdfast.functions.sql import finite_or_null, literal, aliased_columns, quote
from holdfast.functions.text import (
    parse_arff_field,
    parse_csv_field,
    decimal_or_null,
    split_fields,
    trim_whitespace,
)
from holdfast.operators.columns import column_kinds, find_label_column
from holdfast.operators.frames import create_local_df, union_all
from holdfast.sources import arff, delimited
from holdfast.sources.lines import (
    LABEL_POSITION,
    build_file_lookup,
    find_common_folder,
    relative_path_sql,
    read_lines,
    trim_lines,
)
from holdfast.sources.tables import detect_format, load_first_readable
from holdfast.workspace import map_concurrently

_FILE_COLUMNS = ("file_name", "file_format", "target_column")


def export_churn_rates(lines_df: DataFrame) -> DataFrame:
    """Return each file's format, label column, valid and rejected record counts, and churn rate.

    The format comes from the extension. Without a recognised one, a file is ARFF if it declares a ``@relation``.
    """
    trimmed_df = trim_lines(lines_df)
    is_arff = "endswith(file_name, '.arff') OR (has_relation AND NOT endswith(file_name, '.csv'))"
    layout_lookup = build_file_lookup(
        arff.extract_headers(
            trimmed_df,
            has_relation="count_if(lower(left(text, 9)) = '@relation') > 0",
            header_line="min(if(text IS NULL, NULL, line_no))",
            header=delimited.HEADER_LINE,
        )
        .selectExpr("*", f"{is_arff} AS is_arff")
        .selectExpr(
            "*",
            f"if(is_arff, {arff.ATTRIBUTE_NAME_TOKENS}, {delimited.HEADER_NAMES}) AS names",
        )
        .selectExpr(
            "* EXCEPT (declared, header, names)",
            "size(names) AS width",
            f"{LABEL_POSITION} - 1 AS target_place",
            "if(is_arff, 'arff', 'csv') AS file_format",
            "get(names, target_place) AS target_column",
        )
    )
    cells_sql = f"if(is_arff, {split_fields('text', arff.QUOTE)}, {split_fields('text', delimited.QUOTE)})"
    records_df = (
        layout_lookup.join(trimmed_df.filter("text IS NOT NULL"))
        .filter(f"if(is_arff, {arff.IS_RECORD}, line_no > header_line)")
        .selectExpr("*", f"{cells_sql} AS cells")
        .selectExpr("*", f"{trim_whitespace('get(cells, target_place)')} AS cell")
        .selectExpr(
            "*",
            f"if(is_arff, {parse_arff_field('cell')}, {parse_csv_field('cell')}) AS target",
        )
        .selectExpr(*_FILE_COLUMNS, "size(cells) = width AS is_whole", "target")
    )
    return _aggregate_churn_rates(records_df, layout_lookup.table)


def folder_churn_rates(spark: SparkSession, exports: str | Sequence[str]) -> DataFrame:
    """Return the format, label column and churn rate of each ARFF, CSV and Parquet file in a folder.

    ``exports`` may also be a single file, or a list of candidate paths from which the first readable one is used.
    """
    return load_first_readable(
        exports, lambda path: _churn_rates_from_path(spark, path)
    )


def _churn_rates_from_path(spark: SparkSession, input_path: str) -> DataFrame:
    paths = list(files.list_files_recursive(spark, input_path))
    folder = find_common_folder(spark, [input_path])
    if not paths:
        raise FileNotFoundError("There are no export files.")
    parquet_paths = {path for path in paths if detect_format(spark, path) == "parquet"}
    text_paths = [path for path in paths if path not in parquet_paths]
    text_rate_dfs = (
        [export_churn_rates(read_lines(spark, text_paths, folder))]
        if text_paths
        else []
    )

    paths_by_schema: dict[str, list[str]] = {}
    schemas = map_concurrently(
        spark,
        lambda path: spark.read.parquet(path).schema.json(),
        sorted(parquet_paths),
    )
    for path, schema in zip(sorted(parquet_paths), schemas):
        paths_by_schema.setdefault(schema, []).append(path)
    return union_all(
        text_rate_dfs
        + [
            _churn_rates_from_parquet(spark, path_group, folder)
            for path_group in paths_by_schema.values()
        ]
    )


def _churn_rates_from_parquet(
    spark: SparkSession, paths: list[str], folder: str
) -> DataFrame:
    df = spark.read.parquet(*paths)
    label = find_label_column(df.columns)
    target_sql = (
        finite_or_null(quote(label))
        if column_kinds(df)[label] == "float"
        else quote(label)
    )
    records_df = df.selectExpr(
        f"{relative_path_sql(folder)} AS file_name",
        "'parquet' AS file_format",
        f"{literal(label)} AS target_column",
        "true AS is_whole",
        f"string({target_sql}) AS target",
    )
    file_rows = [(path.removeprefix(folder), "parquet", label) for path in paths]
    return _aggregate_churn_rates(
        records_df,
        create_local_df(
            spark, file_rows, ", ".join(f"{name} string" for name in _FILE_COLUMNS)
        ),
    )


def _aggregate_churn_rates(records_df: DataFrame, all_files_df: DataFrame) -> DataFrame:
    """Compute each file's mean label, or the fraction of records labelled as churn if any label is non-numeric."""
    text_label_rate_sql = (
        f"try_divide(count_if({parse_label('target')} = 1), count_if(is_whole))"
    )
    return (
        records_df.selectExpr(
            *_FILE_COLUMNS, "is_whole", "if(is_whole, target, NULL) AS target"
        )
        .unionByName(all_files_df.select(*_FILE_COLUMNS), allowMissingColumns=True)
        .selectExpr("*", f"{decimal_or_null('target')} AS number")
        .groupBy(*_FILE_COLUMNS)
        .agg(
            *aliased_columns(
                record_count="count_if(is_whole)",
                rejected_count="count_if(NOT is_whole)",
                churn_rate=f"if(count(number) = count(target), avg(number), {text_label_rate_sql})",
            )
        )
    )
