"""Strict and lenient parsers for ARFF exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns
from holdfast.functions.text import (
    unquote_arff_field,
    parse_arff_field,
    decimal_or_null,
    split_fields,
    trim_whitespace,
)
from holdfast.operators.columns import VALUE_COLUMN, FALLBACK_VALUE_COLUMN
from holdfast.sources.lines import build_file_lookup, trim_lines
from holdfast.sources.records import HAS_INVALID_NUMBER, ParsedExport
from holdfast.workspace import materialise

# Attribute types that ARFF defines as numeric.
NUMERIC_TYPES = ("numeric", "real", "integer")

QUOTE = "'"

_ATTRIBUTE_PATTERN = literal(r"(?i)\A@attribute\s")
_SECOND_TOKEN_PATTERN = literal(r"\A\S++\s++(\S++)")
_NAME_AND_TYPE_PATTERN = literal(r"(?s)\A\S++\s++('[^']*+'|\S++)\s*+(.*)")

ATTRIBUTE_NAME_TOKENS = (
    f"transform(declared, line -> regexp_extract(line, {_SECOND_TOKEN_PATTERN}))"
)
IS_RECORD = "line_no > data_line AND NOT startswith(text, '%')"


def parse_arff(lines_df: DataFrame) -> ParsedExport:
    """Parse ARFF lines and validate each record against its file's declared schema.

    The rejection reason is the first failed check: 'field_count', 'bad_number', then 'bad_nominal'.
    """
    trimmed_df = trim_lines(lines_df)
    nominals_sql = f"transform({split_fields('substring(kind, 2, length(kind) - 2)', QUOTE)}, value -> {unquote_arff_field('value')})"
    layout_lookup = build_file_lookup(
        extract_headers(trimmed_df)
        .selectExpr(
            "*",
            f"transform(declared, line -> regexp_extract(line, {_NAME_AND_TYPE_PATTERN}, 2)) AS kinds",
        )
        .selectExpr(
            "* EXCEPT (declared, kinds)",
            f"transform(declared, line -> {unquote_arff_field(f'regexp_extract(line, {_NAME_AND_TYPE_PATTERN})')}) AS names",
            f"transform(kinds, kind -> if(lower(kind) IN {NUMERIC_TYPES}, 'double', 'string')) AS types",
            f"transform(kinds, kind -> if(kind LIKE '{{%}}', {nominals_sql}, NULL)) AS nominals",
        )
    )
    has_bad_nominal = "array_contains(zip_with(cells, nominals, (cell, listed) -> array_contains(listed, cell)), false)"
    status_sql = (
        f"CASE WHEN size(cells) <> size(types) THEN 'field_count' WHEN {HAS_INVALID_NUMBER} THEN 'bad_number'"
        f" WHEN {has_bad_nominal} THEN 'bad_nominal' ELSE 'ok' END"
    )
    records_df = (
        layout_lookup.join(trimmed_df)
        .filter(IS_RECORD)
        .selectExpr(
            "*",
            f"transform({split_fields('text', QUOTE)}, cell -> {parse_arff_field('cell')}) AS cells",
        )
        .selectExpr("file_name", "line_no", f"{status_sql} AS status", "cells")
    )
    return ParsedExport(
        layout_lookup.table.drop("data_line", "nominals"), materialise(records_df)
    )


@dataclass(frozen=True)
class LenientExport:
    """``cells`` has one row per accepted line and column; ``rejections`` counts rejected lines per file."""

    cells: DataFrame
    rejections: DataFrame


def parse_arff_leniently(
    lines_df: DataFrame,
    value_column: str = VALUE_COLUMN,
    fallback_column: str = FALLBACK_VALUE_COLUMN,
) -> LenientExport:
    """Parse every file that has a data section, using its attribute names but ignoring the declared types.

    Lines are split on every comma. Short records are padded, long ones rejected, and fields cast to numbers
    where possible. If a file has ``fallback_column`` but no ``value_column``, it is copied to ``value_column``.
    """
    trimmed_df = trim_lines(lines_df)
    fallback_position_sql = f"if(array_contains(names, {literal(value_column)}), 0, int(array_position(names, {literal(fallback_column)})))"
    layout_lookup = build_file_lookup(
        extract_headers(trimmed_df)
        .filter("data_line IS NOT NULL")
        .selectExpr("* EXCEPT (declared)", f"{ATTRIBUTE_NAME_TOKENS} AS names")
        .selectExpr("*", f"{fallback_position_sql} AS copied_place")
    )
    records_df = (
        layout_lookup.join(trimmed_df)
        .filter(IS_RECORD)
        .selectExpr("*", "split(text, ',') AS cells")
    )
    all_names_sql = (
        f"if(copied_place > 0, array_append(names, {literal(value_column)}), names)"
    )
    cell_sql = trim_whitespace(
        "get(cells, if(place < size(names), place, copied_place - 1))"
    )
    cells_df = (
        records_df.filter("size(cells) <= size(names)")
        .selectExpr("*", f"posexplode({all_names_sql}) AS (place, column_name)")
        .selectExpr(
            "file_name",
            "line_no",
            "place + 1 AS column_no",
            "column_name",
            f"{cell_sql} AS cell",
        )
        .selectExpr("*", f"{decimal_or_null('cell')} AS number_value")
        .selectExpr(
            "* EXCEPT (cell)",
            "if(number_value IS NULL AND cell <> '?', cell, NULL) AS text_value",
        )
    )
    rejections_df = (
        records_df.selectExpr("file_name", "size(cells) > size(names) AS is_rejected")
        .unionByName(
            layout_lookup.table.selectExpr("file_name", "false AS is_rejected")
        )
        .groupBy("file_name")
        .agg(*aliased_columns(rejected_lines="count_if(is_rejected)"))
    )
    return LenientExport(cells_df, rejections_df)


def extract_headers(trimmed_df: DataFrame, **aggregates: str) -> DataFrame:
    """Return each file's line counts, ``data_line``, extra ``aggregates`` and attribute declarations.

    Declarations after ``data_line`` are filtered out before aggregation, so the data section cannot inflate the list.
    """
    file_stats_lookup = build_file_lookup(
        trimmed_df.groupBy("file_name").agg(
            *aliased_columns(
                line_count="count(*)",
                last_line="max(line_no)",
                data_line="min(if(lower(text) = '@data', line_no, NULL))",
                **aggregates,
            )
        )
    )
    declarations_df = (
        file_stats_lookup.join(
            trimmed_df.filter(
                f"startswith(text, '@') AND text RLIKE {_ATTRIBUTE_PATTERN}"
            )
        )
        .filter("data_line IS NULL OR line_no < data_line")
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                listed="array_sort(collect_list(struct(line_no, text))).text"
            )
        )
    )
    joined_df = file_stats_lookup.table.join(declarations_df, "file_name", "left")
    return joined_df.selectExpr(
        "* EXCEPT (listed)", "coalesce(listed, array()) AS declared"
    )
