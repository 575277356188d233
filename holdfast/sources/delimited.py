"""Parser for CSV exports in which each file has its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from holdfast.functions.sql import literal, aliased_columns
from holdfast.functions.text import (
    unquote_csv_field,
    parse_csv_field,
    is_bigint,
    is_decimal,
    split_fields,
)
from holdfast.sources.lines import build_file_lookup
from holdfast.sources.records import HAS_INVALID_NUMBER, ParsedExport
from holdfast.workspace import materialise

QUOTE = '"'

# SQL for a file's first non-blank line (an aggregate) and the column names parsed from it.
HEADER_LINE = "min_by(text, if(text IS NULL, NULL, line_no))"
HEADER_NAMES = (
    f"transform({split_fields('header', QUOTE)}, cell -> {unquote_csv_field('cell')})"
)


def parse_csv(lines_df: DataFrame, schema: str | None = None) -> ParsedExport:
    """Parse CSV lines using each file's header, inferring column types from all of that file's valid records.

    Records with the wrong number of fields are rejected as 'field_count'. ``schema`` is a DDL string that
    overrides inference for the columns it names; records that violate it are rejected as 'bad_number'.
    """
    text_sql = "nullif(if(endswith(line_text, '\\r'), left(line_text, length(line_text) - 1), line_text), '')"
    non_empty_df = lines_df.selectExpr(
        "file_name", "line_no", f"{text_sql} AS text"
    ).filter("text IS NOT NULL")
    header_lookup = build_file_lookup(
        non_empty_df.groupBy("file_name")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                last_line="max(line_no)",
                header_line="min(line_no)",
                header=HEADER_LINE,
            )
        )
        .selectExpr("* EXCEPT (header)", f"{HEADER_NAMES} AS names")
        .selectExpr(
            "*",
            f"transform(names, name -> {_declared_type_sql('name', schema)}) AS types",
        )
    )
    bad_number_clause = f"WHEN {HAS_INVALID_NUMBER} THEN 'bad_number'" if schema else ""
    status_sql = f"CASE WHEN size(cells) <> size(names) THEN 'field_count' {bad_number_clause} ELSE 'ok' END"
    records_df = materialise(
        header_lookup.join(non_empty_df)
        .filter("line_no > header_line")
        .selectExpr(
            "*",
            f"transform({split_fields('text', QUOTE)}, cell -> {parse_csv_field('cell')}) AS cells",
        )
        .selectExpr("file_name", "line_no", f"{status_sql} AS status", "cells")
    )

    widest_type_sql = (
        "CASE max(width) WHEN 1 THEN 'bigint' WHEN 2 THEN 'double' ELSE 'string' END"
    )
    inferred_types_df = (
        records_df.filter("status = 'ok'")
        .selectExpr("file_name", "posexplode(cells) AS (place, cell)")
        .filter("cell IS NOT NULL")
        .selectExpr(
            "*",
            f"CASE WHEN {is_bigint('cell')} THEN 1 WHEN {is_decimal('cell')} THEN 2 ELSE 3 END AS width",
        )
        .groupBy("file_name", "place")
        .agg(*aliased_columns(type=widest_type_sql))
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                inferred="map_from_entries(collect_list(struct(place, type)))"
            )
        )
    )
    types_sql = "transform(types, (declared, place) -> coalesce(declared, inferred[place], 'string')) AS types"
    layouts_df = header_lookup.table.join(inferred_types_df, "file_name", "left")
    return ParsedExport(
        materialise(
            layouts_df.selectExpr(
                "file_name", "line_count", "last_line", "names", types_sql
            )
        ),
        records_df,
    )


def unpivot_typed_fields(export: ParsedExport) -> DataFrame:
    """Unpivot valid records to one row per field, with a numeric or text value depending on the column type."""
    return (
        build_file_lookup(export.layouts)
        .join(export.records.filter("status = 'ok'"))
        .selectExpr("*", "posexplode(cells) AS (place, cell)")
        .selectExpr(
            "file_name",
            "line_no",
            "place + 1 AS column_no",
            "get(names, place) AS column_name",
            "get(types, place) AS column_type",
            "if(column_type = 'string', NULL, try_cast(cell AS DOUBLE)) AS number_value",
            "if(column_type = 'string', cell, NULL) AS text_value",
        )
    )


def _declared_type_sql(name_sql: str, schema: str | None) -> str:
    if not schema:
        return "string(NULL)"
    sql_types = {IntegralType: "bigint", NumericType: "double", DataType: "string"}
    when_clauses = (
        f"WHEN {literal(field.name)} THEN '{next(sql_types[base] for base in sql_types if isinstance(field.dataType, base))}'"
        for field in StructType.fromDDL(schema)
    )
    return f"CASE {name_sql} {' '.join(when_clauses)} END"
