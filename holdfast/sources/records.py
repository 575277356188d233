"""Format-independent validation, type casting and persistence of parsed exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, quote
from holdfast.functions.text import is_bigint, is_decimal
from holdfast.operators.columns import KEY
from holdfast.operators.frames import collect_bounded
from holdfast.operators.ordering import with_running_totals
from holdfast.sources.lines import build_file_lookup
from holdfast.sources.report_folder import ReportFolder
from holdfast.workspace import run_concurrently

MAX_COLUMNS = 5_000
TEXT_SUFFIX = "_text"

# True if any non-null field in a record is invalid for its column's numeric type.
HAS_INVALID_NUMBER = (
    "array_contains(zip_with(cells, types, (cell, type) -> cell IS NOT NULL AND CASE type"
    f" WHEN 'double' THEN NOT {is_decimal('cell')} WHEN 'bigint' THEN NOT {is_bigint('cell')} ELSE false END), true)"
)


@dataclass(frozen=True)
class TypedColumn:
    """An output column, populated from input columns named ``source`` whose type is in ``accepted``."""

    name: str
    sql_type: str
    source: str
    accepted: tuple[str, ...]


@dataclass(frozen=True)
class ParsedExport:
    """``layouts`` has ``(file_name, line_count, last_line, names, types)``; each type is bigint, double or string.

    ``records`` has ``(file_name, line_no, status, cells)``; ``status`` is 'ok' or the rejection reason.
    """

    layouts: DataFrame
    records: DataFrame

    def columns(self) -> list[TypedColumn]:
        """Merge the schemas of all files by column name.

        A column that is numeric in some files and text in others becomes two columns, with a suffix on
        the text one, so that every value keeps its type.
        """
        grouped_columns = self.layouts.selectExpr(
            "posexplode(arrays_zip(names, types))"
        ).groupBy("col.names", "col.types")
        types_by_name: dict[str, set[str]] = {}
        for name, sql_type, _ in sorted(
            collect_bounded(grouped_columns.max("pos"), "columns", MAX_COLUMNS),
            key=lambda row: (row[2], row[0]),
        ):
            types_by_name.setdefault(name, set()).add(sql_type)

        columns: dict[str, TypedColumn] = {}

        def add_column(
            name: str, sql_type: str, source_name: str, accepted_types: tuple[str, ...]
        ) -> None:
            while not name or name.lower() in (
                *columns,
                "file_name",
                "line_no",
                "status",
            ):
                name += "_"
            columns[name.lower()] = TypedColumn(
                name, sql_type, source_name, accepted_types
            )

        for name, types in types_by_name.items():
            if types != {"string"}:
                add_column(
                    name,
                    "double" if "double" in types else "bigint",
                    name,
                    ("bigint", "double"),
                )
            if "string" in types:
                add_column(
                    name if types == {"string"} else name + TEXT_SUFFIX,
                    "string",
                    name,
                    ("string",),
                )
        return list(columns.values())

    def select(self, columns: list[TypedColumn], *extra_exprs: str) -> DataFrame:
        """Select each record's file name, line number and status, plus ``extra_exprs`` and the typed columns.

        A typed column is null for rejected records and for files that do not have it.
        """
        position_exprs = (
            f"int(array_position(zip_with(names, types, (name, type) -> name = {literal(column.source)}"
            f" AND array_contains({literal(column.accepted)}, type)), true)) - 1"
            for column in columns
        )
        positions_sql = (
            f"CAST(array({', '.join(position_exprs)}) AS ARRAY<INT>) AS slots"
        )
        value_exprs = (
            f"try_cast(if(status = 'ok', get(cells, get(slots, {index})), NULL) AS {column.sql_type})"
            f" AS {quote(column.name)}"
            for index, column in enumerate(columns)
        )
        joined_df = build_file_lookup(
            self.layouts.selectExpr("* EXCEPT (names, types)", positions_sql)
        ).join(self.records)
        return joined_df.selectExpr(
            "file_name", "line_no", "status", *extra_exprs, *value_exprs
        )

    def typed_table(
        self, columns: list[TypedColumn] | None = None, with_key: bool = False
    ) -> DataFrame:
        """Return valid records with ``columns`` (all by default); ``with_key`` adds a unique ``row_id`` if missing."""
        columns = self.columns() if columns is None else columns
        export, extra_exprs = self, []
        if with_key and all(column.name != KEY for column in columns):
            export = ParsedExport(
                with_running_totals(
                    self.layouts, [], ["file_name"], lines_through="last_line"
                ),
                self.records,
            )
            extra_exprs = [f"lines_through - last_line + line_no AS {KEY}"]
        return (
            export.select(columns, *extra_exprs).filter("status = 'ok'").drop("status")
        )

    def rejected(self) -> DataFrame:
        """Return the file name, line number and rejection reason of each invalid record."""
        return self.records.filter("status <> 'ok'").selectExpr(
            "file_name", "line_no", "status AS reason"
        )

    def store(self, folder: str) -> DataFrame:
        """Write valid records to ``records`` and rejection details to ``rejected``, and return the valid records."""
        output = ReportFolder(self.records.sparkSession, folder)
        stored_df, _ = run_concurrently(
            output.spark,
            lambda: output.write_table("records", self.typed_table()),
            lambda: output.write_table("rejected", self.rejected()),
        )
        return stored_df
