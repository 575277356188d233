"""Jobs that ingest raw exports, report files and snapshot feeds into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import run_reports
from holdfast.sources.arff import parse_arff, parse_arff_leniently
from holdfast.sources.delimited import parse_csv
from holdfast.sources.lines import read_lines
from holdfast.sources.report_folder import ReportFolder
from holdfast.sources.snapshots import BucketedTable, upsert
from holdfast.workspace import run_concurrently


def ingest_arff(
    spark: SparkSession, export_folder: str, output_folder: str
) -> DataFrame:
    """Ingest a folder of ARFF files into one typed table, and write the rejected records alongside it."""
    return parse_arff(read_lines(spark, export_folder)).store(output_folder)


def ingest_csv(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    schema: str | None = None,
) -> DataFrame:
    """Ingest a folder of CSV files into one typed table, and write the rejected records alongside it.

    ``schema`` is a DDL string that sets the types of the columns it names; other column types are inferred.
    """
    return parse_csv(read_lines(spark, export_folder), schema).store(output_folder)


def ingest_arff_leniently(
    spark: SparkSession, exports: str | DataFrame, report_folder: str
) -> DataFrame:
    """Parse ARFF values without enforcing their declared types, and report the rejected lines per file.

    ``exports`` is a folder path or a DataFrame of file lines.
    """
    parsed = parse_arff_leniently(
        read_lines(spark, exports) if isinstance(exports, str) else exports
    )
    ReportFolder(spark, report_folder).write_table("rejected_lines", parsed.rejections)
    return parsed.cells


def read_metrics(
    spark: SparkSession, runs: str | DataFrame, report_folder: str
) -> DataFrame:
    """Read metric reports into a long-format table, and report the runs with unreadable metrics.

    ``runs`` is a folder with one JSON report per run, or a DataFrame of report files.
    """
    reports = (
        run_reports.read_metric_files(spark, runs) if isinstance(runs, str) else runs
    )
    ReportFolder(spark, report_folder).write_table(
        "unreadable_runs", run_reports.unreadable_runs(reports)
    )
    return run_reports.metric_values(reports)


def conclude_runs(
    spark: SparkSession, runs: str | DataFrame, report_folder: str
) -> DataFrame:
    """Write a summary of each training run, and report the runs with unreadable metrics.

    ``runs`` is the parent folder of the per-run report folders, or a DataFrame of report files.
    """
    reports = (
        run_reports.read_report_folders(spark, runs) if isinstance(runs, str) else runs
    )
    folder = ReportFolder(spark, report_folder)
    conclusions, _ = run_concurrently(
        spark,
        lambda: folder.write_table("conclusions", run_reports.conclusions(reports)),
        lambda: folder.write_table(
            "unreadable_runs", run_reports.unreadable_runs(reports)
        ),
    )
    return conclusions


def merge_feed(
    spark: SparkSession, data_path: str, feed_path: str, table_folder: str
) -> DataFrame:
    """Upsert a batch of snapshots into the table in ``table_folder``, which is initialised from ``data_path``."""
    return upsert(
        spark.read.parquet(data_path),
        spark.read.parquet(feed_path),
        BucketedTable(spark, table_folder),
    )
