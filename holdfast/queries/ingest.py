"""Ingestion queries for raw exports, report files and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.operators.sampling import train_test_split
from holdfast.plans.ingestion import conclude_runs, ingest_arff_leniently, read_metrics
from holdfast.queries.inputs import (
    ACCOUNT,
    DESCRIPTIVE_COLUMNS,
    MONTHLY_VALUE,
    measure_array_sql,
    load_subscribers,
)
from holdfast.sources import arff, delimited, mixed, run_reports, snapshots
from holdfast.sources.records import TypedColumn
from holdfast.sources.stores import SplitStore
from holdfast.sources.tables import load_table
from holdfast.workspace import make_scratch_path, run_concurrently


def _load_export_lines(
    spark: SparkSession, data_dir: str, extension: str = ""
) -> DataFrame:
    return load_table(spark, data_dir, "export_lines", spread=True).filter(
        f"endswith(file_name, '{extension}')"
    )


def arff_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ARFF exports into a typed table and return each record's parse status and main attributes."""
    parsed = arff.parse_arff(_load_export_lines(spark, data_dir, ".arff"))
    column_types = {ACCOUNT: "double", MONTHLY_VALUE: "double", "tariff": "string"}
    output_columns = [
        TypedColumn(name, sql_type, name, (sql_type,))
        for name, sql_type in column_types.items()
    ]
    null_count_sql = "if(status = 'ok', size(cells) - size(array_compact(cells)), NULL) AS null_cells"
    output_folder = make_scratch_path(spark, "arff")
    records, _ = run_concurrently(
        spark,
        lambda: parsed.select(output_columns, null_count_sql),
        lambda: parsed.store(output_folder),
    )
    return records


def arff_lenient_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every value in the ARFF exports as a number where possible, ignoring the declared types."""
    return ingest_arff_leniently(
        spark, _load_export_lines(spark, data_dir), make_scratch_path(spark, "reports")
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into a typed table and return every accepted field with its inferred column type."""
    parsed = delimited.parse_csv(_load_export_lines(spark, data_dir, ".csv"))
    output_folder = make_scratch_path(spark, "csv")
    fields, _ = run_concurrently(
        spark,
        lambda: delimited.unpivot_typed_fields(parsed),
        lambda: parsed.store(output_folder),
    )
    return fields


def mixed_export_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's format, label column, record counts and churn rate."""
    return mixed.export_churn_rates(_load_export_lines(spark, data_dir))


def metrics_report_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all training runs' metrics into a long-format table, recording unreadable reports separately."""
    return read_metrics(
        spark,
        load_table(spark, data_dir, "run_reports"),
        make_scratch_path(spark, "reports"),
    )


def run_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's best model, grade, lift over the baseline and top predictors."""
    return conclude_runs(
        spark,
        load_table(spark, data_dir, "run_reports"),
        make_scratch_path(spark, "reports"),
    )


def unreadable_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training runs with missing or unreadable metrics, with the reason for each."""
    return run_reports.unreadable_runs(load_table(spark, data_dir, "run_reports"))


def split_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a train/test split of the labelled subscribers to a split store and read it back."""
    store = SplitStore(spark, make_scratch_path(spark, "split"))
    split_df = store.load_or_build(
        lambda: train_test_split(filter_labelled(load_subscribers(spark, data_dir)))
    )
    return split_df.selectExpr(
        KEY, "split", *DESCRIPTIVE_COLUMNS, measure_array_sql(split_df), LABEL
    )


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshot feed into the subscribers and return each subscriber's latest record."""
    target = snapshots.BucketedTable(spark, make_scratch_path(spark, "subscribers"))
    merged = snapshots.upsert(
        load_subscribers(spark, data_dir),
        load_table(spark, data_dir, "snapshot_feed"),
        target,
    )
    return merged.selectExpr(
        KEY,
        snapshots.DELIVERY_KEY,
        *DESCRIPTIVE_COLUMNS,
        measure_array_sql(merged),
        LABEL,
    )
