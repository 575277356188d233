"""Input table loaders and helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import array, quote
from holdfast.operators.columns import measure_columns
from holdfast.sources.report_folder import ReportFolder
from holdfast.sources.tables import load_table
from holdfast.workspace import make_scratch_path

SUBSCRIBERS = "subscribers"
ACCOUNT = "user_account_id"
SERIAL = "sim_serial"
MONTHLY_VALUE = "user_spendings"
CATEGORY_COLUMNS = ("tariff", "sales_area", "auto_reload")

# Subscriber columns other than the key, measures and label.
DESCRIPTIVE_COLUMNS = (
    ACCOUNT,
    SERIAL,
    *CATEGORY_COLUMNS,
    "customer_note",
    "created_at",
)


def load_subscribers(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the subscribers table: one month of usage and the subsequent churn label per SIM line."""
    return load_table(spark, data_dir, SUBSCRIBERS, spread)


def load_subscribers_and_measures(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, list[str]]:
    """Return the subscribers table and the sorted names of its usage measure columns."""
    subscribers_df = load_subscribers(spark, data_dir, spread)
    return subscribers_df, measure_columns(subscribers_df)


def measure_array_sql(df: DataFrame) -> str:
    """Return SQL for a ``measures`` array column holding all measures, ordered by column name."""
    return f"{array(map(quote, measure_columns(df)))} AS measures"


def create_report_folder(spark: SparkSession) -> ReportFolder:
    """Create an empty report folder at a scratch path."""
    return ReportFolder(spark, make_scratch_path(spark, "reports"))
