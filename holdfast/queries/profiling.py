"""Profiling, data quality and churn factor queries for the subscribers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.features.cleaning import fit_cleaner
from holdfast.operators import (
    churn_factors,
    columns,
    correlation,
    kendall,
    profiling,
    quality,
    revenue,
)
from holdfast.operators.columns import LABEL, filter_labelled
from holdfast.queries.inputs import (
    CATEGORY_COLUMNS,
    load_subscribers,
    load_subscribers_and_measures,
)
from holdfast.sources.snapshots import DELIVERY_KEY
from holdfast.sources.tables import load_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of table size, column counts by type and missing values."""
    return profiling.table_profile(load_subscribers(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as key, label, feature, identifier or date, and count its missing values."""
    return columns.column_roles(load_subscribers(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column and rare measure values that may be null sentinels."""
    return quality.quality_report(*load_subscribers_and_measures(spark, data_dir))


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, IQR fences and outlier counts for each measure."""
    return quality.outlier_profile(*load_subscribers_and_measures(spark, data_dir))


def capped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each measure that cleaning clips to the lower and upper IQR fences."""
    subscribers_df = load_subscribers(spark, data_dir)
    return fit_cleaner(subscribers_df).capped_counts(subscribers_df)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's range, mean, median, standard deviation, skewness and kurtosis."""
    return profiling.numeric_summary(*load_subscribers_and_measures(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for every numeric column in a single scan."""
    subscribers_df = load_subscribers(spark, data_dir, spread=True)
    return profiling.approximate_profile(
        subscribers_df, columns.numeric_columns(subscribers_df)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each measure."""
    return profiling.histograms(*load_subscribers_and_measures(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure."""
    return profiling.box_summary(*load_subscribers_and_measures(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churned and retained subscriber counts, the churn rate and the class imbalance ratio."""
    return churn_factors.class_balance(load_subscribers(spark, data_dir))


def feed_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of deduplicated feed deliveries, with text labels normalised to 0 and 1."""
    deliveries_df = (
        load_table(spark, data_dir, "snapshot_feed")
        .select(DELIVERY_KEY, LABEL)
        .distinct()
    )
    return churn_factors.class_balance(columns.normalise_label(deliveries_df, LABEL))


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tariffs, sales areas and auto-reload settings by churn rate within each column."""
    return churn_factors.ranked_categories(
        load_subscribers(spark, data_dir), CATEGORY_COLUMNS
    )


def churn_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per quartile and quintile of each measure."""
    return churn_factors.rate_by_quantile(
        *load_subscribers_and_measures(spark, data_dir)
    )


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by absolute correlation with churn."""
    return churn_factors.label_correlations(
        *load_subscribers_and_measures(spark, data_dir)
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class density histograms for the eight measures most correlated with churn."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    return churn_factors.class_histograms(
        subscribers_df, churn_factors.most_correlated(subscribers_df, measures)
    )


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class kernel density estimates for the eight measures most correlated with churn."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    return churn_factors.class_density(
        subscribers_df, churn_factors.most_correlated(subscribers_df, measures)
    )


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual revenue lost to churn and retention ROI, overall and per tariff."""
    customer_value_df = columns.with_value_column(load_subscribers(spark, data_dir))
    return revenue.business_impact(customer_value_df, columns.VALUE_COLUMN, by="tariff")


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the measures and churn, using pairwise-complete rows."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    return correlation.pearson_matrix(subscribers_df, [*measures, LABEL])


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations among the measures and churn, using labelled rows."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    return correlation.spearman_matrix(
        filter_labelled(subscribers_df), [*measures, LABEL]
    )


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kendall's tau-b among the account measures and churn, using labelled rows."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    return kendall.kendall_matrix(
        filter_labelled(subscribers_df),
        [LABEL, *(name for name in measures if name.startswith("user_"))],
    )
