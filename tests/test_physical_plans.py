"""Test physical plan properties that determine query performance on large tables."""

from __future__ import annotations

import re

import pytest

from holdfast.cli import QUERIES
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "metrics_report_read",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name, most_columns",
    [("business_impact", 3), ("confusion_metrics", 3), ("class_density", 9)],
)
def test_scans_prune_unused_columns(spark, small_dir, name, most_columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(QUERIES[name](spark, small_dir))
    )
    assert max(len(schema.split(",")) for schema in schemas) == most_columns


def test_roc_cumulative_sums_reuse_range_partitions_without_extra_shuffle(
    spark, small_dir
):
    assert ") Exchange" not in get_physical_plan(
        QUERIES["roc_points"](spark, small_dir)
    )


def test_label_and_score_filters_are_pushed_down(spark, small_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: (.*)",
            get_physical_plan(QUERIES["confusion_metrics"](spark, small_dir)),
        )
    )
    assert (
        "In(churn, [0,1])" in pushed_filters
        and "LessThanOrEqual(probability,1.0)" in pushed_filters
    )
