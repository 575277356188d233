"""Tests for train/test splits, stratified folds, row sampling and bootstrap resampling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from holdfast.operators.sampling import (
    bootstrap_rates,
    sample_rows,
    stratified_folds,
    train_test_split,
)
from tests.builders import column, frame


def make_churn_labels_df(spark, retained: int, churned: int):
    return frame(spark, churn=[0] * retained + [1] * churned + [None, 2])


@pytest.mark.parametrize("retained, churned", [(80, 20), (787, 214), (3, 1), (6, 0)])
def test_split_sizes_follow_largest_remainder_allocation(spark, retained, churned):
    split_pdf = train_test_split(
        make_churn_labels_df(spark, retained, churned)
    ).toPandas()
    expected_size = math.ceil((retained + churned) / 5)
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert len(test_pdf) == expected_size
    assert (
        abs(test_pdf.churn.sum() - expected_size * churned / (retained + churned))
        <= 0.5
    )
    assert list(split_pdf.split.isna()) == list(~split_pdf.churn.isin([0, 1]))


def test_split_depends_only_on_data_and_seed(spark):
    df = make_churn_labels_df(spark, 400, 100)
    assignments = column(train_test_split(df), "split")
    assert np.array_equal(
        assignments, column(train_test_split(df.repartition(7)), "split")
    )
    assert not np.array_equal(
        assignments, column(train_test_split(df, seed=1), "split")
    )
    assert 0.3 < np.flatnonzero(assignments[:400] == "test").mean() / 400 < 0.7


def test_unstratified_split_supports_custom_test_fraction(spark):
    split_df = train_test_split(
        make_churn_labels_df(spark, 90, 10), test_share=0.07, stratified=False
    )
    assert split_df.where("split = 'test'").count() == 7
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_test_split(make_churn_labels_df(spark, 9, 1), test_share=1.0)


@pytest.mark.parametrize("retained, churned", [(403, 104), (4, 4), (2, 1)])
def test_fold_sizes_differ_by_at_most_one(spark, retained, churned):
    folds_pdf = (
        stratified_folds(make_churn_labels_df(spark, retained, churned))
        .toPandas()
        .dropna()
    )
    sizes = pd.crosstab(folds_pdf.churn, folds_pdf.fold).reindex(
        columns=range(5), fill_value=0
    )
    assert sizes.to_numpy().sum() == retained + churned
    assert np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    assert np.ptp(sizes.sum().to_numpy()) <= 1


@pytest.mark.parametrize("size, expected", [(0, 0), (1, 1), (50, 50), (500, 202)])
def test_sample_has_requested_size_capped_at_row_count(spark, size, expected):
    assert (
        sample_rows(make_churn_labels_df(spark, 150, 50), size).distinct().count()
        == expected
    )


def test_bootstrap_rates_match_theoretical_distribution(spark):
    df = make_churn_labels_df(spark, 800, 200)
    resamples = bootstrap_rates(df).toPandas().set_index("replicate").sort_index()
    standard_error = math.sqrt(0.2 * 0.8 / 1000)
    assert list(resamples.index) == list(range(1, 1001))
    assert resamples.churn_rate.mean() == pytest.approx(0.2, abs=0.2 * standard_error)
    assert resamples.churn_rate.std() == pytest.approx(standard_error, rel=0.15)
    assert resamples.distinct_rows.mean() == pytest.approx(632, abs=10)
    assert resamples.equals(
        bootstrap_rates(df.repartition(3))
        .toPandas()
        .set_index("replicate")
        .sort_index()
    )
