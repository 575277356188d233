"""Test column roles, label handling, the value column fallback and imputation."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from holdfast.features.imputation import fit_imputer
from holdfast.operators.columns import (
    column_roles,
    find_label_column,
    normalise_label,
    with_value_column,
)
from tests.builders import column, frame


def test_find_label_column_prefers_explicit_name_then_churn_match_then_last_column():
    assert find_label_column(["a", "Is_Churned", "churn", "z"]) == "Is_Churned"
    assert find_label_column(["a", "has_left"]) == "has_left"
    assert find_label_column(["a", "churn"], "a") == "a"
    with pytest.raises(ValueError, match="no label column"):
        find_label_column(["a"], "b")


def test_labels_of_any_type_are_normalised_to_integers(spark):
    df = frame(
        spark,
        text=["Yes", "YES", "1", "no", None],
        number=[1.0, 0.0, nan, 0.5, None],
        flag=[True, False, True, False, None],
    )
    assert list(column(normalise_label(df, "text"), "text")) == [1, 0, 1, 0, None]
    assert list(column(normalise_label(df, "number"), "number")) == [
        1,
        0,
        None,
        None,
        None,
    ]
    assert list(column(normalise_label(df, "flag"), "flag")) == [1, 0, 1, 0, None]


def test_missing_monthly_charges_column_falls_back_to_user_spendings(spark):
    assert list(
        column(with_value_column(frame(spark, user_spendings=[2.0])), "monthly_charges")
    ) == [2.0]
    both_columns_df = frame(spark, user_spendings=[2.0], monthly_charges=[3.0])
    assert list(column(with_value_column(both_columns_df), "monthly_charges")) == [3.0]


def test_keep_and_exclude_override_inferred_column_roles(spark):
    df = frame(
        spark,
        user_lifetime=[1, 2],
        serial=[5, 6],
        calls=[3, 3],
        colour=["r", "g"],
        left=[0, 1],
    )
    rows = column_roles(df, exclude=["colour"], keep=["user_lifetime"]).collect()
    roles = {row.column_name: row.role for row in rows}
    assert roles == {
        "row_id": "key",
        "user_lifetime": "feature",
        "serial": "near_unique",
        "calls": "feature",
        "colour": "excluded",
        "left": "label",
    }


def test_imputer_fills_with_median_and_smallest_mode(spark):
    df = frame(
        spark,
        x=[1.0, 2.0, 4.0, 100.0, inf],
        text=[*"baba", None],
        flag=[True, False, True, False, None],
    )
    imputed_df = fit_imputer(df, ["x"], ["text", "flag"]).transform(df)
    assert tuple(imputed_df.filter("row_id = 4").first()) == (4, 3.0, "a", False)
