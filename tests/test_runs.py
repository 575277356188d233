"""End-to-end pipeline tests using small models and synthetic data with a known churn rule."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from holdfast.cli import main
from holdfast.models.families import BASELINE_FAMILIES
from holdfast.models.linear import Logistic
from holdfast.models.mllib import NeuralNetwork
from holdfast.plans.explanation import run_explanation
from tests.builders import to_arff, column, make_customers, roc_auc

TRAIN_ROWS, TEST_ROWS = 1600, 400
CUSTOMERS = make_customers(TRAIN_ROWS + TEST_ROWS)
SMALL_LEARNERS = {
    name: (
        learner
        if name == "logistic_regression"
        else replace(learner, trees=4, max_depth=2)
    )
    for name, learner in BASELINE_FAMILIES.items()
}
INVALID_LEARNER = Logistic(penalty="unknown")


@pytest.fixture(scope="module")
def data_path(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("raw") / "customers.parquet"
    CUSTOMERS.rename_axis("row_id").reset_index().to_parquet(path)
    return str(path)


@pytest.fixture(scope="module")
def data_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("data"))


def read_json(folder: Path, name: str):
    return json.loads((folder / f"{name}.json").read_text())


def test_prepare_command_cleans_and_splits_data(spark, tmp_path):
    CUSTOMERS.rename(columns={"churn": "left"}).assign(
        serial=range(len(CUSTOMERS))
    ).to_csv(tmp_path / "raw.csv", index=False)
    args = [
        "prepare",
        str(tmp_path / "raw.csv"),
        str(tmp_path),
        "--exclude",
        "noise",
        "--keep",
        "customer_no",
    ]
    main(["--output", str(tmp_path / "result"), *args, "--label", "left"])
    result = pd.read_parquet(tmp_path / "result")
    report = read_json(tmp_path, "cleaning_report")
    assert result.split.value_counts().to_dict() == {
        "train": TRAIN_ROWS,
        "test": TEST_ROWS,
    }
    assert report["dropped_columns"] == {"noise": "excluded", "serial": "near_unique"}
    assert (
        report["remaining_nulls"]
        == pd.read_parquet(tmp_path / "cleaned").isna().sum().sum()
        == 0
    )
    assert {"customer_no", "plan", "roaming"} < set(result.columns)


def test_explanation_run_writes_every_report(spark, small_dir, tmp_path):
    result = run_explanation(
        spark, small_dir, f"{small_dir}/subscribers.parquet", str(tmp_path)
    )
    result = result.toPandas().set_index("feature")
    ranked_features = pd.read_csv(tmp_path / "permutation_importance.csv").feature
    assert (
        len(result) == 64
        and set(result.model) == {"boost_v2"}
        and ranked_features[0] == result.importance_mean.idxmax()
    )
    assert not result.loc[
        "year", ["mean_abs_shapley", "importance_mean", "importance_std"]
    ].any()
    assert set(pd.read_parquet(tmp_path / "shapley_dependence").feature) == set(
        ranked_features[:10]
    )
    assert set(pd.read_csv(tmp_path / "partial_dependence.csv").feature) == set(
        ranked_features[:5]
    )
    assert [
        len(sample["top_features"])
        for sample in read_json(tmp_path, "sample_explanations")
    ] == [10] * 5


@pytest.fixture
def exports(tmp_path) -> str:
    (folder := tmp_path / "exports").mkdir()
    string_labels_pdf = (
        CUSTOMERS[300:]
        .assign(churn=CUSTOMERS.churn.map({0: "no", 1: "Yes"}))
        .rename(columns={"churn": "has_left"})
    )
    (folder / "a.arff").write_text(
        to_arff(CUSTOMERS[:300].iloc[:, ::-1].rename(columns={"churn": "Churned"}))
    )
    (folder / "b.arff").write_text(to_arff(string_labels_pdf.drop(columns="noise")))
    return str(folder)
