"""Tests for power transforms, clustering, principal components, the feature pipeline, neighbours and embeddings."""

from __future__ import annotations

import numpy as np
import pytest
from holdfast.features.scaling import fit_feature_vector
from tests.builders import column, frame


def yeo_johnson(x: np.ndarray, power: float) -> np.ndarray:
    exponent = np.where(x >= 0, power, 2 - power) + 1e-12
    return np.sign(x) * np.expm1(exponent * np.log1p(np.abs(x))) / exponent


def yeo_johnson_log_likelihood(x: np.ndarray, power: float) -> float:
    return -np.log(yeo_johnson(x, power).var()) / 2 + (power - 1) * np.mean(
        np.sign(x) * np.log1p(np.abs(x))
    )


def make_blobs(
    rng: np.random.Generator, num_blobs: int, blob_size: int, dims: int
) -> np.ndarray:
    return np.repeat(
        rng.normal(0, 6, (num_blobs, dims)), blob_size, axis=0
    ) + rng.normal(size=(num_blobs * blob_size, dims))


def test_feature_vector_imputes_scales_and_encodes(spark):
    df = frame(
        spark,
        x=[1.0, 3.0, None, 2.0],
        same=[5] * 4,
        plan=["b", "b", None, "a"],
        flag=[True, False, True, None],
    )
    vectorizer = fit_feature_vector(df, ["x", "same"], ["plan", "flag"])
    assert vectorizer.names == [
        "x",
        "same",
        "plan=b",
        "plan=a",
        "flag=true",
        "flag=false",
    ]
    expected = [
        [-(2**0.5), 0, 1, 0, 1, 0],
        [2**0.5, 0, 1, 0, 0, 1],
        [0, 0, 1, 0, 1, 0],
        [0, 0, 0, 1, 1, 0],
    ]
    assert column(vectorizer.transform(df), "features") == pytest.approx(
        np.array(expected)
    )


def test_target_encoding_does_not_leak_row_label(spark):
    churn = np.arange(200) % 2
    town = [f"town {number}" for number in np.arange(200) % 20]
    df = frame(spark, town=town, serial=list(map(str, range(200))), churn=churn)
    vectorizer = fit_feature_vector(df, [], ["town", "serial"])
    encoded_town, encoded_serial = column(vectorizer.transform(df), "features").T
    assert (
        vectorizer.names == ["town", "serial"]
        and ((encoded_town > 0) == churn).all()
        and not encoded_serial.any()
    )
    unseen, missing = column(
        vectorizer.transform(frame(spark, town=["new", None], serial=["new"] * 2)),
        "features",
    )[:, 0]
    assert unseen == 0 > missing
