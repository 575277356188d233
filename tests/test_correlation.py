"""Correlation tests for numerical edge cases and large-table code paths."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from holdfast.operators import kendall
from tests.builders import frame


def test_kendall_with_multilevel_partitioning_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(kendall, "MIN_STRIP_POINTS", 16)
    monkeypatch.setattr(kendall, "MAX_GRID_POINTS", 50)
    rng = np.random.default_rng(7)
    a = np.maximum(rng.normal(0.4, 1, 1500), 0).round(3)
    b = (a + rng.normal(size=1500)).round(2)
    actual = kendall.kendall_matrix(frame(spark, a=a, b=b), ["a", "b"]).first()

    signs_a = np.sign(a[:, None] - a)
    signs_b = np.sign(b[:, None] - b)
    concordance = signs_a * signs_b
    assert (actual.concordant, actual.discordant) == (
        (concordance > 0).sum() // 2,
        (concordance < 0).sum() // 2,
    )
    assert actual.correlation == pytest.approx(
        concordance.sum() / np.sqrt(np.abs(signs_a).sum() * np.abs(signs_b).sum())
    )


WEIGHTED_POINTS = st.tuples(
    st.integers(0, 9), st.integers(0, 9), st.sampled_from([1, 3, 10**11])
)


@settings(deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(WEIGHTED_POINTS, min_size=1, max_size=30))
def test_concordant_pair_count_is_exact_beyond_64_bits(points):
    expected = sum(
        w1 * w2 for x1, y1, w1 in points for x2, y2, w2 in points if x1 < x2 and y1 < y2
    )
    assert kendall._count_concordant_pairs(*map(np.array, zip(*points))) == expected
