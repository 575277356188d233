"""Test quantiles, running totals, skew-aware lookups and their supporting helpers."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from holdfast import files
from holdfast.functions.randomness import bootstrap_counts
from holdfast.functions.sql import chi_square_p_value, literal, quote
from holdfast.operators import frames, ordering
from holdfast.operators.ordering import with_running_totals, with_range_buckets
from holdfast.operators.quantiles import quantile_selector, describe_columns
from holdfast.workspace import get_shared_dir
from tests.builders import column, frame


def test_quantiles_are_exact_regardless_of_distribution(spark):
    rng = np.random.default_rng(1)
    data = {
        "spread": rng.normal(size=900) * 10.0 ** rng.integers(-200, 100, 900),
        "crowded": 1e9 + np.append(rng.random(899) * 1e-3, 1e6),
        "one third equal": np.where(rng.random(900) < 0.34, 7.0, rng.normal(7, 1, 900)),
        "gappy": np.where(rng.random(900) < 0.5, np.nan, rng.integers(-3, 3, 900)),
    }
    probabilities = (0, 0.05, 0.25, 0.5, 0.6, 1)
    distributions = describe_columns(
        frame(spark, **data), list(data), quantile_selector(*probabilities)
    )
    for distribution, values in zip(distributions, data.values()):
        expected = pytest.approx(
            np.nanquantile(values, probabilities), rel=1e-12, abs=0
        )
        assert [distribution.quantile(q) for q in probabilities] == expected
        assert all(
            np.sort(values)[rank] == value
            for rank, value in distribution.ordered.items()
        )
    imputed = np.nan_to_num(data["gappy"], nan=np.nanmedian(data["gappy"]))
    imputed_stats = distributions[3].median_filled()
    assert (imputed_stats.mean, imputed_stats.variance) == pytest.approx(
        (imputed.mean(), imputed.var())
    )


def test_quartile_methods_differ_as_documented(spark):
    df = frame(spark, x=[1, 2, 4, 100], y=[math.inf] * 4)
    stats, empty_stats = describe_columns(
        df, ["x", "y"], quantile_selector(0.25, 0.5, 0.75)
    )
    assert (stats.quantile(0.25), stats.median, stats.quantile(0.75)) == (1.75, 3, 28)
    assert (stats.nearest(0.25), stats.nearest(0.75)) == (2, 4)
    assert (empty_stats.count, empty_stats.missing, empty_stats.median) == (0, 4, None)


@pytest.mark.parametrize(
    "most_offsets", [1000, 0], ids=["offsets broadcast", "offsets joined"]
)
def test_running_totals_continue_across_partitions(
    spark, many_partitions, small_batches, monkeypatch, most_offsets
):
    monkeypatch.setattr(ordering, "MAX_COLLECTED_ROWS", most_offsets)
    rng = np.random.default_rng(2)
    team_names = rng.choice(["big", "big", "small", None], 300)
    pdf = pd.DataFrame({"team": team_names, "amount": rng.integers(0, 9, 300)})
    df = frame(spark, team=list(pdf.team), amount=pdf.amount.to_numpy())
    totals_df = with_running_totals(df, ["team"], [desc("row_id")], so_far="amount")
    amounts_by_team = pdf[::-1].groupby("team", dropna=False).amount
    assert list(column(totals_df, "so_far")) == list(amounts_by_team.cumsum()[::-1])
    assert list(column(totals_df, "so_far_total")) == list(
        amounts_by_team.transform("sum")[::-1]
    )


def test_range_bucket_is_small_or_holds_a_single_value(spark, many_partitions):
    counts_df = frame(
        spark,
        value=np.arange(60.0),
        copies=[500 if value == 20 else 1 + value % 4 for value in range(60)],
    )
    buckets = (
        with_range_buckets(counts_df, [], "value", "copies", 10)
        .toPandas()
        .sort_values("value")
    )
    assert buckets.strip.is_monotonic_increasing
    for bucket_id, bucket_rows in buckets.groupby("strip"):
        assert len(bucket_rows) == 1 if bucket_id % 2 else bucket_rows.copies.sum() < 10


@pytest.mark.parametrize("how, expected_rows", [("inner", 49), ("left", 59)])
def test_large_lookup_broadcasts_only_hot_keys(spark, monkeypatch, how, expected_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "MAX_HOT_KEYS", 4)
    facts_df = frame(spark, key=[0] * 30 + list(range(1, 30)))
    lookup = frames.SkewAwareLookup(
        facts_df.where("key < 20").groupBy("key").count(), ["key"], "count"
    )
    joined = lookup.join(facts_df, how).collect()
    assert not lookup.is_small
    assert len({row.row_id for row in joined}) == len(joined) == expected_rows
    assert all(
        row["count"] == (30 if row.key == 0 else 1 if row.key < 20 else None)
        for row in joined
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        frames.collect_bounded(spark.range(4), "things", limit=3)


def test_cluster_requires_checkpoint_dir_unless_filesystem_is_shared(
    spark, monkeypatch
):
    checkpoint_dirs = []
    local_temp_dir = files.temporary_area(spark)
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    monkeypatch.setattr(files, "temporary_area", lambda _: "hdfs://cluster/tmp")
    get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == ["hdfs://cluster/tmp/holdfast"]
    monkeypatch.setattr(files, "temporary_area", lambda _: local_temp_dir)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    numbers = [0.1, -5e-324, 1.7976931348623157e308, -math.inf, -(2**63)]
    values = [*numbers, True, None, "it's \\ \n ${env:HOME} é", [1.5, None]]
    expressions = (
        f"{literal(value)} AS {quote(f'a`b.{n}')}" for n, value in enumerate(values)
    )
    row = spark.range(1).selectExpr(*expressions).first()
    assert list(row) == values
    assert row["a`b.0"] == 0.1


def test_chi_square_p_value_matches_erfc(spark):
    statistics = [0.0, 1e-6, 0.5, 4 / 3, 3.84, 7.999, 8.0, 20.0, 37.0, 5000.0]
    p_values = column(
        frame(spark, s=statistics).selectExpr(
            "row_id", f"{chi_square_p_value('s')} AS tail"
        ),
        "tail",
    )
    assert p_values == pytest.approx(
        [math.erfc(math.sqrt(s / 2)) for s in statistics], rel=1e-11, abs=0
    )


def test_bootstrap_counts_are_poisson_and_independent_of_slicing():
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 4000)
    counts = bootstrap_counts(hashes, slice(0, 101))
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, math.exp(-1)), abs=0.01
    )
    assert np.array_equal(bootstrap_counts(hashes, slice(37, 70)), counts[:, 37:70])
