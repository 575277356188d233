"""Dependence plot data: a feature's contributions against its values, with its strongest interaction partner."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.explain.records import contributions
from holdfast.functions.sql import literal_array, finite_or_null, aliased_columns
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import column_name
from holdfast.workspace import materialise, run_concurrently

DEFAULT_TOP_FEATURES = 10
MAX_CHUNK_ROWS = 50
PAIRS_PER_TASK = 2_000_000


def attribution_dependence(
    records: DataFrame, top_n: int = DEFAULT_TOP_FEATURES
) -> DataFrame:
    """Return ``dependence_points`` for the top features by mean absolute contribution and their partners."""
    records = materialise(records.select("sample_id", "entries"))
    importance_df = (
        contributions(records)
        .groupBy("feature")
        .agg(*aliased_columns(weakness="-round(avg(abs(contribution)), 12)"))
    )
    top_features = [
        row.feature
        for row in importance_df.orderBy("weakness", "feature").limit(top_n).collect()
    ]
    return dependence_points(records, find_interaction_features(records, top_features))


def dependence_points(
    records: DataFrame, partners: Mapping[str, str | None]
) -> DataFrame:
    """Return the value, contribution and partner value for each feature and sample with a finite value."""
    position_expr = f"array_position({literal_array(partners, 'STRING')}, feature)"
    return (
        records.selectExpr("sample_id", "entries", "inline_outer(entries)")
        .filter(f"{position_expr} > 0 AND {finite_or_null('value')} IS NOT NULL")
        .selectExpr(
            "*",
            f"{column_name(list(partners.values()), f'{position_expr} - 1')} AS partner",
        )
        .selectExpr(
            "*",
            "get(entries, int(array_position(entries.feature, partner)) - 1).value AS beside",
        )
        .selectExpr(
            "feature",
            "sample_id",
            "value AS feature_value",
            "contribution",
            "partner",
            f"{finite_or_null('beside')} AS partner_value",
        )
    )


def find_interaction_features(
    records: DataFrame, features: Sequence[str]
) -> dict[str, str | None]:
    """Map each feature to the partner whose value correlates most with its contribution, controlling for its own value.

    Samples are sorted by the feature's value and split into small chunks. A partner's score is the sum of
    its absolute correlations within those chunks. A partner missing from a sample is treated as 0; these
    implicit zeros are handled analytically and never materialised.
    """
    contributions_df = contributions(records, features).filter(
        f"{finite_or_null('value')} IS NOT NULL"
    )
    chunk_window = "OVER (PARTITION BY feature, chunk)"
    centred_df = (
        with_running_totals(
            contributions_df, ["feature"], ["value", "sample_id"], place="1"
        )
        .selectExpr(
            "*",
            f"(place - 1) div greatest(1, least({MAX_CHUNK_ROWS}, place_total div 10)) AS chunk",
        )
        .selectExpr(
            "sample_id",
            "feature",
            "chunk",
            f"contribution - avg(contribution) {chunk_window} AS deviation",
            f"count(*) {chunk_window} AS n",
            f"stddev_pop(contribution) {chunk_window} AS spread",
            f"min(contribution) {chunk_window} < max(contribution) {chunk_window} AS varies",
        )
        .filter("varies")
    )
    partner_varies = "min(other) < max(other) OR count(*) < n"
    partner_sum_squares = (
        "count(*) * (var_pop(other) + pow(avg(other), 2) * (1 - count(*) / n))"
    )
    correlation = (
        f"try_divide(sum(other * deviation), spread * sqrt(n * {partner_sum_squares}))"
    )
    best_partners_df = (
        _join_sample_entries(centred_df, records, len(features))
        .selectExpr(
            "feature",
            "chunk",
            "n",
            "spread",
            "deviation",
            "inline(entries) AS (partner, other, ignored)",
        )
        .filter(f"partner <> feature AND {finite_or_null('other')} <> 0")
        .groupBy("feature", "partner", "chunk", "n", "spread")
        .agg(*aliased_columns(size=f"if({partner_varies}, abs({correlation}), 0D)"))
        .groupBy("feature", "partner")
        .agg(*aliased_columns(score="round(sum(size), 9)"))
        .filter("score > 0")
        .groupBy("feature")
        .agg(*aliased_columns(partner="min(struct(-score, partner)).partner"))
    )
    fallback_df = (
        contributions(records).select("feature").distinct().orderBy("feature").limit(2)
    )
    best_partners, fallback_rows = run_concurrently(
        records.sparkSession, best_partners_df.collect, fallback_df.collect
    )
    fallback_partners = {
        name: next((row.feature for row in fallback_rows if row.feature != name), None)
        for name in features
    }
    return fallback_partners | dict(best_partners)


def _join_sample_entries(
    centred_df: DataFrame, records: DataFrame, features: int
) -> DataFrame:
    """Join each row to its sample's entries, then repartition by feature and chunk into tasks of bounded size.

    If the rows stayed partitioned by sample, every task would hold partial aggregates for almost all chunks and partners.
    """
    num_pairs = features * (records.selectExpr("sum(size(entries))").first()[0] or 0)
    num_partitions = max(
        records.sparkSession.sparkContext.defaultParallelism,
        num_pairs // PAIRS_PER_TASK,
    )
    return centred_df.join(records.hint("merge"), "sample_id").repartition(
        num_partitions, "feature", "chunk"
    )
