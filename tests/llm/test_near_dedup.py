"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from holdfast.llm import components
from holdfast.llm.components import connected_components
from holdfast.llm.near_dedup import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from holdfast.llm.spanning import spanning_links
from holdfast.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = np.arange(n_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def reference_near_dedup(texts: list, width: int, threshold_pct: int) -> list[tuple]:
    doc_words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, len(words) > 0))
        }
        for words in doc_words
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(reference_connected_components(len(texts), edges))
    ]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 1024), (5, 80, 8)])
def test_clusters_duplicates_chains_and_pairs_near_threshold(
    spark, many_partitions, width, percent, block
):
    chain = [generate_text(1, 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 3))
    unique_words = [f"w{i}" for i in range(99 + width)]
    texts = [
        *chain,
        *(
            replace_random_words(generate_text(2, 150), seed, seed % 9)
            for seed in range(90)
        ),
        *(
            replace_random_words(
                generate_text(3 + seed // 2), seed, seed % 2 * (seed % 7)
            )
            for seed in range(60)
        ),
        *(
            f"{generate_text(50, 100)} {generate_text(51 + seed, 5 + seed)}"
            for seed in range(25)
        ),
        *(" ".join(unique_words[: size + width - 1]) for size in (100, percent)),
        " ".join(unique_words[101 - percent :]),
        *EDGE_CASE_TEXTS,
        *["ONE", "two\nwords", "words two", "same same same same same same same"],
    ]
    texts = [texts[i] for i in np.random.default_rng(0).permutation(len(texts))]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), MinHash(width, percent / 100), block
    )
    assert sorted(clusters_df.collect()) == reference_near_dedup(texts, width, percent)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, ["kept", "component_id", "place"])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.collect(), key=str) == sorted(set(docs.collect()), key=str)
    assert cluster_near_duplicates(docs.limit(0)).count() == 0


def test_duplicate_ids_share_a_component_and_null_ids_are_unclustered(spark):
    rows = [
        (1, generate_text(1)),
        (2, generate_text(1)),
        (2, generate_text(2)),
        (3, replace_random_words(generate_text(2), 0, 1)),
        (None, generate_text(1)),
    ]
    actual = (
        cluster_near_duplicates(
            create_local_df(spark, rows, "doc_id long, text string")
        )
        .drop("n_shingles")
        .collect()
    )
    assert sorted(actual, key=str) == [
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
        (None, None, True),
    ]


def test_minhash_collision_rate_matches_threshold_assumptions():
    minhash = MinHash(shingle_words=1, similarity=0.8)
    texts = [
        " ".join(f"{pair}x{i}" for i in range(size)).encode()
        for pair in range(2000)
        for size in (100, 80)
    ]
    keys = np.array(minhash.sketch(texts)[2].to_pylist())
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * minhash.coordinates, rel=0.01)
    assert collisions.var() == pytest.approx(0.16 * minhash.coordinates, rel=0.15)
    assert collisions.min() >= minhash.min_collisions


def test_skewed_group_needs_about_one_comparison_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(payloads, tile_ids):
        def match_all(left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    columns = (
        "0L AS group",
        "id AS doc_id",
        "id AS centrality",
        "1 AS weight",
        "X'' AS payload",
    )
    members_df = spark.range(5000).selectExpr(*columns)
    edges = spanning_links(members_df, make_matcher, block_weight=100).collect()
    assert set(reference_connected_components(5000, edges)) == {0}
    assert len(edges) == comparisons.value == 4999


@pytest.mark.parametrize("links_per_task", [50, 1000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, many_partitions, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = np.random.default_rng(0)
    edges = [
        *pairwise(rng.permutation(200).tolist()),
        *((399, leaf) for leaf in range(200, 400)),
    ]
    edges += rng.integers(400, 700, (200, 2)).tolist()
    component_ids = dict(
        connected_components(
            create_local_df(spark, edges, "doc_id long, other_id long")
        ).collect()
    )
    assert [
        component_ids.get(node, node) for node in range(700)
    ] == reference_connected_components(700, edges)
