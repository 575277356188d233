"""Test the minimal perfect hash, and check broadcast and sharded line deduplication against a reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from holdfast.llm import line_dedup
from holdfast.llm.line_dedup import build_line_index, drop_common_lines
from holdfast.llm.perfect_hash import CountTable, PerfectHash
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    assert_rows_preserved,
    collect_column_by_id,
    make_documents,
    make_edge_case_documents,
)

parametrize_dedup_strategies = pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 25, -1], ids=["in place", "at shards"]
)


def reference_line_dedup(texts: list, min_documents: int) -> list[tuple]:
    doc_lines = [(text or "").encode().split(b"\n") for text in texts]
    doc_counts = Counter(
        key
        for lines in doc_lines
        for key in {line.strip().lower() for line in lines}
        if key
    )
    filtered_lines = [
        [line for line in lines if doc_counts[line.strip().lower()] < min_documents]
        for lines in doc_lines
    ]
    return [
        (b"\n".join(retained).decode(), len(lines), len(lines) - len(retained))
        for retained, lines in zip(filtered_lines, doc_lines)
    ]


@pytest.mark.parametrize("size", [1, 2, 63, 64, 20_000])
def test_perfect_hash_is_minimal_and_unknown_keys_have_zero_count(size):
    keys = np.random.default_rng(size).integers(0, 1 << 64, (2 * size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    known_keys = keys[:size]
    unknown_keys = keys[size:]
    counts = np.arange(size) + (1 << 32) - size // 2 - 1
    assert sorted(PerfectHash.build(known_keys).slots(known_keys)) == list(range(size))
    table = CountTable.from_bytes(CountTable.build(known_keys, counts).to_bytes())
    assert (
        table.probe(known_keys) == np.minimum(counts, (1 << 32) - 1)
    ).all() and not table.probe(unknown_keys).any()
    assert 8 * table.hash.bits.nbytes < 4 * size + 512


@parametrize_dedup_strategies
def test_matches_reference_near_threshold_and_with_hot_key(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 100)
    rng = np.random.default_rng(1)
    templates = [
        "line {}",
        "  LINE {}\t\r",
        "Línea {}",
        "LÍNEA {}",
        "line {} ",
        "",
        " ",
    ]
    doc_lines = [
        [rng.choice(templates).format(rng.integers(40)) for _ in range(8)]
        for _ in range(300)
    ]
    texts = ["\n".join([*lines, *lines[:2], "Accept cookies"]) for lines in doc_lines]
    docs = make_documents(spark, texts)
    index = build_line_index(docs, keys_per_shard=20)
    result = drop_common_lines(docs, 10, index, max_broadcast_bytes=max_broadcast_bytes)
    assert index.n_shards > 5
    assert [row[1:] for row in sorted(result.collect())] == reference_line_dedup(
        texts, 10
    )


@parametrize_dedup_strategies
def test_handles_edge_case_rows(spark, max_broadcast_bytes):
    docs = make_edge_case_documents(spark, ["N_Lines", "kept", "hits"])
    result = drop_common_lines(docs, 2, max_broadcast_bytes=max_broadcast_bytes)
    rows = assert_rows_preserved(result, docs, ["text", "n_lines", "n_dropped"])
    assert [
        (row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    ] == reference_line_dedup(collect_column_by_id(docs, "text"), 2)
    assert (
        drop_common_lines(
            docs.limit(0), max_broadcast_bytes=max_broadcast_bytes
        ).count()
        == 0
    )


def test_new_documents_probe_existing_index_without_shuffle(spark):
    index = build_line_index(make_documents(spark, ["ONE\nstory"] * 3))
    result = drop_common_lines(make_edge_case_documents(spark, []), 3, index)
    assert result.filter("n_dropped > 0").select("doc_id", "text").collect() == [
        (4, "")
    ]
    assert "Exchange" not in get_physical_plan(result)
