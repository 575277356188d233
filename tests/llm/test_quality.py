"""Test quality ranking and quality rules. Low-quality examples are deliberately corrupted synthetic text."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.quality_ranking import (
    classify_quality,
    threshold_at_quantile,
    fit_ranker,
    rank_documents,
)
from holdfast.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
)
from holdfast.operators.frames import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    assert_rows_preserved,
    collect_column_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 40),
    ][seed % 4]


def make_labelled_corpus(size: int) -> tuple[list[str], list[int]]:
    labels = [int(seed % 5 > 0) for seed in range(size)]
    return [
        (
            generate_text(seed, 60 + seed % 200)
            if is_high_quality
            else generate_low_quality_text(seed)
        )
        for seed, is_high_quality in enumerate(labels)
    ], labels


def reference_quality_stats(text: str | None) -> list[int]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    return [
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_classifier_is_accurate_on_held_out_documents(spark):
    texts, labels = make_labelled_corpus(500)
    scored_df = classify_quality(
        make_documents(spark, texts),
        create_local_df(spark, enumerate(labels[:200]), LABELS_SCHEMA),
    )
    scores = np.array(collect_column_by_id(scored_df, "score"))
    predicted = np.array(collect_column_by_id(scored_df, "predicted"))
    assert (predicted[200:] == labels[200:]).mean() >= 0.99
    assert (
        ((scores >= 0.3) == predicted).all() and 0 <= scores.min() and scores.max() <= 1
    )


def test_ranker_recovers_order_from_noisy_pairwise_preferences(spark):
    rng = np.random.default_rng(0)
    corruption_rates = rng.uniform(0, 0.5, 300)
    doc_suffixes = [
        np.where(rng.random(400) < rate, "#", "") for rate in corruption_rates
    ]
    texts = [
        " ".join(map(str.__add__, generate_text(seed, 400).split(), suffixes))
        for seed, suffixes in enumerate(doc_suffixes)
    ]
    pairs = rng.integers(0, 200, (3000, 2))
    prefers_second = rng.logistic(size=len(pairs)) > 20 * (
        corruption_rates[pairs[:, 1]] - corruption_rates[pairs[:, 0]]
    )
    preferences = [
        *np.where(prefers_second[:, None], pairs[:, ::-1], pairs).tolist(),
        (None, 1),
        (1, 999),
    ]
    docs = make_documents(spark, texts)
    ranker = fit_ranker(
        docs, create_local_df(spark, preferences, "winner_id long, loser_id long")
    )
    assert (
        np.corrcoef(
            collect_column_by_id(rank_documents(docs, ranker), "strength")[200:],
            corruption_rates[200:],
        )[0, 1]
        < -0.95
    )


def test_threshold_is_exact_quantile_and_includes_ties(spark):
    ranked_df = spark.range(1001).selectExpr("id AS doc_id", "double(id) AS strength")
    assert (
        collect_column_by_id(threshold_at_quantile(ranked_df, 0.25), "predicted")
        == [0] * 250 + [1] * 751
    )
    tied_df = threshold_at_quantile(
        ranked_df.selectExpr("doc_id", "greatest(strength, 500) AS strength"), 0.25
    )
    assert set(collect_column_by_id(tied_df, "predicted")) == {1} and min(
        collect_column_by_id(tied_df, "score")
    ) == pytest.approx(0.3)


def test_classifier_handles_edge_case_rows_and_empty_labels(spark):
    docs = make_edge_case_documents(spark, ["Score", "strength", "label", "features"])
    labels_df = create_local_df(
        spark,
        [(0, 0), (6, 0), (9, 0), (100, 1), (101, 1), (None, 1), (5, None)],
        LABELS_SCHEMA,
    )
    rows = assert_rows_preserved(
        classify_quality(docs, labels_df), docs, ["strength", "score", "predicted"]
    )
    assert (
        all(0 <= row["score"] <= 1 for row in rows)
        and rows[0]["score"] == rows[1]["score"] < rows[-1]["score"]
    )
    assert set(
        collect_column_by_id(classify_quality(docs, labels_df.limit(0)), "predicted")
    ) == {1}
    assert classify_quality(docs.limit(0), labels_df).count() == 0


def test_rules_keep_unlabelled_prose_and_drop_low_quality_text(spark):
    texts, labels = make_labelled_corpus(1000)
    trusted_df = create_local_df(
        spark, [(doc_id,) for doc_id in range(400) if labels[doc_id]], "doc_id long"
    )
    result = apply_quality_rules(make_documents(spark, texts), trusted_df)
    assert np.mean(np.equal(collect_column_by_id(result, "kept"), labels)[400:]) >= 0.97
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


def test_log_ratio_matches_target_and_raw_multinomials(spark):
    texts = ["a b a c", "a b b", "c c d", "e", ""]
    doc_ngrams = [
        [*words, *zip([None, *words], words)] for words in map(str.split, texts)
    ]
    raw = Counter(sum(doc_ngrams, []))
    target = Counter(sum(doc_ngrams[:2], []))
    weights = {
        ngram: math.log(
            (target[ngram] + 0.5) / (raw[ngram] * target.total() / raw.total() + 0.5)
        )
        for ngram in raw
    }
    trusted_df = create_local_df(spark, [(0,), (1,), (1,), (None,)], "doc_id long")
    result = apply_quality_rules(
        make_documents(spark, texts),
        trusted_df,
        QualityRules(min_words=1, smoothing=0.5),
    )
    expected = [
        sum(map(weights.get, ngrams)) / max(len(ngrams), 1) for ngrams in doc_ngrams
    ]
    assert collect_column_by_id(result, "log_ratio") == pytest.approx(
        expected, abs=1e-6
    )
    assert collect_column_by_id(result, "kept") == [True, True, False, False, False]


def test_statistics_of_repetitive_texts(spark):
    rng = np.random.default_rng(0)
    fragments = ["a ", "a ", "b ", "B\n", "é#\t", "\n", "\r\n", "<|> "]
    texts = ["".join(rng.choice(fragments, rng.integers(120))) for _ in range(200)]
    rows = sorted(
        apply_quality_rules(
            make_documents(spark, texts), make_documents(spark, [])
        ).collect()
    )
    assert [[row[name] for name in STATISTIC_COLUMNS] for row in rows] == [
        reference_quality_stats(text) for text in texts
    ]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert all(row.kept != row.base_failed and row.log_ratio == 0 for row in rows)


def test_rules_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark,
        ["Kept", "n_words", "words", "bucket", "identity", "is_trusted", "at", "own"],
    )
    result = apply_quality_rules(docs, docs.where("doc_id >= 100"))
    rows = assert_rows_preserved(
        result, docs, [*STATISTIC_COLUMNS, "base_failed", "kept", "log_ratio"]
    )
    assert [[row[name] for name in STATISTIC_COLUMNS] for row in rows] == [
        reference_quality_stats(row["text"]) for row in rows
    ]
    assert [row["kept"] for row in rows] == [False] * 10 + [True] * 4
    assert apply_quality_rules(docs.limit(0), docs).count() == 0
