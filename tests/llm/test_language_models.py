"""Test the distributed context tree against the reference recursion for different head/tail key splits."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from holdfast.llm.additive import score_texts
from holdfast.llm.context_tree import ContextTreeModel
from holdfast.llm.unigram import UnigramModel
from holdfast.operators.frames import create_local_df
from tests.llm.corpora import (
    assert_rows_preserved,
    collect_column_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def iter_bit_contexts(text: str, depth: int):
    """Yield (bit prefix, context, bit) for each bit of the text and its end marker, most recent context byte first."""
    data = b"\xff" * depth + text.encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


@cache
def log_weighted(seen: tuple[tuple[bytes, str], ...]) -> float:
    """Return the log weighted probability of a node's (context, bit) pairs, using a sequential KT estimator."""
    counts, log_estimate = Counter(), 0.0
    for _, bit in seen:
        log_estimate += math.log((counts[bit] + 0.5) / (counts.total() + 1))
        counts[bit] += 1
    if not seen or not seen[0][0]:
        return log_estimate
    children = defaultdict(list)
    for context, bit in seen:
        children[context[0]].append((context[1:], bit))
    return np.logaddexp(
        log_estimate, sum(log_weighted(tuple(child)) for child in children.values())
    ) - math.log(2)


@pytest.mark.parametrize(("depth", "head_keys"), [(2, 1 << 19), (4, 20), (6, 0)])
def test_scores_are_ratios_of_weighted_probabilities(spark, depth, head_keys):
    train_texts = [
        generate_text(1, 40),
        "the cat and the hat and the bat " * 4,
        "",
        "ü",
    ]
    texts = [*train_texts, "the rat and THE cat", generate_text(2, 10), "🙂\x00"]
    trees = defaultdict(tuple)
    for prefix, context, bit in (
        decision for text in train_texts for decision in iter_bit_contexts(text, depth)
    ):
        trees[prefix] += ((context, bit),)

    def log10_prob(prefix: str, context: bytes, bit: str) -> float:
        return (
            log_weighted((*trees[prefix], (context, bit))) - log_weighted(trees[prefix])
        ) / math.log(10)

    model = ContextTreeModel(
        make_documents(spark, train_texts), depth, as_words=False, grams_per_shard=20
    )
    scores = collect_column_by_id(
        score_texts(make_documents(spark, texts), [model], head_keys=head_keys), "score"
    )
    assert scores == pytest.approx(
        [
            sum(log10_prob(*decision) for decision in iter_bit_contexts(text, depth))
            for text in texts
        ]
    )


def test_next_byte_probabilities_sum_to_one(spark):
    model = ContextTreeModel(make_documents(spark, ["abab abba " * 50]), depth=3)
    ngrams = [
        (int.from_bytes([*context, byte], "little"), 1)
        for context in (b"bab", b"zzz")
        for byte in range(256)
    ]
    log_probs_df = model.with_values(
        create_local_df(spark, ngrams, "key long, uses long")
    )
    totals_df = (
        log_probs_df.selectExpr("key & 255 AS oldest", "pow(10, value) AS chance")
        .groupBy("oldest")
        .sum("chance")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1])


def test_unseen_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    model = ContextTreeModel(
        make_documents(spark, [generate_text(seed) for seed in range(100)])
    )
    text = generate_text(1000)
    shuffled_chars = np.random.default_rng(0).permutation(list(text))
    texts = [text, text.replace(" ", " \t").replace("b", "B"), "".join(shuffled_chars)]
    original, reformatted, shuffled = collect_column_by_id(
        score_texts(make_documents(spark, texts), [model]), "bits_per_byte"
    )
    assert (
        original == pytest.approx(reformatted)
        and original < 3
        and shuffled > 2 * original
    )


def test_scores_edge_case_rows_with_few_head_keys(spark):
    docs = make_edge_case_documents(spark, ["Score", "n_tokens", "key", "head_0"])
    train_df = docs.filter("doc_id % 2 = 0")
    scored_df = score_texts(
        docs, [UnigramModel(train_df), ContextTreeModel(train_df)], head_keys=50
    )
    output_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]

    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b" "]

    counts = Counter(
        token
        for text in collect_column_by_id(train_df, "text")
        for token in tokenize(text)
    )
    for row in assert_rows_preserved(scored_df, docs, output_columns):
        token_counts = np.array([counts[token] for token in tokenize(row["text"])])
        base_score = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert [row[name] for name in output_columns[:4]] == [
            len(token_counts),
            (token_counts > 0).sum(),
            counts.total(),
            pytest.approx(base_score),
        ]
        assert -math.inf < row["score"] < 0


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    models = [UnigramModel(empty_df), ContextTreeModel(empty_df)]
    row = score_texts(make_documents(spark, ["two words"]), models).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )
    assert score_texts(empty_df, models).count() == 0
