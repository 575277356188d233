"""Tests for contamination detection, including recall against exact search. The benchmark items are synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import decontamination
from holdfast.llm.decontamination import (
    ContaminationSettings,
    BenchmarkChunk,
    lcs_length,
    decontaminate,
    flag_contamination,
)
from holdfast.llm.latent import LatentIndex, PassageCorpus, _TfidfMatrix, split_passages
from holdfast.llm.words import SlidingWindows, mix64
from holdfast.operators.frames import create_local_df
from tests.llm.corpora import (
    assert_rows_preserved,
    collect_column_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def embed_passage(seed: int, passage: str) -> str:
    return f"{generate_text(seed, seed % 97)} {passage} {generate_text(seed + 1, 50)}"


@given(
    st.lists(st.integers(0, 4), max_size=32), st.lists(st.integers(0, 5), max_size=50)
)
def test_bit_parallel_lcs_matches_dynamic_programming(chunk, words):
    dp = np.zeros((len(chunk) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(chunk), len(words)):
        dp[i + 1, j + 1] = (
            dp[i, j] + 1 if chunk[i] == words[j] else max(dp[i, j + 1], dp[i + 1, j])
        )
    position_masks = BenchmarkChunk(
        0, np.array(chunk, np.uint64), np.ones(len(chunk)), np.empty(0)
    ).places
    assert lcs_length(position_masks, len(chunk), words) == dp[-1, -1]


def test_flags_copies_quotes_and_paraphrases_but_not_fragments(spark):
    items = [generate_text(5000 + i, 12 + 7 * i) for i in range(12)]
    transforms = [
        lambda item: item,
        lambda item: item.upper().replace(" ", " ,\n"),
        lambda item: replace_random_words(item, 0, len(item.split()) // 5),
        lambda item: " ".join(
            word + " indeed" * (i % 4 == 0) for i, word in enumerate(item.split())
        ),
        lambda item: " ".join(item.split()[max(len(item.split()) - 13, 0) // 2 :][:13]),
    ]
    contaminated_texts = [
        embed_passage(100 * variant + i, transforms[variant](items[i]))
        for variant in range(5)
        for i in range(12)
    ]
    fragments = [
        embed_passage(900 + i, " ".join(item.split()[:5]))
        for i, item in enumerate(items)
    ]
    docs = make_documents(
        spark,
        [
            *contaminated_texts,
            *fragments,
            *(generate_text(2000 + i, 500) for i in range(100)),
        ],
    )
    settings = ContaminationSettings(block_pieces=15)
    matched_ids = collect_column_by_id(
        flag_contamination(
            docs, create_local_df(spark, enumerate(items), ITEMS_SCHEMA), settings
        ),
        "item_ids",
    )
    assert matched_ids == [[i] for i in range(12)] * 5 + [[]] * 112


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = [f"term{i}" for i in range(20)]
    reordered = " ".join(question[10:] + question[:10])
    texts = [
        embed_passage(1, reordered),
        f"{embed_passage(3, reordered)} So: Forty-two.",
        embed_passage(5, "forty two"),
    ]
    benchmark = create_local_df(
        spark, [(7, " ".join(question), "forty two")], f"{ITEMS_SCHEMA}, answer string"
    )
    rows = sorted(flag_contamination(make_documents(spark, texts), benchmark).collect())
    assert [row.contaminated for row in rows] == [False, True, False]
    assert rows[1].answer_found and rows[1].overlap == 0.5 and 0 < rows[1].cosine <= 1


def test_recall_against_exact_tfidf_with_far_more_chunks_than_dimensions(spark):
    items = [generate_text(5000 + i, 14 + i % 18) for i in range(2000)]
    texts = [
        embed_passage(i, replace_random_words(items[i], i, i % 5))
        for i in range(0, 2000, 7)
    ]
    settings = ContaminationSettings()
    corpus = PassageCorpus.of(make_documents(spark, texts), settings.fit_passages)
    chunks = [split_passages([item.encode()])[0] for item in items]
    index = LatentIndex(chunks, np.ones(len(chunks)), corpus, settings.rank)
    hashes, _, passages = split_passages([text.encode() for text in texts])
    candidates = list(index.search(hashes, passages, settings.min_relative_cosine))

    exact_pairs, terms = set(), passages.of(hashes, 0)
    for chunk_id, chunk in enumerate(map(np.unique, chunks)):
        squared_weights = corpus.weights(chunk) ** 2
        dot_products = (terms[:, :, None] == chunk).any(axis=1) @ squared_weights
        exact_pairs |= {
            (doc_id, chunk_id)
            for doc_id in passages.owners[
                dot_products >= 0.6 * squared_weights.sum()
            ].tolist()
        }
    candidate_pairs = {
        (passages.owners[passage_id], chunk_id)
        for passage_id, chunk_id, _ in candidates
    }
    assert len(exact_pairs) > 200 and len(exact_pairs & candidate_pairs) >= 0.95 * len(
        exact_pairs
    )
    assert len(candidates) < 0.01 * len(passages) * len(chunks)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, ["Contaminated", "text_md5", "leaks", "item_id"]
    )
    suffix = " ".join(generate_text(100, 60_000).split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, generate_text(102)),
        (2, generate_text(101)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    low_rank_settings = replace(ContaminationSettings(), rank=16)
    flagged = flag_contamination(docs, benchmark, low_rank_settings)
    rows = assert_rows_preserved(
        flagged, docs, ["contaminated", "item_ids", "cosine", "overlap", "answer_found"]
    )
    assert [row["contaminated"] for row in rows] == [False] * 10 + [True] * 4
    assert [row["item_ids"] for row in rows[10:]] == [[1], [2], [2], []]
    assert sorted(
        decontaminate(docs, benchmark, low_rank_settings).collect()
    ) == sorted(docs.filter("doc_id < 100").collect())
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert flag_contamination(docs.limit(0), benchmark).count() == 0


def test_latent_space_is_fitted_on_all_passages(spark):
    texts = [generate_text(seed, 4_000) for seed in range(200)]
    corpus = PassageCorpus.of(
        make_documents(spark, texts), ContaminationSettings().fit_passages
    )
    assert (
        corpus.n_fitted
        == len(split_passages([text.encode() for text in texts])[2])
        > 20_000
    )
    assert corpus.fitted_on.count() == len(texts)


def test_sparse_gram_product_matches_dense():
    rng = np.random.default_rng(0)
    columns = rng.zipf(1.3, (300, 8)) % 400
    matrix = rng.normal(size=(400, 5))
    values = rng.random((300, 8)).round(1)
    row_weights = rng.random(300)
    dense = np.zeros((300, 400))
    np.add.at(dense, (np.arange(300)[:, None], columns), values)
    actual = _TfidfMatrix(columns, values, np.ones(300)).gram_times(matrix, row_weights)
    assert np.allclose(actual, dense.T * row_weights @ dense @ matrix)


def test_caps_partition_count_to_limit_dense_partial_results(spark):
    cores = spark.sparkContext.defaultParallelism
    corpus = PassageCorpus.of(
        make_documents(
            spark, [generate_text(seed, 100) for seed in range(60)]
        ).repartition(3 * cores)
    )
    assert (
        corpus.fitted_on.rdd.getNumPartitions() == cores
        and corpus.fitted_on.count() == 60
    )


@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=32),
    st.lists(st.integers(0, 60), min_size=1, max_size=96),
    st.integers(1, 40),
    st.sampled_from([0.0, 0.25, 0.5, 1.0]),
)
def test_candidate_filter_has_no_false_negatives(terms, words, quote_words, coverage):
    settings = ContaminationSettings(
        quote_words=quote_words, min_words=1, min_coverage=coverage
    )
    chunk = BenchmarkChunk(
        0, mix64(np.array(terms, np.uint64)), 0.1 + np.array(terms) % 3, np.empty(0)
    )
    hashes = mix64(np.array(words, np.uint64))
    full_window = SlidingWindows.over(np.array([0, len(words)]), 96, 96)
    [passes] = decontamination._CandidateFilter([chunk]).passing(
        hashes, full_window, np.zeros(1, int), settings
    )
    assert passes or not chunk.compare(hashes, settings)[1]


def test_candidate_filter_rejects_fragments_but_keeps_quotes():
    terms = mix64(np.arange(1, 33, dtype=np.uint64))
    candidate_filter = decontamination._CandidateFilter(
        [BenchmarkChunk(0, terms, np.ones(32), np.empty(0))]
    )
    windows = SlidingWindows(
        96, np.zeros(3, int), np.array([0, 20, 19]), np.array([5, 12, 13])
    )
    assert candidate_filter.passing(
        terms, windows, np.zeros(3, int), ContaminationSettings()
    ).tolist() == [False, False, True]
