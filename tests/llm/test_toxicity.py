"""Test the GRU's gradients and toxicity detection on held-out text. The toxic words are synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from holdfast.llm.gru import PADDING, AttentiveGru
from holdfast.llm.labelled import LabelSample
from holdfast.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_on_sample,
    fit_toxicity_distributed,
    score_toxicity,
)
from holdfast.llm.word_inputs import Vocabulary
from holdfast.llm.words import split_terms
from holdfast.operators.frames import create_local_df
from tests.llm.corpora import (
    assert_rows_preserved,
    collect_column_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ["zwyxer", "zwyxling", "zwyxish", "chuffhead", "quoxwit", "jerchy"]


def generate_toxic_text(seed: int) -> str:
    rng = np.random.default_rng(seed)
    words = generate_text(seed).split()
    for i in rng.choice(len(words), 3):
        words[i] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def make_labelled_corpus(seeds: range) -> tuple[list[str], list[int]]:
    return [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed)
        for seed in seeds
    ], [int(seed % 5 == 0) for seed in seeds]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_corpus(range(500))
    return fit_toxicity_on_sample(
        make_documents(spark, texts),
        create_local_df(spark, enumerate(labels), LABELS_SCHEMA),
    )


@pytest.fixture
def network() -> AttentiveGru:
    rng = np.random.default_rng(0)
    initial_weights = AttentiveGru.untrained(3, 4, rng).weights
    return AttentiveGru(
        {
            name: rng.normal(0, 0.5, array.shape)
            for name, array in initial_weights.items()
        }
    )


def test_gradients_match_finite_differences(network):
    inputs = np.random.default_rng(1).normal(size=(5, 3))
    labels = np.array([1, 0, 1])
    windows = np.array(
        [[0, 1, 2, 3, 1], [4, 2, PADDING, PADDING, PADDING], [3, 3, 0, 4, PADDING]]
    )
    weight_grads, input_grads = network.gradients(inputs, windows, labels)
    for array, gradient in [
        (inputs, input_grads),
        *((network.weights[name], weight_grads[name]) for name in weight_grads),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                array[index] += delta
                losses.append(
                    np.logaddexp(
                        0, (1 - 2 * labels) * network.log_odds(inputs, windows)
                    ).mean()
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_log_odds_ignore_padding_but_depend_on_word_order(network):
    inputs = np.random.default_rng(1).normal(size=(5, 3))
    baseline = network.log_odds(inputs, np.array([[0, 1, 2]]))[0]
    padded, reordered = network.log_odds(
        inputs, np.array([[0, 1, 2, PADDING], [1, 0, 2, PADDING]])
    )
    assert padded == pytest.approx(baseline) and reordered != pytest.approx(baseline)


def test_model_is_accurate_on_held_out_documents(spark, model):
    texts, labels = make_labelled_corpus(range(1000, 1300))
    assert (
        np.mean(
            np.equal(
                collect_column_by_id(
                    score_toxicity(make_documents(spark, texts), model), "predicted"
                ),
                labels,
            )
        )
        >= 0.98
    )


def test_detects_toxicity_in_long_texts_and_unseen_spellings(spark, model):
    clean = generate_text(2000, 5_000)
    insult = "CHUFFHEAD!! you quoxwit, zwyxer"
    texts = [
        clean,
        f"{insult} {clean}",
        f"{clean} {insult}",
        f"{generate_text(2001)} chuffheads and zwyxlings {generate_text(2002)}",
    ]
    scores = collect_column_by_id(
        score_toxicity(
            make_documents(
                spark, [*texts, f"{generate_text(2001)} {generate_text(2002)}"]
            ),
            model,
        ),
        "score",
    )
    assert scores[0] < 0.5 < min(scores[1:3])
    assert scores[3] > 10 * scores[4]


def test_scoring_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark, ["SCORE", "label"])
    rows = assert_rows_preserved(
        score_toxicity(docs, model), docs, ["score", "predicted"]
    )
    assert [row["score"] for row in rows[:4]] == [0, 0, 0, 0]
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in rows)
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_training_handles_edge_case_rows_and_insufficient_labels(spark):
    docs = make_edge_case_documents(spark, ["label"])
    fast_settings = replace(ToxicitySettings(), steps_per_alternation=2)
    labels_df = create_local_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(102)] + [(None, 1), (4, None)],
        LABELS_SCHEMA,
    )
    assert all(
        0 <= score <= 1
        for score in collect_column_by_id(
            score_toxicity(
                docs, fit_toxicity_on_sample(docs, labels_df, fast_settings)
            ),
            "score",
        )
    )
    assert (
        fit_toxicity_on_sample(docs, labels_df.filter("label = 0"), fast_settings)
        is None
    )
    assert (
        fit_toxicity_on_sample(docs, labels_df.filter("doc_id < 4"), fast_settings)
        is None
    )
    assert set(
        collect_column_by_id(
            score_toxicity(
                docs, fit_toxicity_on_sample(docs.limit(0), labels_df, fast_settings)
            ),
            "score",
        )
    ) == {0}


def test_label_samples_are_bounded_and_exclude_invalid_labels(spark):
    rows = [(doc_id, int(doc_id < 4)) for doc_id in range(30)] + [
        (0, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 1),
    ]
    sample = LabelSample.draw(
        make_documents(spark, [""] * 30),
        create_local_df(spark, rows, LABELS_SCHEMA),
        per_class=5,
    )
    assert (
        sample.totals == (26, 3)
        and len(sample.ids[0]) == 5
        and sorted(sample.ids[1]) == [1, 2, 3]
    )


def test_distributed_training_learns_from_unsampled_documents(spark):
    texts, labels = make_labelled_corpus(range(500))
    labels_df = create_local_df(spark, enumerate(labels), LABELS_SCHEMA)
    settings = ToxicitySettings(documents_per_class=50)
    for doc_id in set(range(0, 500, 5)) - set(
        LabelSample.draw(make_documents(spark, texts), labels_df, 50).ids[1]
    ):
        texts[doc_id] = f"{generate_text(doc_id)} vrajjok"
    model = fit_toxicity_distributed(make_documents(spark, texts), labels_df, settings)
    assert model.evidence.of(Vocabulary.of(split_terms([b"vrajjok"]))[0]).min() > 1

    held_out_texts, expected = make_labelled_corpus(range(1000, 1300))
    predicted = collect_column_by_id(
        score_toxicity(
            make_documents(spark, [*held_out_texts, f"{generate_text(3000)} vrajjok"]),
            model,
        ),
        "predicted",
    )
    assert predicted[-1] == 1 and np.mean(np.equal(predicted[:-1], expected)) >= 0.98
