"""Toxicity scoring with a recurrent network applied to overlapping sliding windows of each document.

A document's score is its maximum window score, so one abusive passage is not diluted by the rest of the text.
Labels are per document (multiple-instance learning), so training alternates between selecting each
document's highest-scoring window and fitting the network to those windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, replace
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from holdfast.functions.batches import logistic, to_vector
from holdfast.llm.adam import Adam
from holdfast.llm.corpus_evidence import N_FOLDS, compute_evidence, assign_folds
from holdfast.llm.gru import PADDING, AttentiveGru
from holdfast.llm.labelled import LabelSample, labelled_texts
from holdfast.llm.tasks import (
    Texts,
    add_columns,
    map_row_partitions,
    broadcast_model,
    text_bytes,
)
from holdfast.llm.word_inputs import (
    EMBEDDING_DIM,
    N_CHANNELS,
    HashedEmbedding,
    Evidence,
    FoldEvidence,
    Vocabulary,
)
from holdfast.llm.words import (
    SlidingWindows,
    lengths_to_offsets,
    distinct,
    run_starts,
    split_terms,
)
from holdfast.workspace import materialise

_CLEAN_PER_STEP, _TOXIC_PER_STEP = 40, 24
_FINE_TUNE_BATCH_SIZE = 256
_FINE_TUNE_RATE = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the network, the sliding windows and the training budget.

    The training sample has at most ``documents_per_class`` whole documents per class, and stops taking
    documents of a class once their text reaches ``bytes_per_class`` bytes.
    """

    window_words: int = 128
    stride_words: int = 96
    hidden_units: int = 8
    documents_per_class: int = 4_000
    bytes_per_class: int = 8 << 20
    alternations: int = 3
    steps_per_alternation: int = 100
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the lookup tables for its input features. The output bias includes ``calibration``."""

    evidence: Evidence
    embeddings: dict[str, np.ndarray]
    network: AttentiveGru
    settings: ToxicitySettings
    calibration: float = 0.0

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        words = split_terms(texts)
        vocabulary, tokens = Vocabulary.of(words)
        windows = SlidingWindows.over(
            words.bounds, self.settings.window_words, self.settings.stride_words
        )
        max_scores = np.zeros(len(texts))
        if len(windows):
            inputs = HashedEmbedding(vocabulary).inputs(
                self.embeddings, self.evidence.of(vocabulary)
            )
            np.maximum.at(
                max_scores,
                windows.owners,
                logistic(self.network.log_odds(inputs, windows.of(tokens, PADDING))),
            )
        return max_scores


def fit_toxicity_distributed(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel | None:
    """Train on every document in ``labels``, in two distributed passes over their texts.

    The first pass computes the evidence. In the second, each task trains the network on the highest-scoring window
    of each of its documents, and the per-task weights are averaged. The model from ``fit_toxicity_on_sample`` only
    provides a shared initialisation.
    """
    examples = labelled_texts(docs, labels)
    corpus_evidence = compute_evidence(examples)
    model = fit_toxicity_on_sample(docs, labels, settings, corpus_evidence)
    return model and _fine_tune(model, examples, corpus_evidence)


def fit_toxicity_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    corpus_evidence: FoldEvidence | None = None,
) -> ToxicityModel | None:
    """Train on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Texts are deduplicated within each class. Returns None unless both classes have a document with words.
    If given, ``corpus_evidence`` is used instead of evidence computed from the sample.
    """
    sample = LabelSample.draw(docs, labels, settings.documents_per_class)
    sampled_docs = sample.select_from(docs.select("doc_id", text_bytes().alias("text")))
    sampled_docs = materialise(
        sampled_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    text_sizes = dict(sampled_docs.select("doc_id", length("text")).collect())

    def limit_to_byte_budget(ids: list[int]) -> list[int]:
        offsets = accumulate(map(text_sizes.get, ids), initial=0)
        return [
            doc_id
            for doc_id, offset in zip(ids, offsets)
            if offset < settings.bytes_per_class
        ]

    capped_sample = LabelSample(
        (limit_to_byte_budget(sample.ids[0]), limit_to_byte_budget(sample.ids[1])),
        sample.totals,
    )
    table = capped_sample.select_from(sampled_docs).toArrow()
    examples = sorted(
        set(zip(table["text"].to_pylist(), table["label"].to_pylist(), strict=True))
    )
    toxic_prior = sample.totals[1] / max(sum(sample.totals), 1)
    texts = [text for text, _ in examples]
    classes = np.array([label for _, label in examples])
    return train_toxicity_model(texts, classes, toxic_prior, settings, corpus_evidence)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | None,
    cutoff: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``cutoff``) without a shuffle.

    Null texts and texts without words score 0, as do all texts if ``model`` is None. Duplicate rows are
    preserved, and output columns replace input columns of the same name.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: Texts) -> tuple:
        scores = (
            model_broadcast.value.scores(texts)
            if model_broadcast.value
            else np.zeros(len(texts))
        )
        return scores, (scores >= cutoff).astype(np.int32)

    return add_columns(docs, score_batch, "score double, predicted int", keep)


def train_toxicity_model(
    texts: Texts,
    labels: np.ndarray,
    toxic_prior: float,
    settings: ToxicitySettings,
    corpus_evidence: FoldEvidence | None = None,
) -> ToxicityModel | None:
    """Train on sorted texts and calibrate the scores to ``toxic_prior``, the toxic fraction of the population."""
    if len(set(labels.tolist())) < 2:
        return None
    vocabulary, tokens, bounds = _encode_words(texts)
    windows = SlidingWindows.over(bounds, settings.window_words, settings.stride_words)
    if len(set(labels[windows.owners].tolist())) < 2:
        return None
    if corpus_evidence:
        folds = assign_folds(vocabulary.hashes[tokens], bounds)
        evidence = corpus_evidence.overall()
        held_out = corpus_evidence.held_out(vocabulary)
    else:
        # Near duplicates usually sort next to each other, so assign consecutive texts to the same fold.
        folds = np.arange(len(texts)) // max(1, len(texts) // (10 * N_FOLDS)) % N_FOLDS
        doc_freqs = np.zeros((N_FOLDS, 2, len(vocabulary)), np.int32)
        for i, (fold, label) in enumerate(zip(folds, labels, strict=True)):
            doc_freqs[fold, label, distinct(tokens[bounds[i] : bounds[i + 1]])] += 1
        evidence, held_out = Evidence.fit(vocabulary, doc_freqs)

    rng = np.random.default_rng(settings.seed)
    network = AttentiveGru.untrained(
        2 * EMBEDDING_DIM + N_CHANNELS, settings.hidden_units, rng
    )
    model = ToxicityModel(
        evidence, HashedEmbedding.untrained_tables(), network, settings
    )
    examples = _TrainingWindows(
        vocabulary, held_out, windows.of(tokens, PADDING), folds[windows.owners]
    )
    _train_alternating(model, examples, windows.owners, labels[windows.owners], rng)
    prior_odds = toxic_prior / (1 - toxic_prior)
    calibration = np.log(prior_odds * _CLEAN_PER_STEP / _TOXIC_PER_STEP)
    network.weights["output_bias"] += calibration
    return replace(model, calibration=calibration)


def _fine_tune(
    base_model: ToxicityModel, examples: DataFrame, corpus_evidence: FoldEvidence
) -> ToxicityModel:
    """Fine-tune in place for one epoch over all ``labelled_texts``, with the class balance of ``_train_alternating``."""
    class_totals = dict(examples.groupBy("label").sum("weight").collect())
    class_ratios = np.array([_CLEAN_PER_STEP, _TOXIC_PER_STEP]) / (
        _CLEAN_PER_STEP + _TOXIC_PER_STEP
    )
    class_weights = (
        class_ratios * sum(class_totals.values()) / [class_totals[0], class_totals[1]]
    )
    settings = base_model.settings
    broadcast = broadcast_model(
        examples.sparkSession,
        (replace(base_model, evidence=Evidence([], [])), corpus_evidence),
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        model, n_docs = deepcopy(broadcast.value[0]), 0
        network_optimiser, embedding_optimiser = _build_optimisers(model)
        model.network.weights["output_bias"] -= model.calibration
        initial_weights = _flatten_weights(model)
        for batch in batches:
            words = split_terms(batch["text"].to_pylist())
            windows = SlidingWindows.over(
                words.bounds, settings.window_words, settings.stride_words
            )
            if not len(windows):
                continue
            (vocabulary, tokens), doc_indices = Vocabulary.of(words), windows.owners
            folds = assign_folds(vocabulary.hashes[tokens], words.bounds)[doc_indices]
            labels = to_vector(batch["label"])[doc_indices]
            dataset = _TrainingWindows(
                vocabulary,
                broadcast.value[1].held_out(vocabulary),
                windows.of(tokens, PADDING),
                folds,
            )
            top_windows = np.lexsort((-dataset.log_odds(model), doc_indices))[
                run_starts(doc_indices)
            ]
            sample_weights = (
                class_weights[labels] * to_vector(batch["weight"])[doc_indices]
            )
            for indices in np.array_split(
                top_windows, len(top_windows) // _FINE_TUNE_BATCH_SIZE + 1
            ):
                embedding, *minibatch = dataset.batch(model, indices)
                weight_grads, input_grads = model.network.gradients(
                    *minibatch, labels[indices], sample_weights[indices]
                )
                network_optimiser.step(weight_grads, _FINE_TUNE_RATE)
                embedding_optimiser.step(
                    embedding.gradients(input_grads), _FINE_TUNE_RATE
                )
            n_docs += len(top_windows)
        deltas = n_docs * np.append(_flatten_weights(model) - initial_weights, 1.0)
        yield np.flatnonzero(deltas), deltas[deltas != 0]

    delta_sums = (
        map_row_partitions(examples, train_partition, "place long, move double")
        .groupBy("place")
        .sum("move")
        .toArrow()
    )
    deltas = np.bincount(*map(to_vector, delta_sums.columns))
    params = (base_model.network.weights | base_model.embeddings).values()
    for param, delta in zip(
        params,
        np.split(deltas / deltas[-1], np.cumsum([param.size for param in params])),
    ):
        param += delta.reshape(param.shape)
    return base_model


def _flatten_weights(model: ToxicityModel) -> np.ndarray:
    return np.concatenate(
        [param.ravel() for param in (model.network.weights | model.embeddings).values()]
    )


def _build_optimisers(model: ToxicityModel) -> tuple[Adam, Adam]:
    """Return the Adam optimisers for the network and for the embeddings."""
    weights = model.network.weights
    # A large epsilon stops the embeddings of rare words, whose gradients are tiny, from overfitting to their documents.
    embedding_optimiser = Adam(
        model.embeddings, dict.fromkeys(model.embeddings, 0.01), epsilon=1e-2
    )
    return Adam(weights, dict.fromkeys(weights, 0.04)), embedding_optimiser


@dataclass(frozen=True)
class _TrainingWindows:
    """Training windows as rows of token ids, with each window's fold and each fold's held-out evidence."""

    vocabulary: Vocabulary
    evidence: np.ndarray
    windows: np.ndarray
    folds: np.ndarray

    def strongest_evidence(self) -> np.ndarray:
        word_evidence = self.evidence.sum(axis=2)[self.folds[:, None], self.windows]
        return np.where(self.windows == PADDING, 0, word_evidence).max(axis=1)

    def log_odds(self, model: ToxicityModel) -> np.ndarray:
        result = np.empty(len(self.windows))
        for indices in np.array_split(np.arange(len(result)), len(result) // 1024 + 1):
            _, inputs, windows = self.batch(model, indices)
            result[indices] = model.network.log_odds(inputs, windows)
        return result

    def batch(
        self, model: ToxicityModel, indices: np.ndarray
    ) -> tuple[HashedEmbedding, np.ndarray, np.ndarray]:
        """Return the embedding and inputs for the words in the selected windows, and the windows reindexed to match."""
        windows = self.windows[indices]
        vocab_size = len(self.vocabulary)
        is_word = windows != PADDING
        keys, windows[is_word] = np.unique(
            (self.folds[indices, None] * vocab_size + windows)[is_word],
            return_inverse=True,
        )
        embedding = HashedEmbedding(self.vocabulary.take(keys % vocab_size))
        return (
            embedding,
            embedding.inputs(
                model.embeddings, self.evidence[keys // vocab_size, keys % vocab_size]
            ),
            windows,
        )


def _train_alternating(
    model: ToxicityModel,
    examples: _TrainingWindows,
    doc_indices: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    settings, (network_optimiser, embedding_optimiser) = (
        model.settings,
        _build_optimisers(model),
    )
    clean = np.empty(0, np.int64)
    total_steps = settings.alternations * settings.steps_per_alternation
    for alternation in range(settings.alternations):
        window_scores = (
            examples.log_odds(model) if alternation else examples.strongest_evidence()
        )
        top_windows = np.lexsort((-window_scores, doc_indices))[run_starts(doc_indices)]
        clean = np.concatenate([clean, top_windows[labels[top_windows] == 0]])
        toxic = top_windows[labels[top_windows] == 1]
        for _ in range(settings.steps_per_alternation):
            indices = np.concatenate(
                [rng.choice(clean, _CLEAN_PER_STEP), rng.choice(toxic, _TOXIC_PER_STEP)]
            )
            embedding, inputs, windows = examples.batch(model, indices)
            weight_grads, input_grads = model.network.gradients(
                inputs, windows, labels[indices]
            )
            lr_scale = min(1.0, 2 * (1 - network_optimiser.steps / total_steps))
            network_optimiser.step(weight_grads, lr_scale)
            embedding_optimiser.step(embedding.gradients(input_grads), lr_scale)


def _encode_words(texts: Texts) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the vocabulary, the concatenated token ids and the offsets of each text."""
    batch_vocabs, tokens, counts = [], [], []
    for batch in batched(texts, 256):
        words = split_terms(batch)
        batch_vocab, token_ids = Vocabulary.of(words)
        batch_vocabs.append(batch_vocab)
        tokens.append(token_ids.astype(np.int32))
        counts.append(words.counts)
    vocabulary, id_maps = Vocabulary.merge(batch_vocabs)
    tokens = [
        id_map[local_ids].astype(np.int32)
        for id_map, local_ids in zip(id_maps, tokens, strict=True)
    ]
    return (
        vocabulary,
        np.concatenate(tokens),
        lengths_to_offsets(np.concatenate(counts)),
    )
