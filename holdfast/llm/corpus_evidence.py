"""Distributed computation of word- and character-level evidence scores over all labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.functions.batches import from_matrix, to_matrix, to_vector
from holdfast.llm.tasks import map_row_partitions
from holdfast.llm.word_inputs import (
    N_CHANNELS,
    FoldEvidence,
    Vocabulary,
    evidence_from_counts,
)
from holdfast.llm.words import lengths_to_offsets, distinct, mix64, split_terms
from holdfast.workspace import temporaries

N_FOLDS = 5
MAX_EVIDENCE_KEYS = 1 << 20

_COUNT_COLUMNS = [f"in_{fold}_{label}" for fold in range(N_FOLDS) for label in (0, 1)]
_COUNT_SCHEMA = ", ".join(f"{name} double" for name in _COUNT_COLUMNS)


def assign_folds(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Assign each text a fold by the MinHash of its word bigrams, so near-duplicates usually share a fold."""
    folds = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[offsets[non_empty]] = 0
    folds[non_empty] = (
        np.minimum.reduceat(mix64(hashes + 3 * prev_hashes), offsets[non_empty])
        % N_FOLDS
    )
    return folds


def compute_evidence(examples: DataFrame) -> FoldEvidence:
    """Compute evidence scores from exact counts over the full output of ``labelled_texts``.

    The result is copied to every task, so its size is capped. If more than ``MAX_EVIDENCE_KEYS`` keys are associated
    with toxic documents, only those ranking highest by score times toxic document count are kept.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    with temporaries() as store:
        partial_counts = map_row_partitions(
            examples, _count_words, f"hash long, word binary, {_COUNT_SCHEMA}"
        )
        word_counts = store(partial_counts.groupBy("hash", "word").agg(*sum_exprs))
        label_totals = np.reshape(
            word_counts.agg(*sum_exprs).fillna(0.0).first(), (N_FOLDS, 2)
        ).sum(axis=0)
        grouped = word_counts.mapInArrow(
            _expand_word_keys, f"channel long, key long, {_COUNT_SCHEMA}"
        ).groupBy("channel", "key")
        schema = "channel long, key long, band long, values array<float>"
        scored_df = store(
            grouped.agg(*sum_exprs).mapInArrow(
                lambda batches: _score_keys(batches, label_totals), schema
            )
        )
        band_counts = sorted(scored_df.groupBy("band").count().collect(), reverse=True)
        cumulative_sizes = np.cumsum([size for _, size in band_counts])
        top_bands = [
            band
            for (band, _), size in zip(band_counts, cumulative_sizes, strict=True)
            if size <= MAX_EVIDENCE_KEYS
        ]
        table = scored_df.where(col("band").isin(top_bands)).drop("band").toArrow()
    channels = to_vector(table["channel"])
    values = to_matrix(table["values"]).reshape(-1, N_FOLDS + 1)
    channel_masks = [channels == channel for channel in range(N_CHANNELS)]
    indexes = [
        pd.Index(to_vector(table["key"])[mask].view(np.uint64))
        for mask in channel_masks
    ]
    return FoldEvidence(
        indexes, [np.pad(values[mask].T, [(0, 0), (0, 1)]) for mask in channel_masks]
    )


def _count_words(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the weighted document frequency of each word, by fold and label, for each batch."""
    for batch in slices:
        words = split_terms(batch["text"].to_pylist())
        vocabulary, tokens = Vocabulary.of(words)
        if vocab_size := len(vocabulary):
            column_idx = 2 * assign_folds(
                vocabulary.hashes[tokens], words.bounds
            ) + to_vector(batch["label"])
            doc_idx, word_idx = np.divmod(
                distinct(
                    np.repeat(np.arange(len(batch)), words.counts) * vocab_size + tokens
                ),
                vocab_size,
            )
            counts = np.bincount(
                column_idx[doc_idx] * vocab_size + word_idx,
                to_vector(batch["weight"])[doc_idx],
                len(_COUNT_COLUMNS) * vocab_size,
            )
            buffers = [
                None,
                pa.py_buffer(vocabulary.bounds.astype(np.int32)),
                pa.py_buffer(vocabulary.letters),
            ]
            word_bytes = pa.Array.from_buffers(pa.binary(), vocab_size, buffers)
            yield vocabulary.hashes.view(np.int64), word_bytes, *counts.reshape(
                -1, vocab_size
            )


def _expand_word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        words = batch["word"].to_pylist()
        hashes = to_vector(batch["hash"]).view(np.uint64)
        vocabulary = Vocabulary(
            np.frombuffer(b"".join(words), np.uint8),
            lengths_to_offsets(list(map(len, words))),
            hashes,
        )
        for channel, (keys, word_idx) in enumerate(vocabulary.channels()):
            counts = {name: batch[name].take(word_idx) for name in _COUNT_COLUMNS}
            yield pa.record_batch(
                {
                    "channel": np.full(len(keys), channel),
                    "key": keys.view(np.int64),
                    **counts,
                }
            )


def _score_keys(
    batches: Iterator[pa.RecordBatch], label_totals: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield keys with a non-zero score. ``band`` is a log-scale bucket of score times toxic document count."""
    for batch in filter(len, batches):
        fold_counts = (
            np.array([to_vector(batch[name]) for name in _COUNT_COLUMNS])
            .reshape(N_FOLDS, 2, -1)
            .round(6)
        )
        overall = fold_counts.sum(axis=0)
        scores = np.column_stack(
            [
                evidence_from_counts(counts, label_totals)
                for counts in (*(overall - fold_counts), overall)
            ]
        )
        band = (16 * np.log1p(scores.max(axis=1) * overall[1])).astype(np.int64)
        columns = {
            "channel": batch["channel"],
            "key": batch["key"],
            "band": band,
            "values": from_matrix(scores),
        }
        yield pa.record_batch(columns).filter(scores.any(axis=1))
