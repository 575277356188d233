"""Word-level and character n-gram input features for a recurrent network.

Both levels provide a trained embedding and an evidence score: the log-count ratio between toxic and clean
training documents (Wang and Manning, 2012). The evidence makes a few hundred document-level labels sufficient,
and the character n-grams generalise it to spellings and inflections not seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from holdfast.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    lengths_to_offsets,
    sliding_uint64_view,
    concat_ranges,
)

NGRAM_SIZES = (3, 4, 5, 6, 8)
N_CHANNELS = 1 + len(NGRAM_SIZES)
EMBEDDING_BITS = 14
EMBEDDING_DIM = 4

_PRIOR_DOCUMENTS = 30.0
_MIN_EVIDENCE = 0.1


@dataclass(frozen=True)
class Vocabulary:
    """Words and their hashes. Each word is stored with a leading and a trailing space."""

    letters: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: WordSpans) -> tuple[Vocabulary, np.ndarray]:
        """Build a vocabulary of the distinct words and return it with the word ID of each occurrence."""
        word_ids, hashes = pd.factorize(words.hashes())
        occurrence_indices = np.empty(len(hashes), np.int64)
        occurrence_indices[word_ids] = np.arange(len(word_ids))
        padded_lengths = words.lengths[occurrence_indices] + 2
        word_bytes = np.frombuffer(words.data, np.uint8)[
            concat_ranges(words.starts[occurrence_indices] - 1, padded_lengths)
        ]
        offsets = lengths_to_offsets(padded_lengths)
        word_bytes[offsets[:-1]] = word_bytes[offsets[1:] - 1] = ord(" ")
        return cls(word_bytes, offsets, hashes), word_ids

    @classmethod
    def merge(
        cls, vocabularies: list[Vocabulary]
    ) -> tuple[Vocabulary, list[np.ndarray]]:
        """Merge and deduplicate vocabularies, returning the result and each input's remapped word IDs."""
        lengths = np.concatenate([np.diff(vocab.bounds) for vocab in vocabularies])
        hashes = np.concatenate([vocab.hashes for vocab in vocabularies])
        _, first_indices, word_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        combined = cls(
            np.concatenate([vocab.letters for vocab in vocabularies]),
            lengths_to_offsets(lengths),
            hashes,
        )
        return combined.take(first_indices), np.split(
            word_ids, lengths_to_offsets([len(vocab) for vocab in vocabularies])[1:-1]
        )

    def __len__(self) -> int:
        return len(self.hashes)

    def take(self, word_ids: np.ndarray) -> Vocabulary:
        """Return a vocabulary containing the words with the given IDs."""
        lengths = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return Vocabulary(
            self.letters[concat_ranges(self.bounds[word_ids], lengths)],
            lengths_to_offsets(lengths),
            self.hashes[word_ids],
        )

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word ID of every ``size``-byte n-gram in the space-padded words."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        packed_bytes = sliding_uint64_view(self.letters.tobytes() + bytes(8))[
            concat_ranges(self.bounds[:-1], counts)
        ]
        return (packed_bytes & (1 << 8 * size) - 1) * GOLDEN_GAMMA, np.repeat(
            np.arange(len(self)), counts
        )

    def channels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(keys, word_ids)`` for each channel: whole words first, then each n-gram size."""
        yield self.hashes, np.arange(len(self))
        yield from map(self.grams, NGRAM_SIZES)


@dataclass(frozen=True)
class Evidence:
    """Per-channel lookup tables of the keys associated with toxic documents and their log-count ratios."""

    keys: list[pd.Index]
    values: list[np.ndarray]

    @classmethod
    def fit(
        cls, vocabulary: Vocabulary, doc_counts: np.ndarray
    ) -> tuple[Evidence, np.ndarray]:
        """Return the evidence fitted on all folds, and each word's out-of-fold evidence for every fold.

        ``doc_counts`` holds each word's document frequency by fold and label. Train the network on the
        out-of-fold values; otherwise a document's own label leaks into its features.
        """
        label_totals = doc_counts.sum(axis=(0, 2))
        evidence = cls([], [])
        out_of_fold = np.zeros(
            (len(doc_counts), len(vocabulary), N_CHANNELS), np.float32
        )
        for channel, (keys, word_ids) in enumerate(vocabulary.channels()):
            codes, unique_keys = pd.factorize(keys)
            counts = np.empty((len(doc_counts), 2, len(unique_keys)), np.float32)
            for fold_and_label in np.ndindex(counts.shape[:2]):
                counts[fold_and_label] = np.bincount(
                    codes, doc_counts[fold_and_label][word_ids], len(unique_keys)
                )
            total_counts = counts.sum(axis=0)
            for fold, fold_counts in enumerate(counts):
                out_of_fold[fold, :, channel] = _max_by_group(
                    evidence_from_counts(total_counts - fold_counts, label_totals)[
                        codes
                    ],
                    word_ids,
                    len(vocabulary),
                )
            values = evidence_from_counts(total_counts, label_totals)
            evidence.keys.append(pd.Index(unique_keys[values > 0]))
            evidence.values.append(np.append(values[values > 0], np.float32(0)))
        return evidence, out_of_fold

    def of(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return the maximum evidence for each word and channel."""
        tables = zip(self.keys, self.values, vocabulary.channels(), strict=True)
        vocab_size = len(vocabulary)
        return np.column_stack(
            [
                _max_by_group(values[index.get_indexer(keys)], word_ids, vocab_size)
                for index, values, (keys, word_ids) in tables
            ]
        )


@dataclass(frozen=True)
class FoldEvidence:
    """Like ``Evidence``, with one row of out-of-fold values per fold and a final row fitted on all folds."""

    keys: list[pd.Index]
    values: list[np.ndarray]

    def overall(self) -> Evidence:
        """Return the evidence fitted on all folds."""
        nonzero_indices = [np.flatnonzero(values[-1]) for values in self.values]
        keys = [
            index[positions]
            for index, positions in zip(self.keys, nonzero_indices, strict=True)
        ]
        return Evidence(
            keys,
            [
                values[-1, np.append(positions, -1)]
                for values, positions in zip(self.values, nonzero_indices, strict=True)
            ],
        )

    def held_out(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return the out-of-fold evidence, indexed by fold, word and channel."""
        out_of_fold = np.zeros(
            (len(self.values[0]) - 1, len(vocabulary), N_CHANNELS), np.float32
        )
        for channel, (keys, word_ids) in enumerate(vocabulary.channels()):
            positions = self.keys[channel].get_indexer(keys)
            positions, word_ids = positions[positions >= 0], word_ids[positions >= 0]
            for fold, values in enumerate(self.values[channel][:-1]):
                out_of_fold[fold, :, channel] = _max_by_group(
                    values[positions], word_ids, len(vocabulary)
                )
        return out_of_fold


class HashedEmbedding:
    """Embedding lookup in two hashed tables: ``words``, and ``characters`` (averaged over a word's trigrams)."""

    def __init__(self, vocabulary: Vocabulary):
        trigrams, word_ids = vocabulary.grams(3)
        self._size = len(vocabulary)
        self._uses = {
            "words": (
                _embedding_indices(vocabulary.hashes),
                np.arange(self._size),
                1.0,
            ),
            "characters": (
                _embedding_indices(trigrams),
                word_ids,
                1 / (np.diff(vocabulary.bounds) - 2),
            ),
        }

    @staticmethod
    def untrained_tables() -> dict[str, np.ndarray]:
        """Return zero-initialised embedding tables with one row per dimension."""
        return {
            name: np.zeros((EMBEDDING_DIM, 1 << EMBEDDING_BITS), np.float32)
            for name in ("words", "characters")
        }

    def inputs(self, tables: dict[str, np.ndarray], evidence: np.ndarray) -> np.ndarray:
        """Build each word's input vector by concatenating its two embeddings and its evidence."""
        embeddings = [
            weight * np.bincount(word_ids, dim_values[buckets], self._size)
            for name, (buckets, word_ids, weight) in self._uses.items()
            for dim_values in tables[name]
        ]
        return np.column_stack([*embeddings, evidence / 2]).astype(np.float32)

    def gradients(self, input_grads: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the gradients of the input vectors to each embedding table."""
        gradients = {}
        for i, (name, (buckets, word_ids, weight)) in enumerate(self._uses.items()):
            embedding_grads = (
                input_grads.T[i * EMBEDDING_DIM : (i + 1) * EMBEDDING_DIM] * weight
            )
            gradients[name] = np.array(
                [
                    np.bincount(buckets, dim_grads[word_ids], 1 << EMBEDDING_BITS)
                    for dim_grads in embedding_grads
                ]
            )
        return gradients


def evidence_from_counts(counts: np.ndarray, label_totals: np.ndarray) -> np.ndarray:
    """Compute each key's evidence from its per-label counts; ``label_totals`` sums the counts over all words."""
    prior = _PRIOR_DOCUMENTS * (label_totals + 1) / (label_totals + 1).sum()
    log_ratio = np.log((1 + counts[1] / prior[1]) / (1 + counts[0] / prior[0]))
    return np.where((counts[1] > 1) & (log_ratio > _MIN_EVIDENCE), log_ratio, 0).astype(
        np.float32
    )


def _embedding_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - EMBEDDING_BITS)).astype(np.int64)


def _max_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    group_max = np.zeros(n_groups, np.float32)
    np.maximum.at(group_max, group_ids, values)
    return group_max
