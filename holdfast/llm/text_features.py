"""Language-independent features that measure how closely a text resembles prose, computed on the executors."""

from __future__ import annotations

import string

import numpy as np

from holdfast.llm.tasks import Texts
from holdfast.llm.words import mix64, run_starts, split_words, segment_sum

N_SHAPE_FEATURES = 21
N_WORD_BUCKETS = 128

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    b" \t\r",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_IS_LETTER = _BYTE_CLASS_MATRIX[:, [0, 1, -1]].any(axis=1)


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one row per text: ``N_SHAPE_FEATURES`` ratios and sizes, then square roots of hashed word frequencies."""
    words = split_words(texts)
    hashes = words.hashes()
    lengths = words.lengths
    counts = words.counts
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    n_words = np.maximum(counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sum(values, words.bounds) / n_words

    def duplicate_ratios(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fraction of each text's keys that are duplicates, in total and for its most frequent key."""
        sorted_keys = np.sort(doc_indices.astype(np.uint64) << 40 | keys >> 24)
        starts = run_starts(sorted_keys)
        max_duplicates = np.zeros(len(texts))
        n_duplicates = np.diff(starts, append=len(sorted_keys)) - 1.0
        np.maximum.at(max_duplicates, doc_indices[starts], n_duplicates)
        return (
            np.bincount(doc_indices[starts], n_duplicates, len(texts)) / n_words,
            max_duplicates / n_words,
        )

    def lag_hashes(offset: int) -> np.ndarray:
        return np.where(
            np.arange(len(hashes)) - words.bounds[doc_indices] >= offset,
            np.roll(hashes, offset),
            0,
        )

    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    shape_features = np.column_stack(
        [
            byte_counts
            @ _BYTE_CLASS_MATRIX
            / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
            np.log1p(counts),
            np.log1p(mean_per_text(lengths)),
            mean_per_text(lengths == 1),
            mean_per_text(lengths <= 3),
            mean_per_text(lengths > 20),
            mean_per_text(
                _IS_LETTER[np.frombuffer(words.data, np.uint8)[words.starts]]
            ),
            mean_per_text(hashes == lag_hashes(1)),
            *duplicate_ratios(hashes),
            *duplicate_ratios(mix64(mix64(lag_hashes(2)) + lag_hashes(1)) + hashes),
            [
                (len(lines) - len(set(lines))) / max(len(lines), 1)
                for lines in lines_per_text
            ],
        ]
    )
    buckets = doc_indices * N_WORD_BUCKETS + (hashes % N_WORD_BUCKETS).astype(np.int64)
    bucket_freqs = (
        np.bincount(buckets, minlength=len(texts) * N_WORD_BUCKETS).reshape(
            len(texts), -1
        )
        / n_words[:, None]
    )
    return np.hstack([shape_features, np.sqrt(bucket_freqs)]).astype(np.float32)
