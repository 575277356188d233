"""Latent semantic indexing (LSI) for matching short text chunks against all passages of a corpus.

A passage is a sliding window of words, represented as a vector of IDF weights over its hashed terms, with IDF
computed per passage. Passages and chunks are compared in a latent space given by a truncated SVD of those
vectors, computed with randomised subspace iteration (Halko, Martinsson and Tropp, 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from holdfast.functions.batches import row_slices
from holdfast.llm.tasks import Texts, broadcast_model, sum_over_texts
from holdfast.llm.words import SlidingWindows, lengths_to_offsets, split_terms
from holdfast.workspace import materialise

PASSAGE_WORDS = 64
# Also the passage stride, so any chunk up to this length is fully contained in some passage.
CHUNK_WORDS = PASSAGE_WORDS // 2

_TERM_BITS = 20
_NO_TERM = 1 << _TERM_BITS
_OVERSAMPLING = 8
_PASSAGE_BATCH_SIZE = 512
# Keep fit tasks large: each returns a dense matrix of several megabytes, regardless of its input size.
_PASSAGES_PER_TASK = 200_000
_WIDTH_GROWTH_FACTOR = 1.25


def split_passages(texts: Texts) -> tuple[np.ndarray, np.ndarray, SlidingWindows]:
    """Tokenise texts and return their term hashes, per-text offsets into the hashes, and passage windows."""
    words = split_terms(texts)
    return (
        words.hashes(),
        words.bounds,
        SlidingWindows.over(words.bounds, PASSAGE_WORDS, CHUNK_WORDS),
    )


@dataclass(frozen=True)
class PassageCorpus:
    """Passage-level ``idf`` of each hashed term in a corpus, with the training documents and their passage count."""

    idf: np.ndarray
    fitted_on: DataFrame
    n_fitted: float

    @classmethod
    def of(cls, docs: DataFrame, fit_passages: int | None = None) -> PassageCorpus:
        """Compute IDF in one pass. Train on all documents, or on a hash sample of about ``fit_passages`` passages."""

        def count_terms(frequencies: np.ndarray, texts: Texts) -> None:
            hashes, _, passages = split_passages(texts)
            terms = _term_sets(hashes, passages)
            np.add.at(frequencies, terms[terms != _NO_TERM], 1.0)
            frequencies[_NO_TERM] += len(passages)

        frequencies = sum_over_texts(docs, count_terms, (_NO_TERM + 1,))
        n_passages = frequencies[_NO_TERM]
        idf = np.append(np.log((n_passages + 2) / (frequencies[:-1] + 1)), 0).astype(
            np.float32
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        if fit_passages is None:
            n_waves = int(n_passages) // (parallelism * _PASSAGES_PER_TASK) + 1
            return cls(idf, docs.coalesce(parallelism * n_waves), n_passages)
        fraction = min(1.0, fit_passages / max(n_passages, 1))
        sample = docs.filter(
            pmod(xxhash64("doc_id", "text"), lit(1 << 40)) < fraction * (1 << 40)
        ).select("text")
        n_partitions = min(parallelism, int(fraction * n_passages) // 2_000 + 1)
        return cls(
            idf, materialise(sample.repartition(n_partitions)), fraction * n_passages
        )

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF weight of each term hash."""
        return self.idf[hashes >> (64 - _TERM_BITS)]


class LatentIndex:
    """LSI index of a bounded set of chunks, fitted on the chunks and the corpus with equal total weight.

    The SVD is restricted to the chunks' vocabulary, since no other term can increase cosine similarity to a chunk.
    The iteration is initialised from the chunks' subspace, so one distributed pass over the corpus is enough;
    the Nystroem method recovers the components from the resulting matrix product.
    """

    def __init__(
        self,
        chunks: list[np.ndarray],
        weights: np.ndarray,
        corpus: PassageCorpus,
        rank: int,
        seed: int = 0,
    ):
        windows = SlidingWindows.over(
            lengths_to_offsets([len(chunk) for chunk in chunks]),
            CHUNK_WORDS,
            CHUNK_WORDS,
        )
        terms = _term_sets(np.concatenate(chunks), windows)
        self._space = vocab = _TermIndex(
            corpus.idf, np.unique(terms[terms != _NO_TERM])
        )
        chunk_vectors = vocab.vectors(terms)
        row_weights = weights / weights.sum() * max(corpus.n_fitted, 1)

        def multiply_gram(matrix: np.ndarray) -> np.ndarray:
            model_bc = broadcast_model(
                corpus.fitted_on.sparkSession, (vocab, matrix.astype(np.float32))
            )

            def accumulate(acc: np.ndarray, texts: Texts) -> None:
                (hashes, _, passages), (term_index, factor) = (
                    split_passages(texts),
                    model_bc.value,
                )
                acc += term_index.vectors(_term_sets(hashes, passages)).gram_times(
                    factor
                )

            corpus_product = sum_over_texts(corpus.fitted_on, accumulate, matrix.shape)
            model_bc.unpersist()
            return corpus_product + chunk_vectors.gram_times(matrix, row_weights)

        gaussian = np.random.default_rng(seed).normal(
            size=(vocab.size, min(vocab.size, rank + _OVERSAMPLING))
        )
        basis = np.linalg.qr(chunk_vectors.gram_times(gaussian, row_weights))[0]
        product = multiply_gram(basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        nystroem_factor = (
            product
            @ eigenvectors
            / np.sqrt(np.maximum(eigenvalues, 1e-6 * eigenvalues[-1]))
        )
        components, singular_values, _ = np.linalg.svd(
            nystroem_factor, full_matrices=False
        )
        self._components = np.ascontiguousarray(components[:, :rank], np.float32)

        # Fold in both sides with inverse singular values, so components common to all passages do not dominate.
        embeddings = chunk_vectors.times(self._components)
        directions = embeddings / np.maximum(
            singular_values[:rank] ** 2, row_weights.max()
        )
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-30
        )
        self._directions = np.ascontiguousarray(directions.T, np.float32)
        self._lengths = (
            (directions * embeddings).sum(axis=1) * chunk_vectors.norms
        ).astype(np.float32)

    def search(
        self, hashes: np.ndarray, passages: SlidingWindows, min_ratio: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, chunk, cosine) where the cosine is at least ``min_ratio`` times that of a verbatim copy.

        The cosine compares the passage with the chunk's latent-space reconstruction. A verbatim copy of the chunk
        scores lower the more unrelated text the passage contains, so no fixed threshold would suit all pairs.
        """
        for batch in row_slices(len(passages), 1, _PASSAGE_BATCH_SIZE):
            vectors = self._space.vectors(_term_sets(hashes, passages[batch]))
            cosines = vectors.times(self._components) @ self._directions
            matches = np.flatnonzero(
                cosines * vectors.norms[:, None] >= min_ratio * self._lengths
            )
            rows, chunks = np.divmod(matches, len(self._lengths))
            yield from zip(
                (rows + batch.start).tolist(),
                chunks.tolist(),
                cosines[rows, chunks].tolist(),
                strict=True,
            )


class _TermIndex:
    """Maps vocabulary terms to column indices starting at 1. Out-of-vocabulary terms get column 0 and value 0."""

    def __init__(self, idf: np.ndarray, vocab: np.ndarray):
        self.idf, self.size = idf, len(vocab) + 1
        self.columns = np.zeros(len(idf), np.int32)
        self.columns[vocab] = np.arange(1, self.size)

    def vectors(self, terms: np.ndarray) -> _TfidfMatrix:
        weights = self.idf[terms]
        columns = self.columns[terms]
        norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
        return _TfidfMatrix(columns, weights * (columns > 0) / norms[:, None], norms)


@dataclass(frozen=True)
class _TfidfMatrix:
    """Sparse matrix A of L2-normalised TF-IDF rows, stored with a fixed number of entries per row (ELLPACK)."""

    columns: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``A @ matrix``."""
        return _weighted_sums(self.columns, self.values, matrix)

    def gram_times(
        self, matrix: np.ndarray, row_weights: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Return ``A.T @ W @ A @ matrix``, where W is the diagonal matrix of ``row_weights``."""
        projected = self.times(matrix)
        projected *= np.asarray(row_weights, projected.dtype)[..., None]
        nonzero = np.flatnonzero(self.values)
        columns = self.columns.ravel()[nonzero].astype(np.min_scalar_type(len(matrix)))
        nonzero = nonzero[np.argsort(columns, kind="stable")]
        counts = np.bincount(columns, minlength=len(matrix))

        # Bucket terms by frequency, so each bucket can be padded into a matrix with fixed-width rows.
        widths = np.where(
            counts > 0,
            np.ceil(
                _WIDTH_GROWTH_FACTOR
                ** np.ceil(np.log(counts + 0.5) / np.log(_WIDTH_GROWTH_FACTOR))
            ),
            0,
        )
        rows = nonzero // self.columns.shape[1]
        values = self.values.ravel()[nonzero]
        starts = lengths_to_offsets(counts)
        product = np.zeros_like(matrix)
        for width in np.unique(widths[widths > 0]):
            terms = np.flatnonzero(widths == width)
            offsets = np.arange(int(width))
            entries = np.minimum(starts[terms, None] + offsets, len(nonzero) - 1)
            product[terms] = _weighted_sums(
                rows[entries],
                values[entries] * (offsets < counts[terms, None]),
                projected,
            )
        return product


def _weighted_sums(
    indices: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """For each row of ``indices``, return the weighted sum of the ``matrix`` rows it selects."""
    product = np.empty((len(indices), 1, matrix.shape[1]), matrix.dtype)
    for batch in row_slices(len(product), indices.shape[1] * matrix.shape[1], 1 << 17):
        np.matmul(
            weights[batch, None],
            matrix.take(indices[batch], axis=0),
            out=product[batch],
        )
    return product[:, 0]


def _term_sets(hashes: np.ndarray, windows: SlidingWindows) -> np.ndarray:
    """Return one row of distinct hashed terms per window, with ``_NO_TERM`` replacing duplicates and padding."""
    term_ids = (windows.of(hashes, 0) >> (64 - _TERM_BITS)).astype(np.int32)
    terms = np.sort(np.where(windows.filled, term_ids, _NO_TERM), axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _NO_TERM
    return terms
