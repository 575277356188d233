"""Detect documents that quote or paraphrase benchmark items.

Items are split into overlapping chunks. Latent semantic retrieval searches all document passages for candidates
similar to half of a chunk, and each candidate is then verified word by word. Matching ignores case, whitespace and
punctuation. The benchmark is searched in blocks of bounded size, each in two passes without shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import md5
from itertools import batched, compress

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, size, struct, xxhash64

from holdfast.functions.batches import to_list_array
from holdfast.functions.sql import aliased_columns, quote
from holdfast.llm.latent import (
    PASSAGE_WORDS,
    CHUNK_WORDS,
    LatentIndex,
    PassageCorpus,
    split_passages,
)
from holdfast.llm.tasks import (
    Texts,
    add_columns,
    passthrough_columns,
    map_text_partitions,
    broadcast_model,
    text_bytes,
)
from holdfast.llm.words import SlidingWindows, lengths_to_offsets, split_terms
from holdfast.operators.frames import SkewAwareLookup, create_local_df, union_all
from holdfast.workspace import materialise

_LEAK_SCHEMA = (
    "text_md5 string, item_id long, cosine double, overlap double, answer_found boolean"
)
_OUTPUT_COLUMNS = ("contaminated", "item_ids", "cosine", "overlap", "answer_found")
_CLOSING_WORDS = 4
_SLOT_BITS = 10
_CANDIDATE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ContaminationSettings:
    """Leak detection thresholds and search size limits.

    A passage leaks a chunk if it quotes ``quote_words`` consecutive words of it. It also leaks the chunk if it
    contains ``min_coverage`` of the chunk's IDF-weighted terms, and their longest common subsequence has at least
    ``min_words`` words and ``min_overlap`` of the chunk. If the document also contains the item's answer,
    ``min_overlap_with_answer`` applies instead. Items shorter than ``min_words`` words therefore never match. The
    SVD keeps ``rank`` dimensions and is fitted on all passages, or on about ``fit_passages`` of them if that is set.
    ``min_relative_cosine`` is the similarity threshold for ``LatentIndex.search``.
    """

    quote_words: int = 13
    min_words: int = 8
    min_coverage: float = 0.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    min_relative_cosine: float = 0.45
    rank: int = 192
    fit_passages: int | None = None
    block_pieces: int = 1_000


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``item_ids`` that each document leaks, and match metrics.

    The metrics are the maximum ``cosine``, the maximum ``overlap`` (the fraction of a chunk in the longest common
    subsequence), both 0 for a clean document, and ``answer_found``. ``benchmark`` has ``item_id``, ``text`` and
    optionally ``answer``; if an item has no answer, its last few words are used instead.

    Null or empty document and item texts never match, and an empty benchmark leaves all documents clean. An item
    with a null ``item_id`` still flags documents but is not listed. The result depends only on the text, so null ids
    and duplicate rows get no special handling. Input columns with the same names as the outputs are overwritten.
    """
    passthrough = passthrough_columns(docs, keep, _OUTPUT_COLUMNS)
    keyed_df = docs.select(
        F.md5(text_bytes()).alias("text_md5"),
        struct(*passthrough, lit(0).alias("cosine")).alias("row"),
    )
    flagged_df = _find_contaminated_texts(docs, benchmark, settings).join(
        keyed_df, "left"
    )
    return flagged_df.selectExpr(
        *(f"row.{name}" for name in passthrough),
        "leaks IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(cosine, 0D) AS cosine",
        "coalesce(overlap, 0D) AS overlap",
        "coalesce(answer_found, false) AS answer_found",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    keyed_df = docs.select(
        F.md5(text_bytes()).alias("text_md5"),
        struct(*map(quote, docs.columns)).alias("row"),
    )
    return (
        _find_contaminated_texts(docs, benchmark, settings)
        .join(keyed_df, "left")
        .filter("leaks IS NULL")
        .select("row.*")
    )


def lcs_length(
    position_masks: dict[int, int], chunk_length: int, words: Sequence[int]
) -> int:
    """Return the length of the longest common subsequence (LCS) of a chunk and ``words``.

    Uses a bit-parallel algorithm that computes one row of the dynamic programming table at a time (Crochemore
    et al., 2001). ``position_masks`` maps each term to a bitmask of its positions in the chunk.
    """
    row = all_ones = (1 << chunk_length) - 1
    for word in words:
        if matches := row & position_masks.get(word, 0):
            row = ((row + matches) | (row - matches)) & all_ones
    return chunk_length - row.bit_count()


class BenchmarkChunk:
    """Up to ``CHUNK_WORDS`` consecutive terms of a benchmark item, preprocessed for comparison with passages."""

    def __init__(
        self,
        item_id: int | None,
        terms: np.ndarray,
        weights: np.ndarray,
        answer: np.ndarray,
    ):
        self.item_id = item_id
        self.terms = terms
        self.answer = answer.tobytes()
        self.places: dict[int, int] = {}
        for position, term in enumerate(terms.tolist()):
            self.places[term] = self.places.get(term, 0) | 1 << position
        self.weights = dict(zip(terms.tolist(), weights.tolist(), strict=True))

    def compare(
        self, passage: np.ndarray, settings: ContaminationSettings
    ) -> tuple[bool, float]:
        """Return whether the passage quotes this chunk, and the LCS overlap ratio (0 if the match is too weak)."""
        passage_bytes = passage.tobytes()
        words = passage.tolist()
        ngram_size = settings.quote_words
        is_quoted = any(
            self.terms[i : i + ngram_size].tobytes() in passage_bytes
            for i in range(len(self.terms) - ngram_size + 1)
        )
        covered_weight = sum(self.weights[term] for term in self.weights.keys() & words)
        if not is_quoted and covered_weight < settings.min_coverage * sum(
            self.weights.values()
        ):
            return False, 0.0
        n_common = lcs_length(self.places, len(self.terms), words)
        return is_quoted, (
            n_common / len(self.terms)
            if is_quoted or n_common >= settings.min_words
            else 0.0
        )


class _CandidateFilter:
    """Vectorised prefilter that discards candidates that ``BenchmarkChunk.compare`` would reject.

    Each chunk has a small hash table of its term positions. A collision can only make an absent term appear
    present, so there are no false negatives.
    """

    def __init__(self, chunks: Sequence[BenchmarkChunk]):
        chunk_to_idx = {chunk: idx for idx, chunk in enumerate(dict.fromkeys(chunks))}
        self._of_probe = np.array([chunk_to_idx[chunk] for chunk in chunks])
        self._places = np.zeros(
            (len(chunk_to_idx), 1 << _SLOT_BITS),
            np.min_scalar_type((1 << CHUNK_WORDS) - 1),
        )
        self._weights = np.zeros((len(chunk_to_idx), CHUNK_WORDS))
        for chunk, idx in chunk_to_idx.items():
            for term, position_mask in chunk.places.items():
                self._places[idx, term >> (64 - _SLOT_BITS)] |= position_mask
                self._weights[idx, position_mask.bit_length() - 1] = chunk.weights[term]

    def passing(
        self,
        hashes: np.ndarray,
        windows: SlidingWindows,
        query_idx: np.ndarray,
        settings: ContaminationSettings,
    ) -> np.ndarray:
        """Return a mask of the windows that may quote their query's chunk or meet its coverage threshold."""
        chunk_idx = self._of_probe[query_idx]
        slots = (windows.of(hashes, 0) >> (64 - _SLOT_BITS)).view(np.int64)
        match_bits = np.bitwise_or.reduce(
            self._places.take(slots + (chunk_idx[:, None] << _SLOT_BITS)), axis=1
        )
        quote_bits = match_bits
        for _ in range(min(settings.quote_words - 1, CHUNK_WORDS)):
            quote_bits = quote_bits & (quote_bits >> 1)
        weights = self._weights[chunk_idx]
        covered_weight = (
            weights
            * (
                match_bits[:, None] >> np.arange(CHUNK_WORDS, dtype=match_bits.dtype)
                & 1
            )
        ).sum(axis=1)
        return (quote_bits > 0) | (
            covered_weight >= (settings.min_coverage - 1e-9) * weights.sum(axis=1)
        )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> SkewAwareLookup:
    """Return a lookup with one row per distinct contaminated text."""
    corpus = PassageCorpus.of(docs, settings.fit_passages)
    chunks_df = materialise(
        _chunk_benchmark_items(benchmark)
        .filter(size("terms") >= settings.min_words)
        .distinct()
    )
    n_blocks = -(-chunks_df.count() // settings.block_pieces)
    leak_dfs = [create_local_df(docs.sparkSession, [], _LEAK_SCHEMA)]
    for block in range(n_blocks):
        rows = chunks_df.filter(
            pmod(xxhash64(*chunks_df.columns), lit(n_blocks)) == block
        ).collect()
        if rows:
            leak_dfs.append(
                materialise(
                    _search_block(docs, sorted(rows, key=str), corpus, settings)
                )
            )
    agg_exprs = aliased_columns(
        leaks="count(*)",
        item_ids="sort_array(collect_set(item_id))",
        cosine="max(cosine)",
        overlap="max(overlap)",
        answer_found="bool_or(answer_found)",
    )
    leaks_by_text = union_all(leak_dfs).groupBy("text_md5").agg(*agg_exprs)
    return SkewAwareLookup(
        leaks_by_text, ["text_md5"], "leaks", row_bytes="160 + 8 * size(item_ids)"
    )


def _chunk_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return one row per chunk with its ``terms`` and the item's ``item_id``, ``answer`` and chunk count (``of``)."""

    def tokenise_and_chunk(texts: Texts, answers: Texts) -> tuple:
        words = split_terms(texts)
        answer_words = split_terms(answers)
        windows = SlidingWindows.over(words.bounds, CHUNK_WORDS, CHUNK_WORDS // 2)
        terms = to_list_array(
            windows.of(words.hashes().view(np.int64), 0)[windows.filled],
            windows.lengths,
        )
        chunks = to_list_array(terms, np.bincount(windows.owners, minlength=len(texts)))
        return chunks, to_list_array(
            answer_words.hashes().view(np.int64), answer_words.counts
        )

    input_cols = [
        text_bytes(),
        text_bytes("answer") if "answer" in benchmark.columns else lit(b""),
    ]
    items_df = add_columns(
        benchmark,
        tokenise_and_chunk,
        "pieces array<array<long>>, given array<long>",
        ["item_id"],
        input_cols,
    )
    answer_expr = f"if(size(given) > 0, given, slice(try_element_at(pieces, -1), -{_CLOSING_WORDS}, {_CLOSING_WORDS}))"
    with_answers_df = items_df.selectExpr(
        "bigint(item_id) AS item_id",
        f"{answer_expr} AS answer",
        "size(pieces) AS of",
        "pieces",
    )
    return with_answers_df.select(
        "item_id", "answer", "of", explode("pieces").alias("terms")
    )


def _search_block(
    docs: DataFrame,
    rows: list[Row],
    corpus: PassageCorpus,
    settings: ContaminationSettings,
) -> DataFrame:
    def to_uint64(hashes: list[int]) -> np.ndarray:
        return np.array(hashes, np.int64).view(np.uint64)

    chunk_terms = [to_uint64(row.terms) for row in rows]
    chunks = [
        BenchmarkChunk(row.item_id, terms, corpus.weights(terms), to_uint64(row.answer))
        for row, terms in zip(rows, chunk_terms)
    ]
    windows = SlidingWindows.over(
        lengths_to_offsets([len(terms) for terms in chunk_terms]),
        CHUNK_WORDS // 2,
        CHUNK_WORDS // 4,
    )
    queries = np.split(
        windows.of(np.concatenate(chunk_terms), 0)[windows.filled],
        lengths_to_offsets(windows.lengths)[1:-1],
    )
    query_weights = 1 / np.bincount(windows.owners) / [row.of for row in rows]
    index = LatentIndex(queries, query_weights[windows.owners], corpus, settings.rank)
    query_chunks = [chunks[chunk_idx] for chunk_idx in windows.owners]
    broadcast_state = broadcast_model(
        docs.sparkSession, (index, query_chunks, _CandidateFilter(query_chunks))
    )

    def search_partition(batches: Iterator[Texts]) -> Iterator[tuple]:
        for texts in batches:
            if leaks := list(
                _verify_candidates(texts, *broadcast_state.value, settings)
            ):
                yield tuple(map(list, zip(*leaks, strict=True)))

    return map_text_partitions(docs, search_partition, _LEAK_SCHEMA)


def _verify_candidates(
    texts: Texts,
    index: LatentIndex,
    query_chunks: list[BenchmarkChunk],
    prefilter: _CandidateFilter,
    settings: ContaminationSettings,
) -> Iterator[tuple]:
    """Verify each candidate passage against its query's chunk and yield the confirmed leaks.

    Passages are expanded on both sides to catch paraphrases that add words.
    """
    hashes, offsets, passages = split_passages(texts)
    starts = np.maximum(passages.starts - CHUNK_WORDS // 2, offsets[passages.owners])
    ends = np.minimum(
        passages.starts + PASSAGE_WORDS + CHUNK_WORDS // 2, offsets[passages.owners + 1]
    )
    expanded = SlidingWindows(
        PASSAGE_WORDS + CHUNK_WORDS, passages.owners, starts, ends - starts
    )
    best_matches: dict[tuple[int, BenchmarkChunk], tuple[bool, float, float]] = {}
    for candidates in batched(
        index.search(hashes, passages, settings.min_relative_cosine),
        _CANDIDATE_BATCH_SIZE,
    ):
        passage_indices, query_indices, _ = map(np.array, zip(*candidates, strict=True))
        for passage_idx, query_idx, cosine in compress(
            candidates,
            prefilter.passing(
                hashes, expanded[passage_indices], query_indices, settings
            ),
        ):
            doc_idx, chunk = int(passages.owners[passage_idx]), query_chunks[query_idx]
            is_quoted, overlap = chunk.compare(
                hashes[starts[passage_idx] : ends[passage_idx]], settings
            )
            if overlap:
                best_matches[doc_idx, chunk] = max(
                    (is_quoted, overlap, cosine), best_matches.get((doc_idx, chunk), ())
                )
    matched_docs = {doc_idx for doc_idx, _ in best_matches}
    digest_and_terms = {
        i: (md5(texts[i]).hexdigest(), hashes[offsets[i] : offsets[i + 1]].tobytes())
        for i in matched_docs
    }
    for (doc_idx, chunk), (is_quoted, overlap, cosine) in best_matches.items():
        digest, doc_terms = digest_and_terms[doc_idx]
        answer_found = len(chunk.answer) > 0 and chunk.answer in doc_terms
        if is_quoted or overlap >= (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        ):
            yield digest, chunk.item_id, cosine, overlap, answer_found
