"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Indexing: documents with identical shingle sets are deduplicated, and each distinct set is indexed under
   every (coordinate, value) pair of its signature.
2. Prefix filtering: two signatures that agree in T of K coordinates must share one of their K - T + 1 shortest
   posting lists, so each set is kept only in those. Most sets share none of these lists and are pruned here.
3. Skip merging: long lists are never scanned. A candidate from a short list is looked up directly in the
   others, pruned once it cannot reach T collisions, and skipped if already merged.
4. Verification: pairs with at least T collisions form candidate clusters, within which links are verified
   by exact Jaccard similarity on the full sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    struct,
)
from xxhash import xxh3_128_digest

from holdfast.functions.batches import from_matrix
from holdfast.functions.sql import aliased_columns, quote
from holdfast.llm.components import connected_components
from holdfast.llm.spanning import PairPredicate, spanning_links
from holdfast.llm.tasks import (
    Texts,
    add_columns,
    broadcast_if_small,
    checkpoint_and_coalesce,
    text_bytes,
)
from holdfast.llm.words import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct,
    mix64,
    concat_ranges,
    run_starts,
    split_words,
    segment_sum,
)
from holdfast.operators.frames import SkewAwareLookup
from holdfast.workspace import materialise

DOCUMENTS_PER_BLOCK = 1024

_BYTES_PER_DOCUMENT = 2048
_SIGNATURE_BATCH_SIZE = 48
_SETS_PER_SAMPLE = 50
_MAX_LONG_POSTING_LISTS = 200_000


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters that set the near-duplicate similarity threshold and false negative rate.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle set holds the 64-bit hashes of a text's distinct
    n-grams of ``shingle_words`` words; a shorter text has one shingle, and a text with no words has none.
    Sets are linked if their exact Jaccard similarity is at least ``similarity``. A pair right at the threshold
    is missed with probability at most ``miss_chance``, and more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 96
    miss_chance: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The match threshold: the lower ``miss_chance`` quantile of a linked pair's binomial collision count."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(prob <= self.miss_chance for prob in cdf))

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words([text.lower() for text in texts])
        padding = self.shingle_words - 1
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.starts) + padding * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        shingles = padded[: len(padded) - padding]
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles) + padded[offset : offset + len(shingles)]
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            distinct(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def sketch(self, texts: Texts) -> tuple:
        """Return each shingle set's size, digest, 64-bit (coordinate, value) keys, and one-byte-per-key signature."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            | 1
        )
        minima = np.zeros((len(texts), self.coordinates), np.uint64)
        minima[sizes > 0] = np.column_stack(
            [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
        )
        keys = mix64(minima + multipliers)
        digests = [xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets]
        return (
            sizes,
            digests,
            from_matrix(keys.view(np.int64)),
            [row.tobytes() for row in keys.astype(np.uint8)],
        )

    def collision_test(
        self, packed_signatures: list[bytes], tile_ids: np.ndarray
    ) -> PairPredicate:
        """Build a predicate for whether two signatures have at least ``min_collisions`` collisions.

        Truncating each value to one byte can only overcount collisions, so it adds no false negatives.
        """
        signatures = np.frombuffer(b"".join(packed_signatures), np.uint8).reshape(
            len(tile_ids), self.coordinates
        )
        batch_bounds = pairwise(
            [*range(0, self.coordinates, _SIGNATURE_BATCH_SIZE), self.coordinates]
        )
        batches = [
            np.ascontiguousarray(signatures[:, start:end])
            for start, end in batch_bounds
        ]
        max_mismatches = self.coordinates - self.min_collisions

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mismatches = np.zeros(len(left), np.int64)
            for batch in batches:
                active = np.flatnonzero(mismatches <= max_mismatches)
                mismatches[active] += (
                    batch.take(left[active], 0) != batch.take(right[active], 0)
                ).sum(1, dtype=np.uint8)
            return mismatches <= max_mismatches

        return is_candidate

    def jaccard_test(self, texts: Texts, tile_ids: np.ndarray) -> PairPredicate:
        """Build a predicate for whether two texts in the same tile meet the exact Jaccard similarity threshold."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        tile_shingles = np.concatenate(sets) + np.repeat(
            tile_ids.astype(np.uint64) * GOLDEN_GAMMA, sizes
        )
        _, shingle_ids, doc_freqs = np.unique(
            tile_shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shared_ids = shingle_ids[is_shared]
        n_shared = segment_sum(is_shared, lengths_to_offsets(sizes))
        starts = lengths_to_offsets(n_shared)
        in_query = np.zeros(len(doc_freqs), bool)
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10_000).as_integer_ratio()
        )

        def meets_threshold(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return (overlap > 0) & (
                denominator * overlap
                >= numerator * (sizes[left] + sizes[right] - overlap)
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passed = meets_threshold(
                np.minimum(n_shared[left], n_shared[right]), left, right
            )
            left, right = left[passed], right[passed]
            query_docs = left[run_starts(left)]
            query_shingles = shared_ids[
                concat_ranges(starts[query_docs], n_shared[query_docs])
            ]
            in_query[query_shingles] = True
            overlap = segment_sum(
                in_query[shared_ids[concat_ranges(starts[right], n_shared[right])]],
                lengths_to_offsets(n_shared[right]),
            )
            in_query[query_shingles] = False
            passed[np.flatnonzero(passed)] = meets_threshold(overlap, left, right)
            return passed

        return is_similar


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    docs_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    Documents with null text or no words are never linked. Neither are those with a null id, which are kept and
    have a null component. Rows sharing an id are treated as versions of one document and share its component.
    Other columns are ignored. Each task compares about ``docs_per_block`` documents of a group at a time, or
    fewer if they are long; this setting does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    schema = "n_shingles long, digest binary, keys array<long>, brief binary"
    sketches = materialise(add_columns(docs, minhash.sketch, schema, ["doc_id"]))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = valid_sketches.groupBy("digest").agg(
        *aliased_columns(
            doc_id="min(doc_id)",
            copies="count(*)",
            keys="first(keys)",
            brief="first(brief)",
        )
    )
    sets = checkpoint_and_coalesce(
        sets.withColumn("set_id", monotonically_increasing_id())
    )

    canonical_docs = sets.filter("copies > 1").selectExpr(
        "digest", "copies", "doc_id AS other_id"
    )
    exact_links = SkewAwareLookup(canonical_docs, ["digest"], "copies").join(
        valid_sketches.select("digest", "doc_id")
    )

    prefixes = checkpoint_and_coalesce(_build_prefixes(sets, minhash.min_collisions))
    postings = prefixes.selectExpr(
        "explode(prefix) AS group",
        "doc_id",
        "centrality",
        "1 AS weight",
        "brief AS payload",
    )
    clusters = connected_components(
        spanning_links(postings, minhash.collision_test, docs_per_block)
    )
    near_links = spanning_links(
        _join_texts(clusters, prefixes, docs), minhash.jaccard_test, docs_per_block
    )

    components = connected_components(
        near_links.unionByName(exact_links.select("doc_id", "other_id"))
    )
    labelled = sketches.select("doc_id", "n_shingles").join(
        components.hint("merge"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``cluster_near_duplicates``.

    If several rows share the smallest id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    id_counts = (
        cluster_near_duplicates(docs, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = broadcast_if_small(id_counts.filter("NOT kept OR count > 1"))
    rows = docs.select("doc_id", struct(*map(quote, docs.columns)).alias("row"))
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    ranked = rows.join(duplicate_ids.filter("kept"), "doc_id", "left_semi").select(
        "row", row_number.alias("place")
    )
    return unique_rows.union(ranked.filter("place = 1").select("row.*"))


def _build_prefixes(sets: DataFrame, min_collisions: int) -> DataFrame:
    """Return the sets that can reach ``min_collisions``, with the keys of their shortest shared posting lists.

    Singleton lists sort first and yield no candidates, so they count towards the prefix length but are omitted.
    ``centrality`` measures a set's collisions with all other sets and peaks at the centre of a near-duplicate cluster.
    """
    per_set = _shared_postings(sets).groupBy("set_id")
    per_set = per_set.agg(
        *aliased_columns(
            lists="collect_list(struct(length, key))", centrality="sum(length)"
        )
    )
    prefixes = per_set.filter(size("lists") >= min_collisions).selectExpr(
        "set_id",
        "centrality",
        f"slice(sort_array(lists).key, 1, size(lists) - {min_collisions} + 1) AS prefix",
    )
    return prefixes.join(
        sets.select("set_id", "doc_id", "brief").hint("merge"), "set_id"
    )


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return each posting (``set_id``, ``key``) whose list has at least two entries, with that list's ``length``.

    A window computes the lengths, so the postings are shuffled only once. Sampling detects hot keys whose lists are
    too long for one task; their postings are salted by ``set_id`` and use the estimated length. Lengths only
    order the lists, and prefix filtering is correct for any ordering that is consistent across sets.
    """
    postings = sets.select("set_id", explode("keys").alias("key"))
    sample_counts = (
        postings.filter(f"pmod(xxhash64(set_id), {_SETS_PER_SAMPLE}) = 0")
        .groupBy("key")
        .count()
    )
    hot_keys = (
        sample_counts.filter("count >= 4")
        .orderBy(desc("count"), "key")
        .limit(_MAX_LONG_POSTING_LISTS)
    )
    estimates = hot_keys.selectExpr("key", f"count * {_SETS_PER_SAMPLE} AS estimate")
    key_window = Window.partitionBy("key", expr("if(estimate IS NULL, NULL, set_id)"))
    with_lengths = postings.join(broadcast(estimates), "key", "left").select(
        "set_id",
        "key",
        coalesce("estimate", count("*").over(key_window)).alias("length"),
    )
    return with_lengths.filter("length > 1")


def _join_texts(clusters: DataFrame, prefixes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each candidate cluster member to its text."""
    centralities = prefixes.groupBy("doc_id").agg(
        *aliased_columns(centrality="max(centrality)")
    )
    texts = docs.select("doc_id", text_bytes().alias("payload"))
    members = texts.join(
        broadcast_if_small(clusters.join(centralities, "doc_id")), "doc_id"
    )
    weight_expr = f"1 + length(payload) div {_BYTES_PER_DOCUMENT} AS weight"
    return members.selectExpr(
        "component_id AS group", "doc_id", "centrality", weight_expr, "payload"
    )
