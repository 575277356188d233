"""Line-level deduplication: remove boilerplate shared by many documents, such as menus and licence notices.

Text is split on line feeds; null or empty text counts as one empty line. A line's key is the line with leading
and trailing ASCII whitespace stripped and A-Z lowercased. Keys are compared by their 128-bit hashes. Every row
counts as a document, including duplicate rows, and no id column is required.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from xxhash import xxh3_128_digest

from holdfast.functions.batches import to_vector
from holdfast.llm.perfect_hash import CountTable
from holdfast.llm.tasks import (
    Texts,
    add_columns,
    passthrough_columns,
    map_text_partitions,
    broadcast_model,
    text_bytes,
)
from holdfast.llm.words import lengths_to_offsets
from holdfast.operators.frames import MAX_BROADCAST_BYTES
from holdfast.workspace import materialise

KEYS_PER_SHARD = 100_000
PROBES_PER_GROUP = 500_000

_OUTPUT_TYPES = {"text": "string", "n_lines": "long", "n_dropped": "long"}
_OUTPUT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_TYPES.items())
_BLANK_LINE_HASH = xxh3_128_digest(b"")


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of each line key. ``shards`` has one row per shard, holding a serialised ``CountTable``."""

    shards: DataFrame
    n_shards: int
    n_bytes: int


def build_line_index(
    docs: DataFrame, min_doc_freq: int = 2, keys_per_shard: int = KEYS_PER_SHARD
) -> LineIndex:
    """Build a sharded index of the document frequency of every distinct non-empty line key.

    Keys in fewer than ``min_doc_freq`` documents are not stored; their lookups fail the fingerprint check. Each
    shard's ``groups`` is the number of salt buckets needed for about ``PROBES_PER_GROUP`` probes per bucket.
    """
    partial_counts = map_text_partitions(
        docs, _count_keys, "high long, low long, documents long"
    )
    counts = materialise(
        partial_counts.groupBy("high", "low").agg(F.sum("documents").alias("documents"))
    )
    n_shards = counts.count() // keys_per_shard + 1
    probes_per_group = PROBES_PER_GROUP

    def build_shard(rows: pa.Table) -> pa.Table:
        doc_freqs = to_vector(rows["documents"])
        mask = doc_freqs >= min_doc_freq
        payload = (
            CountTable.build(_keys_from_rows(rows)[mask], doc_freqs[mask]).to_bytes()
            if mask.any()
            else None
        )
        n_groups = doc_freqs.sum() // probes_per_group + 1
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "groups": [n_groups],
                "arrays": pa.array([payload], pa.binary()),
            }
        )

    by_shard = counts.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
    all_shards = by_shard.applyInArrow(
        build_shard, "shard long, groups long, arrays binary"
    )
    shards = materialise(all_shards.filter("arrays IS NOT NULL"))
    return LineIndex(
        shards, n_shards, shards.agg(F.sum(length("arrays"))).first()[0] or 0
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    keep: Sequence[str] | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop all occurrences of lines whose key appears in at least ``min_documents`` documents.

    Replaces ``text`` with the remaining lines (never null) and adds ``n_lines``, the original line count, and
    ``n_dropped``. Blank lines are always kept. Frequencies come from ``index``, built from ``docs`` by default.

    An index of at most ``max_broadcast_bytes`` is broadcast, which avoids shuffling the documents.
    For a larger index, line hashes are shuffled and joined to its shards. Both strategies give the same result.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1.")
    index = index or build_line_index(docs, min(min_documents, 2))
    if index.n_bytes <= max_broadcast_bytes:
        return _filter_with_broadcast(docs, index, min_documents, keep)
    return _filter_with_shard_join(docs, index, min_documents, keep)


def _filter_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int, keep: Sequence[str] | None
) -> DataFrame:
    tables_bc = broadcast_model(
        docs.sparkSession,
        {
            row.shard: CountTable.from_bytes(row.arrays)
            for row in index.shards.collect()
        },
    )
    n_shards = index.n_shards

    def filter_batch(texts: Texts) -> tuple:
        hashes = [_line_hashes(text) for text in texts]
        keys = _digests_to_keys(
            [digest for doc_hashes in hashes for digest in doc_hashes]
        )
        shard_ids = keys[:, 0].view(np.int64) % n_shards
        is_common = np.zeros(len(keys), bool)
        for shard_id, table in tables_bc.value.items():
            in_shard = shard_ids == shard_id
            is_common[in_shard] = table.probe(keys[in_shard]) >= min_documents
        offsets = lengths_to_offsets([len(doc_hashes) for doc_hashes in hashes])
        return _filter_lines(
            texts,
            [(~is_common[start:end]).tolist() for start, end in pairwise(offsets)],
        )

    return add_columns(docs, filter_batch, _OUTPUT_SCHEMA, keep)


def _filter_with_shard_join(
    docs: DataFrame, index: LineIndex, min_documents: int, keep: Sequence[str] | None
) -> DataFrame:
    passthrough = struct(
        *passthrough_columns(docs, keep, _OUTPUT_TYPES), lit(0).alias("n_lines")
    )
    rows = materialise(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "text",
            passthrough.alias("kept"),
        )
    )

    def extract_keys(texts: Texts) -> list:
        return [
            [
                list(
                    map(
                        tuple,
                        _digests_to_keys(_distinct_line_hashes(text))
                        .view(np.int64)
                        .tolist(),
                    )
                )
                for text in texts
            ]
        ]

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(shard) or not len(probes):
            return probes.select(["row", "high", "low"]).slice(0, 0)
        counts = CountTable.from_bytes(shard["arrays"][0].as_py()).probe(
            _keys_from_rows(probes)
        )
        return probes.select(["row", "high", "low"]).filter(counts >= min_documents)

    def filter_batch(texts: Texts, hits: list[list[int] | None]) -> tuple:
        drop_sets = [
            set(np.array(key_parts or [], "<i8").view("V16").tolist())
            for key_parts in hits
        ]
        keep_masks = [
            [digest not in to_drop for digest in _line_hashes(text)]
            for text, to_drop in zip(texts, drop_sets, strict=True)
        ]
        return _filter_lines(texts, keep_masks)

    # Only shards with a hot key need salting. Take the most skewed ones, capped to bound the broadcast size.
    hot_shards = (
        index.shards.filter("groups > 1")
        .select("shard", "groups")
        .orderBy(desc("groups"), "shard")
        .limit(100_000)
    )
    probes = (
        add_columns(
            rows, extract_keys, "keys array<struct<high: long, low: long>>", ["row"]
        )
        .select("row", inline("keys"))
        .withColumn("shard", _shard_id(index.n_shards))
        .join(broadcast(hot_shards), "shard", "left")
        .selectExpr(
            "row",
            "high",
            "low",
            "shard",
            "pmod(xxhash64(row), coalesce(groups, 1)) AS salt",
        )
    )
    replicas = index.shards.selectExpr(
        "shard AS own_shard", "explode(sequence(0L, groups - 1)) AS own_salt", "arrays"
    )
    cogrouped = probes.groupBy("shard", "salt").cogroup(
        replicas.groupBy("own_shard", "own_salt")
    )
    hits = cogrouped.applyInArrow(probe_shard, "row long, high long, low long")
    hits_per_row = hits.groupBy("row").agg(
        flatten(collect_list(array("high", "low"))).alias("hits")
    )
    rows_with_hits = rows.join(hits_per_row.hint("merge"), "row", "left")
    cleaned = add_columns(
        rows_with_hits,
        filter_batch,
        _OUTPUT_SCHEMA,
        ["kept"],
        [text_bytes(), col("hits")],
    )
    return cleaned.select(
        *(f"kept.{name}" for name in passthrough_columns(docs, keep, _OUTPUT_TYPES)),
        *_OUTPUT_TYPES,
    )


def _filter_lines(texts: Texts, keep_masks: list[list[bool]]) -> tuple:
    filtered = [
        b"\n".join(compress(text.split(b"\n"), mask))
        for text, mask in zip(texts, keep_masks, strict=True)
    ]
    decoded = [text.decode(errors="replace") for text in filtered]
    return (
        decoded,
        [len(mask) for mask in keep_masks],
        [mask.count(False) for mask in keep_masks],
    )


def _count_keys(slices: Iterator[Texts]) -> Iterator[tuple]:
    for texts in slices:
        counts = Counter(
            digest for text in texts for digest in _distinct_line_hashes(text)
        )
        yield *_digests_to_keys(list(counts)).view(np.int64).T, list(counts.values())


def _line_hashes(text: bytes) -> list[bytes]:
    return [xxh3_128_digest(line.strip()) for line in text.lower().split(b"\n")]


def _distinct_line_hashes(text: bytes) -> list[bytes]:
    return list(set(_line_hashes(text)) - {_BLANK_LINE_HASH})


def _digests_to_keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _keys_from_rows(rows: pa.Table) -> np.ndarray:
    return np.column_stack([to_vector(rows["high"]), to_vector(rows["low"])]).view(
        np.uint64
    )


def _shard_id(n_shards: int) -> Column:
    return pmod("high", lit(n_shards))
