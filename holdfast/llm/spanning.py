"""Build spanning links between the similar members of arbitrarily large groups, without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded weight, and its most central member, the pivot, is
replicated to every block. Within a block, members are compared unless they are already connected.
Two members connected to the pivot need no comparison, so a huge group of near duplicates costs one comparison
per member. Only members not connected to the pivot are compared across blocks, which preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr

from holdfast.functions.batches import to_vector
from holdfast.functions.sql import aliased_columns
from holdfast.llm.tasks import checkpoint_and_coalesce
from holdfast.llm.words import lengths_to_offsets, run_starts
from holdfast.operators.frames import SkewAwareLookup

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
TestFactory = Callable[[list[bytes], np.ndarray], PairPredicate]

_TILE_KEY = ("group", "block", "visiting_block")
_BATCH_WEIGHT = 2048


def spanning_links(
    members: DataFrame, make_predicate: TestFactory, block_weight: int
) -> DataFrame:
    """Return links (``doc_id``, ``other_id``) with the same connected components as all matching within-group pairs.

    ``members`` has ``group``, ``doc_id``, ``centrality``, a ``weight`` of at least 1 and a binary ``payload``.
    ``make_predicate`` receives the payloads of a batch of tiles (a block plus any cross-block probe rows) and each
    row's tile id. It returns a predicate over pairs of row indices, called with one left index per tile at a time.
    """
    members = checkpoint_and_coalesce(members)
    group_stats = members.groupBy("group").agg(
        *aliased_columns(
            size="count(*)",
            blocks=f"ceil(sum(weight) / {block_weight})",
            pivot="min(struct(-centrality, doc_id)).doc_id",
        )
    )
    large_groups = SkewAwareLookup(
        checkpoint_and_coalesce(group_stats.filter("blocks > 1")), ["group"], "size"
    )
    block_expr = "explode(if(doc_id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), coalesce(blocks, 1)))))"
    tiles = large_groups.join(members, "left").selectExpr(
        "*",
        f"{block_expr} AS block",
        "0L AS visiting_block",
        "doc_id AS other_id",
        "true AS asks",
        "true AS answers",
    )
    links = _link_within_tiles(
        tiles.withColumn("leads", expr("doc_id <=> pivot")), make_predicate
    )
    if not large_groups.is_empty:
        links = checkpoint_and_coalesce(links)
        links = links.unionByName(
            _link_across_blocks(
                large_groups.join(members), links, make_predicate, block_weight
            )
        )
    return links.select("doc_id", "other_id")


def _link_across_blocks(
    members: DataFrame, links: DataFrame, make_predicate: TestFactory, block_weight: int
) -> DataFrame:
    """Compare members of large groups that are not connected to their pivot against every block of their group."""
    components = members.join(links, ["group", "doc_id"], "left")
    components = checkpoint_and_coalesce(
        components.withColumn("other_id", coalesce("other_id", "doc_id"))
    )
    unconnected = components.filter("other_id != pivot")
    if unconnected.isEmpty():
        return links.limit(0)
    probe_stats = unconnected.groupBy("group").agg(
        *aliased_columns(
            rows="max(size)", parties=f"ceil(sum(weight) / {block_weight})"
        )
    )
    probed_groups = SkewAwareLookup(
        checkpoint_and_coalesce(probe_stats), ["group"], "rows"
    )
    probes = probed_groups.join(unconnected).selectExpr(
        "*",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(doc_id), parties) AS visiting_block",
        "true AS asks",
    )
    targets = probed_groups.join(components).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), blocks) AS block",
        "explode(sequence(0L, parties - 1)) AS visiting_block",
        "false AS asks",
    )
    tiles = probes.unionByName(targets).selectExpr(
        "*", "NOT asks AS answers", "asks AS leads"
    )
    return _link_within_tiles(tiles, make_predicate)


def _link_within_tiles(tiles: DataFrame, make_predicate: TestFactory) -> DataFrame:
    """Within each tile, link every existing component (``other_id``) to the first component it is connected to."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_ids in _iter_tile_batches(batches):
            group, component_ids, is_probe, is_target = (
                to_vector(rows[name])
                for name in ("group", "other_id", "asks", "answers")
            )
            labels = np.unique(component_ids, return_inverse=True)[1] + tile_ids * len(
                component_ids
            )
            _, first_rows, inverse = np.unique(
                labels, return_index=True, return_inverse=True
            )
            predicate = make_predicate(rows["payload"].to_pylist(), tile_ids)
            roots = _merge_components(
                first_rows[inverse], tile_ids, is_probe, is_target, predicate
            )
            merged = first_rows[roots[first_rows] != first_rows]
            yield pa.record_batch(
                {
                    "group": group[merged],
                    "doc_id": component_ids[merged],
                    "other_id": component_ids[roots[merged]],
                }
            )

    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, desc("leads"), desc("centrality"), "doc_id"
    )
    projected = sorted_tiles.select(
        *_TILE_KEY, "other_id", "asks", "answers", "weight", "payload"
    )
    return projected.mapInArrow(
        link_partition, "group long, doc_id long, other_id long"
    )


def _merge_components(
    roots: np.ndarray,
    tile_ids: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    predicate: PairPredicate,
) -> np.ndarray:
    """Compare each probe row with the later target rows of its tile and merge the components that match.

    All tiles are processed at once. A component is identified by its root, the index of its first row.
    """
    pending = np.arange(len(roots))
    while len(pending):
        tile_starts = run_starts(tile_ids[pending])
        tile_sizes = np.diff(tile_starts, append=len(pending))
        probes = np.repeat(pending[tile_starts], tile_sizes)
        is_unconnected = is_probe[probes] & (roots[probes] != roots[pending])
        is_candidate = is_unconnected & is_target[pending]
        left = probes[is_candidate]
        right = pending[is_candidate]
        if len(left) and (is_match := predicate(left, right)).any():
            left_roots = roots[left[is_match]]
            right_roots = roots[right[is_match]]
            new_roots = np.arange(len(roots))
            np.minimum.at(new_roots, left_roots, right_roots)
            new_roots[right_roots] = new_roots[left_roots]
            roots = new_roots[roots]
        still_pending = np.repeat(
            np.logical_or.reduceat(is_unconnected, tile_starts), tile_sizes
        )
        still_pending[tile_starts] = False
        pending = pending[still_pending]
    return roots


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted rows into batches of whole tiles weighing about ``_BATCH_WEIGHT``, with each row's tile id."""
    remainder = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches(
            [*(remainder[0].to_batches() if remainder else []), batch]
        )
        keys = np.column_stack([to_vector(rows[name]) for name in _TILE_KEY])
        tile_ids = lengths_to_offsets((keys[1:] != keys[:-1]).any(axis=1))
        tile_starts = run_starts(tile_ids)
        batch_starts = tile_starts[
            run_starts(
                lengths_to_offsets(to_vector(rows["weight"]))[tile_starts]
                // _BATCH_WEIGHT
            )
        ]
        *complete, remainder = (
            (rows[start:end], tile_ids[start:end])
            for start, end in pairwise([*batch_starts, len(rows)])
        )
        yield from complete
    if remainder:
        yield remainder
