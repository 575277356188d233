"""Connected components of a document graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from holdfast.functions.batches import to_vector
from holdfast.llm.tasks import checkpoint_and_coalesce

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable ID) for each document linked to another.

    ``links`` is an edge list with columns ``doc_id`` and ``other_id``. Each bounded-size partition is first
    contracted locally into star graphs. Then, in each iteration, every node takes its smallest neighbour as its
    parent, the edge to that parent is redirected to the grandparent, and all other edges are redirected to their
    endpoints' parents (Liu and Tarjan, 2019). The edge count never grows, and path lengths halve each iteration.
    Parents are pre-aggregated before the shuffle and checkpointed, so Spark can split the skewed join of a large star.
    """
    edges = checkpoint_and_coalesce(
        _orient_edges(links.selectExpr("doc_id AS a", "other_id AS b", "true AS moved"))
    )
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    stars = checkpoint_and_coalesce(
        edges.select("high", "low")
        .repartition(n_partitions)
        .mapInArrow(_contract_edges, "high long, low long")
    )
    if n_partitions == 1:
        return stars.toDF("doc_id", "component_id")
    edges = stars.filter("high != low").withColumn("moved", lit(True))
    while edges.filter("moved").count():
        parents = checkpoint_and_coalesce(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        with_parents = edges.join(parents.toDF("high", "of_high").hint("merge"), "high")
        with_parents = with_parents.join(
            parents.toDF("low", "of_low").hint("merge"), "low", "left"
        )
        updated_edges = with_parents.selectExpr(
            "if(low = of_high, high, of_high) AS a",
            "coalesce(of_low, low) AS b",
            "low != of_high OR of_low IS NOT NULL AS moved",
        )
        edges = checkpoint_and_coalesce(_orient_edges(updated_edges))
    roots = (
        edges.select("low")
        .distinct()
        .selectExpr("low AS doc_id", "low AS component_id")
    )
    return edges.selectExpr("high AS doc_id", "low AS component_id").unionByName(roots)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node reachable through this partition's edges, which may be itself."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([*map(to_vector, batch.columns)] for batch in batches),
        ]
    )
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoint_indices])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"high": nodes, "low": nodes[roots]})


def _orient_edges(edges: DataFrame) -> DataFrame:
    grouped = edges.filter("a != b").groupBy(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    return grouped.agg(F.max("moved").alias("moved"))
