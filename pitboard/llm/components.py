"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.llm.workers import map_partitions
from pitboard.operators.joins import join_summary
from pitboard.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (smallest node) as ``label``.

    ``edges`` must have non-null integer columns ``node`` and ``other``. Each task contracts its
    partition of the edges into stars. While stars overlap, every edge is moved one step towards the
    root (pointer jumping) and the edges are repartitioned by source node. A node has at most one
    outgoing edge per task, so a large component is never shuffled to its root's partition.
    """
    edges = materialize(edges.select("node", F.col("other").alias("label")), "edges")
    n_partitions = math.ceil(edges.count() / edges_per_task)
    if not n_partitions:
        return edges
    edges = edges.coalesce(n_partitions)
    while True:
        stars = materialize(
            map_partitions(_contract_edges, edges, "node long, label long"), "stars"
        )
        if not _count_overlapping_nodes(stars):
            return stars
        parents = stars.groupBy(F.col("node").alias("label")).agg(
            F.min("label").alias("above")
        )
        edges = (
            join_summary(stars, parents, ["label"])
            .select("node", F.coalesce("above", "label").alias("label"))
            .repartition(n_partitions, "node")
        )


def with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``label`` of each row's ``node``. A root node is its own label."""
    return df.join(components, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _count_overlapping_nodes(stars: DataFrame) -> int:
    """Count the nodes that belong to more than one star."""
    endpoints = stars.select(
        F.posexplode(F.array("node", "label")).alias("is_centre", "node")
    )
    star_count = F.sum(1 - F.col("is_centre")) + F.max("is_centre")
    return (
        endpoints.groupBy("node")
        .agg(star_count.alias("stars"))
        .filter("stars > 1")
        .count()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["label"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "label": nodes[roots[is_leaf]]})
