"""Find the connected components of a graph in O(log n) iterations.

Each iteration contracts nodes into a neighbor chosen by random priority, as in Bögeholz, Brand and
Todor, "In-database connected component analysis" (2020). Each task first contracts its own edges
locally, so once few edges remain, a long chain takes no more iterations than a short one.
"""

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tastemill.operators.joins import lookup_join
from tastemill.sources.scratch import materialize

EDGES_PER_CHUNK = 2_000_000


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the edge list `(a, b)` a `label` unique to its connected component."""
    mappings = []
    while not mappings or not edges.isEmpty():
        stars = materialize(_local_stars(edges, seed=len(mappings)))
        mapping = materialize(
            stars.groupBy("node").agg(min_by("hub", "priority").alias("label"))
        )
        mappings.append(mapping)
        relabelled = lookup_join(stars, mapping.toDF("node", "a"), "node")
        relabelled = lookup_join(relabelled, mapping.toDF("hub", "b"), "hub")
        edges = materialize(
            relabelled.select("a", "b").where(col("a") != col("b")).distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(mapping, labels.toDF("label", "final"), "label", "left")
        labels = materialize(
            resolved.select("node", coalesce("final", "label").alias("label"))
        )
    return labels


def _local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Convert each edge chunk to star graphs (`node`, `hub`, `priority`), keeping connectivity."""
    # Multiplying by an odd number permutes the 64-bit ids, so there are no collisions.
    multiplier = np.uint64(random.Random(seed).getrandbits(64) | 1)

    def build_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([table["a"], table["b"]])
        permuted = (endpoints.view(np.uint64) * multiplier).view(np.int64)
        priorities, indices, inverse = np.unique(
            permuted, return_index=True, return_inverse=True
        )
        nodes = endpoints[indices]
        roots = _find_component_roots(*np.split(inverse, 2))
        return pa.record_batch(
            {"node": nodes, "hub": nodes[roots], "priority": priorities[roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += len(batch)
            if num_edges >= EDGES_PER_CHUNK:
                yield build_stars(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield build_stars(chunk)

    return edges.select("a", "b").mapInArrow(
        contract_partition, "node BIGINT, hub BIGINT, priority BIGINT"
    )


def _find_component_roots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are indexed from 0."""
    parents = np.arange(max(a.max(), b.max()) + 1)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents
