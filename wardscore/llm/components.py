"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a `node` to a smaller `parent`. Before each pair of steps, every task contracts
its local edges into stars, which resolves the shallow components typical of duplicates without a shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.scratch import Store
from wardscore.shipping import ship_package

LINKS_PER_TASK = 250_000


def _compute_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node of its component within these batches."""
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("node", "parent") for batch in batches]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )


def _contract_links(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _compute_local_components(buffer)
                buffer = []
        if buffer:
            yield _compute_local_components(buffer)

    n_tasks = max(1, math.ceil(edges.count() / links_per_task))
    return edges.coalesce(n_tasks).mapInArrow(
        contract_partition, "node long, parent long"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("n_links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n_links") > 1)).count() == 0


def _with_min_parent(edges: DataFrame, join_key: str, store: Store) -> DataFrame:
    """Add the minimum parent of the `join_key` node as `smallest`.

    Materializing the aggregate makes it a plain join input, which lets Spark split skewed partitions.
    """
    min_parents = store(
        edges.groupBy(F.col("node").alias(join_key)).agg(
            F.min("parent").alias("smallest")
        )
    )
    return edges.join(min_parents, join_key, "left")


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    joined = _with_min_parent(edges, "parent", store)
    return store(
        joined.select("node", F.coalesce("smallest", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    relinked_node = F.when(
        F.col("parent") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("parent"))
    joined = _with_min_parent(edges, "node", store)
    return store(
        joined.select(
            relinked_node.alias("node"), F.col("smallest").alias("parent")
        ).distinct()
    )


def connected_components(
    edges: DataFrame, store: Store, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node of its component.

    `edges` is read twice, so it should be materialized. It may contain edges in either direction,
    duplicates and self-loops.
    """
    ship_package(edges.sparkSession)
    while True:
        edges = store(_contract_links(edges, links_per_task))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges, store), store)
