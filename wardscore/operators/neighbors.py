"""Approximate k-nearest-neighbor search for low-dimensional vectors in the unit cube.

Points are range-partitioned and sorted along several space-filling curves, and each curve is split into blocks
of consecutive points. On every curve, a point is compared with the rest of its block, and the nearest candidates
are merged. The cost per point is therefore independent of dataset size and skew.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.operators import geometry
from wardscore.shipping import ship_package

# These defaults give over 99% recall at k=5 on 300,000 uniformly distributed points in nine dimensions.
NUM_CURVES = 16
BLOCK_ROWS = 768

_Batches = Iterator[pa.RecordBatch]


def _extract_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _add_z_order_keys(batches: _Batches, curves: int) -> _Batches:
    for batch in filter(len, batches):
        for curve_id in range(curves):
            keys = pa.array(
                map(
                    bytes,
                    geometry.compute_z_order_keys(_extract_vectors(batch), curve_id),
                ),
                pa.binary(),
            )
            yield batch.append_column(
                "curve", pa.array(np.full(len(batch), curve_id))
            ).append_column("place", keys)


def _split_into_blocks(batches: _Batches, block_rows: int) -> _Batches:
    """Split each curve into blocks of `block_rows` points. The last includes the remainder to avoid a short block."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer):
            curve_rows = int(
                np.searchsorted(
                    buffer["curve"].to_numpy(), buffer["curve"][0].as_py(), "right"
                )
            )
            size = block_rows if curve_rows >= 2 * block_rows else curve_rows
            if size == len(buffer):
                break
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _search_blocks(batches: _Batches, k: int, block_rows: int) -> _Batches:
    for block in _split_into_blocks(batches, block_rows):
        indices, distances = geometry.find_k_nearest(_extract_vectors(block), k)
        columns = {
            "distance": distances.ravel(),
            "neighbor_id": block["id"].take(indices.ravel()),
        }
        offsets = indices.shape[1] * np.arange(len(block) + 1, dtype=np.int32)
        candidates = pa.ListArray.from_arrays(
            offsets, pa.record_batch(columns).to_struct_array()
        )
        yield pa.record_batch({"id": block["id"], "finds": candidates})


def find_nearest_neighbors(
    points: DataFrame, k: int, *, curves: int = NUM_CURVES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find up to `k` approximate neighbors per `id` by `vector`, with `position`, `neighbor_id` and exact `distance`.

    IDs must be unique strings and break distance ties. `points` is read several times and should be materialized.
    """
    if block_rows <= k:
        raise ValueError("a block must hold more than k points")
    spark = points.sparkSession
    ship_package(spark)
    # Partition boundaries truncate blocks, so give each task at least as many blocks as there are curves.
    n_tasks = (
        min(
            math.ceil(points.count() / block_rows),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        or 1
    )
    schema = "id string, vector array<double>, curve long, place binary"
    sort_cols = ("curve", "place", "vector", "id")
    keyed = points.select("id", "vector").mapInArrow(
        partial(_add_z_order_keys, curves=curves), schema
    )
    ordered = (
        keyed.repartitionByRange(n_tasks, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("place")
    )
    search = partial(_search_blocks, k=k, block_rows=block_rows)
    candidates = ordered.mapInArrow(
        search, "id string, finds array<struct<distance: double, neighbor_id: string>>"
    )
    top_k = F.slice(
        F.array_distinct(F.sort_array(F.flatten(F.collect_list("finds")))), 1, k
    )
    ranked = (
        candidates.groupBy("id")
        .agg(top_k.alias("closest"))
        .select("id", F.posexplode("closest").alias("n", "find"))
    )
    return ranked.select(
        "id", (F.col("n") + 1).alias("position"), "find.neighbor_id", "find.distance"
    )
