"""Build connected components of similar sets from LSH buckets, avoiding an all-pairs comparison per bucket.

1. Compare every bucket member with the bucket's pivot. This connects a group of near-duplicates of any
   size in linear time.
2. A bucket is open (unresolved) if its other members still span multiple components. If it is also
   oversized, e.g. because many texts share a passage, rebucket its members by their rarest shingles
   (prefix filtering). Two sets that meet the threshold always share one of these shingles.
3. Split open buckets into tiles of bounded size and use bitmaps to prune pairs that cannot meet the
   threshold. Each tile emits just enough of the remaining candidate pairs to connect its components.
4. Only if a candidate fails exact verification, verify all remaining pairs that pass the bitmap filter.

Any pair that an all-pairs comparison of each bucket would link therefore ends up in the same component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscore.llm.batches import flatten_to_bytes
from wardscore.llm.components import connected_components
from wardscore.llm.shingles import bitmap_words
from wardscore.scratch import Store


def find_shared_buckets(keys: DataFrame, store: Store) -> DataFrame:
    """Return the (`key`, `node`) rows of buckets with multiple nodes, adding the smallest node as `pivot`.

    Materializing the pivots makes them a plain join input, which lets Spark split skewed keys.
    """
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n_members")
    )
    return keys.join(
        store(buckets.filter(F.col("n_members") > 1).drop("n_members")), "key"
    )


def _tile_candidate_pairs(
    sizes: np.ndarray,
    components: np.ndarray,
    probe_mask: np.ndarray,
    bitmaps: list[np.ndarray],
    threshold: Fraction,
    exhaustive: bool,
) -> Iterator[tuple[int, int]]:
    """Yield candidate (probe, member) index pairs from different components. Members must be sorted by size."""
    widths = bitmap_words(sizes)
    components = components.copy()
    bound_num = threshold.denominator - threshold.numerator
    bound_den = threshold.denominator + threshold.numerator

    @cache
    def fold_bitmaps(start: int) -> np.ndarray:
        return np.array(
            [
                np.bitwise_xor.reduce(bitmap.reshape(-1, widths[start]))
                for bitmap in bitmaps[start:]
            ]
        )

    for probe in np.flatnonzero(probe_mask):
        smallest_candidate = np.searchsorted(
            sizes, math.ceil(threshold * int(sizes[probe]))
        )
        start = np.searchsorted(widths, widths[smallest_candidate])
        distances = np.bitwise_count(
            fold_bitmaps(start) ^ fold_bitmaps(start)[probe - start]
        ).sum(axis=1, dtype=np.int64)
        distances = np.maximum(distances, np.abs(sizes[start:] - sizes[probe]))
        within_bound = bound_den * distances <= bound_num * (
            sizes[start:] + sizes[probe]
        )
        candidates = start + np.flatnonzero(
            within_bound & (components[start:] != components[probe])
        )
        if len(candidates) and not exhaustive:
            candidates = candidates[
                np.argsort(distances[candidates - start], kind="stable")
            ]
            candidate_components, nearest = np.unique(
                components[candidates], return_index=True
            )
            candidates = candidates[nearest]
            components[np.isin(components, candidate_components)] = components[probe]
        yield from ((probe, candidate) for candidate in candidates)


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, exhaustive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"]
        members, bounds = tiles.flatten(), tiles.offsets.to_numpy()
        nodes, *fields = (
            members.field(name).to_numpy(False)
            for name in ("node", "size", "component", "probe")
        )
        bitmap_bytes, offsets = flatten_to_bytes(members.field("bitmap"))
        pairs = []
        for start, stop in pairwise((bounds - bounds[0]).tolist()):
            bitmaps = [
                bitmap_bytes[low:high].view(np.uint64)
                for low, high in pairwise(offsets[start : stop + 1])
            ]
            tile_pairs = _tile_candidate_pairs(
                *(field[start:stop] for field in fields), bitmaps, threshold, exhaustive
            )
            pairs.extend(
                (start + probe, start + candidate) for probe, candidate in tile_pairs
            )
        edges = nodes[np.array(pairs, np.int64).reshape(-1, 2)]
        yield pa.record_batch({"node": edges.max(axis=1), "parent": edges.min(axis=1)})


@dataclass(frozen=True)
class SimilarityLinker:
    """Links nodes whose `sets` (`node`, `size`, `shingles`, `bitmap`) have Jaccard similarity >= `threshold`.

    Each tile compares about `block` by `block` members. Buckets larger than `block` are considered oversized.
    """

    sets: DataFrame
    threshold: Fraction
    block: int
    store: Store

    def components(self, buckets: DataFrame) -> DataFrame:
        """Map each `node` from `find_shared_buckets` to its `parent`, the smallest node in its component."""
        non_pivots = buckets.filter(F.col("node") != F.col("pivot"))
        pivot_pairs = non_pivots.select(
            "node", F.col("pivot").alias("parent")
        ).distinct()
        components = connected_components(self._confirmed(pivot_pairs), self.store)

        members = self._open_buckets(non_pivots, components)
        is_oversized = F.col("n_members") > self.block
        if not members.filter(is_oversized).isEmpty():
            rebucketed = self._by_rarest_shingles(members.filter(is_oversized))
            members = self._open_buckets(
                members.filter(~is_oversized).select("key", "node").union(rebucketed),
                components,
            )

        candidates = self._proposed(members, exhaustive=False)
        verified = self._confirmed(candidates)
        components = self._joined(components, verified)
        if verified.count() < candidates.count():
            remaining = self._proposed(
                self._open_buckets(members, components), exhaustive=True
            )
            components = self._joined(components, self._confirmed(remaining))
        return components

    def _joined(self, components: DataFrame, edges: DataFrame) -> DataFrame:
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges), self.store)
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
        for side in ("node", "parent"):
            pairs = pairs.join(
                self.sets.select(
                    F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")
                ),
                side,
            )
        overlap = F.size(F.array_intersect("of_node", "of_parent")).cast("long")
        total_size = F.size("of_node").cast("long") + F.size("of_parent")
        num, den = self.threshold.as_integer_ratio()
        return self.store(
            pairs.filter(overlap * (den + num) >= total_size * num).select(
                "node", "parent"
            )
        )

    def _open_buckets(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components, deduplicating buckets by membership."""
        labelled = members.select("key", "node").join(components, "node", "left")
        labelled = self.store(
            labelled.select(
                "key", "node", F.coalesce("parent", "node").alias("component")
            )
        )
        component_stats = labelled.groupBy("key", "component").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("content")
        )
        bucket_stats = component_stats.groupBy("key").agg(
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            F.max_by("component", "n").alias("main_component"),
            F.bit_xor("content").alias("content"),
        )
        open_buckets = bucket_stats.filter(F.col("n_outsiders") > 0).dropDuplicates(
            ["content", "n_members"]
        )
        return self.store(
            labelled.join(self.store(open_buckets.drop("content")), "key")
        )

    def _by_rarest_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket by prefix filtering: a set that needs an overlap of n can skip its n - 1 most frequent shingles."""
        sets = self.sets.join(members, "node", "left_semi")
        shingles = sets.select("node", "size", F.explode("shingles").alias("key"))
        shared_shingles = self.store(
            shingles.groupBy("key").count().filter(F.col("count") > 1)
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("count"), "key"))
            .cast("long")
        )
        ranked = shingles.join(shared_shingles, "key").withColumn("rank", rank)
        num, den = self.threshold.as_integer_ratio()
        return ranked.filter(F.col("rank") * den >= F.col("size") * num).select(
            "key", "node"
        )

    def _proposed(self, members: DataFrame, *, exhaustive: bool) -> DataFrame:
        """Generate candidate pairs by splitting each bucket into a grid of tiles.

        Grid rows hold the members outside the bucket's largest component, and grid columns hold all members.
        """

        def assign_blocks(count_col: str) -> tuple[Column, Column]:
            n_blocks = F.ceil(F.col(count_col) / self.block)
            return F.pmod(F.xxhash64("key", "node"), n_blocks), F.sequence(
                F.lit(0), n_blocks - 1
            )

        (row, rows), (column, columns) = assign_blocks("n_outsiders"), assign_blocks(
            "n_members"
        )
        outside_main_component = F.col("component") != F.col("main_component")
        column_tiles = F.transform(rows, lambda i: F.array(i, column))
        row_tiles = F.transform(columns, lambda j: F.array(row, j))
        tiles = F.when(
            outside_main_component, F.array_union(column_tiles, row_tiles)
        ).otherwise(column_tiles)
        is_probe = outside_main_component & (F.col("tile")[0] == row)
        member = F.struct(
            "size", "node", "component", is_probe.alias("probe"), "bitmap"
        )
        tiled = members.join(self.sets.drop("shingles"), "node").withColumn(
            "tile", F.explode(tiles)
        )
        grouped = tiled.groupBy("key", "tile").agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )
        kernel = partial(
            _generate_candidate_pairs, threshold=self.threshold, exhaustive=exhaustive
        )
        return self.store(
            grouped.select("members")
            .mapInArrow(kernel, "node long, parent long")
            .distinct()
        )
