"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document is represented by its set of word shingles; a text shorter than the shingle length becomes a
single shingle. Null or blank texts and rows with a null ID have an empty set and never match. Rows that
share an ID are each clustered by their own text. Other columns are ignored. Empty input produces empty output.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscore.llm.linking import find_shared_buckets
from wardscore.llm.similarity import SimilarityConfig, cluster_parts
from wardscore.llm.spans import pack_row_without_text, unpack_rows_with_text
from wardscore.llm.words import TokenizedTexts
from wardscore.scratch import Store

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(threshold=Fraction(85, 100))


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH with `count` half-bands of `rows` MinHashes. Each pair of half-bands keys one hash table.

    The number of MinHashes grows with the square root of the table count: 18 half-bands of 3 cover 153
    tables, which would need 918 MinHashes with independent bands.
    """

    count: int
    rows: int

    @classmethod
    def tuned(cls, similarity: SimilarityConfig, rows: int = 3) -> Self:
        """Return the configuration with the fewest half-bands that meets the target miss rate."""
        candidates = (cls(n, rows) for n in count(2))
        return next(
            bands
            for bands in candidates
            if bands.miss_rate(similarity.threshold) <= similarity.miss_rate
        )

    def miss_rate(self, jaccard: float) -> float:
        """Return the false negative rate: the probability that two sets collide in fewer than two half-bands."""
        collision_prob = float(jaccard) ** self.rows
        return (1 - collision_prob) ** (self.count - 1) * (
            1 + (self.count - 1) * collision_prob
        )

    def keys(self, bands: DataFrame, store: Store) -> DataFrame:
        """Build bucket keys from each node's pairs of half-band hashes.

        Hashes unique to one node are skipped because they cannot produce a shared key.
        """
        shared_by_node = find_shared_buckets(bands, store).groupBy("node")
        half_bands = store(
            shared_by_node.agg(F.sort_array(F.collect_list("key")).alias("halves"))
        )

        def hash_with_preceding(half_band: Column, index: Column) -> Column:
            return F.transform(
                F.slice("halves", 1, index),
                lambda preceding: F.xxhash64(preceding, half_band),
            )

        return half_bands.select(
            "node",
            F.explode(F.flatten(F.transform("halves", hash_with_preceding))).alias(
                "key"
            ),
        )


def _document_bounds(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.arange(len(words.counts)), words.bounds[:-1], words.bounds[1:]


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest ID in the component) and `kept` (whether
    `doc_id` equals `component_id`, compared null-safely).
    """
    clusters = cluster_parts(
        docs, _document_bounds, TensoredBands.tuned(similarity), similarity
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first_doc"))
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.col("first_doc").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep the canonical (smallest ID) document of each component, preserving all columns.

    An ID is kept if any of its rows is canonical. The remaining rows are deduplicated on ID and text.
    """
    keep_flags = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    rows = docs.select("doc_id", "text", pack_row_without_text()).join(
        keep_flags.filter(~F.col("kept")), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy("doc_id")
    )
    return unpack_rows_with_text(
        rows.withColumn("repeat", row_number).filter(F.col("repeat") == 1)
    )
