"""Cluster document parts by the Jaccard similarity of their shingle sets, using MinHash LSH.

Text is split on whitespace and ASCII letters are lowercased. Identical sets are deduplicated into one
node before comparison, and full sets are only materialized for nodes that share a bucket with another.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.llm.batches import select_id_and_text, map_chunks
from wardscore.llm.linking import SimilarityLinker, find_shared_buckets
from wardscore.llm.shingles import ShingleSets
from wardscore.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from wardscore.scratch import Store, materialize, workspace

# Splits texts into parts, returning each part's row index, start word index and exclusive end word index.
PartSplitter = Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray, np.ndarray]]

_SKETCH_SCHEMA = (
    "doc_id long, start int, end int, n_shingles long, digest binary, bands array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of `shingle_words`-word shingles with a Jaccard similarity of at least `threshold`.

    `miss_rate` bounds the probability that a pair exactly at the threshold shares no LSH bucket. More similar
    pairs are missed far less often. `block` limits the number of sets compared per task and does not affect results.
    """

    threshold: Fraction = Fraction(80, 100)
    shingle_words: int = 5
    miss_rate: float = 2e-6
    block: int = 512

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("threshold must be a Fraction above 0 and up to 1")
        if not 0 < self.miss_rate < 1 or min(self.shingle_words, self.block) < 1:
            raise ValueError(
                "miss_rate must lie between 0 and 1, and shingle_words and block must be positive"
            )


class Banding(Protocol):
    """An LSH banding scheme that derives bucket keys from `count` bands of `rows` MinHashes each."""

    count: int
    rows: int

    def keys(self, bands: DataFrame, store: Store) -> DataFrame:
        """Convert (`node`, `key`) rows of band hashes into (`node`, `key`) rows of bucket keys."""


def _compute_sketches(
    docs: DataFrame, split_parts: PartSplitter, banding: Banding, shingle_words: int
) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> dict[str, Sequence]:
        words = TokenizedTexts(chunk["text"], WHITESPACE_TRANSLATION)
        row_indices, word_starts, word_ends = split_parts(words)
        has_words = word_ends > word_starts
        sets = ShingleSets.of(
            words, word_starts[has_words], word_ends[has_words], shingle_words
        )
        char_starts, char_ends = words.characters(
            word_starts[has_words], word_ends[has_words]
        )
        columns = {
            "start": char_starts,
            "end": char_ends,
            "n_shingles": sets.sizes,
            "digest": sets.digests(),
            "bands": sets.bands(banding.count, banding.rows),
        }
        with_nulls = pa.record_batch(columns).take(
            pa.array(np.cumsum(has_words) - 1, mask=~has_words)
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            **dict(zip(columns, with_nulls.columns, strict=True)),
        }

    return map_chunks(docs, sketch_chunk, _SKETCH_SCHEMA)


def _rebuild_shingle_sets(
    docs: DataFrame, nodes: DataFrame, split_parts: PartSplitter, shingle_words: int
) -> DataFrame:
    """Recompute each node's shingle set from the first document that contains it."""

    def build_sets(chunk: pa.RecordBatch) -> dict[str, Sequence]:
        words = TokenizedTexts(chunk["text"], WHITESPACE_TRANSLATION)
        _, starts, ends = split_parts(words)
        sets = ShingleSets.of(
            words, starts[ends > starts], ends[ends > starts], shingle_words
        )
        return {
            "digest": sets.digests(),
            "size": sets.sizes,
            "shingles": sets.lists(),
            "bitmap": sets.bitmaps(),
        }

    source_docs = docs.join(
        nodes.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi"
    )
    shingle_sets = map_chunks(
        source_docs,
        build_sets,
        "digest binary, size long, shingles array<long>, bitmap binary",
    )
    return (
        shingle_sets.dropDuplicates(["digest"])
        .join(nodes.select("digest", "node"), "digest")
        .drop("digest")
    )


def cluster_parts(
    docs: DataFrame,
    split_parts: PartSplitter,
    banding: Banding,
    config: SimilarityConfig,
) -> DataFrame:
    """Cluster similar document parts into connected components.

    Returns one row per part with `doc_id`, `start`, `end`, `n_shingles` and `first_doc`, the smallest
    document ID in its component. A part with no words or a null `doc_id` forms a singleton component.
    """
    docs = select_id_and_text(docs)
    with workspace(docs.sparkSession) as store:
        sketches = store(
            _compute_sketches(docs, split_parts, banding, config.shingle_words)
        )
        deduped = sketches.dropna(subset=["doc_id", "digest"]).groupBy("digest")
        deduped = deduped.agg(
            F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands")
        )
        nodes = store(deduped.withColumn("node", F.monotonically_increasing_id()))

        bucket_keys = banding.keys(
            nodes.select("node", F.explode("bands").alias("key")), store
        )
        buckets = store(find_shared_buckets(bucket_keys, store))
        candidate_nodes = store(nodes.drop("bands").join(buckets, "node", "left_semi"))
        shingle_sets = store(
            _rebuild_shingle_sets(
                docs, candidate_nodes, split_parts, config.shingle_words
            )
        )
        node_parents = SimilarityLinker(
            shingle_sets, config.threshold, config.block, store
        ).components(buckets)

        labelled = nodes.join(node_parents, "node", "left")
        labelled = store(
            labelled.select(
                "digest", "first_doc", F.coalesce("parent", "node").alias("component")
            )
        )
        min_doc_ids = store(
            labelled.groupBy("component").agg(F.min("first_doc").alias("first_doc"))
        )
        clustered = sketches.join(
            labelled.drop("first_doc").join(min_doc_ids, "component"), "digest", "left"
        )
        first_doc = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("first_doc", "doc_id")
        ).alias("first_doc")
        n_shingles = F.coalesce("n_shingles", F.lit(0)).alias("n_shingles")
        return materialize(
            clustered.select("doc_id", "start", "end", n_shingles, first_doc),
            "clusters",
        )
