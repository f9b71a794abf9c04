"""Passage-level deduplication: remove passages that already appear in an earlier document.

Paragraphs (lines of text) are matched by MinHash LSH, verified by exact Jaccard similarity and clustered
into connected components. This finds reworded copies, but misses passages embedded in a longer paragraph
or split across short ones. To catch those, sliding-window MinHashes identify candidate documents.
Consecutive windows with the same MinHash are merged into a segment and compared as a unit. Windows are
compared individually only when segments share a MinHash but differ in content.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscore.llm.batches import select_id_and_text, map_chunks
from wardscore.llm.similarity import SimilarityConfig, cluster_parts
from wardscore.llm.spans import remove_spans
from wardscore.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from wardscore.scratch import Store, materialize, workspace

MIN_WORDS = 50
PARAGRAPH_SIMILARITY = SimilarityConfig(miss_rate=1e-4)

_RUNS_SCHEMA = "doc_id long, start int, end int, content long, minhash long"


@dataclass(frozen=True)
class MinHashBands:
    """Standard LSH with `count` bands of `rows` MinHashes. Each band keys one hash table."""

    count: int
    rows: int

    @classmethod
    def tuned(cls, similarity: SimilarityConfig, rows: int = 4) -> Self:
        """Return the configuration with the fewest bands that meets the target miss rate."""
        band_miss_rate = 1 - similarity.threshold**rows
        return cls(
            (
                math.ceil(math.log(similarity.miss_rate, band_miss_rate))
                if band_miss_rate
                else 1
            ),
            rows,
        )

    def keys(self, bands: DataFrame, store: Store) -> DataFrame:
        return bands


def _paragraph_bounds(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bounds = words.line_bounds()
    eligible_lines = np.flatnonzero(np.diff(bounds) >= min_words)
    return (
        words.text_of(bounds[eligible_lines]),
        bounds[eligible_lines],
        bounds[eligible_lines + 1],
    )


def find_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `start`, `end` and `first_doc` for paragraphs clustered with one from an earlier document."""
    clusters = cluster_parts(
        docs,
        partial(_paragraph_bounds, min_words=min_words),
        MinHashBands.tuned(similarity),
        similarity,
    )
    return clusters.filter(F.col("first_doc") < F.col("doc_id")).drop("n_shingles")


def _window_minhashes(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's starting word index and its MinHash over shingles a third of the window length.

    Adjacent windows usually share a MinHash, so a text has several times fewer distinct MinHashes than words.
    """
    shingle_size = math.ceil(length / 3)
    minhashes = words.window_hashes(shingle_size)
    covered = shingle_size
    while covered < length:
        step = min(covered - shingle_size + 1, length - covered)
        minhashes = np.minimum(minhashes[:-step], minhashes[step:])
        covered = covered + step
    starts = words.window_starts(length)
    return starts, minhashes[starts].view(np.int64)


def _build_run_columns(
    chunk: pa.RecordBatch, words: TokenizedTexts, first: np.ndarray, stop: np.ndarray
) -> dict[str, Sequence]:
    start, end = words.characters(first, stop)
    content_hashes = words.run_hashes(first, stop).view(np.int64)
    return {
        "doc_id": chunk["doc_id"].take(words.text_of(first)),
        "start": start,
        "end": end,
        "content": content_hashes,
    }


def _group_windows_by_minhash(
    chunk: pa.RecordBatch, length: int
) -> dict[str, Sequence]:
    words = TokenizedTexts(chunk["text"], WHITESPACE_TRANSLATION)
    starts, minhashes = _window_minhashes(words, length)
    is_boundary = (np.diff(minhashes, prepend=0) != 0) | (
        np.diff(words.text_of(starts), prepend=-1) != 0
    )
    return _build_run_columns(
        chunk, words, starts[is_boundary], starts[np.roll(is_boundary, -1)] + length
    ) | {"minhash": minhashes[is_boundary]}


def _extract_candidate_windows(
    chunk: pa.RecordBatch, length: int
) -> dict[str, Sequence]:
    words = TokenizedTexts(chunk["text"], WHITESPACE_TRANSLATION)
    starts, minhashes = _window_minhashes(words, length)
    is_candidate = np.isin(minhashes, chunk["disputed"].flatten().to_numpy())
    return _build_run_columns(
        chunk, words, starts[is_candidate], starts[is_candidate] + length
    ) | {"minhash": minhashes[is_candidate]}


def _find_cross_document_runs(
    runs: DataFrame, keys: list[str], store: Store, *aggs: Column
) -> DataFrame:
    """Return the runs whose keys occur in multiple documents, adding `first_doc` (the smallest ID) and `aggs`."""
    key_stats = runs.groupBy(*keys).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), *aggs
    )
    return runs.join(
        store(
            key_stats.filter(F.col("first_doc") < F.col("last_doc")).drop("last_doc")
        ),
        keys,
    )


def _find_repeated_windows(docs: DataFrame, length: int, store: Store) -> DataFrame:
    """Find spans covering the `length`-word windows that also occur in an earlier document.

    Returns `doc_id`, `start`, `end` and `first_doc`.
    """
    segments = store(
        map_chunks(
            docs, partial(_group_windows_by_minhash, length=length), _RUNS_SCHEMA
        )
    )
    all_identical = (F.min("content") == F.max("content")).alias("all_alike")
    shared = store(
        _find_cross_document_runs(segments, ["minhash"], store, all_identical)
    )

    candidates = (
        shared.filter(~F.col("all_alike"))
        .groupBy("doc_id")
        .agg(F.collect_set("minhash").alias("disputed"))
    )
    windows = store(
        map_chunks(
            docs.join(candidates, "doc_id"),
            partial(_extract_candidate_windows, length=length),
            _RUNS_SCHEMA,
        )
    )
    duplicates = _find_cross_document_runs(windows, ["content", "minhash"], store)
    duplicates = duplicates.unionByName(shared.filter("all_alike").drop("all_alike"))
    return duplicates.filter(F.col("first_doc") < F.col("doc_id")).drop(
        "content", "minhash"
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove passages that duplicate content from an earlier document (one with a smaller ID).

    Returns one row per input row with `doc_id`, the remaining `text`, the removed `spans` and `first_doc`,
    the earliest matching document. Other columns are dropped. Empty input produces empty output.

    A paragraph of at least `min_words` words is removed if its component includes a paragraph from an earlier
    document, as is any sequence of `min_words` words found in an earlier document. Shorter duplicates and
    duplicates within a single document are kept.

    Null or blank texts and rows with a null ID are returned unchanged, with no spans and a null `first_doc`.
    Duplicate rows have the same spans removed. Different texts that share an ID are left unchanged, since it
    would be ambiguous which text a span refers to.
    """
    docs = select_id_and_text(docs)
    paragraphs = find_repeated_paragraphs(docs, min_words, similarity)
    with workspace(docs.sparkSession) as store:
        text_hash = F.xxhash64("text")
        ambiguous = (
            docs.groupBy("doc_id")
            .agg((F.min(text_hash) < F.max(text_hash)).alias("differ"))
            .filter("differ")
        )
        duplicates = paragraphs.unionByName(
            _find_repeated_windows(docs, min_words, store)
        ).groupBy("doc_id")
        spans = F.collect_set(F.struct("start", "end")).alias("spans")
        removals = duplicates.agg(F.min("first_doc").alias("first_doc"), spans).join(
            ambiguous, "doc_id", "left_anti"
        )
        removals = materialize(removals, "removals")
    return remove_spans(docs.join(removals, "doc_id", "left")).select(
        "doc_id", "text", "spans", "first_doc"
    )
