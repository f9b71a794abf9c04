"""Detect benchmark contamination in training documents using a broadcast hash set of word n-grams (windows).

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark item
produces sliding windows of 13 words, or a single window if it is shorter. Hash matches are verified
against the actual words to rule out collisions. The corpus is never shuffled.

Null item or document text has no words. Items that share an `item_id` are treated as one item, and
items with a null ID still match but are not listed. Document rows are evaluated independently, so
duplicate rows and null IDs are preserved. An empty benchmark matches nothing, and an empty corpus
returns no rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardscore.llm.batches import (
    select_id_and_text,
    lists_by_row,
    map_chunks,
    concat_ranges,
)
from wardscore.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    pack_row_without_text,
    unpack_rows_with_text,
    span_lists,
)
from wardscore.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts
from wardscore.scratch import materialize

_FINDINGS_SCHEMA = (
    f"n_words long, hit_words array<int>, item_ids array<string>, spans {SPANS_TYPE}"
)
_ITEM_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for benchmark overlap detection.

    A document is contaminated if it has a match and benchmark windows cover at least `share` of its words.

    Each broadcast holds the windows of at most `shard_bytes` of benchmark text, or of a single longer
    item, and uses about ten times that in memory. A larger benchmark requires one scan per shard.
    """

    window_words: int = 13
    share: Fraction = Fraction(1, 20)
    shard_bytes: int = 16 << 20


def _windows_equal(
    left: TokenizedTexts,
    left_starts: np.ndarray,
    right: TokenizedTexts,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        is_equal &= pc.equal(
            left.spelling(left_starts + offset), right.spelling(right_starts + offset)
        ).to_numpy(False)
    return is_equal


class _WindowIndex:
    """Hash-sorted index mapping distinct benchmark windows of one length to the items that contain them."""

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, length: int) -> None:
        hashes = words.run_hashes(starts, starts + length)
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        duplicates = duplicates[
            _windows_equal(
                words, starts[duplicates], words, starts[duplicates - 1], length
            )
        ]
        distinct = np.delete(np.arange(len(starts)), duplicates)
        self.length = length
        self._hashes = hashes[distinct]
        self._starts = starts[distinct]
        self._items = words.text_of(starts)
        self._item_bounds = np.append(distinct, len(starts))
        # A lookup table on the low hash bits filters out most windows before the binary search.
        self._mask = np.uint64(max(1 << 20, 4 << len(distinct).bit_length()) - 1)
        self._occupied = np.zeros(int(self._mask) + 1, bool)
        self._occupied[self._hashes & self._mask] = True

    def occurrences(
        self, words: TokenizedTexts, benchmark: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in `words` and the benchmark window index of each match."""
        hashes = words.window_hashes(self.length)
        positions = np.flatnonzero(self._occupied[(hashes & self._mask).view(np.int64)])
        positions = positions[
            positions + self.length <= words.bounds[words.text_of(positions) + 1]
        ]
        first_match = np.searchsorted(self._hashes, hashes[positions])
        counts = np.searchsorted(self._hashes, hashes[positions], "right") - first_match
        positions = np.repeat(positions, counts)
        windows = concat_ranges(first_match, counts)
        verified = _windows_equal(
            words, positions, benchmark, self._starts[windows], self.length
        )
        return positions[verified], windows[verified]

    def items(self, window: int) -> np.ndarray:
        return self._items[self._item_bounds[window] : self._item_bounds[window + 1]]


class _BenchmarkShard:
    """A subset of benchmark items, tokenized and indexed for matching."""

    def __init__(self, items: Sequence[Row], window_words: int) -> None:
        self.item_ids = [item.item_id for item in items]
        self.words = words = TokenizedTexts(
            pa.array([bytes(item.text) for item in items], pa.binary()),
            ALPHANUMERIC_TRANSLATION,
        )
        starts_by_length = {
            length: words.bounds[:-1][words.counts == length]
            for length in range(1, window_words)
        }
        starts_by_length[window_words] = words.window_starts(window_words)
        self.window_sets = [
            _WindowIndex(words, starts, length)
            for length, starts in starts_by_length.items()
            if len(starts)
        ]


def _iter_benchmark_shards(
    benchmark: DataFrame, config: OverlapConfig
) -> Iterator[_BenchmarkShard]:
    """Yield at least one shard, fetching one benchmark partition at a time."""
    items, shard_size = [], 0
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    for item in items_df.toLocalIterator():
        item_size = len(item.text) + len(item.item_id or "") + _ITEM_OVERHEAD_BYTES
        if items and shard_size + item_size > config.shard_bytes:
            yield _BenchmarkShard(items, config.window_words)
            items, shard_size = [], 0
        items.append(item)
        shard_size += item_size
    yield _BenchmarkShard(items, config.window_words)


def _scan_chunk(shared: Broadcast, chunk: pa.RecordBatch) -> dict[str, Sequence]:
    """Match a chunk against the broadcast shard and merge the hits with those from previous shards."""
    shard = shared.value
    words = TokenizedTexts(chunk["text"], ALPHANUMERIC_TRANSLATION)
    item_ids = [set(ids) for ids in chunk["item_ids"].to_pylist()]
    is_hit = np.zeros(len(words), bool)
    previous_hits = chunk["hit_words"]
    is_hit[
        words.bounds[pc.list_parent_indices(previous_hits).to_numpy()]
        + previous_hits.flatten().to_numpy()
    ] = True
    for index in shard.window_sets:
        positions, windows = index.occurrences(words, shard.words)
        for offset in range(index.length):
            is_hit[positions + offset] = True
        for row, window in set(
            zip(words.text_of(positions).tolist(), windows.tolist(), strict=True)
        ):
            item_ids[row].update(shard.item_ids[item] for item in index.items(window))

    hits = np.flatnonzero(is_hit)
    rows = words.text_of(hits)
    is_span_start = (np.diff(hits, prepend=-2) > 1) | (np.diff(rows, prepend=-1) > 0)
    return {
        "n_words": words.counts,
        "hit_words": lists_by_row(hits - words.bounds[rows], rows, len(chunk)),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "spans": span_lists(
            rows[is_span_start],
            *words.characters(
                hits[is_span_start], hits[np.roll(is_span_start, -1)] + 1
            ),
            len(chunk),
        ),
    }


def _with_findings(
    df: DataFrame,
    keep_columns: Sequence[str],
    benchmark: DataFrame,
    config: OverlapConfig,
) -> DataFrame:
    """Return `keep_columns` followed by the contamination findings for `text`."""

    def scan(
        docs: DataFrame, shard: _BenchmarkShard, columns: Sequence[str]
    ) -> DataFrame:
        return map_chunks(
            docs,
            partial(_scan_chunk, df.sparkSession.sparkContext.broadcast(shard)),
            _FINDINGS_SCHEMA,
            keep=columns,
        )

    findings = df.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    shards = _iter_benchmark_shards(benchmark, config)
    shard = next(shards)
    for next_shard in shards:
        findings, shard = (
            materialize(scan(findings, shard, df.columns), "benchmark-hits"),
            next_shard,
        )
    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (
        n_hit * config.share.denominator >= F.col("n_words") * config.share.numerator
    )
    return (
        scan(findings, shard, keep_columns)
        .withColumns({"n_hit": n_hit, "contaminated": contaminated})
        .drop("hit_words")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the benchmark overlap of each document row.

    The columns are `doc_id`, `n_words`, the matched `item_ids` (sorted as strings), their `spans`,
    `n_hit` and `contaminated`.
    """
    return _with_findings(select_id_and_text(docs), ["doc_id"], benchmark, config)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    remove: Literal["documents", "spans"] = "documents",
) -> DataFrame:
    """Drop contaminated documents, or remove every matched span from the text. The input columns are preserved."""
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    packed = docs.select(pack_row_without_text(), F.col("text").cast("string"))
    findings = _with_findings(packed, packed.columns, benchmark, config)
    return unpack_rows_with_text(
        remove_spans(findings)
        if remove == "spans"
        else findings.filter(~F.col("contaminated"))
    )
