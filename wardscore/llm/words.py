"""Tokenize a batch of texts into flat arrays and compute 64-bit rolling hashes of word spans."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from wardscore.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_bytes,
)

# Matches a whitespace-delimited word in Spark's regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")

# Byte translation tables that lowercase A-Z, map word delimiters to a space and leave other bytes unchanged.
WHITESPACE_TRANSLATION = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

# 2**64 divided by the golden ratio. It is odd, so it is invertible modulo 2**64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_bits(indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices` in a fixed pseudorandom sequence of 64-bit integers."""
    return mix64((indices.astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA)


class TokenizedTexts:
    """A batch of texts with consecutively indexed words. Text `i` spans word indices `[bounds[i], bounds[i + 1])`."""

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        data, offsets = flatten_to_bytes(texts)
        # Append a space to each text so that words cannot cross text boundaries.
        self._raw = np.insert(data, offsets[1:], _SPACE)
        self._text_starts = offsets + np.arange(len(offsets))
        self._normalized = self._raw.tobytes().translate(translation_table) + b" " * 8
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(self._normalized, np.uint8) != _SPACE, prepend=False)
        )
        self._starts, self._ends = self._edges[0::2].copy(), self._edges[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        """Return the normalized bytes of each given word."""
        return slice_bytes(self._normalized, self._edges).take(
            2 * word_indices.astype(np.int64)
        )

    def line_bounds(self) -> np.ndarray:
        """Return word index boundaries, as in `bounds`, for lines that contain words."""
        line_starts = np.searchsorted(
            self._starts, np.flatnonzero(self._raw == ord("\n"))
        )
        return np.union1d(self.bounds, line_starts)

    def characters(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word span within its text. Spans must be non-empty."""
        text_offsets = self._code_points_before(self._text_starts[self.text_of(start)])
        starts = self._code_points_before(self._starts[start])
        ends = self._code_points_before(self._ends[stop - 1])
        return starts - text_offsets, ends - text_offsets

    def run_hashes(
        self, start: np.ndarray | slice, stop: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each word span `[start, stop)` in time independent of its length."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start])

    def window_hashes(self, length: int) -> np.ndarray:
        """Return `run_hashes` for every n-gram of `length` words, including those that cross text boundaries."""
        n_windows = max(len(self) - length + 1, 0)
        return self.run_hashes(slice(0, n_windows), slice(length, length + n_windows))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def _code_points_before(self, positions: np.ndarray) -> np.ndarray:
        return positions - np.searchsorted(self._continuation_bytes, positions)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._raw & 0xC0 == 0x80)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(len(self), _GOLDEN_GAMMA_INVERSE))

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte blocks. Most words fit in one block; for longer words, sum the block hashes."""
        lengths = self._ends - self._starts
        hashes = self._read_hashes(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_reads = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_reads)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_reads)
        tail_hashes = self._read_hashes(
            self._starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_reads)[:-1]
        )
        return hashes

    def _read_hashes(self, positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(
            len(self._normalized) - 7, "<u8", self._normalized, strides=(1,)
        )
        content = unaligned[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(content) + remaining.astype(np.uint64) * GOLDEN_GAMMA)
