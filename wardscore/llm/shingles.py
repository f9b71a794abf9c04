"""Word shingle sets and the compact sketches that are shuffled instead of the full sets."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from wardscore.llm.batches import lengths_to_offsets, concat_ranges, slice_bytes
from wardscore.llm.words import TokenizedTexts, random_bits, mix64


def bitmap_words(sizes: np.ndarray) -> np.ndarray:
    """Return each set's bitmap width in 64-bit words: a power of two with at least four bits per element."""
    return 1 << np.frexp((np.maximum(sizes, 1) - 1) // 16)[1].astype(np.int64)


@dataclass(frozen=True)
class ShingleSets:
    """A batch of non-empty sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        words: TokenizedTexts,
        word_starts: np.ndarray,
        word_ends: np.ndarray,
        length: int,
    ) -> Self:
        """Build one set per word range. A range shorter than `length` words yields a single shingle."""
        counts = np.maximum(word_ends - word_starts - length + 1, 1)
        shingle_starts = concat_ranges(word_starts, counts)
        bounds = lengths_to_offsets(counts)
        hashes = words.run_hashes(
            shingle_starts,
            np.minimum(shingle_starts + length, np.repeat(word_ends, counts)),
        )
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, bounds, assume_unique=True
        )
        return cls(
            np.delete(hashes, duplicate_indices),
            bounds - np.searchsorted(duplicate_indices, bounds),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit fingerprint of each set."""
        sums = [
            np.add.reduceat(values, self.bounds[:-1])
            for values in (self.values, mix64(self.values))
        ]
        return slice_bytes(
            np.column_stack(sums).tobytes(), 16 * np.arange(len(self.bounds))
        )

    def bands(self, n_bands: int, n_rows: int) -> pa.Array:
        """Return `n_bands` LSH band hashes per set, each combining a separate group of `n_rows` MinHashes."""
        hashes = np.zeros((n_bands, len(self.sizes)), np.uint64)
        permuted = np.empty_like(self.values)
        for band, factors in enumerate(
            random_bits(np.arange(n_bands * n_rows).reshape(n_bands, n_rows))
            | np.uint64(1)
        ):
            for factor in factors:
                minhashes = np.minimum.reduceat(
                    np.multiply(self.values, factor, out=permuted), self.bounds[:-1]
                )
                hashes[band] = mix64(hashes[band] + minhashes)
        offsets = n_bands * np.arange(len(self.bounds), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, hashes.T.ravel().view(np.int64))

    def bitmaps(self) -> pa.Array:
        """Return a parity bitmap for each set, in which every element toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
        difference. The bound still holds after XOR-folding the longer bitmap to the shorter one's length.
        """
        widths = bitmap_words(self.sizes)
        offsets = lengths_to_offsets(widths)
        bit_indices = self.values.view(np.int64) & np.repeat(
            64 * widths - 1, self.sizes
        )
        flip_counts = np.bincount(
            np.repeat(64 * offsets[:-1], self.sizes) + bit_indices,
            minlength=64 * offsets[-1],
        )
        return slice_bytes(np.packbits(flip_counts & 1), 8 * offsets)
