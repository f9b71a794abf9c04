"""Static range asymmetric numeral systems (rANS; Duda, 2013), with interleaved lanes (Giesen, 2014).

Token IDs are split into blocks that share only a frequency table. Within a block, IDs are assigned
round-robin to `LANES` coders, whose output is interleaved into one stream of 32-bit words. A block's
checkpoint stores its coder states, length and checksum, so each block can be decoded independently.
The implementation is vectorized: each step advances all lanes of multiple blocks at once.
"""

import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np

from wardscore.errors import WardscoreError
from wardscore.llm.batches import lengths_to_offsets

LANES = 64
STEPS = 1024
BLOCK_IDS = LANES * STEPS

CHECKPOINT_DTYPE = np.dtype(
    [("n_ids", "<u4"), ("n_words", "<u4"), ("crc32", "<u4"), ("states", "<u8", LANES)]
)

# Frequencies sum to 2**20. Coder states stay between 2**31 and 2**63.
_PRECISION = 20
_MIN_STATE = 1 << 31

# Counting and encoding use several times the memory of their input, so IDs are processed in batches.
_IDS_PER_BATCH = 32 * BLOCK_IDS


class CorruptTokensError(WardscoreError):
    """Raised when a token file is corrupt or truncated."""


@dataclass(frozen=True)
class FrequencyTable:
    """Distinct token IDs and their frequencies, normalized to a fixed total with a minimum frequency of 1."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        n_bins = int(ids.max()) + 1
        counts = sum(
            np.bincount(batch, minlength=n_bins)
            for batch in _split_ids(ids, _IDS_PER_BATCH)
        )
        distinct_ids = np.flatnonzero(counts)
        remaining_slots = (1 << _PRECISION) - len(distinct_ids)
        if remaining_slots < 0:
            raise ValueError(f"a table holds at most {1 << _PRECISION} distinct ids")
        frequencies = 1 + counts[distinct_ids] * remaining_slots // len(ids)
        frequencies[frequencies.argmax()] += (1 << _PRECISION) - frequencies.sum()
        return cls(distinct_ids.astype("<u4"), frequencies.astype("<u4"))


def _split_ids(ids: np.ndarray, length: int) -> list[np.ndarray]:
    return [ids[start : start + length] for start in range(0, len(ids), length)]


def _checksums(ids: np.ndarray) -> list[int]:
    return list(map(zlib.crc32, _split_ids(ids.astype("<u4", copy=False), BLOCK_IDS)))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode token IDs and return the block checkpoints and the 32-bit words, concatenated in block order."""
    checkpoints, words = zip(
        *(_encode_blocks(batch, table) for batch in _split_ids(ids, _IDS_PER_BATCH)),
        strict=True,
    )
    return np.concatenate(checkpoints), np.concatenate(words)


def _encode_blocks(
    ids: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, np.ndarray]:
    # Pad the last block with an ID of probability 1, which leaves the coder states unchanged.
    pad_id = int(table.ids[-1]) + 1
    freqs = np.full(pad_id + 1, 1 << _PRECISION, np.uint64)
    cum_freqs = np.zeros(pad_id + 1, np.uint64)
    freqs[table.ids], cum_freqs[table.ids] = (
        table.frequencies,
        lengths_to_offsets(table.frequencies)[:-1],
    )
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_IDS), constant_values=pad_id).reshape(
        -1, STEPS, LANES
    )

    states = np.full((len(blocks), LANES), _MIN_STATE, np.uint64)
    words = np.empty(blocks.shape, "<u4")
    emit_mask = np.empty(blocks.shape, bool)
    for step in reversed(range(STEPS)):
        symbols = blocks[:, step].astype(np.intp)
        symbol_freqs = freqs[symbols]
        words[:, step] = states
        emit_mask[:, step] = needs_renorm = states >= symbol_freqs << (63 - _PRECISION)
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), symbol_freqs
        )
        states = (quotient << _PRECISION) + remainder + cum_freqs[symbols]

    checkpoints = np.empty(len(blocks), CHECKPOINT_DTYPE)
    checkpoints["n_ids"] = np.minimum(
        len(ids) - BLOCK_IDS * np.arange(len(blocks)), BLOCK_IDS
    )
    checkpoints["n_words"] = emit_mask.sum(axis=(1, 2))
    checkpoints["crc32"] = _checksums(ids)
    checkpoints["states"] = states
    return checkpoints, words[emit_mask]


def decode(
    checkpoints: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode consecutive blocks into token IDs. Only those blocks' checkpoints and words are required."""
    freqs = table.frequencies.astype(np.int64)
    cum_freqs = lengths_to_offsets(table.frequencies)
    slot_to_entry = np.repeat(
        np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
    )
    words = np.append(words, np.uint32(0))

    states = checkpoints["states"].astype(np.int64)
    last_read_position = lengths_to_offsets(checkpoints["n_words"])[:-1, None] - 1
    blocks = np.empty((len(checkpoints), STEPS, LANES), "<u4")
    for step in range(STEPS):
        slots = states & ((1 << _PRECISION) - 1)
        entries = slot_to_entry[slots].astype(np.intp)
        blocks[:, step] = table.ids[entries]
        states = freqs[entries] * (states >> _PRECISION) + slots - cum_freqs[entries]
        needs_renorm = states < _MIN_STATE
        read_positions = last_read_position + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(read_positions, mode="clip"), states
        )
        last_read_position = read_positions[:, -1:]

    ids = blocks.ravel()[: checkpoints["n_ids"].sum()]
    if _checksums(ids) != checkpoints["crc32"].tolist():
        raise CorruptTokensError("a block does not match its checksum")
    return ids
