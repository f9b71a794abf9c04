"""Tokenize text with the `tokenizers` library, calling it only for segments that are not already cached.

A byte-level tokenizer never merges across certain boundaries, such as the start of a space preceding a
word. Texts are split at these boundaries into segments, which repeat far more often than full texts. The
token IDs are identical to those of the unsplit text. For other tokenizer types, each text is one segment.
"""

import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardscore.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    to_python_strings,
    slice_bytes,
)

# Per-worker size limit for the cache of frequent segments and their token IDs.
MAX_CACHE_BYTES = 32 << 20

_PIECES_PER_CALL = 256

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_SEPARATOR_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,;:!?"


def _byte_membership_mask(data: bytes, members: set[int] | bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def _can_be_cut(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and no added token can span two segments."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    crosses_boundary = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content.encode()) & set(_SEPARATOR_BYTES + _PUNCTUATION_BYTES)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not any(crosses_boundary)
    )


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of encoded segments."""

    def __init__(self, definition: str, memory_bytes: int = MAX_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_be_cut = _can_be_cut(self._tokenizer)
        # Whitespace before an added token is grouped differently, so avoid splitting there too.
        added_lead_bytes = {
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        self._word_starts = (
            set(range(ord("!"), 256)) - set(_WHITE_SPACE_LEAD_BYTES) - added_lead_bytes
        )
        self._memory_bytes = memory_bytes
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._known = pa.array([], pa.binary())
        self._known_ids = self._tokenized(self._known)
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text offsets. Adds no special tokens and treats null as empty."""
        data, offsets = flatten_to_bytes(texts)
        bounds = self._piece_bounds(data.tobytes(), offsets)
        segments = slice_bytes(data, bounds).dictionary_encode()
        ids = self._ids_of(segments.dictionary.cast(pa.binary())).take(segments.indices)
        return (
            ids.flatten().to_numpy().astype(np.uint32),
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _piece_bounds(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_be_cut:
            is_boundary[:-2] = (
                _byte_membership_mask(data, _SEPARATOR_BYTES)[:-1]
                & _byte_membership_mask(data, self._word_starts)[1:]
            )
            is_boundary[1:-1] |= (
                _byte_membership_mask(data, string.ascii_letters.encode())[:-1]
                & _byte_membership_mask(data, _PUNCTUATION_BYTES)[1:]
            )
            # Do not split at a text's last byte, since the lookahead byte belongs to the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct segments, tokenizing and caching any cache misses."""
        segment_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(segment_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, segments.take(misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._tokenized(segments.take(misses))]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._known_ids.take(cache_indices)
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > self._memory_bytes
        ):
            self._forget_the_rarest()
        return ids

    def _forget_the_rarest(self) -> None:
        """Evict the least frequently used 25% of segments and decay the remaining counts to favor recent input."""
        keep_indices = np.sort(np.argsort(-self._uses)[: 3 * len(self._uses) // 4])
        self._known, self._known_ids = self._known.take(
            keep_indices
        ), self._known_ids.take(keep_indices)
        self._uses = 0.75 * self._uses[keep_indices]

    def _tokenized(self, segments: pa.Array) -> pa.ListArray:
        ids, lengths = array("I"), array("I")
        for start in range(0, len(segments), _PIECES_PER_CALL):
            texts = to_python_strings(segments.slice(start, _PIECES_PER_CALL))
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                lengths.append(len(encoding))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(lengths)).astype(np.int32),
            np.array(ids, self._id_type),
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return the process-wide encoder, whose cache is reused across tasks."""
    return CachingEncoder(definition)
