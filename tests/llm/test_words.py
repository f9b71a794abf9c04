"""Tests for the vectorized text kernels against pure Python references."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import lowered, plain_words, shingles, spaced_words
from wardscore.llm.batches import iter_chunks
from wardscore.llm.shingles import ShingleSets
from wardscore.llm.words import (
    WHITESPACE_TRANSLATION,
    ALPHANUMERIC_TRANSLATION,
    WORD_PATTERN,
    TokenizedTexts,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x00",
    ",",
    "🙂",
    "abcdefgh",
    "_",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


def make_words(texts, translation=WHITESPACE_TRANSLATION):
    return TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], translation
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    for translation, split in [
        (WHITESPACE_TRANSLATION, spaced_words),
        (ALPHANUMERIC_TRANSLATION, plain_words),
    ]:
        words = make_words(texts, translation)
        tokens = [
            word.decode() for word in words.spelling(np.arange(len(words))).to_pylist()
        ]
        assert [tokens[start:stop] for start, stop in pairwise(words.bounds)] == [
            split(lowered(text)) for text in texts
        ]


@settings(deadline=None)
@given(TEXTS)
def test_character_offsets_count_code_points(texts):
    words = make_words(texts)
    starts, ends = words.characters(np.arange(len(words)), np.arange(len(words)) + 1)
    expected = [
        match.span()
        for text in texts
        for match in re.finditer(WORD_PATTERN, text or "")
    ]
    assert list(zip(starts, ends, strict=True)) == expected


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    tokens = [word for text in texts for word in spaced_words(lowered(text))]
    ngrams = [
        tuple(tokens[i : i + ngram_size]) for i in range(len(tokens) - ngram_size + 1)
    ]
    hashes = make_words(texts).window_hashes(ngram_size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=60).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(texts):
    words = make_words(texts)
    shingle_sets = ShingleSets.of(words, words.bounds[:-1], words.bounds[1:], 5)
    left, right = map(shingles, texts)
    assert list(shingle_sets.sizes) == [len(left), len(right)]
    assert (len(set(shingle_sets.digests().to_pylist())) == 1) == (left == right)
    shorter, longer = sorted(
        (
            np.frombuffer(bitmap, np.uint64)
            for bitmap in shingle_sets.bitmaps().to_pylist()
        ),
        key=len,
    )
    assert np.bitwise_count(
        shorter ^ np.bitwise_xor.reduce(longer.reshape(-1, len(shorter)))
    ).sum() <= len(left ^ right)


def test_chunking_preserves_all_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["a", None, "b" * 9000, "c", "d", "e"]})
    assert [len(chunk) for chunk in iter_chunks(batch, chunk_bytes=2048)] == [
        2,
        1,
        2,
        1,
    ]
