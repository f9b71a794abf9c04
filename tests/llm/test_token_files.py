"""Tests for token files: lossless round trips and parity with whole-text tokenization."""

import io
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, write_tables
from tests.support import collect_sorted_rows
from wardscore.errors import WardscoreError
from wardscore.llm import rans
from wardscore.llm.queries import read_table, stored_tokens
from wardscore.llm.token_files import (
    DOCUMENT_DTYPE,
    ShardReader,
    read_token_files,
    shard_bytes,
    write_token_files,
)
from wardscore.llm.tokenizing import CachingEncoder

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x85\x1c",
    *"a'.,7éя<",
    "We",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def whole_text_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_file):
    return CachingEncoder(Path(tokenizer_file).read_text(), memory_bytes=300)


@pytest.fixture(scope="module")
def skewed_ids():
    return (
        np.random.default_rng(0)
        .zipf(1.3, 3 * rans.BLOCK_IDS + 77)
        .clip(max=90_000)
        .astype(np.uint32)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(
    forgetful_encoder, whole_text_ids, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [list(ids[start:stop]) for start, stop in pairwise(offsets)] == list(
        map(whole_text_ids, texts)
    )


def test_other_tokenizer_config_falls_back_to_whole_text_encoding(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    text = "One, two.\nThree"
    tokenizer.pre_tokenizer.add_prefix_space = True
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert list(ids) == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    "count", [1, rans.LANES - 1, rans.LANES + 1, rans.BLOCK_IDS, rans.BLOCK_IDS + 1]
)
def test_rans_round_trips_at_lane_and_block_boundaries(skewed_ids, count):
    for ids in (skewed_ids[:count], np.zeros(count, np.uint32)):
        freq_table = rans.FrequencyTable.of(ids)
        assert np.array_equal(
            rans.decode(*rans.encode(ids, freq_table), freq_table), ids
        )


def test_compressed_size_is_near_entropy_bound(skewed_ids):
    counts = np.unique_counts(skewed_ids).counts
    _, encoded_words = rans.encode(skewed_ids, rans.FrequencyTable.of(skewed_ids))
    assert (
        32 * len(encoded_words)
        < -1.01 * (counts * np.log2(counts / counts.sum())).sum()
    )


def test_corruption_is_detected_and_isolated_to_its_block(skewed_ids):
    content = shard_bytes(
        np.array([(1, True, len(skewed_ids))], DOCUMENT_DTYPE), skewed_ids
    )

    # The files below are intentionally corrupted.
    def flip_bit(offset):
        return io.BytesIO(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )

    reader = ShardReader(flip_bit(len(content) - 9000))
    for start, stop in [
        (5, rans.BLOCK_IDS + 5),
        (3 * rans.BLOCK_IDS + 1, len(skewed_ids)),
    ]:
        assert np.array_equal(reader.ids(start, stop), skewed_ids[start:stop])
    with pytest.raises(rans.CorruptTokensError, match="checksum"):
        reader.ids(0, len(skewed_ids))
    with pytest.raises(rans.CorruptTokensError, match="header"):
        ShardReader(flip_bit(40))
    with pytest.raises(rans.CorruptTokensError, match="cut short"):
        ShardReader(io.BytesIO(content[:-1])).ids(0, len(skewed_ids))


def test_stored_tokens_match_tokenizer_output(spark, small_dir, whole_text_ids):
    rows = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    ids_per_doc = [np.array([*whole_text_ids(text), 0], "<u4") for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, ids, start in zip(rows, ids_per_doc, starts, strict=False)
    ]
    assert collect_sorted_rows(stored_tokens(spark, small_dir)) == expected


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, tokenizer_file, whole_text_ids
):
    rows = [
        (None, "no ID"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 40_000)]),
    ]
    output_dir = str(tmp_path / "token files")
    docs_df = documents(spark, reversed(rows), "key_0", "ids", "start")
    write_token_files(docs_df, output_dir, tokenizer_file, end_id=50256, shard_ids=4)
    stored_rows = collect_sorted_rows(
        read_token_files(spark, output_dir), "start", "doc_id", "ids"
    )
    actual = [
        (doc_id, list(np.frombuffer(ids, "<u4"))) for _, doc_id, ids in stored_rows
    ]
    assert actual == [(doc_id, [*whole_text_ids(text), 50256]) for doc_id, text in rows]
    assert len(list(Path(output_dir).glob("*.rans"))) > 4
    with pytest.raises(WardscoreError, match="exists"):
        write_token_files(docs_df, output_dir, tokenizer_file, end_id=0)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert stored_tokens(spark, write_tables(tmp_path)).collect() == []
