"""Test benchmark decontamination against the reference SQL and on injected benchmark passages."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    documents,
    generate_text,
    write_tables,
)
from tests.support import assert_matches, collect_sorted_rows
from wardscore.llm.decontamination import (
    OverlapConfig,
    _WindowIndex,
    decontaminate,
    find_contamination,
)
from wardscore.llm.definitions import BENCHMARK_OVERLAP
from wardscore.llm.queries import benchmark_overlap
from wardscore.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts
from wardscore.operators.frames import from_rows

QUESTION = generate_text("question", 20)
WINDOW = " ".join(QUESTION.split()[3:16])
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, WINDOW),
    (2, "Two, three"),
    (2, "école 日本語"),
    (None, "34"),
    (4, None),
    (5, "?!"),
]


@pytest.fixture
def items(spark):
    return from_rows(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_sample_matches_reference_sql_without_shuffle(spark, sample_dir, plan_of):
    overlap_df = benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in plan_of(overlap_df)
    assert_matches(overlap_df, query_duckdb(sample_dir, BENCHMARK_OVERLAP))


@pytest.mark.parametrize("benchmark_rows", [BENCHMARK_ITEMS, []])
def test_injected_passages_match_reference_sql(spark, tmp_path, benchmark_rows):
    head, _, tail = WINDOW.rpartition(" ")
    at_threshold = f"{generate_text(1, 247)} {WINDOW}"
    below_threshold = f"{generate_text(1, 248)} {WINDOW}"
    texts = [
        at_threshold,
        below_threshold,
        head,
        tail,
        QUESTION.upper().replace(" ", ";\n"),
        generate_text(2, 50_000) + " two three",
    ]
    data_dir = write_tables(
        tmp_path, documents=enumerate(texts + EDGE_CASE_TEXTS), benchmark=benchmark_rows
    )
    overlap_df = benchmark_overlap(spark, data_dir)
    assert_matches(overlap_df, query_duckdb(data_dir, BENCHMARK_OVERLAP))
    assert [row[-1] for row in collect_sorted_rows(overlap_df)[:4]] == [
        bool(benchmark_rows),
        False,
        False,
        False,
    ]


def test_sharded_benchmark_matches_unsharded_result(spark, items):
    docs = documents(
        spark, enumerate([f"é {QUESTION} two three and 34", *EDGE_CASE_TEXTS])
    )
    unsharded = sorted(find_contamination(docs, items).collect())
    assert (unsharded[0].item_ids, unsharded[0].n_hit, len(unsharded[0].spans)) == (
        ["10", "2", "9"],
        23,
        2,
    )
    assert (
        sorted(
            find_contamination(docs, items, OverlapConfig(shard_bytes=150)).collect()
        )
        == unsharded
    )


def test_decontaminate_preserves_duplicates_null_ids_and_conflicting_columns(
    spark, items
):
    rows = [
        (1, f"🙂 Before. {WINDOW}! After, two three."),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    conflicting_columns = ("contaminated", "spans", "row")
    docs = documents(spark, rows, *conflicting_columns)
    clean_rows = [(*row, *conflicting_columns) for row in rows[1:]]
    assert collect_sorted_rows(decontaminate(docs, items)) == clean_rows
    assert collect_sorted_rows(decontaminate(docs, items, remove="spans")) == [
        (1, "🙂 Before. ! After, .", *conflicting_columns),
        *clean_rows,
    ]
    assert decontaminate(docs.limit(0), items, remove="spans").collect() == []


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "_word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    benchmark, text = (
        TokenizedTexts(pa.array([words]), ALPHANUMERIC_TRANSLATION)
        for words in ("a b c", "x b c a")
    )
    positions, _ = _WindowIndex(benchmark, benchmark.window_starts(2), 2).occurrences(
        text, benchmark
    )
    assert list(positions) == [1]
