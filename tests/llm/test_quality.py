"""Tests for quality rules against a pure Python reference and labelled documents."""

import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    spaced_words,
    write_tables,
)
from tests.support import collect_sorted_rows
from wardscore.llm.quality import Rule, assess_quality, drop_low_quality
from wardscore.llm.queries import quality_verdicts, read_table


def reference_base_metrics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "#", "é"], k=size))
        for size in range(1, 150)
    ]
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x\n x\nx\n\n\nx\r",
        half_repeated,
        generate_text(0, 60_000),
    ]
    verdicts = collect_sorted_rows(
        quality_verdicts(spark, write_tables(tmp_path, documents=enumerate(texts)))
    )
    assert [row[1:7] for row in verdicts] == [
        reference_base_metrics(text) for text in texts
    ]
    assert not any(row[6] and row[7] for row in verdicts)
    assert verdicts[-1][7]


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(seed, 10) for seed in range(8)]
    failing_texts = {
        "too_short": generate_text(0, 49),
        "repeated_phrases": " ".join([generate_text(0, 30)] * 2),
        "word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in generate_text(0, 60).split()
        ),
        "symbols": generate_text(0, 60) + " #######",
        "few_stop_words": " ".join(
            word for word in generate_text(0, 80).split() if len(word) > 3
        ),
        "duplicate_lines": "\n".join([*lines, *["menu", "home"] * 6]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    assessed_df = assess_quality(
        documents(
            spark,
            enumerate([*failing_texts.values(), f"home\n{generate_text(0, 48)}\nhome"]),
        )
    )
    assert collect_sorted_rows(assessed_df, "doc_id", "broken_rules") == list(
        enumerate([*([rule] for rule in failing_texts), []])
    )


def test_filtering_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b"), (2, "a"), (3, None)]
    docs_df = documents(spark, rows, "kept", "n_words")
    filtered_df = drop_low_quality(docs_df, [Rule("too_short", "n_words", minimum=2)])
    assert collect_sorted_rows(filtered_df) == [
        (*row, "kept", "n_words") for row in rows[:3]
    ]
    assert assess_quality(docs_df, []).where("kept").count() == len(rows)
    assert (
        assess_quality(docs_df.limit(0)).collect()
        == drop_low_quality(docs_df.limit(0)).collect()
        == []
    )


def test_verdicts_match_labels_without_python_udfs_or_shuffle(
    spark, sample_dir, plan_of
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    plan = plan_of(verdicts_df)
    assert not re.findall("Python|Arrow|Exchange", plan)
    labelled_pdf = (
        verdicts_df.where("NOT base_failed")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 1].mean() > 0.98
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.2
