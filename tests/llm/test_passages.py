"""Test passage deduplication against a brute-force comparison of all paragraphs and sliding windows."""

import re
from fractions import Fraction

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_words,
    lowered,
    generate_text,
    shingles,
)
from tests.support import collect_sorted_rows
from wardscore.llm.passages import remove_repeated_passages
from wardscore.llm.words import WORD_PATTERN


def reference_deduplicated_texts(texts):
    removed_offsets = [set() for _ in texts]
    paragraphs = {}
    first_doc_by_window = {}
    for doc_id, text in enumerate(map(lowered, texts)):
        for line in re.finditer("[^\n]+", text):
            words = list(re.compile(WORD_PATTERN).finditer(text, *line.span()))
            if len(words) >= 50:
                paragraphs[doc_id, words[0].start(), words[-1].end()] = shingles(
                    line[0]
                )
        words = list(re.finditer(WORD_PATTERN, text))
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    tuple(word[0] for word in words[i : i + 50]), doc_id
                )
                < doc_id
            ):
                removed_offsets[doc_id].update(
                    range(words[i].start(), words[i + 49].end())
                )
    for (doc_id, start, end), (first_doc, *_) in brute_force_components(
        paragraphs, Fraction(4, 5)
    ).items():
        if first_doc < doc_id:
            removed_offsets[doc_id].update(range(start, end))
    removals = zip(texts, removed_offsets, strict=True)
    return [
        text and "".join(char for i, char in enumerate(text) if i not in offsets)
        for text, offsets in removals
    ]


def test_removes_only_near_duplicate_paragraphs_and_repeated_passages(spark):
    paragraph = generate_text("paragraph", 90)
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    single_doc_passage = generate_text("own", 60)
    texts = [
        f"é first\n{paragraph}\n{generate_text(0, 70)} {passage} {generate_text(1, 70)}\n{short_passage}",
        f"🙂 second\n  {replace_words(paragraph, 45)}\r\nend",
        f"third\n{replace_words(paragraph, 20, 45)}",
        f"{generate_text(2, 70)}! {passage.upper()} {generate_text(3, 70)}",
        passage.replace(" the ", " the\n"),
        replace_words(paragraph, 10, 30, 50, 70, mark="y"),
        f"{short_passage}\nown\n{single_doc_passage}\n{single_doc_passage}",
        f"{generate_text('long', 20_000)}! {passage}",
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text((n, 'head'), n)} {passage} {generate_text((n, 'tail'), n)}"
            for n in range(30)
        ],
    ]
    cleaned = sorted(
        remove_repeated_passages(
            documents(spark, enumerate(texts), "spans", "first_doc")
        ).collect()
    )
    assert [row.text for row in cleaned] == reference_deduplicated_texts(texts)
    assert [row.text for row in cleaned[1:3]] == ["🙂 second\n  \r\nend", "third\n"]
    assert [row.text for row in cleaned[3:5]] == [
        f"{generate_text(2, 70)}!  {generate_text(3, 70)}",
        "",
    ]
    assert [row.first_doc for row in cleaned[:8]] == [None, 0, 0, 0, 0, None, None, 0]
    assert cleaned[2].spans == [(6, len(texts[2]))]


def test_duplicate_rows_are_cleaned_identically_and_ambiguous_ids_are_skipped(spark):
    text = generate_text(0, 60)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, text),
        (3, "~other"),
        (None, text),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (key, "" if key == 2 else value) for key, value in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
