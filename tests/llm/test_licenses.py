"""Test template automata against equivalent regexes, and license scanning on injected license text."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    write_tables,
)
from tests.support import collect_sorted_rows
from wardscore.llm.automata import Automaton
from wardscore.llm.licenses import scan_licenses
from wardscore.llm.queries import license_findings

# Pairs of template markup and the equivalent regex, assuming single-letter words.
REPLACEABLE = [
    ('<<var;name="x";match=".{0,4}">>', ".{0,2}"),
    ('<<var;match="a b|c|">>', "(?:ab|c|)"),
]
TEMPLATE_FRAGMENTS = st.recursive(
    st.sampled_from([("a ", "a"), ("B, ", "b"), *REPLACEABLE]),
    lambda inner: st.lists(inner, max_size=3).map(
        lambda parts: (
            f"<<beginOptional>>{''.join(markup for markup, _ in parts)}<<endOptional>>",
            f"(?:{''.join(pattern for _, pattern in parts)})?",
        )
    ),
    max_leaves=5,
)

# The ISC license, adapted for a fictional company.
ISC = """
 * Copyright 2031 Example Widgets. Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
 * notice appear in all copies. The software is provided "as is" and Example Widgets disclaims all warranties with
 * regard to this software including all implied warranties of merchantability and fitness. In no event shall the
 * author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting
 * from loss of use, data or profits, whether in an action of contract, negligence or other tortious action,
 * arising out of or in connection with the use or performance of this software."""


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TEMPLATE_FRAGMENTS, max_size=4),
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=3),
)
def test_automaton_matches_equivalent_regex(fragments, texts):
    automaton = Automaton(f"a {''.join(markup for markup, _ in fragments)} c")
    pattern = re.compile(f"a{''.join(pattern for _, pattern in fragments)}c")
    offsets = np.cumsum([0, *map(len, texts)])
    expected = {}
    for offset, text in zip(offsets, texts, strict=False):
        for end in reversed(range(len(text) + 1)):
            expected |= {
                offset + start: offset + end
                for start in range(end)
                if pattern.fullmatch(text, start, end)
            }
    tokens = np.frombuffer("".join(texts).encode(), np.uint8)
    starts, ends = automaton.matches(
        tokens, offsets, {bytes([letter]): letter for letter in b"abc"}
    )
    assert dict(zip(starts, ends, strict=True)) == expected


@pytest.mark.parametrize(
    "markup",
    ["", "<<beginOptional>>a<<endOptional>>", "a<<beginOptional>>", "<<endOptional>>a"],
)
def test_rejects_invalid_template(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup)


def test_license_match_requires_all_mandatory_words(spark):
    cases = {
        ISC: (["isc"], 1.0),
        ISC.replace("and distribute", "and/or distribute"): (["isc"], 1.0),
        ISC.replace("with or without fee", "without fee"): ([], 0.0),
        "Licensed under the Apache License, Version 2.0.": (
            ["apache", "apache-2.0"],
            0.8,
        ),
        "Licensed under the GNU General Public License, version 3.": (
            ["gpl", "gpl-3"],
            0.8,
        ),
        "Licensed under CC BY-NC 4.0. All rights reserved.": (
            ["all-rights-reserved", "cc-by-nc"],
            0.8,
        ),
        "What is an MIT license?": (["mit"], 0.5),
    }
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(cases))), "doc_id", "labels", "score"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_license_name_detection_matches_python_reference(spark, tmp_path):
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    texts = [
        "MIT\nLicense; apache_license, mit license",
        "commit license, mit",
        "license",
        "MİT license",
        *EDGE_CASE_TEXTS,
    ]
    texts.append(generate_text(0, 200_000) + " General Public License")
    expected = []
    for words in map(plain_words, texts):
        ngrams = [
            (i, " ".join(words[i : i + length]))
            for i in range(len(words))
            for length in (2, 3)
        ]
        matches = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        position_range = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                len(words),
                len(matches),
                *position_range,
                ",".join(sorted(set(matches.values()))),
            )
        )
    findings = license_findings(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert [row[1:6] for row in collect_sorted_rows(findings)] == expected


def test_scan_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = documents(
        spark,
        [(1, "é MIT License"), (1, "é MIT License"), (None, "é MIT License")],
        "matches",
        "score",
    )
    assert [row.matches for row in scan_licenses(docs).collect()] == [
        [("mit", "name", 1, 2, 2, 13)]
    ] * 3
    assert scan_licenses(docs.limit(0)).collect() == []
