"""License detection in documents. Compiled templates are sent to the executors, so no shuffle is needed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscore.llm.automata import Automaton
from wardscore.llm.batches import select_id_and_text, lists_by_row, map_chunks
from wardscore.llm.license_templates import TEMPLATES, Template
from wardscore.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts

# Confidence that a license applies to a document, by the kind of template matched.
SCORE_BY_KIND = {"name": 0.5, "notice": 0.8, "text": 1.0}

_MATCH_FIELDS = (
    "label: string, kind: string, first_word: long, n_words: long, start: int, end: int"
)


class _LicenseScanner:
    """Runs every template's automaton over the words of a chunk."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._labels = pa.array([template.label for template in templates])
        self._kinds = pa.array([template.kind for template in templates])
        self._automata = [Automaton(template.markup) for template in templates]
        vocabulary = sorted(
            set().union(*(automaton.vocabulary for automaton in self._automata))
        )
        self._vocabulary = pa.array(vocabulary, pa.large_binary())
        self._token_of = {word: token_id for token_id, word in enumerate(vocabulary)}

    def __call__(self, chunk: pa.RecordBatch) -> dict[str, Sequence]:
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC_TRANSLATION)
        token_ids = (
            pc.index_in(words.spelling(np.arange(len(words))), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        match_spans = [
            automaton.matches(token_ids, words.bounds, self._token_of)
            for automaton in self._automata
        ]
        template_ids = np.repeat(
            np.arange(len(match_spans)), [len(first) for first, _ in match_spans]
        )
        first, stop = map(np.concatenate, zip(*match_spans, strict=True))
        order = np.argsort(first, kind="stable")
        template_ids, first, stop = template_ids[order], first[order], stop[order]
        row_indices, (start, end) = words.text_of(first), words.characters(first, stop)
        matches = {
            "label": self._labels.take(template_ids),
            "kind": self._kinds.take(template_ids),
            "first_word": first - words.bounds[row_indices],
            "n_words": stop - first,
            "start": start,
            "end": end,
        }
        matches_by_row = lists_by_row(
            pa.record_batch(matches).to_struct_array(), row_indices, len(chunk)
        )
        return {"n_words": words.counts, "matches": matches_by_row}


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels in an array of matches."""
    return F.array_sort(F.array_distinct(matches["label"]))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Match each document against the license templates.

    Returns `doc_id`, `n_words`, all `matches` in text order, their `labels` and the highest `score` (0 if
    nothing matches). Matches carry zero-based word offsets and code point offsets, and may overlap.

    Null text is treated as empty. Each row is scanned independently and in full, ignoring other columns,
    so duplicate rows and null IDs are preserved. Empty input produces empty output.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    schema = f"n_words long, matches array<struct<{_MATCH_FIELDS}>>"
    scanned = map_chunks(
        select_id_and_text(docs), _LicenseScanner(templates), schema, keep=["doc_id"]
    )
    scores = [
        F.when(F.array_contains("matches.kind", kind), score)
        for kind, score in SCORE_BY_KIND.items()
    ]
    return scanned.withColumns(
        {
            "labels": distinct_labels(F.col("matches")),
            "score": F.greatest(F.lit(0.0), *scores),
        }
    )
