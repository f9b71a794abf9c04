"""Compile SPDX license templates into word-level finite automata.

    Copyright <<var;name="holder";match=".+">>. <<beginOptional>>All rights reserved.<<endOptional>>

Optional regions may nest. If a replaceable region's `match` is a plain alternation such as `is|are`,
it matches one of those phrases. Otherwise it matches any words, up to as many as fit a length limit
such as `.{0,20}`, or up to `MAX_REPLACEABLE_WORDS` if no limit is given. Case, punctuation and line
breaks are ignored; all other text must match exactly.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from enum import Enum

import numpy as np

from wardscore.llm.words import ALPHANUMERIC_TRANSLATION

MAX_REPLACEABLE_WORDS = 30

_MARKUP = re.compile(r"(<<(?:beginOptional|endOptional|var)\b.*?>>)", re.DOTALL)
_MATCH = re.compile(r';match="(.*?)"(?:;|>>)', re.DOTALL)
_PHRASE_LIST = re.compile(r"[\w |]*")
_LENGTH = re.compile(r"\.\{\d*,(\d+)\}")


class SpecialTransition(Enum):
    """Non-literal transition labels: wildcard (`ANY_WORD`) and epsilon (`NOTHING`)."""

    ANY_WORD = "any word"
    NOTHING = "nothing"


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC_TRANSLATION).split()


def _extract_match_pattern(tag: str) -> str:
    match = _MATCH.search(tag)
    return match[1] if match else ".*"


def _requires_words(part: str) -> bool:
    """Check whether the part contains literal words or is an alternation of non-empty phrases."""
    if not _MARKUP.match(part):
        return bool(_split_words(part))
    return bool(_PHRASE_LIST.fullmatch(_extract_match_pattern(part))) and all(
        map(_split_words, _extract_match_pattern(part).split("|"))
    )


def _parts(template: str) -> list[str]:
    """Split a template into text and tags. Optional parts at either end are dropped, as they cannot decide a match."""
    parts = _MARKUP.split(template)
    depth = 0
    mandatory_indices = []
    for index, part in enumerate(parts):
        depth += part.startswith("<<beginOptional") - part.startswith("<<endOptional")
        if depth < 0:
            break
        if depth == 0 and _requires_words(part):
            mandatory_indices.append(index)
    if depth:
        raise ValueError("the template's optional regions are not balanced")
    if not mandatory_indices:
        raise ValueError("a template needs mandatory wording")
    return parts[mandatory_indices[0] : mandatory_indices[-1] + 1]


class Automaton:
    """A nondeterministic finite automaton (NFA) with forward-only transitions. The last state is accepting."""

    def __init__(self, template: str) -> None:
        self._edges: list[list[tuple[bytes | SpecialTransition, int]]] = [[]]
        open_regions = []
        for part in _parts(template):
            if part.startswith("<<beginOptional"):
                open_regions.append(self._last)
            elif part.startswith("<<endOptional"):
                self._join([open_regions.pop(), self._last])
            elif _MARKUP.match(part):
                self._join(list(self._replacements(part)))
            else:
                self._chain(self._last, _split_words(part))

    @property
    def vocabulary(self) -> set[bytes]:
        return {
            label
            for edges in self._edges
            for label, _ in edges
            if isinstance(label, bytes)
        }

    def matches(
        self, tokens: np.ndarray, offsets: np.ndarray, word_to_id: Mapping[bytes, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and earliest end of each match in `tokens`, where `offsets` marks the text boundaries.

        Matching is vectorized over all candidates. Each candidate is packed into one integer, with its
        start in the high 32 bits and its current position in the low 32 bits.
        """
        starts = np.flatnonzero(
            np.logical_or.reduce(
                [tokens == word_to_id[word] for word, _ in self._edges[0]]
            )
        )
        pending = defaultdict(list, {0: [starts << 32 | starts]})
        for state, edges in enumerate(self._edges[:-1]):
            if state not in pending:
                continue
            incoming = pending.pop(state)
            candidates = (
                incoming[0]
                if len(incoming) == 1
                else np.unique(np.concatenate(incoming))
            )
            for label, target in edges:
                active = candidates
                if label is not SpecialTransition.NOTHING:
                    if label is not SpecialTransition.ANY_WORD:
                        active = active[
                            tokens.take(active & 0xFFFFFFFF, mode="clip")
                            == word_to_id[label]
                        ]
                    active = (
                        active[
                            active & 0xFFFFFFFF
                            < offsets[np.searchsorted(offsets, active >> 32, "right")]
                        ]
                        + 1
                    )
                if len(active):
                    pending[target].append(active)
        accepted = np.sort(np.concatenate([starts[:0], *pending[self._last]]))
        starts, first_indices = np.unique(accepted >> 32, return_index=True)
        return starts, accepted[first_indices] & 0xFFFFFFFF

    @property
    def _last(self) -> int:
        return len(self._edges) - 1

    def _chain(self, state: int, labels: list[bytes | SpecialTransition]) -> int:
        """Add a path from `state` that consumes `labels`, and return its end state."""
        for label in labels:
            self._edges.append([])
            self._edges[state].append((label, self._last))
            state = self._last
        return state

    def _join(self, states: list[int]) -> None:
        self._edges.append([])
        for state in set(states):
            self._edges[state].append((SpecialTransition.NOTHING, self._last))

    def _replacements(self, tag: str) -> Iterator[int]:
        """Add the paths through a replaceable region, and yield its possible end states."""
        state, pattern = self._last, _extract_match_pattern(tag)
        if _PHRASE_LIST.fullmatch(pattern):
            yield from (
                self._chain(state, _split_words(phrase))
                for phrase in pattern.split("|")
            )
            return
        length_match = _LENGTH.fullmatch(pattern)
        yield state
        for _ in range(
            (int(length_match[1]) + 1) // 2 if length_match else MAX_REPLACEABLE_WORDS
        ):
            state = self._chain(state, [SpecialTransition.ANY_WORD])
            yield state
