"""Parse plain-English questions into search criteria. Sort direction and negation are resolved per phrase."""

import re
from typing import NamedTuple

from wardscore.models import wording
from wardscore.plans.scorecard import LOWER_IS_BETTER

_STATE_NAME_PATTERN = (
    rf"(?:{'|'.join(sorted(wording.STATE_CODES, key=len, reverse=True))})\b(?! city)"
)
_STATE_PATTERN = (
    rf"(?:{_STATE_NAME_PATTERN}|(?:{'|'.join(wording.STATE_CODES.values()).lower()})\b)"
)

# Match two-letter state codes only where a location is expected, since many are also ordinary words.
_FIRST_LOCATION_PATTERN = re.compile(
    rf"\b(?:(?:(?P<ruled_out>{wording.EXCLUSION_PATTERN})|in|from) |(?={_STATE_NAME_PATTERN}))(?P<state>{_STATE_PATTERN})"
)
_NEXT_LOCATION_PATTERN = re.compile(
    rf" (?:(?:or|and|nor) (?:in )?|(?={_STATE_NAME_PATTERN}))(?P<state>{_STATE_PATTERN})"
)


class ParsedQuestion(NamedTuple):
    """Search criteria extracted from a question.

    `wants_best` maps each requested metric to True for best first or False for worst first.
    `words` holds the remaining terms for text matching.
    """

    states: list[str]
    other_than: list[str]
    types: list[str]
    wants_best: dict[str, bool]
    words: list[str]


def _extract_matches(patterns: dict[str, str], text: str) -> tuple[list[str], str]:
    """Return the keys of matching patterns and the text with matches removed. Earlier patterns take precedence."""
    matched_keys = []
    for key, pattern in patterns.items():
        text, count = re.subn(rf"\b(?:{pattern})\b", " ", text)
        matched_keys += [key] * bool(count)
    return matched_keys, text


def _extract_states(text: str) -> tuple[list[str], list[str], str]:
    included, excluded = [], []
    while first_match := _FIRST_LOCATION_PATTERN.search(text):
        match = first_match
        while match:
            code = wording.STATE_CODES.get(match["state"], match["state"].upper())
            (excluded if first_match["ruled_out"] else included).append(code)
            end = match.end()
            match = _NEXT_LOCATION_PATTERN.match(text, match.end())
        text = text[: first_match.start()] + text[end:]
    return included, excluded, text


def _wants_best(metric: str, modifiers: set[str]) -> bool:
    if modifiers & (wording.POSITIVE_WORDS | wording.NEGATIVE_WORDS):
        best_first = modifiers.isdisjoint(
            wording.NEGATIVE_WORDS
        ) == modifiers.isdisjoint(wording.DIMINISHER_WORDS)
    elif modifiers & (wording.LOW_WORDS | wording.HIGH_WORDS):
        best_first = modifiers.isdisjoint(wording.LOW_WORDS) != (
            metric in LOWER_IS_BETTER
        )
    else:
        return True
    return best_first == modifiers.isdisjoint(wording.NEGATIONS)


def parse_question(question: str | None) -> ParsedQuestion:
    """Parse a question into search criteria. A null question yields empty criteria.

    Default to the overall rating if the question has a location, hospital type or sort direction but no metric.
    """
    states, excluded_states, text = _extract_states(
        " ".join(re.findall(r"\w+", (question or "").lower()))
    )
    types, text = _extract_matches(wording.TYPE_PATTERNS, text)
    wants_best, words, modifiers = {}, set(), set()
    for phrase in re.split(rf"\b(?:{wording.PHRASE_DELIMITER_PATTERN})\b", text):
        # A phrase without a direction inherits the previous one, as in "the best rating and sepsis care".
        modifiers = wording.DIRECTION_WORDS.intersection(phrase.split()) or modifiers
        metrics, remaining_text = _extract_matches(wording.METRIC_PATTERNS, phrase)
        wants_best |= {metric: _wants_best(metric, modifiers) for metric in metrics}
        words.update(remaining_text.split())
    if not wants_best and (modifiers or states or excluded_states or types):
        wants_best = {"overall_rating": _wants_best("overall_rating", modifiers)}
    words -= wording.DIRECTION_WORDS | wording.STOP_WORDS
    return ParsedQuestion(states, excluded_states, types, wants_best, sorted(words))
