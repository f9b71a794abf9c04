"""Rule-based quality filtering. Threshold rules are compiled into a single projection of built-in functions.

Null or blank text has no words, so all its counts are 0 and it fails the length rule. Each row is evaluated
independently on its full text, regardless of other columns or duplicate rows.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscore.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSES = ("...", "…")

# The most common function words in each supported language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from or have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec ne se",
    "es": "de la que el en y a los del se las por un para con no una su al lo es como",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the metric `count`, or on its ratio to the metric `per`. A zero denominator passes."""

    name: str
    count: str
    per: str | None = None
    minimum: float = 0
    maximum: float = float("inf")

    def is_broken(self, metrics: Column) -> Column:
        value = (
            F.try_divide(metrics[self.count], metrics[self.per])
            if self.per
            else metrics[self.count]
        )
        return ~F.coalesce(value.between(self.minimum, self.maximum), F.lit(True))


BASE_RULES = (
    Rule("too_short", "n_words", minimum=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", maximum=0.5),
)

RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", minimum=3, maximum=12),
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", minimum=0.04),
    # Allow a single paragraph with an identical header and footer, which has a duplicate line ratio of 1/3.
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", maximum=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent after sorting."""

    def filter_adjacent(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                [key(F.get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return _let(F.sort_array(items), filter_adjacent)


def _repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is packed into a long for sorting, with its hash in the high 32 bits and its index in the low
    32 bits. Only trigrams that share a hash are then compared as strings. The last two trigrams are
    incomplete, so they never match another.
    """

    def get_trigram(i: Column) -> list[Column]:
        return [F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)]

    def unpack_trigram(packed: Column) -> Column:
        i = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(i)).alias("phrase"), i.alias("at")
        )

    packed_trigrams = F.transform(
        words, lambda _, i: F.shiftleft(F.hash(*get_trigram(i)).cast("long"), 32) + i
    )
    candidates = _filter_duplicated_items(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicated_items(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["phrase"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(duplicates["at"], lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _compute_text_metrics(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return F.exists(
            F.lit(list(ELLIPSES)),
            lambda ellipsis: F.rtrim(line, F.lit(" \t\r")).endswith(ellipsis),
        )

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_trigram_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _evaluate_rules(rules: Sequence[Rule], stop_words: Iterable[str]) -> Column:
    """Return a struct with the text metrics, the failed rule names (`broken_rules`) and the `kept` flag."""

    def apply_rules(metrics: Column) -> Column:
        names = F.array(
            *(F.when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.array_compact(names)
        return metrics.withField("broken_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return _let(
        _compute_text_metrics(
            F.coalesce(F.col("text").cast("string"), F.lit("")), stop_words
        ),
        apply_rules,
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, all text metrics, `broken_rules` and `kept` per row. Empty input produces empty output."""
    return docs.select("doc_id", F.inline(F.array(_evaluate_rules(rules, stop_words))))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    return docs.filter(
        F.exists(
            F.array(_evaluate_rules(rules, stop_words)),
            lambda assessment: assessment["kept"],
        )
    )
