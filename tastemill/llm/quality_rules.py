"""Evaluate heuristic quality rules on document length, symbols, stop words and lines.

The rules compile to a single column expression of built-in functions, so evaluating a corpus is
one projection over its scan, with no shuffle and no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tastemill.llm.frames import WORD, let, or_empty, with_fields, words
from tastemill.llm.stop_words import STOP_WORDS

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_stop_words": "words that are stop words, in any case",
    "n_capitals": "upper-case letters",
    "n_lines": "lines that have a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


@dataclass(frozen=True)
class Rule:
    """A range check on one of `COUNTS`, optionally divided by the count `per`.

    Both bounds are inclusive. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float = 0
    most: float = float("inf")

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per} - {*COUNTS, None}:
            raise ValueError(f"Rule {self.name} uses unknown counts: {sorted(unknown)}")

    def is_broken(self, counts: Column) -> Column:
        """Return whether the `counts` struct violates the rule, or null for a zero denominator."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return ~value.between(self.least, self.most)


# Adapted from the Gopher rules: Rae et al., "Scaling Language Models" (2021), appendix A.
DEFAULT_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("odd_word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("many_symbols", "n_symbols", per="n_words", most=0.1),
    Rule("mostly_capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    Rule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("mostly_bullets", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("many_ellipses", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add all `COUNTS` columns, the `broken_rules` names in rule order, and the `kept` flag.

    Each row is evaluated on its full text alone, so duplicate rows get the same result and other
    columns have no effect. Null or empty text has counts of 0. Takes O(n log n) time for a text of
    n words.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
        violations = array_compact(rule_names.cast("array<string>"))
        return counts.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    return with_fields(
        docs, let(text_counts(or_empty(text), stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all `COUNTS` for a non-null text column."""

    def compute_counts(parsed: Column) -> Column:
        all_words = parsed["words"]
        lines = parsed["lines"]
        count_exprs = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(all_words),
            "n_stop_words": size(
                F.filter(all_words, lambda w: lower(w).isin(*stop_words))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(count_exprs[name].cast("bigint").alias(name) for name in COUNTS)
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(struct(words(text).alias("words"), lines.alias("lines")), compute_counts)


def _ends_in_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _repeated_words(all_words: Column) -> Column:
    """Count the words in repeated trigrams, found by sorting and comparing adjacent trigrams."""

    def build_trigram(first_word: Column, position: Column) -> Column:
        trigram = concat_ws(
            " ", first_word, all_words[position + 1], all_words[position + 2]
        )
        return struct(trigram.alias("words"), position.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(sorted_trigrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

        starts = F.filter(sorted_trigrams, is_repeated)["at"]
        positions = flatten(
            transform(starts, lambda start: array(start, start + 1, start + 2))
        )
        return size(array_distinct(positions))

    first_words = F.slice(all_words, 1, greatest(size(all_words) - 2, lit(0)))
    return let(sort_array(transform(first_words, build_trigram)), count_covered_words)
