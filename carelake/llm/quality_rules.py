"""Threshold-based text quality rules, compiled into a single column expression.

Only built-in functions are used, so evaluating a corpus is a scan with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from carelake.llm.expressions import bind

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it was for on are as with be by at this from have
    der die das und zu den von ist mit sich des auf für nicht ein eine im dem
    le la les de et un une du en est que qui dans pour pas sur au
    el los las y del se por con no su para es al
    """.split())

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric `count`, optionally divided by the metric `per`."""

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the rule is violated. A zero denominator is never a violation."""
        value = try_divide(
            metrics[self.count], metrics[self.per] if self.per else lit(1)
        )
        return coalesce(~value.between(self.least, self.most), lit(False))


RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("word_length", "word_chars", "n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.3),
    QualityRule("words_without_letters", "n_letterless_words", "n_words", most=0.2),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.02),
    QualityRule("repeated_words", "n_repeat_words", "n_words", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id` and the `quality_verdict` fields for every row, including duplicates."""
    return docs.select(
        "doc_id", inline(array(quality_verdict("text", rules, stop_words)))
    )


def quality_verdict(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's metrics, its `failed_rules`, and `kept` (true if none failed).

    Words are split on ASCII whitespace, and blank lines are ignored. All metrics are 0 for null or
    empty text. Texts are processed without truncation, in O(n log n) time for n words.
    """

    def apply_rules(metrics: Column) -> Column:
        rule_names = array(
            *[when(rule.is_broken(metrics), rule.name) for rule in rules]
        )
        failed = array_compact(rule_names.cast("array<string>"))
        return metrics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = coalesce(text, lit(""))
    parts = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    metrics = bind(
        parts, lambda x: _text_metrics(text, x["words"], x["lines"], stop_words)
    )
    return bind(metrics, apply_rules)


def _text_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        return bind(
            rtrim(line, lit(" \t\r")), lambda s: s.endswith("...") | s.endswith("…")
        )

    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_stop_words": size(
            F.filter(words, lambda w: lower(w).isin(sorted(stop_words)))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting by hash makes duplicates adjacent; sorting by start index lets overlaps count only once.
    """

    def hash_ngram(first_word: Column, start: Column) -> Column:
        next_words = [get(words, start + offset) for offset in range(1, _WINDOW_WORDS)]
        return struct(
            xxhash64(first_word, *next_words).alias("hash"), start.alias("start")
        )

    def find_duplicates(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                *[get(ngrams, i + offset)["hash"] for offset in (-1, 1)]
            )

        return F.filter(ngrams, is_duplicate)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    first_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    duplicates = bind(sort_array(transform(first_words, hash_ngram)), find_duplicates)
    return bind(sort_array(duplicates["start"]), count_covered_words)
