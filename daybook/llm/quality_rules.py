"""Rule-based text quality checks, compiled from a table of thresholds into one Spark projection.

The measures follow Rae et al., "Scaling Language Models" (2021). All of them use built-in row-level
expressions, so the query plan is a scan and a projection with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from daybook.llm.frames import content, unnest_columns, nest_columns

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"

# The most frequent function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on with as be by at this are from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y los del se las por un para con no una su al lo es",
}

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Measures available to rules, as (numerator, denominator). Raw counts have no denominator.
MEASURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Require a measure to be in ``[least, most]``. ``base`` marks baseline rules for any corpus."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    base: bool = False

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {list(MEASURES)}"
            )


RULES = (
    Rule("n_words", least=50, base=True),
    Rule("repeat_word_ratio", most=0.5, base=True),
    Rule("mean_word_length", least=3, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("capital_ratio", most=0.4),
    Rule("stop_word_ratio", least=0.04),
    Rule("dup_line_ratio", most=0.5),
    Rule("dup_line_char_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Add the base counts, every measure, ``failed_rules``, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace, and blank lines are ignored. A null or empty text has 0 for
    every count and ratio, so it fails the length rule. Rows are evaluated independently: duplicates
    get identical results, and a long text costs one sort of its words. Thresholds are inclusive.
    Output columns overwrite existing columns of the same name, and empty input produces empty output.
    """
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()
    report = _let(
        _counts(content(), stop_words), lambda counts: _build_report(counts, rules)
    )
    evaluated = nest_columns(docs, report=report).select("row", "report.*")
    return unnest_columns(evaluated, *evaluated.columns[1:])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``, so Spark does not recompute it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        distinct_lines = array_distinct(lines)
        counts = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": count_chars(SYMBOLS),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    words = array_remove(split(text, f"[{SPACE}]+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return _let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _total_length(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 1).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(
            F.hash(phrase).alias("hash"), phrase.alias("phrase"), start.alias("start")
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous = get(sorted_trigrams, index - 1)
            following = get(sorted_trigrams, index + 1)
            return (trigram["phrase"] == previous["phrase"]) | (
                trigram["phrase"] == following["phrase"]
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        positions = flatten(transform(starts, lambda start: sequence(start, start + 2)))
        return size(array_distinct(positions))

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    return when(
        size(words) > 3, _let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _build_report(counts: Column, rules: Sequence[Rule]) -> Column:
    measures = {
        name: (
            counts[numerator] / greatest(counts[denominator], lit(1))
            if denominator
            else counts[numerator]
        )
        for name, (numerator, denominator) in MEASURES.items()
    }

    def get_failed_rules(rules_to_check: Sequence[Rule]) -> Column:
        names = [
            when(~measures[rule.measure].between(rule.least, rule.most), rule.measure)
            for rule in rules_to_check
        ]
        return F.filter(
            array(*names).cast("array<string>"), lambda name: name.isNotNull()
        )

    report = {
        **{name: counts[name] for name in BASE_COUNTS},
        "base_failed": size(get_failed_rules([rule for rule in rules if rule.base]))
        > 0,
        "kept": size(get_failed_rules(rules)) == 0,
        "failed_rules": get_failed_rules(rules),
        **measures,
    }
    return struct(*[value.alias(name) for name, value in report.items()])
