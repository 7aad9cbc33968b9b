"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs on the executors. A text of n words takes O(n log n) time.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.tables import WORD_PATTERN, sanitise_text, with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# A text with fewer words or a higher percentage of repeated words fails regardless of the configured rules.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was as with be by are this at from have not
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les en un du une que est pour par dans avec qui pas sur au
    el y los las se del por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Requires ``least <= measure <= most``. Applies only to texts with at least ``from_words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, measures: dict[str, Column]) -> Column:
        if self.measure not in measures:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(measures)}"
            )
        value = measures[self.measure]
        too_low = lit(False) if self.least is None else value < self.least
        too_high = lit(False) if self.most is None else value > self.most
        return (measures["n_words"] >= self.from_words) & (too_low | too_high)


DEFAULT_RULES = (
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("exclamation_ratio", most=0.3),
    # A short text may lack stop words, or consist of a list, by chance.
    QualityRule("stop_word_ratio", least=0.03, from_words=50),
    QualityRule("bullet_line_ratio", most=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", most=0.5, from_words=50),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("dup_line_char_ratio", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add text counts, the ratios that rules can reference, and the pass/fail result to every row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in an eight-word window that occurs more than once). ``base_failed`` flags a
    text that is too short or too repetitive, ``failed_rules`` lists the measures that are out of bounds, and ``kept``
    is true if neither applies. A null or empty text has zero for every count and ratio, and is not kept.
    """
    counts = _compute_text_counts(sanitise_text(text), sorted(stop_words))
    return with_struct_fields(
        docs,
        _evaluate_once(counts, lambda text_counts: _evaluate_rules(text_counts, rules)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _compute_text_counts(text: Column, stop_words: list[str]) -> Column:
    def split_text(full_text: Column) -> Column:
        return struct(
            full_text.alias("text"),
            regexp_extract_all(full_text, lit(WORD_PATTERN), 0).alias("words"),
            F.filter(
                split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ).alias("lines"),
        )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": regexp_count(parts["text"], lit(SYMBOL_PATTERN)),
            "n_exclamations": regexp_count(parts["text"], lit("!")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(_case_variants(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
            "line_chars": _total_length(lines),
            "distinct_line_chars": _total_length(array_distinct(lines)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return _evaluate_once(_evaluate_once(text, split_text), compute_counts)


def _case_variants(words: list[str]) -> list[str]:
    """Return lowercase, capitalised and uppercase variants, to avoid case-folding every word of every text."""
    return [
        variant
        for word in words
        for variant in (word.lower(), word.capitalize(), word.upper())
    ]


def _total_length(strings: Column) -> Column:
    return F.length(array_join(strings, ""))


def _ends_with_ellipsis(line: Column) -> Column:
    return _evaluate_once(
        rtrim(line, lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Most texts have no duplicate windows, so the window strings are built only if the window hashes are not all distinct.
    """
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    window_hashes = _evaluate_once(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        ),
    )
    windows = transform(
        starts,
        lambda start: struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            size(array_distinct(window_hashes)) == size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(windows), _find_duplicate_window_starts),
                _count_covered_words,
            )
        )
    )


def _find_duplicate_window_starts(sorted_windows: Column) -> Column:
    """Return the sorted start positions of windows whose text matches an adjacent entry in ``sorted_windows``."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(sorted_windows, index - 1)
        next_window = get(sorted_windows, index + 1)
        return window["text"].eqNullSafe(prev_window["text"]) | window[
            "text"
        ].eqNullSafe(next_window["text"])

    return sort_array(
        transform(
            F.filter(sorted_windows, is_duplicate), lambda window: window["start"]
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, without double-counting overlaps."""
    lengths = transform(
        starts,
        lambda start, index: F.least(
            get(starts, index + 1) - start, lit(REPEAT_WINDOW)
        ),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def ratio(numerator: Column, denominator_field: str) -> Column:
        return numerator / greatest(counts[denominator_field], lit(1))

    measures = {
        name: counts[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    measures |= {
        "mean_word_length": ratio(counts["word_chars"], "n_words"),
        "symbol_ratio": ratio(counts["n_symbols"], "n_words"),
        "exclamation_ratio": ratio(counts["n_exclamations"], "n_words"),
        "stop_word_ratio": ratio(counts["n_stop_words"], "n_words"),
        "bullet_line_ratio": ratio(counts["n_bullet_lines"], "n_lines"),
        "ellipsis_line_ratio": ratio(counts["n_ellipsis_lines"], "n_lines"),
        "dup_line_ratio": ratio(counts["n_dup_lines"], "n_lines"),
        "dup_line_char_ratio": ratio(
            counts["line_chars"] - counts["distinct_line_chars"], "line_chars"
        ),
    }
    num_words = counts["n_words"]
    base_failed = (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )
    violations = [when(rule.is_broken(measures), rule.measure) for rule in rules]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    verdict = {
        "base_failed": base_failed,
        "failed_rules": failed_rules,
        "kept": ~base_failed & (size(failed_rules) == 0),
    }
    return struct(*(value.alias(name) for name, value in (measures | verdict).items()))
