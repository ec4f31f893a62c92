"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelfsignal.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    find_all,
    let,
    null_to_empty,
    map_sliding_windows,
)

SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"\A\s*+[-*•‣◦]\s"
ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"

# The base test, which applies whatever the rules: enough words, and few of them in repeated windows.
MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20

# The commonest function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on are as with be at by this from have or an not".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es".split(),
}

# What a rule can bound, from a document's counts. A ratio without a denominator is null, and passes.
METRICS: Mapping[str, Callable[[], Column]] = {
    "words": lambda: col("n_words"),
    "mean_word_length": lambda: try_divide("word_chars", "n_words"),
    "symbols_per_word": lambda: try_divide("n_symbols", "n_words"),
    "capital_share": lambda: try_divide("n_capitals", "word_chars"),
    "stop_word_share": lambda: try_divide("n_stop_words", "n_words"),
    "duplicate_line_share": lambda: try_divide("n_dup_lines", "n_lines"),
    "bullet_line_share": lambda: try_divide("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": lambda: try_divide("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of METRICS, for documents of at least ``from_words`` words."""

    metric: str
    minimum: float = float("-inf")
    maximum: float = float("inf")
    from_words: int = 0

    def __post_init__(self):
        if self.metric not in METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {', '.join(METRICS)}"
            )

    def is_broken(self) -> Column:
        return (col("n_words") >= self.from_words) & ~METRICS[self.metric]().between(
            self.minimum, self.maximum
        )


# After Rae et al. (2021). Length has no upper bound, and a share of stop words is chance in a short text.
DEFAULT_RULES = (
    QualityRule("words", minimum=MIN_WORDS),
    QualityRule("mean_word_length", minimum=2.5, maximum=12),
    QualityRule("symbols_per_word", maximum=0.1),
    QualityRule("capital_share", maximum=0.5),
    QualityRule("stop_word_share", minimum=0.05, from_words=50),
    QualityRule("duplicate_line_share", maximum=0.3, from_words=50),
    QualityRule("bullet_line_share", maximum=0.9),
    QualityRule("ellipsis_line_share", maximum=0.3, from_words=50),
)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more, given the text of every window in order."""

    def repeated_starts(ordered: Column) -> Column:
        def equals_a_neighbour(window: Column, place: Column) -> Column:
            return (window.text == get(ordered, place - 1).text) | (
                window.text == get(ordered, place + 1).text
            )

        return sort_array(F.filter(ordered, equals_a_neighbour).start)

    def covered_words(starts: Column) -> Column:
        # A window adds the words before the next one starts. The last has no next, and ``least`` skips that null.
        added = transform(
            starts,
            lambda at, i: least(get(starts, i + 1) - at, lit(REPEAT_WINDOW_WORDS)),
        )
        return aggregate(added, lit(0), lambda total, words: total + words)

    ordered = sort_array(
        transform(
            windows,
            lambda text, start: struct(text.alias("text"), start.alias("start")),
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats, let(let(ordered, repeated_starts), covered_words)
    ).otherwise(0)


def _counts(
    text: Column, language: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    """A struct of everything that is counted in a text, which is split into words and lines only once."""
    # All lists count in every language, so that a wrong language label does not cost a good document.
    listed = {
        form
        for words in stop_words.values()
        for word in words
        for form in (word, word.title(), word.upper())
    }

    def count(words: Column, lines: Column) -> Column:
        windows = map_sliding_windows(
            words, REPEAT_WINDOW_WORDS, lambda *window: concat_ws(" ", *window)
        )
        n_stop_words = size(F.filter(words, lambda word: word.isin(sorted(listed))))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(windows, _count_words_in_repeated_windows),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_stop_words": when(language.isin(list(stop_words)), n_stop_words),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        find_all(text, WORD_PATTERN),
        lambda words: let(lines_with_words, lambda lines: count(words, lines)),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Count and judge every row of ``docs`` (doc_id, text, lang) by itself, without a shuffle.

    Returns doc_id, the counts, ``base_failed``, ``failed_rules`` (the metrics out of bounds) and ``kept``.
    Words are runs of anything but ASCII white space, and only lines with a word count. A null or empty text has
    all counts 0 and fails the base test. Where the language is null or has no list, ``n_stop_words`` is null and
    its rule passes. Repeated rows get equal verdicts, and other columns are ignored.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    broken = array(*(when(rule.is_broken(), rule.metric) for rule in rules)).cast(
        "array<string>"
    )
    # The generator keeps the optimiser from copying the counting into every threshold and every later filter.
    counted = docs.select(
        "doc_id", inline(array(_counts(null_to_empty("text"), col("lang"), stop_words)))
    )
    judged = counted.withColumns(
        {"base_failed": base_failed, "failed_rules": array_compact(broken)}
    )
    return judged.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
