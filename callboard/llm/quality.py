"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.columns import (
    WORD_PATTERN,
    let,
    find_matches,
    text_or_empty,
    total,
    with_struct_fields,
)

REPEAT_WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it was with on as be by this at are from have not
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y los se del las un por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """``count``, divided by ``per`` if given, must lie between ``least`` and ``most`` inclusive.

    The rule spares texts of fewer than ``from_words`` words, and those in which ``per`` is 0.
    """

    name: str
    count: str
    per: str | None = None
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.least, self.most
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", most=0.2),
)

# After the rules of Rae et al., "Scaling language models", 2021, loosened for short texts and
# for languages with long words.
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("words_without_letters", "n_letter_words", "n_words", least=0.6),
    QualityRule("shouting", "n_capitals", "word_chars", most=0.4),
    QualityRule("stuttering", "n_echo_words", "n_words", most=0.35),
    QualityRule("no_stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, ``failed_rules`` (names, in table order) and ``kept``.

    Every row is judged on its own whole text, so there is no shuffle, and null ids, repeated rows
    and empty tables need no care. A null text counts as empty: all its counts are 0. A value
    equal to a threshold passes. The time for a text of n words grows as n log n.
    """

    def with_verdict(counts: Column) -> Column:
        names = F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
        failed = F.array_compact(names.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text = text_or_empty()
    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        find_matches(text, WORD_PATTERN),
        lambda words: let(
            filled_lines, lambda lines: _counts(text, words, lines, stop_words)
        ),
    )
    return with_struct_fields(docs, let(counts, with_verdict))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    """Everything that a rule can name. ``lines`` are those with a word."""
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.size(find_matches(text, SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_capitals": F.size(find_matches(text, r"\p{Lu}")),
        "n_letter_words": F.size(find_matches(text, rf"\p{{L}}(?:{WORD_PATTERN})?")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(sorted(stop_words)))
        ),
        "n_echo_words": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at - 1))
        ),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣▪]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.\.\.|…)\s*$")


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window that the text holds more than once, the first included."""
    width = REPEAT_WINDOW_WORDS

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, at: F.get(starts, at + 1) - start)
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(width))))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["text"].isin(
                *(F.get(ordered, at + side)["text"] for side in (-1, 1))
            )

        return F.sort_array(F.filter(ordered, has_twin)["at"])

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda text, at: F.struct(text.alias("text"), at.alias("at"))
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        starts = let(F.sort_array(placed), repeated_starts)
        return F.when(all_differ, 0).otherwise(let(starts, covered))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(width))
        ),
    )
    return F.when(F.size(words) > width, let(windows, count)).otherwise(0)
