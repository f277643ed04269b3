"""Heuristic quality filters: threshold rules compiled into one projection of built-in functions.

There is no shuffle and no Python runs on the executors. The cost is linear in text length, apart
from one sort of each text's word n-grams.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import sanitize_text

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words of each language. A text is matched against all of them, because
# language tags are often missing or wrong.
STOP_WORDS = {
    "de": "auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as be by for from have in is it of on that the this to was with",
    "es": "al con de del el en la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les pas pour que sur un une à",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of the ``COUNTS``, or on its ratio to another."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def holds(self, counts: Column) -> Column:
        """Return whether the counts pass this rule. A zero denominator always passes."""
        value = counts[self.count]
        if self.per:
            value = F.try_divide(value, counts[self.per])
        too_low = value < F.lit(self.low)
        too_high = value > F.lit(self.high)
        return ~F.coalesce(too_low | too_high, F.lit(False))


RULES = (
    QualityRule("length", "n_words", low=50),
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=10),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.05),
    # Allow a three-line page to repeat its header as its footer.
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.4),
    QualityRule("repetition", "n_repeat_words", per="n_words", high=0.5),
)


def apply_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return ``doc_id``, the counts used by the rules, ``failed_rules`` and ``kept`` for each row.

    Words are delimited by ASCII whitespace, and blank lines are not counted. All counts are zero
    for a null or empty text. Each row is evaluated independently on its full text, so null ids
    and duplicate rows need no special handling.
    """
    return docs.select("doc_id", F.inline(F.array(_evaluate_rules(rules))))


def filter_by_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return docs.filter(_evaluate_rules(rules)["kept"])


def with_counts(
    rules: Sequence[QualityRule], func: Callable[[Column], Column]
) -> Column:
    """Compute the required counts from ``text`` once and pass them to ``func`` as a struct."""

    def split_text(text: Column) -> Column:
        words = F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]+"), "")
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )
        return F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    def compute_counts(parts: Column) -> Column:
        return F.struct(
            *(
                COUNTS[name](parts).cast("long").alias(name)
                for name in _get_required_counts(rules)
            )
        )

    return _let(_let(_let(sanitize_text(), split_text), compute_counts), func)


def _evaluate_rules(rules: Sequence[QualityRule]) -> Column:
    def evaluate(counts: Column) -> Column:
        failed_or_null = (F.when(~rule.holds(counts), rule.name) for rule in rules)
        failed_rules = F.array_compact(F.array(*failed_or_null))
        return F.struct(
            *(counts[name].alias(name) for name in _get_required_counts(rules)),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    return with_counts(rules, evaluate)


def _get_required_counts(rules: Sequence[QualityRule]) -> list[str]:
    required = {name for rule in rules for name in (rule.count, rule.per) if name}
    if unknown := required - COUNTS.keys():
        raise ValueError(f"no such count: {', '.join(sorted(unknown))}")
    return [name for name in COUNTS if name in required]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A column referenced directly in a lambda would be recomputed for each array element.
    """
    return F.transform(F.array(value), body)[0]


def _word_ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-separated strings."""
    ngram_count = F.greatest(F.size(words) - n + 1, F.lit(0))
    ngrams = F.slice(words, 1, ngram_count)
    for start in range(2, n + 1):
        next_words = F.slice(words, start, ngram_count)
        ngrams = F.zip_with(
            ngrams, next_words, lambda acc, word: F.concat(acc, F.lit(" "), word)
        )
    return ngrams


def _count_duplicates(values: Column) -> Column:
    return _let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_repeated_ngram_words(words: Column, n: int = 3) -> Column:
    """Count the words covered by a repeated n-gram, sorting to make duplicates adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + step)["words"] for step in (-1, 1)
            )
            return (entry["words"] == prev_ngram) | (entry["words"] == next_ngram)

        starts = F.filter(sorted_ngrams, is_duplicate)["at"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + n - 1))
        )
        return F.size(F.array_distinct(positions))

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("at"))
        )
        return F.when(
            _count_duplicates(ngrams) > 0,
            _let(F.sort_array(indexed), count_covered_words),
        ).otherwise(0)

    return _let(_word_ngrams(words, n), count_repeated_words)


def _count_stop_words(words: Column) -> Column:
    """Count stop words, including case and trailing punctuation variants.

    Enumerating the variants is far cheaper than normalising every word of a text.
    """
    stop_words = {
        word for word_list in STOP_WORDS.values() for word in word_list.split()
    }
    cased = {
        variant
        for word in stop_words
        for variant in (word, word.capitalize(), word.upper())
    }
    variants = sorted(word + suffix for word in cased for suffix in ("", ".", ","))
    return F.size(F.filter(words, lambda word: word.isin(variants)))


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def _count_punctuated_lines(lines: Column) -> Column:
    return F.size(
        F.filter(lines, lambda line: F.substring(F.rtrim(line), -1, 1).isin(*'.!?"'))
    )


# Counts available to rules, each computed from a struct of text, words and lines.
COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda parts: F.size(parts["words"]),
    "word_chars": lambda parts: F.length(F.concat_ws("", parts["words"])),
    "n_symbols": lambda parts: F.regexp_count(parts["text"], F.lit(SYMBOL_PATTERN)),
    "n_capitals": lambda parts: F.regexp_count(parts["text"], F.lit(r"\p{Lu}")),
    "n_stop_words": lambda parts: _count_stop_words(parts["words"]),
    "n_echo_words": lambda parts: _count_consecutive_repeats(parts["words"]),
    "n_dup_words": lambda parts: _count_duplicates(parts["words"]),
    "n_dup_pairs": lambda parts: _count_duplicates(_word_ngrams(parts["words"], 2)),
    "n_repeat_words": lambda parts: _count_repeated_ngram_words(parts["words"]),
    "n_lines": lambda parts: F.size(parts["lines"]),
    "n_dup_lines": lambda parts: _count_duplicates(parts["lines"]),
    "n_ended_lines": lambda parts: _count_punctuated_lines(parts["lines"]),
}
