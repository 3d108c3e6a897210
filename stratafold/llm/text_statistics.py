"""Text statistics for quality filtering, computed with built-in functions only and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratafold.llm.expressions import count_chars, let

REPEAT_WORDS = 5
VARIETY_WORDS = 50

_WORD_CHAR = r"[^\x20\x09-\x0D]"


def text_counts(text: Column) -> Column:
    """Return a struct of counts, splitting words on ASCII whitespace and treating null as empty.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a 5-gram that occurs more than once in the text. Words and n-grams are
    compared by 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR}+"), 0)
    parts = F.struct(
        F.transform(words, lambda word: F.xxhash64(word)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR)).alias(
            "lines"
        ),
        # Most characters belong to none of the counted classes, so strip them once up front.
        F.regexp_replace(text, "[a-z ]+", "").alias("rest"),
    )
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def compute_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        other_chars = parsed["rest"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text)
            - n_spaces
            - count_chars(other_chars, r"[\x09-\x0D]"),
            "n_symbols": count_chars(other_chars, "[#*$%&|<>]"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_varied_words": _count_distinct_words_by_segment(words),
            "n_capitals": count_chars(other_chars, r"\p{Lu}"),
            "n_digits": count_chars(other_chars, "[0-9]"),
            "n_exclamations": count_chars(other_chars, "[!?]"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(parts, compute_counts)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_distinct_words_by_segment(words: Column) -> Column:
    """Sum distinct word counts per segment, so the type-token ratio does not fall with length."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(words) + 1, F.lit(VARIETY_WORDS)),
        F.lit(0),
        lambda acc, i: acc + F.size(F.array_distinct(F.slice(words, i, VARIETY_WORDS))),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have none, so a hash set check skips the sort."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS)
    offsets = range(REPEAT_WORDS)
    ngrams = F.transform(
        starts, lambda i: F.xxhash64(*(words[i + offset] for offset in offsets))
    )
    n_repeated = let(
        ngrams,
        lambda arr: F.when(_count_duplicates(arr) > 0, _count_covered_words(arr)),
    )
    return F.coalesce(F.when(F.size(words) > REPEAT_WORDS, n_repeated), F.lit(0))


def _count_covered_words(ngrams: Column) -> Column:
    """Count words covered by duplicate n-grams, found by sorting and comparing adjacent hashes."""

    def find_duplicate_positions(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(entries, i - 1)
            after = F.get(entries, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["place"])

    def sum_coverage(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda a, b: a + b)

    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("place"))
    )
    return let(let(F.sort_array(indexed), find_duplicate_positions), sum_coverage)
