"""Quality filtering by two fixed rules and a learned decision list. No Python runs on executors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.llm.decision_list import DecisionList, RuleLearner
from stratafold.llm.frames import (
    PassthroughColumns,
    sample_labelled_texts,
    with_struct_fields,
)
from stratafold.llm.text_statistics import text_counts

log = logging.getLogger(__name__)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Features available to the learned rules, as SQL expressions over the text statistics.
FEATURES = {
    "length": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "word_variety": "n_varied_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeat_line_share": "n_dup_lines / greatest(n_lines, 1)",
}

_BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
_REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    learner: RuleLearner = RuleLearner(),
    max_labels: int = 20_000,
) -> DecisionList:
    """Learn rules that reject texts labelled ``quality`` 0, from up to ``max_labels`` examples.

    The base rules take precedence, so texts that fail them are excluded from training. Null labels
    are ignored. No rules are learned unless both classes are present.
    """
    examples = _with_features(
        sample_labelled_texts(docs, labels, "quality", max_labels)
    )
    train_examples = examples.filter(f"NOT ({_BASE_FAILED})")
    rules = learner.fit(train_examples, list(FEATURES), F.col("label") == 0)
    log.info("a text is rejected %s", rules)
    return rules


def judge(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the main text statistics and the ``base_failed``, ``kept`` and ``rejected_by`` columns.

    A text fails the base rules if it has fewer than ten words (including null or empty text), or
    if over 20% of its words are in repeated n-grams. It is kept if it passes the base rules and
    matches no learned rule. ``rejected_by`` describes the first matching learned rule.
    """
    passthrough = PassthroughColumns(docs)
    return passthrough.extended(_apply_quality_rules(passthrough.rows, rules))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that :func:`judge` marks as ``kept``, unchanged."""
    passthrough = PassthroughColumns(docs)
    return passthrough.restored(
        _apply_quality_rules(passthrough.rows, rules).filter("kept")
    )


def _with_features(texts: DataFrame) -> DataFrame:
    stats = with_struct_fields(texts, text_counts(F.col("text")))
    return stats.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )


def _apply_quality_rules(texts: DataFrame, rules: DecisionList) -> DataFrame:
    return _with_features(texts).selectExpr(
        *texts.columns,
        *_REPORT_COLUMNS,
        f"{_BASE_FAILED} AS base_failed",
        f"NOT ({_BASE_FAILED}) AND {rules.sql()} IS NULL AS kept",
        f"{rules.sql()} AS rejected_by",
    )
