"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import temp_shared_dir, materialize
from stratafold.llm.folding import folded_words, get_spelling_variants
from stratafold.llm.frames import sample_labelled_texts, with_struct_fields
from stratafold.llm.jaccard_join import jaccard_join
from stratafold.llm.workers import to_struct_array, make_text_udf

# Smoothing added to every word count, so that one low-weight term does not flag a very short text.
_LENGTH_PRIOR = 100

# One in this many labelled texts is held out of a trial lexicon to calibrate the threshold.
_CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms with positive ``weights``. Matches inside ``exceptions`` phrases are ignored.

    Terms and exceptions match whole words and may span several words. A text's density is its total
    match weight per word, and ``threshold`` is the density that scores 0.5.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: Collection[str] = ()
    threshold: float = 0.005

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, term)`` per match in normalized words, unless in an exception."""
        if not len(self._automaton):
            return
        text, hits = f" {' '.join(words)} ", []
        end, char_offset = -1, 0
        for last_char, (n_words, term) in self._automaton.iter(text):
            end = end + text.count(" ", char_offset, last_char + 1)
            char_offset = last_char + 1
            hits.append((end - n_words, term is not None, end, term))
        exception_end = 0
        for start, is_term, end, term in sorted(hits):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield start, end, term

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each text's ``score`` from 0 to 1, its ``density`` and its distinct ``terms``.

        Null and empty texts score 0. If the lexicon is empty, every text scores 0.
        """
        lexicon = docs.sparkSession.sparkContext.broadcast(replace(self))

        def score_batch(texts: pa.Array) -> pa.StructArray:
            weights = lexicon.value.weights
            densities = []
            terms = []
            for words in map(folded_words, texts.to_pylist()):
                matched = [term for _, _, term in lexicon.value.matches(words)]
                densities.append(
                    sum(map(weights.get, matched)) / (len(words) + _LENGTH_PRIOR)
                )
                terms.append(sorted(set(matched)))
            density = np.array(densities)
            score = density / (density + lexicon.value.threshold)
            return to_struct_array(
                score=score, density=density, terms=_to_string_list_array(terms)
            )

        schema = "score double, density double, terms array<string>"
        score_udf = make_text_udf(docs.sparkSession, score_batch, schema)
        return with_struct_fields(docs, score_udf(F.make_valid_utf8("text")))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map normalized, space-padded phrases to word count and term (``None`` for exceptions)."""
        automaton = ahocorasick.Automaton()
        entries = [
            *((term, term) for term in self.weights),
            *((e, None) for e in self.exceptions),
        ]
        phrases = [(" ".join(folded_words(phrase)), term) for phrase, term in entries]
        variants = [
            (variant, term)
            for phrase, term in phrases
            for variant in get_spelling_variants(phrase)
        ]
        for phrase, term in [*variants, *phrases]:
            if phrase:
                automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, term))
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class LexiconLearner:
    """Learns a lexicon from a sample of at most ``max_labels`` labelled documents.

    A word's lift is the factor by which it raises the odds of a toxic label, at the lower bound of
    a Wilson interval of ``z`` standard errors. Words with a lift of at least ``min_lift`` become
    terms, weighted by log lift. A term plus an adjacent word becomes an exception if it occurs in
    at least ``min_exception_texts`` clean texts, and in at least ten times as many clean texts as
    toxic ones. Learned terms and exceptions are each limited to the top ``max_entries``.
    """

    max_labels: int = 50_000
    z: float = 2.5
    min_lift: float = 3.0
    min_exception_texts: int = 3
    max_entries: int = 50_000

    def fit(
        self, docs: DataFrame, labels: DataFrame, base: Lexicon = Lexicon()
    ) -> Lexicon:
        """Extend the ``base`` lexicon with entries learned from the ``toxic`` column of ``labels``.

        Null labels are ignored. Returns ``base`` unchanged unless both classes have examples.
        """
        with temp_shared_dir(docs.sparkSession, "lexicon") as temp_dir:
            sample = sample_labelled_texts(docs, labels, "toxic", self.max_labels)
            examples = materialize(
                _deduplicate_examples(sample, temp_dir), f"{temp_dir}/examples"
            )
            if examples.select("label").distinct().count() < 2:
                return base
            counts = materialize(_count_words(examples), f"{temp_dir}/counts")
            final = replace(base, weights=self._weights(counts) | dict(base.weights))
            exceptions = (*base.exceptions, *self._exceptions(examples, final))

            train_weights = self._weights(counts.filter("NOT calibrates")) | dict(
                base.weights
            )
            holdout = Lexicon(train_weights, exceptions).score(
                examples.filter("calibrates")
            )
            net_toxic = (
                holdout.groupBy("density").agg(F.sum(2 * F.col("label") - 1)).collect()
            )
            threshold = _find_best_threshold(dict(net_toxic)) or base.threshold
            return Lexicon(final.weights, exceptions, threshold)

    def _weights(self, counts: DataFrame) -> dict[str, float]:
        sums = (F.sum("n_toxic").alias("n_toxic"), F.sum("n_texts").alias("n_texts"))
        total_toxic, total_texts = counts.agg(*sums).fillna(0).first()
        baseline_odds = (total_toxic + 1) / (total_texts - total_toxic + 1)
        n_toxic = F.col("n_toxic")
        n_texts = F.col("n_texts")
        z = self.z
        margin = z * F.sqrt(n_toxic * (n_texts - n_toxic) / n_texts + z**2 / 4)
        wilson_lower = (n_toxic + z**2 / 2 - margin) / (n_texts + z**2)
        word_counts = counts.groupBy("word").agg(*sums)
        lifts = word_counts.withColumn(
            "lift", wilson_lower / (1 - wilson_lower) / baseline_odds
        )
        terms = lifts.filter(F.col("lift") >= self.min_lift).orderBy(
            F.desc("lift"), "word"
        )
        return dict(terms.select("word", F.log("lift")).take(self.max_entries))

    def _exceptions(self, examples: DataFrame, lexicon: Lexicon) -> list[str]:
        def get_contexts(text: str) -> list[str]:
            words = text.split()
            spans = (
                span
                for start, end, _ in lexicon.matches(words)
                for span in ((start - 1, end), (start, end + 1))
            )
            return list(
                {" ".join(words[a:b]) for a, b in spans if a >= 0 and b <= len(words)}
            )

        contexts_udf = make_text_udf(
            examples.sparkSession,
            lambda texts: _to_string_list_array(
                [get_contexts(text) for text in texts.to_pylist()]
            ),
            "array<string>",
        )
        n_toxic = F.sum("label")
        n_clean = F.sum(1 - F.col("label"))
        candidates = examples.select(
            "label", F.explode(contexts_udf("text")).alias("phrase")
        )
        exceptions = (
            candidates.groupBy("phrase")
            .agg(n_toxic.alias("n_toxic"), n_clean.alias("n_clean"))
            .filter(f"n_clean >= greatest({self.min_exception_texts:d}, 10 * n_toxic)")
        )
        top_rows = exceptions.orderBy(F.desc("n_clean"), "phrase").take(
            self.max_entries
        )
        return [row.phrase for row in top_rows]


def _deduplicate_examples(sample: DataFrame, temp_dir: str) -> DataFrame:
    """Keep one normalized text per label and verified near-duplicate group, so each counts once."""

    def normalize(texts: pa.Array) -> pa.StructArray:
        normalized = [" ".join(folded_words(text)) for text in texts.to_pylist()]
        return to_struct_array(text=pa.array(normalized, pa.string()))

    normalize_udf = make_text_udf(sample.sparkSession, normalize, "text string")
    normalized = with_struct_fields(sample, normalize_udf(F.make_valid_utf8("text")))
    normalized = materialize(
        normalized.withColumn("doc_id", F.xxhash64("text")), f"{temp_dir}/folded"
    )
    groups = jaccard_join(normalized).groupBy("class_id", "label")
    return groups.agg(F.min("text").alias("text")).selectExpr(
        "text", "label", f"pmod(class_id, {_CALIBRATION_SHARE}) = 0 AS calibrates"
    )


def _count_words(examples: DataFrame) -> DataFrame:
    words = examples.filter("text != ''").selectExpr(
        "calibrates", "label", "explode(array_distinct(split(text, ' '))) AS word"
    )
    return words.groupBy("word", "calibrates").agg(
        F.sum("label").alias("n_toxic"), F.count("*").alias("n_texts")
    )


def _find_best_threshold(net_toxic: Mapping[float, int]) -> float | None:
    """Return the threshold with the fewest errors, or ``None`` if none beats flagging nothing.

    ``net_toxic`` maps each density to its count of toxic texts minus its count of clean texts.
    """
    densities = sorted({0.0, *net_toxic}, reverse=True)
    gains = itertools.accumulate(net_toxic.get(density, 0) for density in densities)
    thresholds = ((upper + lower) / 2 for upper, lower in itertools.pairwise(densities))
    gain, threshold = max(
        zip(gains, thresholds), key=lambda x: (x[0], -x[1]), default=(0, None)
    )
    return threshold if gain > 0 else None


def _to_string_list_array(rows: list[list[str]]) -> pa.ListArray:
    return pa.array(rows, pa.list_(pa.string()))
