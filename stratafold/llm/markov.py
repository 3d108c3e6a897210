"""Distinguish random strings from identifiers with two character Markov chains (no Python UDFs)."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafold.llm.expressions import before, doubles, let
from stratafold.llm.frames import bounded_sample

# Characters used in keys and identifiers. State 0 is both the start state and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Identifier naming conventions, as SQL expressions over the arrays `words` and `titled`.
_IDENTIFIER_STYLES = (
    "array_join(words, '')",
    "array_join(words, '_')",
    "array_join(words, '-')",
    "concat('/', array_join(words, '/'))",
    "upper(array_join(words, '_'))",
    "upper(array_join(words, ''))",
    "array_join(titled, '')",
    "array_join(titled, '_')",
    "concat(words[0], array_join(slice(titled, 2, 9), ''))",
)

# Key encodings, as SQL expressions over the same random bytes in `hex` and in `base64`.
_KEY_STYLES = (
    "hex",
    "upper(hex)",
    "base64",
    "translate(base64, '+/', '-_')",
    "translate(base64, '+/', '')",
    "upper(translate(base64, '+/', ''))",
    "lower(translate(base64, '+/', ''))",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
        """Fit both Markov chains on all ``sample`` strings, labelled by ``is_random``.

        ``smoothing`` is added to every transition count. Rows containing a null are ignored. If
        the input is empty, all log ratios are 0.
        """
        bigrams = samples.filter("sample != ''").selectExpr(
            "is_random",
            "explode(regexp_extract_all(concat(' ', sample), '(?s)(?=(..))')) AS pair",
        )
        bigram_counts = bigrams.groupBy("is_random", "pair").count()
        transition = F.element_at(_encode_transitions(F.col("pair")), 2).alias("step")
        rows = bigram_counts.groupBy("is_random", transition).sum("count").collect()
        counts = Counter({(label, transition): n for label, transition, n in rows})
        totals = Counter()
        for (label, transition), n in counts.items():
            totals[label, transition // _NUM_STATES] += n

        def log_prob(label: bool, transition: int) -> float:
            total = totals[label, transition // _NUM_STATES] + smoothing * _NUM_STATES
            return math.log((counts[label, transition] + smoothing) / total)

        ratios = (log_prob(True, t) - log_prob(False, t) for t in range(_NUM_STATES**2))
        return cls(tuple(round(ratio, 3) for ratio in ratios))

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the natural log of the likelihood ratio (random vs. identifier) of ``token``."""
        lookup = doubles(self.log_ratios)
        return F.aggregate(
            _encode_transitions(token), F.lit(0.0), lambda acc, t: acc + lookup[t]
        )


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic labelled samples from at most ``max_documents`` unlabelled documents.

    Negative samples are word sequences from the corpus formatted as identifiers; one in eight has
    a numeric suffix. Each is paired with a positive (random) sample: its hash formatted as a key.
    """
    word_regex = (
        r"(?<![A-Za-z0-9+/])(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?![A-Za-z0-9+/])"
    )
    texts = bounded_sample(docs.select("text"), max_documents)
    tokenized = texts.select(
        F.regexp_extract_all("text", F.lit(word_regex), 0).alias("all_words")
    )
    triples = tokenized.repartition("all_words").selectExpr(
        "explode(transform(sequence(0, size(all_words) DIV 3),"
        " i -> slice(all_words, int(3 * i + 1), 3))) AS run"
    )
    suffix_sql = (
        "IF(pmod(hash(run), 8) = 0, array(string(pmod(xxhash64(run), 2100))), array())"
    )
    style_inputs = (
        triples.filter("size(run) > 0")
        .distinct()
        .selectExpr(
            f"concat(transform(run, word -> lower(word)), {suffix_sql}) AS words",
            "sha2(array_join(run, ' '), 256) AS hex",
        )
        .selectExpr(
            "*",
            "transform(words, w -> initcap(w)) AS titled",
            "base64(unhex(hex)) base64",
        )
    )
    identifier_sql, key_sql = (
        f"elt(pmod(hash(hex), {len(styles)}) + 1, {', '.join(styles)})"
        for styles in (_IDENTIFIER_STYLES, _KEY_STYLES)
    )
    return style_inputs.selectExpr(
        f"stack(2, {identifier_sql}, false, left({key_sql}, 24), true) AS (sample, is_random)"
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character's (previous state, current state) pair as a single integer."""
    states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )
    return let(
        states,
        lambda arr: F.transform(
            arr, lambda state, i: before(arr, i) * _NUM_STATES + state
        ),
    )
