"""Decision lists of threshold rules, learned by sequential covering (Cohen's IREP*, 1995).

Each rule is grown on two thirds of the examples, one condition at a time by FOIL gain, and pruned
on the remaining third. The examples it covers are removed, and the next rule is learned on the
rest. Spark aggregates the examples into histograms; only those are collected to select conditions.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stratafold.cluster import checkpoint
from stratafold.functions.syntax import double, names, quoted, text
from stratafold.llm.expressions import doubles


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self._sign} {self.threshold:.4g}"

    def sql(self) -> str:
        """Return the condition as a SQL predicate with a full-precision threshold."""
        return f"{quoted(self.feature)} {self._sign} {double(self.threshold)}"

    @property
    def _sign(self) -> str:
        return ">" if self.is_above else "<="


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for one class, each a conjunction. The first matching rule applies."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return (
            ", else ".join(f"if {_format_rule(rule)}" for rule in self.rules) or "never"
        )

    def sql(self) -> str:
        """Return a CASE expression that describes the first matching rule, or is null if none."""
        cases = (
            f"WHEN {_sql(rule)} THEN {text(_format_rule(rule))}" for rule in self.rules
        )
        return f"CASE {' '.join(cases)} END" if self.rules else "CAST(NULL AS STRING)"


@dataclass(frozen=True)
class RuleLearner:
    """Decision list learner with configurable size and quality limits.

    Candidate thresholds lie between quantiles, of which there are ``quantiles`` per class. A rule
    must cover at least ``min_support`` positive examples, reach ``min_precision`` overall, and be
    correct on at least half of the held-out examples it covers.
    """

    max_rules: int = 12
    max_conditions: int = 4
    min_support: int = 3
    min_precision: float = 0.8
    quantiles: int = 32

    def fit(
        self, examples: DataFrame, features: Sequence[str], target: Column
    ) -> DecisionList:
        """Learn rules that predict ``target``, ignoring rows with a null feature or target.

        The list is empty unless both classes are present.
        """
        values = F.array(*(F.col(name).cast("double") for name in names(features)))
        valid_df = examples.dropna(subset=names(features)).filter(target.isNotNull())
        df = valid_df.select(values.alias("values"), target.alias("target"))
        df = checkpoint(
            df.withColumn("prunes", F.pmod(F.xxhash64("values"), F.lit(3)) == 0)
        )
        search = _RuleSearch(list(features), self._edges(df, len(features)))

        rules: list[Rule] = []
        while len(rules) < self.max_rules:
            rule = self._prune(search, df, self._grow(search, df.filter("NOT prunes")))
            if not rule:
                break
            rules.append(rule)
            df = df.filter(~search.covers(rule))
        return DecisionList(tuple(rules))

    def _edges(self, df: DataFrame, n_features: int) -> list[list[float]]:
        """Return each feature's bin edges, taken from the quantiles of both classes.

        Each class's minimum and maximum are included, so edges bound any gap between the classes.
        """
        probs = doubles([step / self.quantiles for step in range(self.quantiles + 1)])
        quantile_cols = (
            F.percentile_approx(F.col("values")[i], probs) for i in range(n_features)
        )
        per_class = (
            df.groupBy("target").agg(F.array(*quantile_cols).alias("edges")).collect()
        )
        return [
            sorted({e for row in per_class for e in row.edges[i]})
            for i in range(n_features)
        ]

    def _grow(self, search: _RuleSearch, df: DataFrame) -> Rule:
        rule: Rule = ()
        while len(rule) < self.max_conditions:
            candidates = search.refinements(df.filter(search.covers(rule)))
            gain, _, n_false_positives, condition = max(
                candidates, default=(0, 0, 0, None)
            )
            if gain <= 0:
                break
            rule += (condition,)
            if n_false_positives == 0:
                break
        return rule

    def _prune(self, search: _RuleSearch, df: DataFrame, rule: Rule) -> Rule:
        """Return the rule prefix that scores best on the pruning set, or ``()`` if none qualify."""
        if not rule:
            return ()
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        covered = F.array(*(F.count_if(search.covers(p)) for p in prefixes)).alias(
            "covered"
        )
        groups = df.groupBy("prunes", "target").agg(covered).collect()
        counts = {(row.prunes, row.target): row.covered for row in groups}

        def score_valid_prefixes() -> Iterator[tuple[float, int]]:
            for i in range(len(prefixes)):
                tp, fp, train_tp, train_fp = (
                    counts.get(group, [0] * len(prefixes))[i]
                    for group in itertools.product((True, False), repeat=2)
                )
                support = tp + train_tp
                total = tp + fp + train_tp + train_fp
                if (
                    support >= max(self.min_support, self.min_precision * total)
                    and tp >= fp
                ):
                    yield (tp - fp) / (tp + fp + 2), -i

        best = max(score_valid_prefixes(), default=None)
        return prefixes[-best[1]] if best else ()


@dataclass(frozen=True)
class _RuleSearch:
    """Evaluates conditions on rows whose ``features`` are in an array, binned by ``edges``."""

    features: list[str]
    edges: list[list[float]]

    def covers(self, rule: Rule) -> Column:
        def to_predicate(condition: Condition) -> Column:
            value = F.col("values")[self.features.index(condition.feature)]
            return (value > condition.threshold) == condition.is_above

        return reduce(operator.and_, map(to_predicate, rule), F.lit(True))

    def refinements(
        self, df: DataFrame
    ) -> Iterator[tuple[float, float, int, Condition]]:
        """Yield (FOIL gain, margin, false positives, condition) for splits midway between bins."""
        histogram = sorted(self._histogram(df), key=lambda row: (row.feature, row.low))
        for feature, feature_bins in itertools.groupby(
            histogram, lambda row: row.feature
        ):
            bins = list(feature_bins)
            total_pos = sum(b.n_right for b in bins)
            total_rows = sum(b.n_rows for b in bins)
            pos_below = rows_below = 0
            for below, above in itertools.pairwise(bins):
                pos_below = pos_below + below.n_right
                rows_below = rows_below + below.n_rows
                margin = (above.low - below.high) / (bins[-1].high - bins[0].low)
                threshold = (below.high + above.low) / 2
                for is_above, n_pos, n_rows in (
                    (False, pos_below, rows_below),
                    (True, total_pos - pos_below, total_rows - rows_below),
                ):
                    if n_pos:
                        gain = n_pos * math.log2(
                            n_pos * total_rows / (n_rows * total_pos)
                        )
                        condition = Condition(
                            self.features[feature], is_above, threshold
                        )
                        yield gain, margin, n_rows - n_pos, condition

    def _histogram(self, df: DataFrame) -> list[Row]:
        exploded_df = df.select(
            "target", F.posexplode("values").alias("feature", "value")
        )
        edges = F.array(*map(doubles, self.edges))[F.col("feature")]
        value = F.col("value")
        bin_index = F.size(F.filter(edges, lambda edge: edge < value))
        # Values equal to an edge get their own bin, so a split can fall on either side of them.
        counts_df = exploded_df.groupBy(
            "feature", bin_index, F.array_contains(edges, value)
        ).agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count_if("target").alias("n_right"),
            F.count("*").alias("n_rows"),
        )
        return counts_df.select("feature", "low", "high", "n_right", "n_rows").collect()


def _sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule)


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
