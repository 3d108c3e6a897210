"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

The trees are evaluated as a single SQL expression, so executors need no Python or model object.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import lookup
from stratafold.functions.syntax import double, text
from stratafold.llm import urls
from stratafold.llm.boosted_trees import BoostingParams
from stratafold.llm.frames import PassthroughColumns, bounded_sample, with_struct_fields
from stratafold.llm.urls import ALLOW, BLOCK, UrlRule

# Pseudo-count used to smooth each affix's block rate toward the overall rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class AffixStatistics:
    """Labelled and blocked URL counts per top-level domain, file extension and first directory."""

    table: DataFrame
    block_rate: float

    @classmethod
    def of(cls, labelled: DataFrame) -> AffixStatistics:
        """Compute the statistics from the ``url`` and ``blocked`` columns of all rows."""
        affixes = urls.affixes(F.col("host"), F.col("path"))
        pairs = F.create_map(
            *(col for kind in affixes for col in (F.lit(kind), affixes[kind]))
        )
        exploded = _with_url_parts(labelled).select(
            "blocked", F.explode(pairs).alias("kind", "affix")
        )
        aggs = (F.count("*").alias("n_urls"), F.sum("blocked").alias("n_blocked"))
        table = lookup(exploded.groupBy("kind", "affix").agg(*aggs))
        return cls(
            table, table.agg(F.sum("n_blocked") / F.sum("n_urls")).first()[0] or 0.0
        )

    def add_features(self, df: DataFrame) -> DataFrame:
        """Add each affix's log count and smoothed block rate (the overall rate if unseen)."""
        for kind, affix in urls.affixes(F.col("host"), F.col("path")).items():
            affix_counts = self.table.filter(f"kind = {text(kind)}").drop("kind")
            n_urls = "coalesce(n_urls, 0)"
            n_blocked = "coalesce(n_blocked, 0)"
            prior = double(_PRIOR_URLS * self.block_rate)
            df = (
                df.withColumn("affix", affix)
                .join(affix_counts, "affix", "left")
                .selectExpr(
                    *df.columns,
                    f"ln(1 + {n_urls}) AS {kind}_log_count",
                    f"({n_blocked} + {prior}) / ({n_urls} + {_PRIOR_URLS}) AS {kind}_block_rate",
                )
            )
        return df


@dataclass(frozen=True)
class UrlModel:
    """Affix statistics and boosted trees compiled to a SQL expression for the block probability."""

    affixes: AffixStatistics
    formula: str

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        boosting: BoostingParams = BoostingParams(),
        max_labels: int = 100_000,
    ) -> UrlModel:
        """Train on ``url`` and ``blocked``, ignoring rows where ``blocked`` is not 0 or 1.

        Affix statistics use all rows, while the trees train on a sample of at most ``max_labels``.
        With a single class the model always predicts that class. With no rows it blocks nothing.
        """
        labelled = labelled.selectExpr("url", "int(blocked) AS blocked").filter(
            "blocked IN (0, 1)"
        )
        affix_stats = AffixStatistics.of(labelled)
        parsed = _with_url_parts(bounded_sample(labelled, max_labels))
        examples = _with_features(parsed, affix_stats)
        feature_cols = [name for name in examples.columns if name not in parsed.columns]
        return cls(affix_stats, boosting.fit(examples, feature_cols, "blocked"))

    def judge(self, pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
        """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

        The longest matching rule sets the verdict. If none matches, ``rule`` is null and the URL is
        blocked when its probability is at least 0.5. A null or malformed URL has an empty host and
        path, and is classified by the model.
        """
        passthrough = PassthroughColumns(pages, "url")
        with_rules = _with_rule_verdicts(passthrough.rows, rules)
        scored = _with_features(with_rules, self.affixes).selectExpr(
            *with_rules.drop("query").columns, f"{self.formula} AS block_probability"
        )
        prediction = F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
        return passthrough.extended(
            scored.withColumn("verdict", F.coalesce("verdict", prediction))
        )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Label URLs that match a rule with its verdict, so that a model can generalize the rules."""
    matched = _with_rule_verdicts(pages.select("url"), rules).filter("rule IS NOT NULL")
    return matched.select(
        "url", (F.col("verdict") == BLOCK).cast("int").alias("blocked")
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    return with_struct_fields(df, urls.parse_url(F.col("url")))


def _with_rule_verdicts(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    return with_struct_fields(
        _with_url_parts(df),
        urls.longest_matching_rule(F.col("host"), F.col("path"), rules),
    )


def _with_features(parsed: DataFrame, affix_stats: AffixStatistics) -> DataFrame:
    lexical = urls.lexical_features(*map(F.col, ("url", "host", "path", "query")))
    with_lexical = with_struct_fields(
        parsed, F.struct(*(lexical[name].alias(name) for name in lexical))
    )
    return affix_stats.add_features(with_lexical)
