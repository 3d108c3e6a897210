"""Named data quality rules for filtering, quarantining and auditing rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratafold.functions.syntax import text
from stratafold.operators.summaries import aggregate_to_rows


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition that valid rows must satisfy. A null result counts as a failure."""

    name: str
    condition: str

    @property
    def broken(self) -> str:
        """SQL predicate that is true when a row fails the rule; never null."""
        return f"({self.condition}) IS NOT TRUE"


def all_rules_pass_sql(rules: Sequence[QualityRule]) -> str:
    """Return a SQL predicate that is true when a row passes every rule."""
    return " AND ".join(f"({rule.condition})" for rule in rules)


def get_rejected_rows(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return rows that fail any rule, with ``first_rule`` and comma-separated ``failed_rules``."""
    failures_sql = ", ".join(
        f"IF({rule.broken}, {text(rule.name)}, NULL)" for rule in rules
    )
    return df.filter(f"({all_rules_pass_sql(rules)}) IS NOT TRUE").selectExpr(
        "*",
        f"coalesce({failures_sql}) AS first_rule",
        f"concat_ws(',', {failures_sql}) AS failed_rules",
    )


def audit_rules(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count, in one pass, the rows failing each rule and those for which it is the first failure."""
    numbered_rules = list(enumerate(rules, start=1))
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN {rule_no}" for rule_no, rule in numbered_rules
    )
    return aggregate_to_rows(
        df.selectExpr("*", f"CASE {when_clauses} END AS _first_rule"),
        (
            {
                "rule_no": f"{rule_no}",
                "rule_name": text(rule.name),
                "n_failing": f"count_if({rule.broken})",
                "n_first": f"count_if(_first_rule = {rule_no})",
                "pct_first": f"try_divide(100 * count_if(_first_rule = {rule_no}), count(1))",
            }
            for rule_no, rule in numbered_rules
        ),
    )
