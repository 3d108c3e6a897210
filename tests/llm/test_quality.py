"""Test text statistics against a Python reference and rule learning against known ground truth."""

import random

import pytest
from pyspark.sql import functions as F

from stratafold.llm import quality
from stratafold.llm.decision_list import Condition, DecisionList, RuleLearner
from stratafold.llm.queries import quality_verdicts
from stratafold.sources.tables import read_input
from tests.llm import brute_force, made_up

UPPERCASE_DECISION_LIST = DecisionList(((Condition("capital_share", True, 0.5),),))


def assert_counts_match(row, text):
    counts = (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )
    assert counts == brute_force.quality_counts(text)
    assert row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
    assert row.kept == (not row.base_failed and row.rejected_by is None)


def test_query_computes_full_text_counts_without_udfs_or_shuffle(
    spark, tiny_dir, tiny_texts, plan_of
):
    result_df = quality_verdicts(spark, tiny_dir)
    plan = plan_of(result_df)
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]
    rows = result_df.collect()
    assert len(rows) == len(tiny_texts)
    for row in rows:
        assert_counts_match(row, tiny_texts[row.doc_id])


def test_edge_case_rows_and_repetitive_texts(spark, odd_docs):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "B\n", "#\n", "\n"]
    extra_rows = [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(100, 400)
    ]
    extra_rows += [(400, made_up.make_text(30, 1).upper())]
    docs = odd_docs.union(
        made_up.with_clashing_columns(made_up.documents(spark, extra_rows))
    )
    rows = quality.judge(
        docs.withColumn("kept", F.lit("old")), UPPERCASE_DECISION_LIST
    ).collect()
    assert len(rows) == docs.count() and made_up.preserves_clashing_columns(rows)
    for row in rows:
        assert_counts_match(row, row.text)
    assert {row.rejected_by for row in rows if row.doc_id == 400} == {
        "capital_share > 0.5"
    }

    filtered_df = quality.filter_by_quality(docs, UPPERCASE_DECISION_LIST)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.kept for row in rows
    )


def test_recovers_true_rules_from_noisy_labels(spark):
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in "abcd"
    ]
    samples_df = spark.range(6000).selectExpr("id", *feature_exprs)
    samples_df = samples_df.selectExpr(
        "*", "(a > 0.6 AND b <= 0.4) OR c > 0.9 AS truth"
    )
    noisy_label = F.col("truth") != (F.col("id") % 40 == 0)
    model = RuleLearner().fit(samples_df.filter("id < 4000"), list("abcd"), noisy_label)

    assert {condition.feature for rule in model.rules[:2] for condition in rule} == set(
        "abc"
    )
    held_out_df = samples_df.filter("id >= 4000")
    assert (
        held_out_df.filter(f"({model.sql()} IS NOT NULL) = truth").count() > 0.98 * 2000
    )


def test_rules_generalize_to_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_input(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_rules(docs, labels.filter("doc_id % 2 = 0"), max_labels=500)
    verdicts_df = quality.judge(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    passing_by_label = verdicts_df.filter("NOT base_failed").groupBy("quality")
    keep_rates = dict(passing_by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.02


@pytest.mark.parametrize(
    "marks", [[], [(4, 0), (9, 0), (10, None)], [(1, 1), (None, 0)]]
)
def test_single_class_or_empty_labels_yield_no_rules(spark, odd_docs, no_docs, marks):
    rules = quality.learn_rules(
        odd_docs, made_up.table(spark, marks, "doc_id long, quality int")
    )
    assert rules == DecisionList() and quality.judge(no_docs, rules).collect() == []
