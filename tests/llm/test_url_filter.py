"""Test URL rules against plain Python and boosted trees on held-out data. URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from stratafold.llm.boosted_trees import BoostingParams
from stratafold.llm.queries import URL_RULES, url_verdicts
from stratafold.llm.url_filter import UrlModel, label_by_rules
from stratafold.llm.urls import UrlRule, entropy
from stratafold.sources.tables import read_input
from tests.llm import brute_force, made_up

RULES = [UrlRule(*rule) for rule in URL_RULES]

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://example.org/ES/",
    "http://example.org/en/19",
    "http://example.org/en/19",
    "http://notexample.org/es/",
    "http://example.org",
    "http://example.org:80/es/",
    "http://org/",
    "http://İ.com/fr/\nline",
    "http://a.net?next=http://b.com/de/",
    "http://a.com/de/" + "é/" * 20_000,
]


def assert_matches_url_rules(row, url):
    host, path, rule, verdict = brute_force.match_url_rule(url, URL_RULES)
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (
        verdict or ("block" if row.block_probability >= 0.5 else "allow")
    )


def test_query_applies_rules_without_udfs(spark, tiny_dir, plan_of):
    result_df = url_verdicts(spark, tiny_dir)
    plan = plan_of(result_df)
    assert not [
        node for node in ("Python", "Arrow", "UDF", "hashpartitioning") if node in plan
    ]
    urls = dict(read_input(spark, tiny_dir, "pages").select("page_id", "url").collect())
    rows = result_df.collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert_matches_url_rules(row, urls[row.page_id])


def test_edge_case_urls_with_single_class_or_empty_training_data(spark):
    pages = made_up.with_clashing_columns(
        made_up.table(spark, list(zip(EDGE_CASE_URLS)), "url string")
    )
    labelled_df = label_by_rules(pages, RULES)
    for train_df, probability in (
        (labelled_df.filter("blocked = 1"), 1),
        (labelled_df.limit(0), 0),
    ):
        model = UrlModel.fit(train_df)
        rows = model.judge(pages.withColumn("host", F.lit("old")), RULES).collect()
        assert len(rows) == len(EDGE_CASE_URLS) and made_up.preserves_clashing_columns(
            rows
        )
        for row in rows:
            assert_matches_url_rules(row, row.url)
            assert row.block_probability == probability
    assert model.judge(pages.limit(0)).collect() == []


def test_held_out_accuracy(spark):
    rng = random.Random(2)

    def make_url(seed, blocked):
        name, *path = made_up.words(rng.randint(2, 4), seed)
        blocked_patterns = [
            ".test/",
            f"-{seed}x{seed}.example/",
            ".example/?a=1&b=2&c=3&",
        ]
        return f"https://{name}{rng.choice(blocked_patterns) if blocked else '.example/'}{'/'.join(path)}"

    rows = [
        (seed, make_url(seed, seed % 3 == 0), int(seed % 3 == 0))
        for seed in range(1500)
    ]
    labelled_df = made_up.table(spark, rows, "id long, url string, blocked int")
    model = UrlModel.fit(
        labelled_df.filter("id < 1000"), BoostingParams(trees=5), max_labels=600
    )
    verdicts_df = model.judge(labelled_df.filter("id >= 1000"))
    assert verdicts_df.filter("int(verdict = 'block') = blocked").count() >= 495


def test_entropy(spark):
    actual = (
        spark.range(1)
        .select(*(entropy(F.lit(s)) for s in ("", "aaa", "ab", "aaé😀")))
        .first()
    )
    assert list(actual) == pytest.approx([0, 0, 1, 1.5])


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org")
