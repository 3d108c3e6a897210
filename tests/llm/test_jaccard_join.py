"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stratafold.llm.components import connected_components, find_local_roots
from stratafold.llm.frames import prepare_for_skew_join
from stratafold.llm.jaccard_join import jaccard_join
from stratafold.llm.lsh_forest import FULL_DEPTH, LshForest
from stratafold.llm.queries import near_duplicates
from stratafold.llm.queries_sql import NEAR_DUPLICATES
from tests.compare import assert_matches_sql
from tests.llm import brute_force, made_up
from tests.llm.made_up import replace_random_words, make_text


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(near_duplicates(spark, small_dir), small_dir, NEAR_DUPLICATES)


def test_splits_large_near_duplicate_cluster_without_losing_edges(spark):
    base_text = make_text(150, 1)
    chain_words = made_up.words(400, 2)
    shared_prefix = make_text(110, 3)
    texts = [replace_random_words(base_text, seed % 5, seed) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        f"{shared_prefix} {make_text(10 + seed % 30, seed)}" for seed in range(200, 260)
    ]
    # Sharing 40 of 50 shingles is exactly at the threshold; 39 of 50 is below it.
    texts += [make_text(54, 4), make_text(44, 4), make_text(54, 5), make_text(43, 5)]
    random.Random(0).shuffle(texts)

    joined_df = jaccard_join(
        made_up.documents(spark, list(enumerate(texts))), block_texts=12
    )
    actual = {row.doc_id: (row.class_id, row.n_links) for row in joined_df.collect()}
    assert actual == brute_force.find_connected_components(dict(enumerate(texts)))
    assert [actual[texts.index(make_text(54, seed))][1] for seed in (4, 5)] == [1, 0]


def test_unrelated_near_duplicates_do_not_hide_borderline_cross_block_edge(spark):
    # With this seed, texts 1 and 2 share no full LSH path, and only text 1 is grouped with text 0.
    words = made_up.words(54, 189)
    texts = [" ".join(part) for part in (words[14:], words, words[:44])]
    texts += [
        f"{make_text(200, seed)} {suffix}"
        for seed in range(40)
        for suffix in ("one", "two")
    ]
    joined_df = jaccard_join(made_up.documents(spark, list(enumerate(texts))))
    actual = {row.doc_id: (row.class_id, row.n_links) for row in joined_df.collect()}
    assert actual[2] == (1, 1) and actual == brute_force.find_connected_components(
        dict(enumerate(texts))
    )


def test_splits_skewed_key_when_joining_rows_to_their_aggregate(
    spark, settings, plan_of
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 = 0, id, 0) AS key"
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 100_000 and "skew=true" in plan_of(joined_df)


def test_handles_edge_case_rows(odd_docs):
    rows = jaccard_join(odd_docs.selectExpr("*", "'old' AS class_id")).collect()
    singletons = {i: (i, 0) for i in (None, 1, 2, 3, 6, 7, 8, 9)}
    duplicates = {
        4: (4, 1),
        5: (4, 1),
        10: (10, 1),
        -(2**63): (-(2**63), 1),
        2**63 - 1: (-(2**63), 1),
    }
    assert {
        row.doc_id: (row.class_id, row.n_links) for row in rows
    } == singletons | duplicates
    assert len(rows) == len(
        made_up.make_edge_case_rows()
    ) and made_up.preserves_clashing_columns(rows)


def test_handles_empty_input(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_prefix_depth_is_reduced_only_as_needed_for_recall():
    forest = LshForest()
    assert forest.depth_for({0.97: 1000}) == FULL_DEPTH
    assert forest.depth_for({0.97: 1000, 0.8: 100}) == FULL_DEPTH - 1
    assert forest.depth_for({0.8: 1000}) == forest.depth_for({}) == FULL_DEPTH - 2
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=2)


def test_prefix_collision_rate_matches_recall_formula(spark):
    forest = LshForest()
    rows = [
        (2 * seed + i, make_text(54 - 10 * i, seed))
        for seed in range(300)
        for i in (0, 1)
    ]
    sketches = (
        forest.sketches(made_up.documents(spark, rows)).toArrow().sort_by("doc_id")
    )
    paths = np.array(sketches["paths"].to_pylist())
    for depth in (1, 6, 8):
        prefixes = paths >> 8 * (FULL_DEPTH - depth)
        assert (prefixes[0::2] == prefixes[1::2]).mean() == pytest.approx(
            0.8**depth, abs=0.015
        )
    shingle_sets = forest.shingle_sets(pa.array(["a a a a a a a", "a", None]))
    assert list(map(len, shingle_sets)) == [1, 1, 0]


def test_connected_components_of_shuffled_path_and_star_graphs(spark, tmp_path):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 99))]
    expected = {
        node: 0 if node < 40 else 50 for node in [*range(1, 40), *range(51, 100)]
    }
    edges_df = made_up.table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    assert dict(connected_components(edges_df, str(tmp_path)).collect()) == expected
    roots = find_local_roots(100, *np.array(edges).T)
    assert {node: root for node, root in enumerate(roots) if root != node} == expected
