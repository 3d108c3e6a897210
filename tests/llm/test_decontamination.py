"""Test benchmark contamination detection against a brute-force n-gram search."""

from dataclasses import replace

import pyarrow as pa
import pytest

from stratafold.llm.decontamination import (
    WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from stratafold.llm.queries import benchmark_contamination
from stratafold.llm.queries_sql import BENCHMARK_CONTAMINATION
from stratafold.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts
from tests.compare import assert_matches_sql
from tests.llm import brute_force, made_up
from tests.llm.made_up import make_text

BENCHMARK_ITEMS = [
    (2, make_text(30, 1)),
    (2, make_text(30, 1)),
    (10, make_text(12, 1)),
    (3, "Two words?"),
    (4, "ALONE"),
    (None, make_text(10, 2)),
    (5, None),
    (6, " ... "),
]

CONTAMINATED_DOCS = [
    (100, f"Intro: {make_text(14, 1).replace(' ', ' - ')}! Outro"),
    (101, f"{make_text(9, 1)} broken"),
    (102, "ends with two"),
    (103, "words, then TWO_words"),
    (104, make_text(10, 2)),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return made_up.table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    return made_up.with_clashing_columns(
        made_up.documents(spark, made_up.make_edge_case_rows() + CONTAMINATED_DOCS)
    )


def test_query_matches_reference_sql_without_shuffle(spark, small_dir, plan_of):
    result = benchmark_contamination(spark, small_dir)
    plan = plan_of(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_matches_sql(result, small_dir, BENCHMARK_CONTAMINATION)


@pytest.mark.parametrize("shard_bytes", [10_000, 200], ids=["one broadcast", "shards"])
def test_handles_edge_case_rows_and_benchmark_items(docs, benchmark, shard_bytes):
    rows = find_contamination(docs, benchmark, shard_bytes=shard_bytes).collect()
    assert len(rows) == docs.count() and made_up.preserves_clashing_columns(rows)
    for row in rows:
        hit_positions = {i for start, end in row.hit_spans for i in range(start, end)}
        assert (row.n_words, hit_positions, row.item_ids) == brute_force.contamination(
            row.text, BENCHMARK_ITEMS
        )
        assert row.n_hit == len(hit_positions)


def test_removes_contaminated_documents_or_spans(docs, benchmark):
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert {row.doc_id for row in docs.exceptAll(clean_docs).collect()} == {
        4,
        5,
        100,
        103,
        104,
    }
    clean_texts = {
        row.doc_id: row.text
        for row in remove_contaminated_spans(docs, benchmark).collect()
    }
    expected_changes = {
        4: "",
        5: "",
        100: "Intro: ! Outro",
        103: "words, then ",
        104: "",
    }
    assert (
        clean_texts
        == dict(made_up.make_edge_case_rows() + CONTAMINATED_DOCS) | expected_changes
    )


def test_hash_collision_is_not_a_match():
    index, other_index = (
        WindowIndex.of(pa.array(["1"]), pa.array([t]), 3) for t in ("a b a", "a b b")
    )
    colliding_index = replace(index, hashes=other_index.hashes)
    hits, _ = colliding_index.search(
        TokenizedTexts.of(pa.array(["a b b"]), PUNCTUATION_TRANSLATION)
    )
    assert not hits.any()


def test_handles_empty_corpus_or_benchmark(odd_docs, no_docs, benchmark):
    assert find_contamination(no_docs, benchmark).collect() == []
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        made_up.make_edge_case_rows()
    )
