"""Shared document fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns that collide with the operators' internal names."""
    return made_up.with_clashing_columns(
        made_up.documents(spark, made_up.make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.documents(spark, [])


@pytest.fixture(scope="session")
def tiny_texts(tiny_dir):
    """The smallest generated corpus, as a mapping from ``doc_id`` to text."""
    columns = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain
