"""Test that the tokenized output reflects every stage. The documents and password are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import tokenizers

import corpus_pipeline
from stratafold.cluster import get_shared_dir
from stratafold.llm.queries import BPE_FILE, tokenizer_path
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    replace_random_words,
    preserves_clashing_columns,
    make_text,
)
from tests.made_up import write_tables

CLEAN_DOCS = {i: make_text(120, i) for i in range(30)} | {
    30: make_text(20_000, 30),
    None: make_text(50, 31),
}
LOW_QUALITY_DOCS = {i: make_text(120, i).replace(" ", "### ") for i in range(40, 60)}
REJECTED_DOCS = {
    60: None,
    61: "",
    62: "too short",
    63: "again and " * 50,
    64: CLEAN_DOCS[1],
    65: replace_random_words(CLEAN_DOCS[2], 1, seed=1),
    66: f"{make_text(40, 66)} {make_text(12, 99)}",
}
TEXT_WITH_SECRET = f"{make_text(40, 70)} password=made-up-123"


def build_input_tables() -> dict[str, pa.Table]:
    rows = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | REJECTED_DOCS).items(),
        (70, TEXT_WITH_SECRET),
        (3, CLEAN_DOCS[3]),
    ]
    documents = [
        {
            "doc_id": i,
            "text": text,
            "lang": "xx" if i else None,
            "n_chars": len(text or ""),
        }
        | dict.fromkeys(CLASHING_COLUMNS, "mine")
        for i, text in rows
    ]
    labels = [
        {"doc_id": i, "quality": int(i < 40)} for i in [*range(20), *range(40, 55)]
    ]
    return {
        "documents": pa.Table.from_pylist(documents),
        "labels": pa.Table.from_pylist(labels),
        "benchmark": pa.table({"item_id": [1], "text": [make_text(30, 99)]}),
    }


def test_only_clean_text_is_tokenized(spark, tmp_path):
    rows = corpus_pipeline.run(
        spark, write_tables(tmp_path, build_input_tables())
    ).collect()
    decode = tokenizers.Tokenizer.from_file(tokenizer_path(BPE_FILE)).decode
    expected = CLEAN_DOCS | {70: TEXT_WITH_SECRET.replace("made-up-123", "[SECRET]")}
    assert {row.doc_id: decode(row.token_ids) for row in rows} == expected
    assert len(rows) == len(expected) and preserves_clashing_columns(rows)
    assert all(
        row.decodes_back and row.n_chars == len(expected[row.doc_id]) for row in rows
    )
    assert not list(
        Path(urlparse(get_shared_dir(spark)).path).glob("stratafold-stages-*")
    )


def test_empty_tables(spark, tmp_path):
    empty_tables = {name: table[:0] for name, table in build_input_tables().items()}
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, empty_tables)).collect() == []
    )
