"""Test trie encoding against naive BPE merging, and full texts against the tokenizers library."""

import hashlib
import itertools
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafold.llm.bpe import BytePairCodec, Tokenizer
from stratafold.llm.bpe_trie import MergeTable
from stratafold.llm.queries import BPE_FILE, bpe_round_trip, tokenizer_path
from tests.llm import made_up

FRAGMENTS = [*"ast1é中😀!=' \n\t\x00\x1c\x85 ́՘", "re", "ll", "<|", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(Path(tokenizer_path(BPE_FILE)).read_text(encoding="utf-8"))


@given(st.data())
@settings(deadline=None)
def test_trie_encoding_matches_merging_by_rank(data):
    tokens, merges = [b"a", b"b"], []
    for _ in range(12):
        pair = (data.draw(st.sampled_from(tokens)), data.draw(st.sampled_from(tokens)))
        if b"".join(pair) not in tokens:
            tokens.append(b"".join(pair))
            merges.append(pair)
    table = MergeTable({token: i for i, token in enumerate(tokens)}, merges)
    for word, ids in table.encode_all(map(bytes, itertools.product(b"ab", repeat=7))):
        parts = [bytes([byte]) for byte in word]
        while candidates := set(pairs := list(itertools.pairwise(parts))) & set(merges):
            i = pairs.index(min(candidates, key=merges.index))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert [tokens[i] for i in ids] == parts


@given(texts=st.lists(TEXTS, min_size=1, max_size=20))
@settings(deadline=None)
def test_encode_matches_library_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
@settings(deadline=None)
def test_decode_matches_library(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


def test_query_encodes_once_and_returns_expected_digests(
    spark, tiny_dir, tiny_texts, library, plan_of
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = bpe_round_trip(spark, tiny_dir)
    assert plan_of(result).count("apply(") == 1
    assert sorted(result.collect()) == sorted(
        itertools.starmap(build_expected_row, tiny_texts.items())
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, library):
    codec = BytePairCodec(spark, tokenizer_path(BPE_FILE))
    rows = (
        codec.encode(odd_docs)
        .withColumn("decoded", codec.decode("token_ids"))
        .collect()
    )
    assert len(rows) == len(
        made_up.make_edge_case_rows()
    ) and made_up.preserves_clashing_columns(rows)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert codec.encode(no_docs).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, tokenizer_path("word_bpe_49k.json"))
