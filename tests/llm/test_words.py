"""Test vectorized word tokenization against a regex reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafold.llm import workers
from stratafold.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("aAbZÉé中😀1 \n\t\x00\x1f ,.", max_size=30), min_size=1
)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    flat_words = [
        word.decode() for word in tokenized.distinct.take(tokenized.codes).to_pylist()
    ]
    return [
        flat_words[start:end]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None)
def test_whitespace_and_alphanumeric_tokenization_of_sliced_array(texts):
    array = pa.array(["before", *texts], pa.string())[1:]
    assert decode_words(TokenizedTexts.of(array)) == [
        brute_force.split(brute_force.lower(t)) for t in texts
    ]
    expected = [brute_force.alphanumeric_words(text) for text in texts]
    assert decode_words(TokenizedTexts.of(array, PUNCTUATION_TRANSLATION)) == expected


@given(TEXTS)
@settings(deadline=None)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    ngrams = [
        ngram
        for w in decode_words(tokenized)
        if w
        for ngram in brute_force.windows(w, min(len(w), 3))
    ]
    _, hashes = tokenized.windows(3)
    assert len(hashes) == len(ngrams)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_removed_spans_do_not_cross_text_boundaries():
    tokenized = TokenizedTexts.of(pa.array(["Añ b\nc D", None, "e f, G"]))
    mask = np.array([False, True, False, True, True, True, False])
    assert tokenized.without(mask).to_pylist() == ["Añ \nc ", "", " G"]
    spans = [
        [tuple(span.values()) for span in row]
        for row in tokenized.spans(mask).to_pylist()
    ]
    assert spans == [[(1, 2), (3, 4)], [], [(0, 2)]]


def test_chunks_cover_all_rows_without_splitting_any(monkeypatch):
    monkeypatch.setattr(workers, "CHUNK_BYTES", 4)
    texts = pa.array(["ab", None, "cdefghijkl", "", "m"])
    assert list(workers.iter_chunk_slices(texts)) == [slice(0, 3), slice(3, 5)]
    assert list(workers.iter_chunk_slices(texts[:0])) == []


def test_batch_size_is_capped_unless_overridden_by_session_config(spark):
    def get_max_batch_size(session):
        texts = session.range(300, numPartitions=1).selectExpr(
            "repeat(string(id % 9), 50000) text"
        )
        sizes = workers.map_batches(
            texts, lambda batch: pa.record_batch({"n": [len(batch)]}), "n long"
        )
        return max(sizes.collect()).n

    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64MB")
    assert (
        get_max_batch_size(spark.newSession()) < 100
        and get_max_batch_size(configured_session) == 300
    )
