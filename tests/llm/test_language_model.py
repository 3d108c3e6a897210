"""Test the lattice against brute-force segmentation and the token counts against a Counter."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stratafold.llm.language_model import LanguageModel
from stratafold.llm.lattice import END, PieceModel
from stratafold.llm.queries import PIECES_FILE, language_model_scores, tokenizer_path
from tests.llm import brute_force, made_up

WORDS = [
    word.encode() for word in ("a", "the", "unheard", "año", "😀", "aaaaaaa", "x\0y,")
]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceModel.load(tokenizer_path(PIECES_FILE))


def tokenize(text):
    return [*brute_force.split(brute_force.lower(text)), ""]


def assert_counts_match(row, text, counts):
    denominator = counts.total() + len(counts) + 1
    assert row.n_tokens == len(tokenize(text))
    assert row.n_known == sum(token in counts for token in tokenize(text))
    expected = sum(
        math.log10((counts[token] + 1) / denominator) for token in tokenize(text)
    )
    assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_forward_backward_sums_over_all_segmentations(vocabulary):
    piece_ids = {piece: i for i, piece in enumerate(vocabulary.pieces)}
    probs = np.exp(vocabulary.log_probs)
    counts = np.arange(1, len(WORDS) + 1)
    marginals = []
    expected_counts = np.zeros(len(probs))
    for word, count in zip(WORDS, counts):
        paths = brute_force.segmentations(b" " + word, set(piece_ids))
        paths = [[piece_ids[piece] for piece in path] for path in paths]
        marginals.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected_counts, path, count * probs[path].prod() / marginals[-1])

    assert probs.sum() == pytest.approx(1)
    assert vocabulary.word_log_probs(pa.array(WORDS)) == pytest.approx(
        np.log(marginals)
    )
    np.testing.assert_allclose(
        vocabulary.expected_uses(pa.array(WORDS), counts), expected_counts, atol=1e-9
    )


def test_query_fits_on_training_rows_only(spark, tiny_dir, tiny_texts, vocabulary):
    held_out_ids = {i for i in tiny_texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(
        t for i in tiny_texts.keys() - held_out_ids for t in tokenize(tiny_texts[i])
    )
    rows = language_model_scores(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tiny_texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert_counts_match(row, tiny_texts[row.doc_id], counts)

    held_out_words = pa.array(
        [t.encode() for i in held_out_ids for t in tokenize(tiny_texts[i]) if t]
    )
    pretrained_score = vocabulary.word_log_probs(held_out_words).sum() / math.log(10)
    assert pretrained_score < sum(row.score for row in rows if row.held_out) < 0


@pytest.mark.parametrize(
    "frequent_bytes", [0, 2000], ids=["all joined", "some broadcast"]
)
def test_scores_edge_case_rows(odd_docs, vocabulary, frequent_bytes):
    model = LanguageModel.fit(odd_docs.filter("doc_id < 8"), vocabulary, em_steps=1)
    train_texts = (
        text for i, text in made_up.make_edge_case_rows() if i is not None and i < 8
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    rows = model.score(odd_docs, frequent_bytes).collect()
    assert len(rows) == len(
        made_up.make_edge_case_rows()
    ) and made_up.preserves_clashing_columns(rows)
    texts = dict(made_up.make_edge_case_rows())
    for row in rows:
        assert_counts_match(row, texts[row.doc_id], counts)
        words = pa.array(
            [word.encode() for word in tokenize(texts[row.doc_id])[:-1]], pa.binary()
        )
        expected = (
            model.pieces.word_log_probs(words).sum() + model.pieces.log_probs[END]
        )
        assert row.score == pytest.approx(expected / math.log(10))


def test_fit_and_score_handle_empty_input(spark, no_docs, vocabulary):
    model = LanguageModel.fit(no_docs, vocabulary)
    np.testing.assert_allclose(model.pieces.log_probs, vocabulary.log_probs)
    assert model.score(no_docs).collect() == []
    (row,) = model.score(made_up.documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
