"""Test normalization, matching and lexicon learning. The insults and obfuscations are synthetic."""

import random
import zlib

import pytest

from stratafold.llm.folding import folded_words
from stratafold.llm.queries import toxicity_scores
from stratafold.llm.toxicity import Lexicon, LexiconLearner
from stratafold.sources.tables import read_input
from tests.llm import made_up
from tests.llm.made_up import make_text

LEXICON = Lexicon(
    {"toadstool": 3.0, "Soggy Biscuit": 2.0}, exceptions=["red toadstool"]
)


@pytest.mark.parametrize(
    "text",
    [
        "You TOADSTOOL!!!",
        "t04d$t00l",
        "to@d5too1.",
        "t\N{CYRILLIC SMALL LETTER O}\N{GREEK SMALL LETTER ALPHA}dstöól",
        "ｔｏａｄ\N{ZERO WIDTH SPACE}stool",
        "toadstool$$$ and",
        "a red toadstool, you toadstool",
    ],
)
def test_matches_obfuscated_terms(text):
    assert [term for *_, term in LEXICON.matches(folded_words(text))] == ["toadstool"]


@pytest.mark.parametrize(
    "text", ["toadstools", "the RED\n toadstool", "soggy old biscuit", ""]
)
def test_partial_words_and_exceptions_do_not_match(text):
    assert list(LEXICON.matches(folded_words(text))) == []


def test_normalization_preserves_numbers():
    assert folded_words("$455 in 2024!") == ["455", "in", "2024"]


def test_scores_reflect_weight_density_and_edge_case_rows_score_zero(
    spark, odd_docs, no_docs
):
    insult = "toadstool toadstool soggy biscuit"
    toxic_df = made_up.documents(
        spark, [(100, insult), (101, f"{insult} {make_text(5000, 1)}")]
    )
    rows = LEXICON.score(
        odd_docs.union(made_up.with_clashing_columns(toxic_df))
    ).collect()
    nonzero_rows = {row.doc_id: row for row in rows if row.score != 0}
    assert {i: row.density for i, row in nonzero_rows.items()} == {
        100: 8 / 104,
        101: 8 / 5104,
    }
    assert nonzero_rows[100].score > 0.5 > nonzero_rows[101].score
    assert nonzero_rows[100].terms == ["Soggy Biscuit", "toadstool"]
    assert len(rows) == len(
        made_up.make_edge_case_rows()
    ) + 2 and made_up.preserves_clashing_columns(rows)
    assert LEXICON.score(no_docs).collect() == []


def test_learns_terms_and_exceptions_counting_duplicates_once(spark):
    toxic = [
        f"{make_text(20, seed)} t0adstool {make_text(20, -seed)}"
        for seed in range(1, 41)
    ]
    toxic += [f"innocent bystander {make_text(40, 50)}"] * 30
    clean = [make_text(40, seed) for seed in range(100, 400)]
    clean += [
        f"{make_text(20, seed)} red toadstool {make_text(20, -seed)}"
        for seed in range(500, 505)
    ]
    docs = made_up.documents(spark, list(enumerate([*toxic, *clean, None])))
    label_rows = [(i, int(i < len(toxic))) for i in range(len(toxic + clean) + 1)] + [
        (0, None)
    ]
    lexicon = LexiconLearner().fit(
        docs, made_up.table(spark, label_rows, "doc_id long, toxic int")
    )
    assert max(lexicon.weights, key=lexicon.weights.get) == "toadstool"
    assert "bystander" not in lexicon.weights and "red toadstool" in lexicon.exceptions


def test_texts_sharing_only_boilerplate_are_counted_separately(spark):
    def fit_term_weight(lines: list[list[str]]) -> float:
        texts = [
            " ".join([*lines[i], make_text(30, i), "toadstool" * (i < 40)])
            for i in range(240)
        ]
        label_rows = [(i, int(i < 40)) for i in range(240)]
        labels = made_up.table(spark, label_rows, "doc_id long, toxic int")
        docs = made_up.documents(spark, list(enumerate(texts)))
        return LexiconLearner().fit(docs, labels).weights["toadstool"]

    # Shuffling the boilerplate preserves each text's words but removes the shared phrases.
    boilerplate = made_up.words(60, 1000)
    rng = random.Random(0)
    assert fit_term_weight([boilerplate] * 240) == fit_term_weight(
        [rng.sample(boilerplate, 60) for _ in range(240)]
    )


def test_single_class_or_empty_labels_yield_no_new_terms(spark, odd_docs):
    labels = made_up.table(spark, [(1, 0), (4, 0), (None, 1)], "doc_id long, toxic int")
    assert LexiconLearner().fit(odd_docs, labels, LEXICON) == LEXICON
    empty_lexicon = LexiconLearner().fit(odd_docs, labels.limit(0))
    assert {row.score for row in empty_lexicon.score(odd_docs).collect()} == {0}


def test_held_out_accuracy(spark, medium_dir):
    labels = read_input(spark, medium_dir, "labels")
    scores_pdf = toxicity_scores(spark, medium_dir).join(labels, "doc_id").toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    positive_rates = scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
