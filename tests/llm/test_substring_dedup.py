"""Test chaining and alignment against reference DP algorithms, and search on known duplicates."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafold.llm import chaining
from stratafold.llm.chaining import Match
from stratafold.llm.cores import PassageCores
from stratafold.llm.edited_rest import ShortSeedSearch
from stratafold.llm.queries import substring_dedup
from stratafold.llm.substring_dedup import (
    PassageSearch,
    remove_passages,
    find_repeated_passages,
)
from tests.llm import brute_force, made_up
from tests.llm.made_up import make_text

MATCHES = st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9))
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def skipped(a: Match, b: Match) -> int:
    return b.x - a.x_end + b.y - a.y_end


def rises(chain) -> bool:
    return all(a.x_end <= b.x and a.y_end <= b.y for a, b in itertools.pairwise(chain))


@given(st.sets(MATCHES, min_size=1, max_size=20).map(sorted))
@settings(deadline=None)
def test_first_chain_score_matches_quadratic_dp(matches):
    best_scores = {}
    for match in matches:
        gains = (
            score - 0.25 * skipped(m, match)
            for m, score in best_scores.items()
            if rises([m, match])
        )
        best_scores[match] = match.size + max([0, *gains])
    chains = list(chaining.find_best_chains(matches, gap_cost=0.25))
    total_gap = sum(itertools.starmap(skipped, itertools.pairwise(chains[0])))
    assert sum(match.size for match in chains[0]) - 0.25 * total_gap == max(
        best_scores.values()
    )
    assert sorted(itertools.chain(*chains)) == matches and all(map(rises, chains))


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_longest_common_subsequence_matches_reference_dp(a, b):
    lcs_lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, j in itertools.product(range(len(a)), range(len(b))):
        candidates = (
            lcs_lengths[i][j] + (a[i] == b[j]),
            lcs_lengths[i][j + 1],
            lcs_lengths[i + 1][j],
        )
        lcs_lengths[i + 1][j + 1] = max(candidates)
    matches = chaining.longest_common_subsequence(a, b)
    assert sum(match.size for match in matches) == lcs_lengths[-1][-1] and rises(
        matches
    )
    assert all(a[m.x : m.x_end] == b[m.y : m.y_end] for m in matches)


def test_passages_span_small_gaps_and_split_at_large_gaps():
    alignment = [Match(0, 0, 1), Match(5, 5, 30), Match(36, 37, 20), Match(90, 90, 60)]
    passages = list(chaining.find_similar_passages(alignment, 0.8))
    assert passages == [(0, 1, 0, 1, 1), (5, 56, 5, 57, 50 / 52), (90, 150, 90, 150, 1)]


def test_finds_exactly_the_injected_duplicate_passages(spark):
    passage = make_text(50, 1)
    fuzzy = made_up.words(120, 2)
    too_short = make_text(49, 3)
    edited = [
        *fuzzy[:25],
        "new",
        *fuzzy[26:50],
        "two",
        "more",
        *fuzzy[50:90],
        *fuzzy[91:],
    ]
    periodic_text = " ".join([make_text(7, 4)] * 20 + ["echo"] * 70)
    texts = [
        f"{make_text(30, 10)} {passage} {make_text(9, 11)} {' '.join(fuzzy)} {make_text(40, 12)} {too_short} A",
        f"{passage.replace('a', 'A')}\n{make_text(300, 13)} {passage}",
        f"{make_text(5, 14)} {' '.join(edited)} {make_text(5, 15)}",
        f"{make_text(40, 16)} {too_short} B",
        periodic_text,
        periodic_text,
        *(f"{passage} own{seed} {make_text(20, seed)}" for seed in range(100, 300)),
    ]
    docs = made_up.documents(spark, list(enumerate(texts)))
    passages = find_repeated_passages(docs)
    assert sorted(passages.filter("doc_id < 4").collect()) == [
        (1, 0, 0, 50, 30, 80, 1),
        (1, 0, 350, 400, 30, 80, 1),
        (2, 0, 5, 126, 89, 209, 118 / 122),
    ]
    assert passages.filter("doc_id > 5").count() == 200

    rows = {row.doc_id: row for row in remove_passages(docs, passages).collect()}
    assert [rows[i].n_removed_words for i in range(7)] == [0, 100, 121, 0, 0, 210, 50]
    assert [rows[i].n_repeated_words for i in (0, 3, 4)] == [170, 0, 210]
    assert [rows[i].text for i in (0, 1, 3, 5)] == [
        texts[0],
        f"\n{make_text(300, 13)} ",
        texts[3],
        "",
    ]


def test_query_removes_all_exact_duplicate_passages(spark, tiny_dir, tiny_texts):
    seen, n_removed = set(), 0
    for row in sorted(substring_dedup(spark, tiny_dir).collect()):
        words = brute_force.split(brute_force.lower(tiny_texts[row.doc_id]))
        long_ngrams, short_ngrams = brute_force.windows(words, 50), brute_force.windows(
            words, 10
        )
        removed = {i for start, end in row.removed_spans for i in range(start, end)}
        assert {
            i + k
            for i, ngram in enumerate(long_ngrams)
            if ngram in seen
            for k in range(50)
        } <= removed
        assert all(
            seen & set(short_ngrams[start : end - 9])
            for start, end in row.removed_spans
        )
        assert len(brute_force.split(row.text)) == row.n_words - row.n_removed_words
        seen.update(long_ngrams, short_ngrams)
        n_removed += len(removed)
    assert n_removed > 1000


def test_finds_passage_whose_fragments_first_occur_in_other_documents(spark):
    passage = made_up.words(60, 1)
    fragments = [
        " ".join([*passage[i : i + 30], make_text(40, 10 + i)])
        for i in range(0, 40, 10)
    ]
    texts = [*fragments, " ".join(passage), " ".join(["own", *passage, "too"])]
    passages = find_repeated_passages(made_up.documents(spark, list(enumerate(texts))))
    assert passages.collect() == [(5, 4, 1, 61, 0, 60, 1)]


def replace_words_at(words: list[str], positions) -> list[str]:
    # The corrupted copies are synthetic test data.
    return [f"edit{i}" if i in positions else word for i, word in enumerate(words)]


def test_heavily_edited_copies_are_fully_removed(spark):
    rng = random.Random(0)
    edits = [(20 * step - 1, range(step - 1, 400, step)) for step in range(5, 21)]
    edits += [(50, range(9, 40, 10)), (700, {*range(7, 300, 8), *range(360, 695, 8)})]
    edits += [(100, rng.sample(range(4, 96), n)) for n in (5, 10) for _ in range(5)]
    edits += [(50, range(20, 30))]
    sources = [made_up.words(n, seed) for seed, (n, _) in enumerate(edits)]
    copies = [
        replace_words_at(source, positions)
        for source, (_, positions) in zip(sources, edits)
    ]
    sources.append(made_up.words(125, 100))
    copies.append([word for i, word in enumerate(sources[-1]) if i % 6 != 5])
    docs = made_up.documents(spark, list(enumerate(map(" ".join, sources + copies))))
    rows = sorted(remove_passages(docs, find_repeated_passages(docs)).collect())
    assert not any(row.n_removed_words for row in rows[: len(sources)])
    remaining_counts = [
        row.n_words - row.n_removed_words for row in rows[len(sources) :]
    ]
    # Random edits can cluster at one end, which then falls below 80% identity and is retained.
    assert (
        not any(remaining_counts[:18] + remaining_counts[28:])
        and max(remaining_counts[18:28]) < 25
    )


def test_seed_length_is_derived_from_min_identity():
    seed_lengths = [
        PassageSearch(min_identity=identity).unchanged_words
        for identity in (0.5, 0.8, 0.9)
    ]
    assert seed_lengths == [1, 4, 8]


@pytest.mark.parametrize("block_words", [300, 1_000_000])
def test_finds_edited_passage_whose_fragments_occur_in_many_earlier_documents(
    spark, monkeypatch, block_words
):
    monkeypatch.setattr("stratafold.llm.edited_rest._BLOCK_WORDS", block_words)
    passage = made_up.words(60, 1)
    fragments = [
        " ".join([*passage[i % 40 :][:30], make_text(40, 10 + i)])
        for i in range(0, 400, 10)
    ]
    texts = [
        *fragments,
        " ".join(passage),
        " ".join(["own", *replace_words_at(passage, {30}), "too"]),
    ]
    passages = find_repeated_passages(made_up.documents(spark, list(enumerate(texts))))
    assert passages.collect() == [(41, 40, 1, 61, 0, 60, 59 / 60)]


def create_hashed_words_df(spark, texts):
    rows = [
        (i, len(text), np.array(text, np.uint32).tobytes())
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["doc_id", "n_words", "words"])
    )


def test_spurious_seed_matches_are_not_stored_or_aligned(spark, tmp_path):
    rng = np.random.default_rng(0)
    texts = rng.choice(rng.integers(1 << 32, size=30), (1000, 400))
    texts[-1, 100:159] = np.where(np.arange(59) % 5 == 4, 0, texts[0, :59])
    known_spans = spark.createDataFrame([], "doc_id long, start int, end int")
    passages = ShortSeedSearch(PassageSearch()).beyond(
        known_spans, create_hashed_words_df(spark, texts), str(tmp_path)
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < texts.size / 2
    )
    assert passages.collect() == [(999, 0, 100, 159, 0, 59, 48 / 59)]


@pytest.mark.parametrize("percent", [50, 70, 80, 90])
def test_every_passage_pair_is_covered_by_spans_in_a_shared_cluster(
    spark, tmp_path, percent
):
    # The corrupted copies are synthetic. Each has the maximum number of edits allowed in a passage.
    rng, texts = random.Random(0), []
    for _ in range(600):
        size = rng.choice([50, 55, 60, 100, 300])
        n_edits = size * (100 - percent) // 100
        step = rng.randint(1, (size - 2) // n_edits)
        evenly_spaced = range(step, size, step)[:n_edits]
        positions = rng.choice([evenly_spaced, rng.sample(range(1, size - 1), n_edits)])
        passage = [rng.getrandbits(32) for _ in range(size)]
        variants = [passage, list(passage)]
        for position in positions:
            is_deletion = size > 60 and rng.random() < 0.5
            rng.choice(variants)[position] = (
                None if is_deletion else rng.getrandbits(32)
            )
        for variant in variants:
            prefix = [rng.getrandbits(32) for _ in range(70)]
            texts.append(prefix + [word for word in variant if word is not None])
    cores = PassageCores(PassageSearch(min_identity=percent / 100))
    spans_df = cores.stretches(
        create_hashed_words_df(spark, texts), sum(map(len, texts)), f"{tmp_path}/found"
    )
    covering_spans = (
        r for r in spans_df.collect() if r.start <= 70 and r.end >= len(texts[r.doc_id])
    )
    clusters = {row.doc_id: set(row.circles) for row in covering_spans}
    assert all(clusters[i] & clusters[i + 1] for i in range(0, len(texts), 2))


def test_match_pruning_preserves_passages_in_periodic_texts(monkeypatch):
    rng = random.Random(0)
    search = ShortSeedSearch(PassageSearch(max_gap=60))
    fragments = [[1, 2] * 35, [3] * 25, list(range(10, 19)), list(range(20, 60))]

    def make_sequence() -> np.ndarray:
        fillers = (
            rng.sample(range(99, 9999), rng.choice([1, 3, 30, 70])) for _ in range(4)
        )
        return np.array(
            sum((rng.choice(fragments) + words for words in fillers), []), np.uint32
        )

    def align_pairs() -> list:
        return [search._cover(text, text > 2, source) for text, source in pairs]

    pairs = [(make_sequence(), make_sequence()) for _ in range(400)]
    pruned_results = align_pairs()
    monkeypatch.setattr("stratafold.llm.edited_rest._FEW_MATCHES", 10**9)
    monkeypatch.setattr(
        ShortSeedSearch, "_coverable", lambda self, text, source: text > 0
    )
    assert pruned_results == align_pairs() and sum(map(len, pruned_results)) > 20


@pytest.mark.parametrize("gap, expected", [(0, [(0, 70, 38, 108, 1)]), (300, [])])
def test_runs_are_chained_only_if_also_adjacent_in_source(monkeypatch, gap, expected):
    text = np.array([1] * 35 + [2] * 35, np.uint32)
    source = np.array([1] * 73 + list(range(10, 10 + gap)) + [2] * 73, np.uint32)
    calls = []
    original = ShortSeedSearch._worth_aligning
    monkeypatch.setattr(
        ShortSeedSearch, "_worth_aligning", lambda *a: calls.append(a) or original(*a)
    )
    assert ShortSeedSearch(PassageSearch())._cover(text, text > 0, source) == expected
    assert len(calls) == len(expected)


def test_documents_with_short_runs_are_not_compared_with_long_run(monkeypatch):
    texts = [
        np.array([7] * size + [100 + size] * 60, np.uint32)
        for size in [*range(10, 51), 80]
    ]
    common_fields = {"start": 0, "is_host": True, "is_guest": True}
    spans = [
        {
            "doc_id": i,
            "words": text.tobytes(),
            "is_open": (text > 0).tobytes(),
            **common_fields,
        }
        for i, text in enumerate(texts)
    ]
    calls, original = [], ShortSeedSearch._narrowed
    monkeypatch.setattr(
        ShortSeedSearch, "_narrowed", lambda *a: calls.append(a) or original(*a)
    )
    passages = list(ShortSeedSearch(PassageSearch())._meet(pa.Table.from_pylist(spans)))
    assert {row[:2] for row in passages} == {(41, 40)} and len(calls) == 1
    assert {position for row in passages for position in range(*row[2:4])} == set(
        range(80)
    )


@pytest.mark.parametrize("identity", [0.7, 0.8, 0.9])
def test_source_range_pruning_preserves_passages(monkeypatch, identity):
    rng = random.Random(1)
    search = ShortSeedSearch(PassageSearch(min_identity=identity))
    fragments = [
        [1, 2] * 28,
        [3] * 25,
        [4] * 17,
        list(range(10, 19)),
        list(range(20, 60)),
    ]

    def make_sequence() -> np.ndarray:
        fillers = (
            rng.sample(range(99, 9999), rng.choice([0, 1, 2, 5, 70])) for _ in range(5)
        )
        return np.array(
            sum((rng.choice(fragments) + words for words in fillers), []), np.uint32
        )

    def align_pairs() -> list:
        return [search._cover(text, text > 2, source) for text, source in pairs]

    pairs = [(make_sequence(), make_sequence()) for _ in range(150)]
    pruned_results = align_pairs()
    monkeypatch.setattr(
        ShortSeedSearch, "_in_reach", lambda self, text, source: text > 0
    )
    assert pruned_results == align_pairs() and sum(map(len, pruned_results)) > 10


def test_covers_all_exact_duplicates_in_texts_built_from_shared_fragments(spark):
    rng = random.Random(0)
    fragments = [made_up.words(n, seed=n) for n in (3, 11, 17, 26, 45)]
    fragments += [["echo"] * 13, ["echo"] * 24, ["hum"] * 15, ["tick", "tock"] * 9]
    texts = [sum(rng.choices(fragments, k=rng.randint(2, 9)), []) for _ in range(300)]
    docs = made_up.documents(
        spark, [(i, " ".join(words)) for i, words in enumerate(texts)]
    )
    passages = find_repeated_passages(docs).collect()
    covered = {(row.doc_id, i) for row in passages for i in range(row.start, row.end)}
    seen, repeated = set(), set()
    for doc_id, words in enumerate(texts):
        ngrams = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        starts = (i for i, ngram in enumerate(ngrams) if ngram in seen)
        repeated.update((doc_id, i + k) for i in starts for k in range(50))
        seen.update(ngrams)
    assert len(repeated) > 5000 and len(repeated - covered) == 0
    for doc_id, source_id, start, end, source_start, source_end, identity in passages:
        is_exact = texts[doc_id][start:end] == texts[source_id][source_start:source_end]
        assert source_id < doc_id and (is_exact or identity < 1)


def test_duplicate_rows_are_aligned_once(spark):
    docs = made_up.documents(
        spark, [(1, make_text(60, 1)), (2, make_text(60, 1))] * 150
    )
    assert find_repeated_passages(docs).collect() == [(2, 1, 0, 60, 0, 60, 1)]


def test_edge_case_rows(odd_docs):
    rows = remove_passages(odd_docs, find_repeated_passages(odd_docs)).collect()
    expected = [*made_up.make_edge_case_rows()[:-1], (2**63 - 1, "")]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert made_up.preserves_clashing_columns(rows)


def test_empty_input(no_docs):
    assert remove_passages(no_docs, find_repeated_passages(no_docs)).collect() == []


def test_rejects_seed_settings_that_could_miss_a_passage():
    with pytest.raises(ValueError, match="two seeds"):
        PassageSearch(min_words=20)
