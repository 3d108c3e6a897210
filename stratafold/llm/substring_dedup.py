"""Substring deduplication: find passages shared between documents, allowing for small edits.

Uses the seed-chain-align approach of genomic read mappers:

1. Seeds are the minimizers of each text's word k-mers. Each seed is joined only to the first
   document containing it, so the pair count is linear, not quadratic, in a passage's copies.
2. The matches of each pair are chained with gap costs, using a Fenwick tree.
3. Each chain fetches only the slices it needs from both texts and is aligned word by word.
4. The seeds of an exact duplicate may first occur in documents other than its source. Regions that
   could still contain one are joined the same way on passage-length seeds, so none is missed.
5. Edits can cause both passes to miss all or part of a passage. Wherever two texts share the core
   of a passage, uncovered regions are searched with seeds short enough that every passage has one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import (
    broadcast_if_small,
    get_parallelism,
    checkpoint,
    temp_shared_dir,
    eager_shuffle_cleanup,
    materialize,
)
from stratafold.llm import chaining
from stratafold.llm.chaining import Match
from stratafold.llm.edited_rest import ShortSeedSearch
from stratafold.llm.exact_rest import LongSeedSearch
from stratafold.llm.frames import (
    count_and_broadcast_if_small,
    prepare_for_skew_join,
    with_struct_fields,
)
from stratafold.llm.words import SPANS_TYPE, TokenizedTexts, mix64, mark_run_starts
from stratafold.llm.workers import (
    to_record_batch,
    map_batches,
    map_text_chunks,
    to_struct_array,
    make_text_udf,
)

_RANGE_COLUMNS = ("start", "end", "source_start", "source_end")
_LOCATION_SCHEMA = "doc_id long, source_id long, " + ", ".join(
    f"{name} int" for name in _RANGE_COLUMNS
)
_LOCATION_FIELDS = [("doc_id", pa.int64()), ("source_id", pa.int64())] + [
    (name, pa.int32()) for name in _RANGE_COLUMNS
]
_PASSAGE_SCHEMA = f"{_LOCATION_SCHEMA}, identity double"
_PASSAGE_FIELDS = [*_LOCATION_FIELDS, ("identity", pa.float64())]

# Data type of the word hashes compared during alignment.
_WORD_DTYPE = np.dtype(np.uint32)


@dataclass(frozen=True)
class PassageSearch:
    """Match thresholds and search parameters for repeated passages.

    A passage spans at least ``min_words`` words in both texts, with an alignment identity of at
    least ``min_identity``. It begins and ends with ``unchanged_words`` matching words. The first
    pass finds near-duplicates from chains of two or more minimizers of ``seed_words`` words.
    Chains are penalized ``gap_cost`` per skipped word and split at gaps over ``max_gap`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 10
    gap_cost: float = 0.05
    max_gap: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.min_identity < 1:
            raise ValueError(
                f"min_identity must lie between 0 and 1, got {self.min_identity}"
            )
        if self.min_words < 3 * self.seed_words - 1:
            raise ValueError(
                f"{self.min_words} words need not hold two seeds of {self.seed_words}"
            )

    @cached_property
    def unchanged_words(self) -> int:
        """Number of consecutive matching words guaranteed in a passage, wherever its edits are."""
        cost = chaining.edit_cost(self.min_identity)
        return min(
            math.ceil(max(self.min_words - n_edits, cost * n_edits) / (n_edits + 1))
            for n_edits in range(self.min_words + 1)
        )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Find passages of each ``doc_id`` that also occur in a document with a smaller ``source_id``.

    ``start`` to ``end`` and ``source_start`` to ``source_end`` are zero-based, end-exclusive word
    ranges. Only enough sources to cover the repeated words are listed, and passages within a text
    may overlap. Words are split on whitespace and ASCII-lowercased. Rows with a null ID or text are
    ignored. A document never matches itself, even if its row is duplicated.

    Every exact match of ``min_words`` words with an earlier document is covered by the result.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    with temp_shared_dir(spark, "passages") as temp_dir, eager_shuffle_cleanup(spark):
        with temp_shared_dir(spark, "minimizers") as minimizer_dir:
            shared_seeds = _materialize_shared_seeds(
                texts, search, f"{minimizer_dir}/shared"
            )
            words = _build_word_hash_table(texts, search.min_words, temp_dir)
            passages = materialize(
                _find_near_duplicate_passages(
                    shared_seeds, words, search, minimizer_dir
                ),
                f"{temp_dir}/close",
            )
        return checkpoint(
            passages.union(ShortSeedSearch(search).beyond(passages, words, temp_dir))
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove :func:`find_repeated_passages` results from ``text``, keeping the source occurrences.

    Adds ``n_words``, ``n_repeated_words`` (words in passages shared with another document),
    ``n_removed_words`` and ``removed_spans`` (the removed word ranges). All rows are returned, null
    text stays null, and a fully duplicated text retains only its surrounding whitespace.
    """
    occurrences = passages.selectExpr(
        "stack(2, doc_id, true, start, end, source_id, false, source_start, source_end)"
        " AS (doc_id, is_copy, start, end)"
    )
    # Keep one span per start offset, so a heavily duplicated source has no more spans than words.
    spans = checkpoint(
        occurrences.groupBy("doc_id", "is_copy", "start").agg(F.max("end").alias("end"))
    )
    span = F.struct("start", "end")
    is_copy = F.col("is_copy")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.struct(
            F.collect_list(F.when(is_copy, span)).alias("copies"),
            F.collect_list(F.when(~is_copy, span)).alias("sources"),
        ).alias("removed_spans")
    )
    joined = docs.drop("removed_spans").join(
        broadcast_if_small(spans_by_doc, spans.count()), "doc_id", "left"
    )
    count_fields = "n_words long, n_repeated_words long, n_removed_words long"
    schema = f"text string, {count_fields}, removed_spans {SPANS_TYPE}"
    dedup_udf = make_text_udf(docs.sparkSession, _remove_duplicate_spans, schema)
    return with_struct_fields(
        joined, dedup_udf("text", "removed_spans.copies", "removed_spans.sources")
    )


def _materialize_shared_seeds(
    texts: DataFrame, search: PassageSearch, path: str
) -> DataFrame:
    """Materialize the minimizers that occur in multiple documents, along with their sources."""
    schema = "doc_id long, position int, seed long, is_first boolean, in_run boolean"
    with temp_shared_dir(texts.sparkSession, "seeds") as temp_dir:
        seeds = materialize(
            map_text_chunks(texts, partial(_seeds, search), schema), f"{temp_dir}/seeds"
        )
        return materialize(_with_sources(seeds), path)


def _find_near_duplicate_passages(
    shared_seeds: DataFrame, all_words: DataFrame, search: PassageSearch, temp_dir: str
) -> DataFrame:
    """Find passages by chaining minimizers, then add the exact duplicates that chaining missed."""
    pairs = _collect_anchors(shared_seeds).filter("size(anchors) > 1")
    chains = map_batches(
        pairs, partial(_build_chains, search), f"{_LOCATION_SCHEMA}, chain binary"
    )
    chains = materialize(chains, f"{temp_dir}/chains")

    candidate_ids = materialize(
        shared_seeds.select("doc_id").distinct(), f"{temp_dir}/holders"
    )
    words = all_words.join(
        count_and_broadcast_if_small(candidate_ids), "doc_id", "semi"
    )
    word_slices = _with_word_slices(chains, words.drop("n_words"))
    aligned = map_batches(word_slices, partial(_align_chains, search), _PASSAGE_SCHEMA)
    aligned = materialize(aligned, f"{temp_dir}/aligned")

    long_seed_search = LongSeedSearch(search.min_words, search.seed_words)
    windows = _with_sources(
        long_seed_search.around(aligned, shared_seeds, words, temp_dir)
    )
    exact_passages = map_batches(
        _collect_anchors(windows.filter("is_open")),
        partial(_extract_exact_passages, search),
        _PASSAGE_SCHEMA,
    )
    return aligned.union(exact_passages)


def _seeds(search: PassageSearch, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Select the minimizer of each window of ``seed_words`` k-mers in texts of passage length.

    The n-th repeat of a seed within a text is also emitted with a hash salted by n. Periodic texts
    then match repeat by repeat along one diagonal, instead of all matching the first period.
    """
    words = TokenizedTexts.of(docs["text"])
    width = search.seed_words
    starts, hashes = words.windows(width)
    long_enough = words.counts[words.text_of[starts]] >= search.min_words
    window_starts = np.flatnonzero(
        long_enough & (words.remaining[starts] >= 2 * width - 1)
    )
    padded = np.r_[hashes, np.zeros(width, np.uint64)]
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int64)
    for offset in range(1, width):
        shifted = padded[offset : offset + len(hashes)]
        np.putmask(min_offsets, shifted < min_hashes, offset)
        np.minimum(min_hashes, shifted, out=min_hashes)
    seed_idx = window_starts + min_offsets[window_starts]
    seed_idx = seed_idx[
        mark_run_starts(seed_idx)
        & _thin_repeated_kmers(hashes, words.text_of[starts], width)[seed_idx]
    ]

    doc_idx = words.text_of[starts[seed_idx]]
    seed = hashes[seed_idx]
    position = (starts[seed_idx] - words.bounds[doc_idx]).astype(np.int32)
    order = np.argsort(seed, kind="stable")
    is_run_start = mark_run_starts(seed[order], doc_idx[order])
    rank = np.arange(len(seed))
    occurrence = np.empty(len(seed), np.uint64)
    occurrence[order] = rank - np.maximum.accumulate(rank * is_run_start)
    repeat_idx = np.flatnonzero(occurrence)
    rows = np.r_[rank, repeat_idx]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx[rows]),
            "position": position[rows],
            "seed": np.r_[seed, mix64(seed[repeat_idx] + occurrence[repeat_idx])].view(
                np.int64
            ),
            "is_first": np.r_[occurrence == 0, np.ones(len(repeat_idx), bool)],
            "in_run": (seed == padded[seed_idx + 1])[rows],
        }
    )


def _thin_repeated_kmers(
    hashes: np.ndarray, doc_idx: np.ndarray, width: int
) -> np.ndarray:
    """Flag just enough k-mers to cover each run of one repeated word, where all hashes tie."""
    is_run_start = mark_run_starts(hashes, doc_idx)
    idx = np.arange(len(hashes))
    return ((idx - np.maximum.accumulate(idx * is_run_start)) % width == 0) | np.roll(
        is_run_start, -1
    )


def _with_sources(seeds: DataFrame) -> DataFrame:
    """Keep seeds shared by multiple documents, adding the location of their first occurrence."""
    sources = (
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("position", "doc_id").alias("source_position"),
            F.count("*").alias("n_holders"),
        )
        .filter("n_holders > 1")
    )
    return seeds.drop("is_first").join(
        prepare_for_skew_join(sources.drop("n_holders")), "seed"
    )


def _collect_anchors(shared_seeds: DataFrame) -> DataFrame:
    """Collect sorted anchors (packed pairs of seed positions) for each document and source.

    Each seed has one source, so a row has no more anchors than the document has seeds.
    """
    duplicates = shared_seeds.filter("source_id < doc_id")
    anchor = F.expr("shiftleft(bigint(position), 32) + source_position")
    pairs = duplicates.repartition(
        get_parallelism(shared_seeds.sparkSession), "doc_id", "source_id"
    )
    anchors = F.sort_array(F.collect_set(anchor)).alias("anchors")
    return pairs.groupBy("doc_id", "source_id").agg(anchors)


def _merge_anchors(anchors: pa.ListArray, width: int) -> list[list[Match]]:
    """Merge each row's contiguous anchors on the same diagonal, so an exact copy is one match."""
    row, packed = (
        pc.list_parent_indices(anchors).to_numpy(),
        anchors.flatten().to_numpy(),
    )
    x, y = packed >> 32, packed & 0xFFFFFFFF
    order = np.lexsort((x, x - y, row))
    row, x, y = row[order], x[order], y[order]
    is_start = mark_run_starts(row, x - y) | (np.diff(x, prepend=0) > width)
    sizes = x[np.r_[is_start[1:], True]] + width - x[is_start]
    matches: list[list[Match]] = [[] for _ in range(len(anchors))]
    for i, *match in zip(
        *(arr.tolist() for arr in (row[is_start], x[is_start], y[is_start], sizes))
    ):
        matches[i].append(Match(*match))
    return [sorted(row_matches) for row_matches in matches]


def _build_chains(search: PassageSearch, pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Build each pair's chains and the word ranges to align, with a margin on both sides."""
    rows, margin = [], search.min_words
    ids = zip(pairs["doc_id"].to_pylist(), pairs["source_id"].to_pylist())
    for pair, matches in zip(ids, _merge_anchors(pairs["anchors"], search.seed_words)):
        for full_chain in chaining.find_best_chains(matches, search.gap_cost):
            for chain in chaining.split_at_gaps(full_chain, search.max_gap):
                if sum(match.size for match in chain) > search.seed_words:
                    x, y = max(chain[0].x - margin, 0), max(chain[0].y - margin, 0)
                    x_end = chain[-1].x_end + margin
                    y_end = chain[-1].y_end + margin
                    relative_chain = np.array(
                        [(m.x - x, m.y - y, m.size) for m in chain], np.int32
                    )
                    rows.append((*pair, x, x_end, y, y_end, relative_chain.tobytes()))
    return to_record_batch(rows, [*_LOCATION_FIELDS, ("chain", pa.binary())])


def _build_word_hash_table(
    texts: DataFrame, min_words: int, temp_dir: str
) -> DataFrame:
    """Build a deduplicated table of hashed ``words`` for texts of at least ``min_words`` words."""
    words = map_text_chunks(
        texts, _hash_words_batch, "doc_id long, n_words long, words binary"
    )
    words = materialize(
        words.filter(F.col("n_words") >= min_words), f"{temp_dir}/words"
    )
    # Duplicate rows would fan out in the joins. Counting IDs first usually avoids this shuffle.
    if words.select(F.count("doc_id") > F.count_distinct("doc_id")).first()[0]:
        return materialize(words.distinct(), f"{temp_dir}/distinct-words")
    return words


def _hash_words_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.of(docs["text"])
    hashes_by_doc = np.split(words.hashes().astype(_WORD_DTYPE), words.bounds[1:-1])
    packed = pa.array([hashes.tobytes() for hashes in hashes_by_doc], pa.binary())
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "n_words": words.counts, "words": packed}
    )


def _with_word_slices(chains: DataFrame, words: DataFrame) -> DataFrame:
    """Add each chain's ``words`` and ``source_words``, keeping only the slice after each join."""

    def slice_words(start: str, end: str) -> Column:
        size = _WORD_DTYPE.itemsize
        return F.expr(
            f"substring(words, {size} * {start} + 1, {size} * ({end} - {start}))"
        )

    # Join sources first: that join splits a skewed source, then the doc_id join rebalances rows.
    joined = chains.join(words.withColumnRenamed("doc_id", "source_id"), "source_id")
    joined = joined.withColumn(
        "source_words", slice_words("source_start", "source_end")
    )
    return (
        joined.drop("words")
        .join(words, "doc_id")
        .withColumn("words", slice_words("start", "end"))
    )


def _align_chains(search: PassageSearch, chains: pa.RecordBatch) -> pa.RecordBatch:
    rows = set()
    for row in chains.to_pylist():
        text, source = (
            np.frombuffer(row[s], _WORD_DTYPE).tolist()
            for s in ("words", "source_words")
        )
        chain = [
            Match(*m)
            for m in np.frombuffer(row["chain"], np.int32).reshape(-1, 3).tolist()
        ]
        x, y = row["start"], row["source_start"]
        alignment = chaining.align(text, source, chain)
        for passage in chaining.find_similar_passages(alignment, search.min_identity):
            start, end, source_start, source_end, identity = passage
            if min(end - start, source_end - source_start) >= search.min_words:
                ranges = (x + start, x + end, y + source_start, y + source_end)
                rows.add((row["doc_id"], row["source_id"], *ranges, identity))
    return to_record_batch(sorted(rows), _PASSAGE_FIELDS)


def _extract_exact_passages(
    search: PassageSearch, pairs: pa.RecordBatch
) -> pa.RecordBatch:
    """Convert long-seed matches directly to passages; they need no alignment."""
    ids = zip(pairs["doc_id"].to_pylist(), pairs["source_id"].to_pylist())
    rows = [
        (*pair, match.x, match.x_end, match.y, match.y_end, 1.0)
        for pair, matches in zip(
            ids, _merge_anchors(pairs["anchors"], search.min_words)
        )
        for match in matches
    ]
    return to_record_batch(rows, _PASSAGE_FIELDS)


def _remove_duplicate_spans(
    texts: pa.Array, copies: pa.ListArray, sources: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    is_removed = words.covered_by(copies)
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), words.without(is_removed), None),
        n_words=words.counts,
        n_repeated_words=words.totals(is_removed | words.covered_by(sources)),
        n_removed_words=words.totals(is_removed),
        removed_spans=words.spans(is_removed),
    )
