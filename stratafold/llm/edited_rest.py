"""Short-seed search for edited passages that minimizer chaining left uncovered.

Dense edits leave only a few consecutive words unchanged, so every k-mer of that length is a seed.

1. In both texts, a passage lies within a segment (stretch) that has enough shared cores. Only
   segments with uncovered words (``is_open``) are used as queries.
2. Segments that share a core are assigned to one comparison group (``venue``), which most of them
   also share for their other cores. Small groups share a tile; large ones are split across several.
3. A k-mer found in only one of two texts must contain an edit, which prunes most candidate sources.
   The rest are chained and aligned in id order until the segment is covered or no candidates
   remain. Text pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import materialize, get_num_partitions
from stratafold.llm import chaining
from stratafold.llm.chaining import Match, Passage
from stratafold.llm.cores import PassageCores
from stratafold.llm.frames import count_and_broadcast_if_small, prepare_for_skew_join
from stratafold.llm.words import concat_ranges, mark_run_starts, unpack_word_hashes
from stratafold.llm.workers import to_record_batch, iter_chunk_slices, map_text_chunks
from stratafold.operators.layout import union_all
from stratafold.operators.summaries import aggregate

if TYPE_CHECKING:
    from stratafold.llm.substring_dedup import PassageSearch

# Approximate maximum words indexed per task, and target words per tile shared by small groups.
_BLOCK_WORDS = 2_000_000
_TILE_WORDS = 500_000

# Segment count above which a comparison group is worth splitting across tasks.
_LARGE_GROUP_SIZE = 1000

# The index tracks which parts of a text contain each word: one bit per part, one byte per hash slot.
_PART_WORDS = 32
_SLOTS_PER_WORD = 8

# Prefiltering the matches of two texts is only an optimization, and pays off between these sizes.
_FEW_MATCHES = 16
_MAX_COMPARED = 1_000_000

# Prefiltering by source range is also only an optimization. Sources with more ranges skip it.
_FEW_RANGES = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_KEYS = ["doc_id", "start"]
_SEGMENT_SCHEMA = "doc_id long, start int, size int, words binary, is_open binary"
_SEGMENT_FIELDS = [
    ("doc_id", pa.int64()),
    ("start", pa.int32()),
    ("size", pa.int32()),
    ("words", pa.binary()),
    ("is_open", pa.binary()),
]
_PASSAGE_SCHEMA = (
    "doc_id long, source_id long, start int, end int, source_start int, source_end int,"
    " identity double"
)
_PASSAGE_FIELDS = [
    ("doc_id", pa.int64()),
    ("source_id", pa.int64()),
    *((name, pa.int32()) for name in Passage._fields[:4]),
    ("identity", pa.float64()),
]


@dataclass(frozen=True)
class ShortSeedSearch:
    """Passage search that uses every k-mer of ``search.unchanged_words`` words as a seed."""

    search: PassageSearch

    def beyond(
        self, passages_df: DataFrame, words_df: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Find passages in the hashed texts of ``words_df`` that cover words ``passages_df`` misses."""
        spark = words_df.sparkSession
        n_words = words_df.agg(F.sum("n_words")).first()[0] or 1
        ranges_df = PassageCores(self.search).stretches(
            words_df, n_words, f"{scratch_dir}/places"
        )
        segments_df = materialize(
            _with_segment_words(ranges_df, words_df, passages_df),
            f"{scratch_dir}/stretches",
        )
        memberships_df = materialize(
            _assign_comparison_groups(ranges_df, segments_df), f"{scratch_dir}/visits"
        )
        assignments_df = materialize(
            _assign_tiles(memberships_df), f"{scratch_dir}/seats"
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [to_record_batch(list(self._meet(tile)), _PASSAGE_FIELDS)]
            )

        # Batch the tiles so no shuffle exceeds the input word count, however many large groups need.
        n_assigned_words = assignments_df.agg(F.sum("size")).first()[0] or 0
        n_batches = n_assigned_words // max(n_words, _TILE_WORDS) + 1
        results = []
        for batch_id in range(n_batches):
            batch_df = assignments_df.filter(
                f"pmod(tile, {n_batches}) = {batch_id}"
            ).drop("size")
            tiles_df = batch_df.join(segments_df.drop("size"), _SEGMENT_KEYS)
            grouped = tiles_df.repartition(
                get_num_partitions(spark, n_assigned_words // n_batches), "tile"
            ).groupBy("tile")
            results.append(
                materialize(
                    grouped.applyInArrow(search_tile, _PASSAGE_SCHEMA),
                    f"{scratch_dir}/edited-{batch_id}",
                )
            )
        # Deduplicate, since the same two texts can be compared in several groups.
        return union_all(results).distinct()

    def _possible(
        self,
        text_idx: np.ndarray,
        position: np.ndarray,
        n_mismatches: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return the (text index, start, end) ranges in which sorted seeds could form a passage.

        ``n_mismatches`` counts the words between consecutive seeds that are known not to match.
        """
        if not len(position):
            return np.empty((0, 3), np.int64)
        width = self.search.unchanged_words
        penalty = chaining.edit_cost(self.search.min_identity)
        steps = np.diff(position)
        # A substitution breaks ``width`` k-mers and scores nothing; a deletion breaks one fewer.
        kmer_cost = min(
            (penalty + 1) / width, penalty / (width - 1) if width > 1 else math.inf
        )
        gains = steps - np.maximum(
            penalty * np.ceil((steps - 1) / width), kmer_cost * (steps - 1)
        )
        gains = np.minimum(gains, steps - (penalty + 1) * n_mismatches)
        gains[text_idx[1:] != text_idx[:-1]] = (
            -2 * (penalty + 2) * (int(position.max()) + width)
        )
        # Sum in whole sixteenths to keep the totals exact. Rounding up never drops a candidate.
        cum_scores = np.concatenate(([0], np.cumsum(np.ceil(16 * gains - 1e-3))))
        suffix_max = np.maximum.accumulate(cum_scores[::-1])
        ends = (
            position[::-1][np.searchsorted(suffix_max, cum_scores - 16 * width)] + width
        )
        is_long_enough = ends - position >= self.search.min_words
        if not is_long_enough.any():
            return np.empty((0, 3), np.int64)
        text_idx = text_idx[is_long_enough]
        starts = position[is_long_enough]
        ends = ends[is_long_enough]
        offsets = text_idx.astype(np.int64) << 32
        max_end = np.maximum.accumulate(offsets + ends)
        is_boundary = np.concatenate(
            ([True], (offsets + starts)[1:] >= max_end[:-1], [True])
        )
        return np.array(
            (
                text_idx[is_boundary[:-1]],
                starts[is_boundary[:-1]],
                (max_end - offsets)[is_boundary[1:]],
            )
        ).T

    def _meet(self, tile: pa.Table) -> Iterator[tuple]:
        """Yield the passages that a tile's query segments share with its source segments."""
        width = self.search.unchanged_words
        queries = tile.filter(tile["is_guest"])
        sources = tile.filter(tile["is_host"]).sort_by(
            [(name, "ascending") for name in _SEGMENT_KEYS]
        )
        index = _KmerIndex(sources, width)
        for query, entry_starts, counts in index.earlier(queries):
            words = np.frombuffer(query["words"], np.uint32)
            is_uncovered = np.frombuffer(query["is_open"], bool).copy()
            for i, start, end in self._candidates(
                index, words, is_uncovered, entry_starts, counts
            ):
                if not is_uncovered[start:end].any():
                    continue
                id_pair = (query["doc_id"], index.ids[i])
                source = index.text(i)
                y = index.starts[i]
                for _, sub_start, sub_end in self._narrowed(words[start:end], source):
                    span = slice(start + sub_start, start + sub_end)
                    x = query["start"] + start + sub_start
                    for passage in self._cover(words[span], is_uncovered[span], source):
                        source_span = y + passage.source_start, y + passage.source_end
                        yield *id_pair, x + passage.start, x + passage.end, *source_span, passage.identity

    def _candidates(
        self,
        index: _KmerIndex,
        words: np.ndarray,
        is_uncovered: np.ndarray,
        entry_starts: np.ndarray,
        counts: np.ndarray,
    ) -> list[list[int]]:
        """Return (source index, start, end) for the query ranges that could hold a new passage."""
        is_required = self._needed(counts, is_uncovered)
        cum_uncovered = np.concatenate(([0], np.cumsum(is_uncovered)))
        if not counts[is_required].any():
            return []
        thresholds = (self._min_seeds, self.search.min_words)
        source_idx, position, entry = index.hits(
            entry_starts, counts, is_required, *thresholds
        )
        ranges = self._possible(source_idx, position)
        ranges = ranges[cum_uncovered[ranges[:, 1]] < cum_uncovered[ranges[:, 2]]]
        if not len(ranges):
            return []

        # A word missing from the source between its first and last seed also counts as an edit.
        (range_source, start, end), hit_keys = ranges.T, source_idx << 32 | position
        first_hit = hit_keys.searchsorted(range_source << 32 | start)
        n_hits = (
            hit_keys.searchsorted(
                range_source << 32 | end - self.search.unchanged_words + 1
            )
            - first_hit
        )
        hits = concat_ranges(first_hit, n_hits)
        sizes = end - start
        part_masks = index.parts_between(entry[hits], np.cumsum(n_hits) - n_hits)
        is_missing = index.lacks(
            range_source, part_masks, sizes, words[concat_ranges(start, sizes)]
        )
        range_idx = np.repeat(np.arange(len(ranges)), n_hits)
        cum_missing = np.cumsum(is_missing)[
            (np.cumsum(sizes) - end)[range_idx] + position[hits]
        ]
        refined = self._possible(range_idx, position[hits], np.diff(cum_missing))
        return ranges[
            np.unique(
                refined[cum_uncovered[refined[:, 1]] < cum_uncovered[refined[:, 2]], 0]
            )
        ].tolist()

    @cached_property
    def _min_seeds(self) -> int:
        """The minimum number of seeds that a passage shares with its source."""
        cores = PassageCores(self.search)
        return cores.size - cores.width + 1

    def _narrowed(self, text: np.ndarray, source: np.ndarray) -> list[list[int]]:
        """Return the candidate ranges left after counting words missing from the source as edits."""
        width = self.search.unchanged_words
        cum_missing = np.concatenate(([0], np.cumsum(~_fast_isin(text, source))))
        position = np.flatnonzero(cum_missing[width:] == cum_missing[:-width])
        ranges = self._possible(
            np.zeros_like(position), position, np.diff(cum_missing[position])
        )
        return ranges.tolist()

    def _in_reach(self, text: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return a mask of the words that a passage from one candidate source range could cover.

        A short periodic run has all the seeds of a long one, and adjacent words in a text may be
        far apart in its source. Both cases can only be detected from the source side.
        """
        width = self.search.unchanged_words
        text_kmers = _hash_kmers(text, width)
        source_kmers = _hash_kmers(source, width)

        def find_ranges(is_seed: np.ndarray, is_shared: np.ndarray) -> list[list[int]]:
            position = np.flatnonzero(is_seed)
            n_missing = np.diff(np.cumsum(~is_shared)[position])
            return self._possible(np.zeros_like(position), position, n_missing).tolist()

        source_ranges = find_ranges(
            _fast_isin(source_kmers, text_kmers), _fast_isin(source, text)
        )
        is_reachable = np.full(len(text), len(source_ranges) > _FEW_RANGES)
        if len(source_ranges) <= _FEW_RANGES:
            for _, source_start, source_end in source_ranges:
                is_seed = _fast_isin(
                    text_kmers, source_kmers[source_start : source_end - width + 1]
                )
                for _, start, end in find_ranges(
                    is_seed, _fast_isin(text, source[source_start:source_end])
                ):
                    is_reachable[start:end] = True
        return is_reachable

    def _needed(self, counts: np.ndarray, is_uncovered: np.ndarray) -> np.ndarray:
        """Return a mask of required seeds, at least one of which is in every new passage.

        Of the runs that cannot form a new passage, the one with the most index entries is excluded.
        Such a run is either shorter than a passage (e.g. a boilerplate line) or already covered.
        """
        starts = np.arange(len(counts))
        uncovered_idx = np.append(is_uncovered.nonzero(), len(is_uncovered))
        ends = np.maximum(
            starts + self.search.min_words - 1,
            uncovered_idx[uncovered_idx.searchsorted(starts)],
        )
        ends = np.clip(ends - self.search.unchanged_words + 1, starts, len(counts))
        cum_counts = np.concatenate(([0], counts.cumsum()))
        best = np.argmax(cum_counts[ends] - cum_counts[starts])
        return (starts < best) | (starts >= ends[best])

    def _cover(
        self, text: np.ndarray, is_uncovered: np.ndarray, source: np.ndarray
    ) -> list[Passage]:
        """Return one source's passages that cover new words, updating ``is_uncovered`` in place."""
        search, passages = self.search, []
        if (
            not is_uncovered.any()
            or not (to_cover := is_uncovered & self._coverable(text, source)).any()
        ):
            return passages
        if _is_repetitive(text, search.unchanged_words):
            to_cover &= self._in_reach(text, source)
        if not to_cover.any():
            return passages
        matches = _find_maximal_matches(text, source, search.unchanged_words)
        should_align = self._worth_aligning(matches, to_cover)
        if not should_align.any():
            return passages
        thresholds = (search.min_words, search.min_identity, search.unchanged_words)
        text, source = text.tolist(), source.tolist()
        matches = list(map(Match._make, matches.T.tolist()))
        candidates = set(compress(matches, should_align))
        chains = chaining.find_best_chains(matches, search.gap_cost)
        for full_chain in chaining.drop_shifted_matches(chains, text, search.min_words):
            for chain in chaining.split_at_gaps(full_chain, search.max_gap):
                start = chain[0].x - search.min_words
                end = chain[-1].x_end + search.min_words
                if (
                    chain[0] not in candidates
                    or not to_cover[max(start, 0) : end].any()
                ):
                    continue
                for passage in chaining.find_chain_passages(
                    text, source, chain, *thresholds
                ):
                    if is_uncovered[passage.start : passage.end].any():
                        is_uncovered[passage.start : passage.end] = to_cover[
                            passage.start : passage.end
                        ] = False
                        passages.append(passage)
            if passages and not to_cover.any():
                break
        return passages

    def _coverable(self, text: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Mask out runs of words that are missing from the source and too long for a passage to span.

        Only a maximal segment can span a run that costs as much as two passages score, and then
        the score on each side must offset that cost on its own.
        """
        cost = chaining.edit_cost(self.search.min_identity)
        in_source = _fast_isin(text, source)
        cum_scores = np.concatenate(([0], np.cumsum(np.where(in_source, 1, -cost))))
        starts, ends = (
            np.flatnonzero(np.diff(in_source, prepend=True, append=True))
            .reshape(-1, 2)
            .T
        )
        left_score = cum_scores[starts] - np.minimum.accumulate(cum_scores)[starts]
        right_score = (
            np.maximum.accumulate(cum_scores[::-1])[::-1][ends] - cum_scores[ends]
        )
        max_cost = (
            np.minimum(left_score, right_score).clip(2 * self.search.min_words) + 1
        )
        is_too_long = cost * (ends - starts) > max_cost
        is_coverable = np.ones(len(text), bool)
        is_coverable[
            concat_ranges(starts[is_too_long], (ends - starts)[is_too_long])
        ] = False
        return is_coverable

    def _worth_aligning(
        self, matches: np.ndarray, is_uncovered: np.ndarray
    ) -> np.ndarray:
        """Return whether a chain starting at each match could yield a passage with uncovered words.

        Periodic runs match at every shift. However, a passage starts and ends inside matches, so
        a match with no other nearby can only yield itself.
        """
        (x, y, size), search, width = matches, self.search, self.search.unchanged_words
        if len(x) <= _FEW_MATCHES:
            return np.ones(len(x), bool)
        cum_uncovered = np.concatenate(([0], np.cumsum(is_uncovered)))
        return (
            (size >= search.min_words) & (cum_uncovered[x] < cum_uncovered[x + size])
            | _may_have_successor(
                matches, max(search.max_gap + width, search.min_words), width
            )
            | _may_have_successor(
                np.array((-x - size, -y - size, size)), search.min_words, width
            )
        )


class _KmerIndex:
    """Inverted index over segments sorted by id, with one entry per (k-mer, segment) pair."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self.ids = docs["doc_id"].to_numpy()
        self.starts = docs["start"].to_pylist()
        self._words, self._bounds = unpack_word_hashes(docs["words"].combine_chunks())
        self._width, self._sizes = width, np.diff(self._bounds)
        # A key packs a seed hash's upper bits with a text index. Collisions only add candidates.
        self._low_bits = (1 << len(self._words).bit_length()) - 1
        self._keys, self._first, self._last = self._entries()
        self._parts = np.zeros(_SLOTS_PER_WORD * len(self._words), np.uint8)
        part_idx = concat_ranges(np.zeros_like(self._sizes), self._sizes) // _PART_WORDS
        slots = self._slots(np.arange(len(self.ids)), self._sizes, self._words)
        np.bitwise_or.at(
            self._parts, slots, np.uint8(1) << part_idx.astype(np.uint8) % 8
        )

    def text(self, i: int) -> np.ndarray:
        return self._words[self._bounds[i] : self._bounds[i + 1]]

    def earlier(
        self, queries: pa.Table
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Yield (query, entry starts, entry counts) for each query with uncovered words.

        Starts and counts are per k-mer, and include only entries from documents with lower ids.
        """
        queries = queries.filter(queries["is_open"].is_valid())
        for chunk in (queries[rows] for rows in iter_chunk_slices(queries["words"])):
            text_idx, _, seeds = _hash_kmers_by_text(
                *unpack_word_hashes(chunk["words"].combine_chunks()), self._width
            )
            keys = (
                seeds & ~self._low_bits
                | self.ids.searchsorted(chunk["doc_id"].to_numpy())[text_idx]
            )
            order, (entry_starts, entry_ends) = np.argsort(keys), np.empty(
                (2, len(keys)), np.intp
            )
            entry_starts[order] = self._keys.searchsorted(keys[order] & ~self._low_bits)
            entry_ends[order] = self._keys.searchsorted(keys[order])
            bounds = pairwise(text_idx.searchsorted(np.arange(len(chunk) + 1)))
            for query, (start, end) in zip(chunk.to_pylist(), bounds):
                if start < end:
                    yield query, entry_starts[start:end], entry_ends[
                        start:end
                    ] - entry_starts[start:end]

    def hits(
        self,
        entry_starts: np.ndarray,
        counts: np.ndarray,
        is_required: np.ndarray,
        min_seeds: int,
        min_span: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the source index, query position and index entry of a query's seed hits, sorted.

        A source qualifies only if it has a required seed and at least ``min_seeds`` hits spanning
        ``min_span`` or more of its words. Seeds repeated in the query are looked up only once.
        """
        seed_positions = np.flatnonzero(counts)
        seed_positions = seed_positions[np.argsort(entry_starts[seed_positions])]
        run_starts = np.flatnonzero(mark_run_starts(entry_starts[seed_positions]))
        repeats = np.diff(run_starts, append=len(seed_positions))
        is_required = np.logical_or.reduceat(is_required[seed_positions], run_starts)
        entry_starts = entry_starts[seed_positions[run_starts]]
        counts = counts[seed_positions[run_starts]]

        candidates = (
            self._keys[concat_ranges(entry_starts[is_required], counts[is_required])]
            & self._low_bits
        )
        is_candidate = np.zeros(len(self.ids), bool)
        is_candidate[candidates] = True
        candidates = np.flatnonzero(is_candidate)
        # For frequent seeds, look up each candidate instead of scanning the whole posting list.
        is_frequent = counts > 4 * len(candidates)
        scan_counts = np.where(is_frequent, 0, counts)
        frequent = np.flatnonzero(is_frequent)
        keys = (
            (self._keys[entry_starts[frequent]] & ~self._low_bits)[:, None] | candidates
        ).ravel()
        lookup_idx = self._keys.searchsorted(keys)
        matched = np.flatnonzero(self._keys.take(lookup_idx, mode="clip") == keys)
        entry = np.concatenate(
            (concat_ranges(entry_starts, scan_counts), lookup_idx[matched])
        )
        seed_idx = np.append(
            np.arange(len(counts)).repeat(scan_counts),
            frequent[matched // len(candidates)],
        )
        source_idx = self._keys[entry] & self._low_bits
        is_candidate &= (
            np.bincount(source_idx, repeats[seed_idx], len(self.ids)) >= min_seeds
        )
        is_candidate &= self._spans(source_idx, entry) >= min_span

        hit_idx = np.flatnonzero(is_candidate[source_idx])
        position = seed_positions[
            concat_ranges(run_starts[seed_idx[hit_idx]], repeats[seed_idx[hit_idx]])
        ]
        hit_idx = hit_idx.repeat(repeats[seed_idx[hit_idx]])
        order = np.argsort(source_idx[hit_idx] << 32 | position)
        return source_idx[hit_idx[order]], position[order], entry[hit_idx[order]]

    def parts_between(self, entries: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
        """For each run of entries from one text, return a bitmask of the parts its k-mers span."""
        low = np.minimum.reduceat(self._first[entries], run_starts) // _PART_WORDS
        high = (
            np.maximum.reduceat(self._last[entries], run_starts) + self._width - 1
        ) // _PART_WORDS
        bits = (2 << np.minimum(high - low, 7)) - 1 << low % 8
        return (bits | bits >> 8).astype(np.uint8)

    def lacks(
        self,
        text_idx: np.ndarray,
        part_masks: np.ndarray,
        sizes: np.ndarray,
        words: np.ndarray,
    ) -> np.ndarray:
        """For runs of ``sizes`` words, flag those definitely absent from their text's given parts."""
        return (
            self._parts[self._slots(text_idx, sizes, words)] & part_masks.repeat(sizes)
            == 0
        )

    def _spans(self, text_idx: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Return each text's span in words, from the first to the last k-mer of the given entries."""
        low = self._sizes.astype(np.int32)
        high = np.zeros(len(self.ids), np.int32)
        np.minimum.at(low, text_idx, self._first[entry])
        np.maximum.at(high, text_idx, self._last[entry] + self._width)
        return high - low

    def _slots(
        self, text_idx: np.ndarray, sizes: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        slots = (_SLOTS_PER_WORD * self._sizes[text_idx]).repeat(sizes)
        slots *= words
        slots >>= 32
        slots += (_SLOTS_PER_WORD * self._bounds[text_idx]).repeat(sizes)
        return slots

    def _entries(self) -> tuple[np.ndarray, ...]:
        """Return the sorted keys and the first and last position of each within its text."""
        text_idx, position, keys = _hash_kmers_by_text(
            self._words, self._bounds, self._width
        )
        keys &= ~self._low_bits
        keys |= np.arange(len(keys))
        keys.sort()
        text_idx, position = (
            column[keys & self._low_bits] for column in (text_idx, position)
        )
        keys &= ~self._low_bits
        keys |= text_idx
        is_run_start = mark_run_starts(keys)
        return (
            keys[is_run_start],
            position[is_run_start],
            position[np.roll(is_run_start, -1)],
        )


def _with_segment_words(
    ranges_df: DataFrame, words_df: DataFrame, passages_df: DataFrame
) -> DataFrame:
    """Return each segment's words and uncovered-word mask (null if ``passages_df`` covers all)."""
    spans_df = passages_df.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined_df = words_df.join(
        count_and_broadcast_if_small(ranges_df.select(*_SEGMENT_KEYS, "end")), "doc_id"
    ).filter("start < n_words")
    slice_expr = (
        "substring(words, 4 * start + 1, 4 * int(least(end, n_words) - start)) AS words"
    )
    segments_df = joined_df.selectExpr(*_SEGMENT_KEYS, slice_expr).join(
        spans_df, "doc_id", "left"
    )
    return map_text_chunks(segments_df, _mark_open_words, _SEGMENT_SCHEMA, "words")


def _mark_open_words(stretches: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for row in stretches.to_pylist():
        start = row["start"]
        is_uncovered = np.ones(len(row["words"]) // 4, bool)
        for span in row["spans"] or []:
            is_uncovered[
                max(span["start"] - start, 0) : max(span["end"] - start, 0)
            ] = False
        mask_bytes = is_uncovered.tobytes() if is_uncovered.any() else None
        rows.append((row["doc_id"], start, len(is_uncovered), row["words"], mask_bytes))
    return to_record_batch(rows, _SEGMENT_FIELDS)


def _assign_comparison_groups(ranges_df: DataFrame, stretches: DataFrame) -> DataFrame:
    """Assign each segment to a comparison group for each of its shared-core sets (``circles``).

    A set's group is the most common ``widest`` value among its members. A segment is a query
    (``is_guest``) if it has uncovered words and the set includes an earlier document, and a source
    (``is_host``) if the set includes a later one.
    """
    members_df = ranges_df.withColumn("circle", F.explode("circles"))
    votes_df = aggregate(
        members_df,
        ["circle", "widest", "n_holders"],
        "count(1) AS n_votes",
        "min(doc_id) AS first",
        "max(doc_id) AS last",
    )
    groups_df = aggregate(
        votes_df,
        ["circle"],
        "max(struct(n_votes, -n_holders, widest)).widest AS venue",
        "min(first) AS first",
        "max(last) AS last",
    )
    memberships_df = aggregate(
        members_df.join(prepare_for_skew_join(groups_df), "circle"),
        [*_SEGMENT_KEYS, "venue"],
        "any(first < doc_id) AS is_later",
        "any(doc_id < last) AS is_host",
    )
    role_exprs = ("is_later AND is_open IS NOT NULL AS is_guest", "is_host")
    roles_df = memberships_df.join(stretches, _SEGMENT_KEYS).selectExpr(
        *_SEGMENT_KEYS, "venue", "size", *role_exprs
    )
    return roles_df.filter("is_guest OR is_host")


def _assign_tiles(memberships_df: DataFrame) -> DataFrame:
    """Assign segments to tiles, pairing each query bucket with each source block in a group.

    Groups of many short segments are cheap to replicate but slow to align, so they get extra
    query buckets.
    """
    n_shared_tiles = (
        memberships_df.agg(F.sum("size")).first()[0] or 0
    ) // _TILE_WORDS + 1
    n_blocks = f"ceil(sum(size) / {_BLOCK_WORDS})"
    min_buckets = (
        f"least(ceil(count(1) / {_LARGE_GROUP_SIZE}), {_BLOCK_WORDS} DIV sum(size))"
    )
    groups_df = aggregate(
        memberships_df,
        ["venue"],
        "sum(size) AS n_words",
        "any(is_guest) AS has_guests",
        f"{n_blocks} AS n_blocks",
        f"greatest({n_blocks}, {min_buckets}) AS n_parties",
    )
    replicated_df = memberships_df.join(
        prepare_for_skew_join(groups_df.filter("has_guests")), "venue"
    ).selectExpr("*", "explode(sequence(0, n_parties - 1)) AS turn")

    def build_tile_expr(block: str, bucket: str) -> str:
        is_small = f"n_parties = 1 AND n_words <= {_TILE_WORDS}"
        return f"IF({is_small}, pmod(venue, {n_shared_tiles}), xxhash64(venue, {block}, {bucket}))"

    source_row = (
        f"{build_tile_expr('pmod(hash(doc_id), n_blocks)', 'turn')}, is_host, false"
    )
    query_row = (
        f"{build_tile_expr('turn', 'pmod(hash(doc_id), n_parties)')}, false, is_guest"
    )
    stack_expr = f"stack(2, {source_row}, {query_row} AND turn < n_blocks) AS (tile, host, guest)"
    assignments_df = replicated_df.selectExpr(*_SEGMENT_KEYS, "size", stack_expr)
    role_exprs = ("any(host) AS is_host", "any(guest) AS is_guest")
    return aggregate(
        assignments_df.filter("host OR guest"),
        [*_SEGMENT_KEYS, "tile"],
        "max(size) AS size",
        *role_exprs,
    )


def _hash_kmers(words: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each k-mer of ``width`` words."""
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _hash_kmers_by_text(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, position and hash of each k-mer that lies within a single text."""
    hashes = _hash_kmers(words, width)
    text_idx = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    starts = np.flatnonzero(text_idx[: len(hashes)] == text_idx[width - 1 :])
    return (
        text_idx[starts],
        (starts - bounds[text_idx[starts]]).astype(np.int32),
        hashes[starts],
    )


def _is_repetitive(words: np.ndarray, width: int) -> bool:
    """Return whether a text has enough duplicate k-mers to match a source at many shifts."""
    hashes = np.sort(_hash_kmers(words, width))
    return np.count_nonzero(hashes[1:] == hashes[:-1]) > _FEW_MATCHES


def _fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but several times faster on short arrays."""
    sorted_values = np.sort(test_values)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _find_maximal_matches(
    text: np.ndarray, source: np.ndarray, width: int
) -> np.ndarray:
    """Return x, y and size of all maximal exact matches of at least ``width`` words, sorted by x."""
    text_kmers = _hash_kmers(text, width)
    source_kmers = _hash_kmers(source, width)
    sorted_kmers = np.sort(source_kmers)
    xs = np.flatnonzero(_fast_isin(text_kmers, sorted_kmers))
    source_seeds = sorted_kmers.searchsorted(source_kmers) << 33
    text_seeds = sorted_kmers.searchsorted(text_kmers[xs]) << 33

    def find_endpoints(neighbour_offset: int) -> np.ndarray:
        # Skip pairs of equal k-mers with equal neighbours to avoid quadratic work on periodic text.
        source_keys = (
            source_seeds
            + np.concatenate(([1 << 32], source, [1 << 32]))[neighbour_offset + 1 :][
                : len(source_seeds)
            ]
        )
        text_keys = (
            text_seeds
            + np.concatenate(([3 << 31], text, [3 << 31]))[xs + neighbour_offset + 1]
        )
        ys = np.argsort(source_keys)
        key_bounds = np.concatenate(
            (text_seeds, text_keys + 1, text_keys, text_seeds + (1 << 33))
        )
        starts, ends = source_keys[ys].searchsorted(key_bounds).reshape(2, -1)
        x = np.concatenate((xs, xs)).repeat(ends - starts)
        return np.sort(ys[concat_ranges(starts, ends - starts)] - x << 32 | x)

    start_keys = find_endpoints(-1)
    end_keys = find_endpoints(width)
    x = start_keys & 0xFFFFFFFF
    return np.array((x, x + (start_keys >> 32), end_keys + width - start_keys))[
        :, x.argsort(kind="stable")
    ]


def _may_have_successor(matches: np.ndarray, margin: int, width: int) -> np.ndarray:
    """Flag matches that may be followed within ``margin`` by ``width`` words of another match."""
    starts = matches[:2].astype(np.int32)
    size = matches[2].astype(np.int32)
    can_precede, can_follow = (
        _is_dominated(sign * (starts + size), width) for sign in (1, -1)
    )
    if can_precede.sum() * can_follow.sum() <= _MAX_COMPARED:
        gaps = [
            coords[can_follow] - (coords + size)[can_precede, None] for coords in starts
        ]
        n_in_margin = np.minimum(
            size[can_follow], margin - np.maximum(*gaps)
        ) + np.minimum(*gaps).clip(max=0)
        can_precede[np.flatnonzero(can_precede)] = (n_in_margin >= width).any(axis=1)
    return can_precede


def _is_dominated(points: np.ndarray, min_delta: int) -> np.ndarray:
    """Flag each (x, y) column that another exceeds by at least ``min_delta`` in both coordinates."""
    x, y = points
    order = np.argsort(-x)
    running_max_y = np.concatenate(([-np.inf], np.maximum.accumulate(y[order])))
    return (
        running_max_y[(-x[order]).searchsorted(-x - min_delta, "right")]
        >= y + min_delta
    )
