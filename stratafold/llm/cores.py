"""Prefilter candidate ranges for near-duplicate passages using shared cores.

A core is a short approximate match that every passage contains and unrelated documents rarely share.
Exact seeds short enough to tolerate dense edits match by chance throughout a corpus. To be more
selective, keep a running score along a passage: add 1 per matching word and subtract the seed length
minus 1 per edit. At 50 words and 80% identity the score rises by 10. From its last minimum before
that rise, there are 4 matching words before the first edit, 7 before the second and 10 before the
third. Those 10 words form a core.

Seeds are shuffled with a one-byte hash of each following context word, and only those that start a
shared core are kept. Hash collisions can cause false positives but never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratafold.cluster import temp_shared_dir, materialize, get_num_partitions
from stratafold.llm import chaining
from stratafold.llm.words import mix64, mark_run_starts, unpack_word_hashes
from stratafold.llm.workers import to_list_array, map_text_chunks
from stratafold.operators.layout import union_all

if TYPE_CHECKING:
    from stratafold.llm.substring_dedup import PassageSearch

# Seeds take four times the space of the hashed words, so they are shuffled in several waves.
_NUM_WAVES = 4

_SEED_DTYPE = np.dtype(
    [("seed", "<u4"), ("behind", "<u8"), ("doc_id", "<i8"), ("position", "<i4")]
)
_CONTEXT_WORDS = _SEED_DTYPE["behind"].itemsize
_CORE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("circle", "<i8"), ("n_holders", "<i4")]
)
_PACKED_SCHEMA = "bucket int, records binary"
_SEGMENT_SCHEMA = (
    "doc_id long, start int, end int, circles array<long>, widest long, n_holders int"
)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class PassageCores:
    """Finds the shared cores and candidate ranges for the passages defined by ``search``."""

    search: PassageSearch

    @cached_property
    def width(self) -> int:
        """Seed length: the number of consecutive matching words at the start of a core."""
        return self.search.unchanged_words

    @cached_property
    def size(self) -> int:
        """Number of matching words in a core, which contains at most two edits."""
        penalty = chaining.edit_cost(self.search.min_identity)
        n_words = self.search.min_words
        min_score = min(
            math.ceil(max(n_words - n_edits, penalty * n_edits))
            - (self.width - 1) * n_edits
            for n_edits in range(n_words + 1)
        )
        return min(min_score, 3 * self.width - 2, self.width + _CONTEXT_WORDS - 2)

    def stretches(self, words_df: DataFrame, n_words: int, path: str) -> DataFrame:
        """Materialize ranges of hashed words that cover every possible passage and its source.

        Each range's ``circles`` column holds a hash for each set of documents sharing one of its
        cores. ``widest`` identifies the largest set and ``n_holders`` is its document count. A
        range may extend past the end of its document.
        """
        spark = words_df.sparkSession
        docs_df = words_df.select("doc_id", "words")
        n_buckets = get_num_partitions(spark, n_words // _NUM_WAVES)
        wave_dfs = []
        with temp_shared_dir(spark, "cores") as temp_dir:
            for wave in range(_NUM_WAVES):
                seeds_df = map_text_chunks(
                    docs_df,
                    partial(self._seeds, wave, n_buckets),
                    _PACKED_SCHEMA,
                    "words",
                )
                cores_df = _apply_per_bucket(
                    seeds_df,
                    n_buckets,
                    partial(self._shared, n_buckets),
                    _PACKED_SCHEMA,
                )
                wave_dfs.append(materialize(cores_df, f"{temp_dir}/{wave}"))
            return materialize(
                _apply_per_bucket(
                    union_all(wave_dfs), n_buckets, self._around, _SEGMENT_SCHEMA
                ),
                path,
            )

    def _seeds(self, wave: int, n_buckets: int, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the seeds for one wave, packed into one row per bucket."""
        words, offsets = unpack_word_hashes(docs["words"])
        padded = np.concatenate(
            (words, np.zeros(self.width + _CONTEXT_WORDS, words.dtype))
        )
        hashes = np.zeros(len(words), np.uint64)
        for shift in range(self.width):
            hashes += padded[shift : shift + len(words)]
            hashes *= _HASH_MULTIPLIER
        is_selected = (hashes >> np.uint64(56)).astype(np.uint8) % _NUM_WAVES == wave
        is_selected[(offsets[1:, None] - np.arange(1, self.size)).clip(0)] = False
        starts = np.flatnonzero(is_selected)
        doc_idx = np.repeat(np.arange(len(docs)), np.diff(starts.searchsorted(offsets)))
        seed, bucket = mix64(hashes[starts]).view(np.uint32).reshape(-1, 2).T
        contexts = np.ndarray(
            len(words), _SEED_DTYPE["behind"], padded.astype(np.uint8), self.width, (1,)
        )
        columns = (
            seed,
            contexts[starts],
            docs["doc_id"].to_numpy()[doc_idx],
            starts - offsets[doc_idx],
        )
        return _pack_records(columns, _SEED_DTYPE, bucket % n_buckets)

    def _shared(self, n_buckets: int, packed: pa.ChunkedArray) -> pa.RecordBatch:
        """Keep the seeds that start a core shared across documents, and rebucket by document."""
        seeds = _unpack_records(packed, _SEED_DTYPE)
        seeds = seeds.compress(_has_duplicate_prefix(seeds["seed"] * _HASH_MULTIPLIER))
        keys = self._names(seeds["seed"] * _HASH_MULTIPLIER, seeds["behind"])
        is_shared = _has_duplicate_prefix(keys)
        seeds = seeds.compress(is_shared)
        keys = keys[is_shared]
        order = np.lexsort((seeds["doc_id"], keys))
        doc_id = seeds["doc_id"][order]
        position = seeds["position"][order]
        keys = keys[order]

        is_new_key = mark_run_starts(keys)
        is_new_doc = mark_run_starts(keys, doc_id)
        doc_hash = mix64(doc_id.view(np.uint64) + _HASH_MULTIPLIER).view(np.int64)
        doc_set_hash, n_docs = (
            np.add.reduceat(is_new_doc * value, np.flatnonzero(is_new_key))[
                np.cumsum(is_new_key) - 1
            ]
            for value in (doc_hash, 1)
        )
        shared_idx = np.flatnonzero(n_docs > 1)
        shared_idx = shared_idx[np.argsort(doc_id[shared_idx])]
        columns = [
            column[shared_idx] for column in (doc_id, position, doc_set_hash, n_docs)
        ]
        return _pack_records(columns, _CORE_DTYPE, doc_hash[shared_idx] % n_buckets)

    def _around(self, packed: pa.ChunkedArray) -> pa.RecordBatch:
        """Expand a bucket's cores into the ranges that passages containing them could span.

        The running score gains one point per ``stride`` words of a passage, and each point beyond
        the core size starts another core.
        """
        penalty = chaining.edit_cost(self.search.min_identity)
        stride = math.ceil((penalty + 1) / (penalty + 1 - self.width) - 1e-6)
        cores = _unpack_records(packed, _CORE_DTYPE)
        doc_ids, doc_idx = np.unique(cores["doc_id"], return_inverse=True)
        positions = (doc_idx << 36) + cores["position"]
        order = np.argsort(positions)
        cores = cores.take(order)
        doc_idx = doc_idx[order]
        positions = positions[order]
        offsets = stride * np.arange(len(cores))
        margin = stride * self.size
        ends = np.maximum.accumulate(positions - offsets) + offsets + margin
        starts = (
            np.minimum.accumulate((positions - offsets)[::-1])[::-1]
            + offsets
            - margin
            + 1
        )
        is_range_start = np.r_[True, starts[1:] > ends[:-1]]

        run_starts = np.flatnonzero(is_range_start | mark_run_starts(cores["circle"]))
        cores = cores.take(run_starts)
        range_ids = np.cumsum(is_range_start)[run_starts]
        cores = cores.take(
            np.lexsort((cores["circle"], -cores["n_holders"], range_ids))
        )
        is_new = mark_run_starts(range_ids, cores["circle"])
        cores = cores.compress(is_new)
        first_idx = np.flatnonzero(mark_run_starts(range_ids[is_new]))
        return pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx[is_range_start]],
                "start": (starts - (doc_idx << 36))[is_range_start]
                .clip(0)
                .astype(np.int32),
                "end": (ends - (doc_idx << 36))[np.roll(is_range_start, -1)]
                .clip(0, 1 << 29)
                .astype(np.int32),
                "circles": to_list_array(
                    np.r_[first_idx, len(cores)], cores["circle"].copy()
                ),
                "widest": cores["circle"][first_idx],
                "n_holders": cores["n_holders"][first_idx],
            }
        )

    def _names(self, seeds: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return a grouping key per seed occurrence, equal for any two that start the same core.

        The key hashes the seed and its exact context. It falls back to the seed alone if that seed
        also occurs with a different but similar context.
        """
        keys, key_idx = np.unique(mix64(seeds + contexts), return_inverse=True)
        sample_idx = np.empty(len(keys), np.intp)
        candidates = np.arange(len(keys))
        sample_idx[key_idx] = np.arange(len(key_idx))
        # Check the prefix up to the second edit first: it has few variants and prunes most keys.
        for size in (min(2 * self.width - 1, self.size), self.size):
            seed, context = (
                seeds[sample_idx[candidates]],
                contexts[sample_idx[candidates]],
            )
            hashes = np.array(
                [
                    (seed + variant) * _HASH_MULTIPLIER
                    for variant in self._picks(context, size)
                ]
            )
            # Deduplicate variants so that a context with a repeated word does not match itself.
            hashes.sort(axis=0)
            is_new = np.diff(hashes, axis=0, prepend=~hashes[:1]) != 0
            has_match = np.zeros(hashes.shape, bool)
            has_match[is_new] = _has_duplicate_prefix(hashes[is_new])
            candidates = candidates[has_match.any(axis=0)]
        keys[candidates] = seeds[sample_idx[candidates]]
        return keys[key_idx]

    def _picks(self, contexts: np.ndarray, size: int) -> list[np.ndarray]:
        """Return a core's first ``size`` matching words, minus the seed, per placement of edits."""
        n_remaining = size - self.width
        return [
            _first(
                _drop_word_at(_drop_word_at(contexts, first_edit), second_edit),
                n_remaining,
            )
            for second_edit in range(min(self.width - 1, n_remaining), n_remaining + 1)
            for first_edit in range(second_edit + 1)
        ]


def _pack_records(
    columns: Sequence[np.ndarray], dtype: np.dtype, bucket: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one binary row per bucket, transposing the bytes to improve compression."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(bucket[order]))
    records = np.frombuffer(np.rec.fromarrays(columns, dtype), np.uint8).reshape(
        -1, dtype.itemsize
    )
    parts = np.split(records.take(order, axis=0), starts)[1:]
    packed = pa.array([part.T.tobytes() for part in parts], pa.binary())
    return pa.record_batch(
        {"bucket": bucket[order[starts]].astype(np.int32), "records": packed}
    )


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack the binary rows produced by :func:`_pack_records` into a structured array."""
    parts = (np.frombuffer(row.as_buffer(), np.uint8) for row in packed)
    data = b"".join(part.reshape(dtype.itemsize, -1).T.tobytes() for part in parts)
    return np.frombuffer(data, dtype)


def _apply_per_bucket(
    packed_df: DataFrame,
    n_buckets: int,
    func: Callable[[pa.ChunkedArray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to all records in each bucket, producing any number of rows."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(bucket["records"])])

    return (
        packed_df.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def _first(packed_words: np.ndarray, count: int) -> np.ndarray:
    """Keep the first ``count`` one-byte word hashes in each packed integer."""
    return packed_words & np.uint64((1 << 8 * count) - 1)


def _drop_word_at(packed_words: np.ndarray, index: int) -> np.ndarray:
    """Remove the one-byte word hash at ``index`` from each packed integer."""
    shifted = packed_words >> np.uint64(8)
    return shifted ^ _first(shifted ^ packed_words, index)


def _has_duplicate_prefix(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes whose upper bits match another's. The lower bits hold the index while sorting."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    dup_idx = np.flatnonzero(keys[1:] ^ keys[:-1] <= index_mask)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[keys[dup_idx] & index_mask] = is_duplicate[
        keys[dup_idx + 1] & index_mask
    ] = True
    return is_duplicate
