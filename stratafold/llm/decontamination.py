"""Benchmark decontamination: detect and remove test items from training text.

The benchmark's word windows (n-grams) are broadcast as a hash set, and every window of every
document is looked up in it. Hash matches are verified against the actual words. Documents are not
shuffled unless the benchmark is too large for a single broadcast and must be processed in shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import checkpoint
from stratafold.llm.frames import (
    PassthroughColumns,
    prepare_for_skew_join,
    with_struct_fields,
)
from stratafold.llm.words import (
    PUNCTUATION_TRANSLATION,
    SPANS_TYPE,
    TokenizedTexts,
    mix64,
    concat_ranges,
)
from stratafold.llm.workers import to_list_array, to_struct_array, make_text_udf
from stratafold.operators.layout import union_all

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The index uses about ten times as much memory.
SHARD_BYTES = 8 << 20

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_HASH_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class WindowIndex:
    """Inverted index of a benchmark's distinct windows, stored as zero-padded rows of token ids.

    ``windows`` holds the rows as sorted byte strings and ``hashes`` their hashes. Window ``i``
    occurs in the items ``item_ids[holders[holder_bounds[i]:holder_bounds[i + 1]]]``.
    """

    width: int
    vocabulary: pa.Array
    sizes: frozenset[int]
    hashes: np.ndarray
    windows: np.ndarray
    holder_bounds: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> WindowIndex:
        """Index all windows of ``width`` words. A shorter, non-empty item forms a single window."""
        words = TokenizedTexts.of(texts, PUNCTUATION_TRANSLATION)
        starts, _ = words.windows(width)
        sizes = np.minimum(words.remaining[starts], width)
        rows = _build_padded_windows(words.codes + 1, starts, sizes, width)
        hashes = np.zeros(len(rows), np.uint64)
        for offset, column in enumerate(rows.T):
            hashes = np.where(
                offset < sizes,
                hashes * _HASH_MULTIPLIER + mix64(column.astype(np.uint64)),
                hashes,
            )
        windows, window_idx = np.unique(_as_byte_strings(rows), return_inverse=True)
        window_idx, postings = _distinct_pairs(window_idx, words.text_of[starts])
        bounds = np.searchsorted(window_idx, np.arange(len(windows) + 1))
        sizes = frozenset(sizes.tolist())
        hashes = np.unique(hashes)
        return cls(
            width, words.distinct, sizes, hashes, windows, bounds, postings, item_ids
        )

    @cached_property
    def _hash_set(self) -> pd.Index:
        return pd.Index(self.hashes)

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words inside matching windows, and the matched item ids per text."""
        vocab_ids = (
            pc.index_in(words.distinct, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        token_ids = vocab_ids[words.codes]
        n_words = len(words.codes)
        token_hashes = np.r_[
            mix64(vocab_ids.astype(np.uint64))[words.codes],
            np.zeros(self.width, np.uint64),
        ]
        hashes = np.zeros(n_words, np.uint64)
        is_hit = np.zeros(n_words, bool)
        texts = [np.zeros(0, np.int64)]
        windows = [np.zeros(0, np.int64)]
        for size in range(1, self.width + 1):
            hashes = (
                hashes * _HASH_MULTIPLIER + token_hashes[size - 1 : size - 1 + n_words]
            )
            if size in self.sizes:
                in_set = self._hash_set.get_indexer(hashes) >= 0
                candidates = np.flatnonzero(in_set & (words.remaining >= size))
                starts, window_idx = self._verify(token_ids, candidates, size)
                is_hit |= words.covered(starts, starts + size)
                texts.append(words.text_of[starts])
                windows.append(window_idx)
        return is_hit, self._items(
            np.concatenate(texts), np.concatenate(windows), len(words.counts)
        )

    def _verify(
        self, token_ids: np.ndarray, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop hash collisions and return the start and window index of each exact match."""
        candidates = _as_byte_strings(
            _build_padded_windows(
                token_ids, starts, np.full(len(starts), size), self.width
            )
        )
        window_idx = np.searchsorted(self.windows, candidates) % len(self.windows)
        is_match = self.windows[window_idx] == candidates
        return starts[is_match], window_idx[is_match]

    def _items(
        self, text_idx: np.ndarray, window_idx: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
        starts = self.holder_bounds[window_idx]
        sizes = self.holder_bounds[window_idx + 1] - starts
        text_idx, item_idx = _distinct_pairs(
            np.repeat(text_idx, sizes), self.holders[concat_ranges(starts, sizes)]
        )
        return to_list_array(
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
            self.item_ids.take(item_idx),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Adds ``n_words``; ``n_hit``, the number of words inside matching windows; ``hit_spans``, the
    spans of those words as word offsets; and ``item_ids``, the sorted matched ids as strings.

    Null and empty texts have no words, in either input. An item with a null id matches but is not
    listed, a duplicate item is listed once, and an empty benchmark matches nothing.
    """
    items_df = benchmark.selectExpr("string(item_id) AS item_id", "text")
    n_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *prior_shards, last_shard = (
        items_df.filter(shard_id == i) for i in range(n_shards)
    )

    spans = F.lit([]).cast(SPANS_TYPE)
    item_ids = F.lit([]).cast("array<string>")
    if prior_shards:
        hits_df = _find_hits_by_digest(docs, prior_shards, window_words)
        join_condition = F.sha2("text", 256) == hits_df["digest"]
        docs = (
            docs.drop("hit_spans", "item_ids")
            .join(hits_df, join_condition, "left")
            .drop(hits_df["digest"])
        )
        spans = F.coalesce("hit_spans", spans)
        item_ids = F.coalesce("item_ids", item_ids)
    matches = _match_shard(last_shard, window_words, spans)
    merged_ids = F.array_sort(
        F.array_compact(F.array_union(matches["item_ids"], item_ids))
    )
    return with_struct_fields(docs, matches.withField("item_ids", merged_ids))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that have no :func:`find_contamination` hits, unchanged."""
    passthrough = PassthroughColumns(docs)
    annotated_df = find_contamination(passthrough.rows, benchmark, window_words)
    return passthrough.restored(annotated_df.filter("n_hit = 0"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows of ``docs`` with matched words removed from ``text``, preserving nulls."""
    passthrough = PassthroughColumns(docs)
    annotated_df = find_contamination(passthrough.rows, benchmark, window_words)
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, "string")
    return passthrough.restored(
        annotated_df.withColumn("text", remove_spans_udf("text", "hit_spans"))
    )


def _match_shard(shard_df: DataFrame, window_words: int, prior_spans: Column) -> Column:
    """Match ``text`` against one benchmark shard, merging in the spans from previous shards."""
    spark = shard_df.sparkSession
    table = shard_df.toArrow()
    item_ids, texts = (table[name].combine_chunks() for name in ("item_id", "text"))
    index = spark.sparkContext.broadcast(WindowIndex.of(item_ids, texts, window_words))

    def match_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        words = TokenizedTexts.of(texts, PUNCTUATION_TRANSLATION)
        is_hit, matched_ids = index.value.search(words)
        is_hit |= words.covered_by(spans)
        return to_struct_array(
            n_words=words.counts,
            n_hit=words.totals(is_hit),
            hit_spans=words.spans(is_hit),
            item_ids=matched_ids,
        )

    return make_text_udf(spark, match_batch, _CONTAMINATION_SCHEMA)("text", prior_spans)


def _find_hits_by_digest(
    docs: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Aggregate the spans and item ids matched in ``shards`` by each matching text's ``digest``."""

    def find_shard_hits(shard_df: DataFrame) -> DataFrame:
        matches = _match_shard(shard_df, window_words, F.lit([]).cast(SPANS_TYPE))
        hits_df = with_struct_fields(docs.select("text"), matches).filter("n_hit > 0")
        return checkpoint(
            hits_df.select(F.sha2("text", 256).alias("digest"), "hit_spans", "item_ids")
        )

    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    return prepare_for_skew_join(
        union_all(map(find_shard_hits, shards)).groupBy("digest").agg(*agg_exprs)
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = TokenizedTexts.of(texts, PUNCTUATION_TRANSLATION)
    return pc.if_else(texts.is_valid(), words.without(words.covered_by(spans)), None)


def _build_padded_windows(
    token_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    offsets = np.arange(width)
    in_window = offsets < sizes[:, None]
    return (token_ids[starts[:, None] + offsets * in_window] * in_window).astype(
        np.uint32
    )


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.ravel().view(f"S{rows.itemsize * rows.shape[1]}")


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel arrays of row indices."""
    return np.divmod(np.unique((left.astype(np.int64) << 32) + right), 1 << 32)
