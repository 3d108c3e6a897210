"""Long-seed search for exact duplicate passages missed by short-seed chaining.

Two documents can share a passage whose fragments each first occurred in some third document. Their
short seeds then match those sources, never each other. Hashing passage-length windows finds the
match, but there is one window per word, so candidates are pruned first:

1. A window is open (a candidate) if it is not fully covered by passages and seeds from earlier
   documents occur throughout it.
2. Every document containing the window also contains its leading seed.
3. So only documents containing a leading seed hash the few windows anchored there. A document with
   no shared seeds after it cannot contain the window, and an exact copy cannot be the window's
   first occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import materialize
from stratafold.llm.workers import to_record_batch, map_batches, map_text_chunks

_START_SCHEMA = "doc_id long, seed long, first int, end int, is_lead boolean"
_START_FIELDS = [
    ("doc_id", pa.int64()),
    ("seed", pa.int64()),
    ("first", pa.int32()),
    ("end", pa.int32()),
    ("is_lead", pa.bool_()),
]
_WINDOW_SCHEMA = (
    "doc_id long, position int, seed long, is_first boolean, is_open boolean"
)
_WINDOW_FIELDS = [
    ("doc_id", pa.int64()),
    ("position", pa.int32()),
    ("seed", pa.int64()),
    ("is_first", pa.bool_()),
    ("is_open", pa.bool_()),
]


@dataclass(frozen=True)
class LongSeedSearch:
    """Finds repeated windows of ``window_words`` words using minimizers of ``seed_words`` words."""

    window_words: int
    seed_words: int

    def around(
        self,
        passages: DataFrame,
        shared_seeds: DataFrame,
        words: DataFrame,
        scratch_dir: str,
    ) -> DataFrame:
        """Return all occurrences of candidate duplicate windows not covered by ``passages``.

        ``shared_seeds`` contains the short seeds and their sources. ``words`` contains the text of
        the documents that have those seeds and are at least one window long.
        """
        span = F.struct("start", "end", "identity")
        seed = F.expr(
            "struct(position, seed, in_run, source_id < doc_id AS is_borrowed)"
        )
        spans = passages.groupBy("doc_id").agg(F.collect_set(span).alias("spans"))
        docs = (
            shared_seeds.groupBy("doc_id")
            .agg(F.collect_set(seed).alias("seeds"))
            .join(words.select("doc_id", "n_words").distinct(), "doc_id")
            .join(spans, "doc_id", "left")
        )
        starts = materialize(
            map_batches(docs, self._starts, _START_SCHEMA), f"{scratch_dir}/starts"
        )
        leading_seeds = materialize(
            starts.filter("is_lead").select("seed").distinct(), f"{scratch_dir}/leads"
        )
        candidate_docs = (
            starts.join(leading_seeds, "seed", "semi")
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct("first", "end")).alias("starts"))
            .join(spans, "doc_id", "left")
            .join(words, "doc_id")
        )
        return materialize(
            map_text_chunks(candidate_docs, self._windows, _WINDOW_SCHEMA, "words"),
            f"{scratch_dir}/windows",
        )

    def _starts(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Find the seeds where an open window, or its first occurrence, may start."""
        rows = []
        n_groups = self.window_words - 2 * (self.seed_words - 1)
        doc_columns = (
            docs[name].to_pylist() for name in ("doc_id", "n_words", "spans")
        )
        for doc_id, n_words, spans, seeds in zip(*doc_columns, docs["seeds"]):
            eligible = self._not_copied(spans or [], n_words)
            if not eligible.any():
                continue
            position, seed, in_run, has_earlier_source = map(
                np.asarray, seeds.values.flatten()
            )
            # In a run of one repeated word, a seed also represents the identical seeds after it.
            ends = position + np.where(in_run, self.seed_words, 1)
            start_ranges = np.array(
                [np.maximum(position - self.seed_words + 1, 0), ends]
            )
            eligible &= _rolling_all(_ranges_to_mask(*start_ranges, n_words), n_groups)[
                : len(eligible)
            ]
            seeded_earlier = _rolling_all(
                _ranges_to_mask(*start_ranges[:, has_earlier_source], n_words), n_groups
            )[: len(eligible)]
            is_lead = _any_in_ranges(
                seeded_earlier & self._uncovered(spans or [], n_words), start_ranges
            )
            keep_mask = _any_in_ranges(eligible, start_ranges)
            columns = (
                column[keep_mask].tolist() for column in (seed, *start_ranges, is_lead)
            )
            rows += ((doc_id, *row) for row in zip(*columns))
        return to_record_batch(rows, _START_FIELDS)

    def _windows(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc in docs.to_pylist():
            uncovered, seen = self._uncovered(doc["spans"] or [], doc["n_words"]), set()
            word_bytes = len(doc["words"]) // doc["n_words"]
            ranges = (
                range(r["first"], min(r["end"], len(uncovered))) for r in doc["starts"]
            )
            for start in sorted(set().union(*ranges)):
                window = doc["words"][
                    word_bytes * start : word_bytes * (start + self.window_words)
                ]
                seed = xxhash.xxh3_64_intdigest(window) - (1 << 63)
                is_open = bool(uncovered[start])
                if is_open or seed not in seen:
                    rows.append((doc["doc_id"], start, seed, seed not in seen, is_open))
                    seen.add(seed)
        return to_record_batch(rows, _WINDOW_FIELDS)

    def _not_copied(self, spans: list[dict], n_words: int) -> np.ndarray:
        """Return a mask of the windows not fully contained in any exact-match passage."""
        is_new = np.ones(n_words - self.window_words + 1, bool)
        for span in spans:
            if span["identity"] == 1:
                is_new[span["start"] : span["end"] - self.window_words + 1] = False
        return is_new

    def _uncovered(self, spans: list[dict], n_words: int) -> np.ndarray:
        """Return a mask of the windows with at least one word outside all passages."""
        covered = np.zeros(n_words, bool)
        for span in spans:
            covered[span["start"] : span["end"]] = True
        return ~_rolling_all(covered, self.window_words)


def _any_in_ranges(mask: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Return whether each range has a true value, given a row of starts and a row of ends."""
    return np.less(*np.searchsorted(np.flatnonzero(mask), ranges))


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any ``[start, end)`` range."""
    n_starts, n_ends = (
        np.bincount(bounds, minlength=size)[:size] for bounds in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends) > 0


def _rolling_all(mask: np.ndarray, width: int) -> np.ndarray:
    """Return whether each sliding window of ``width`` values is all true."""
    prefix_sums = np.concatenate(([0], np.cumsum(mask)))
    return prefix_sums[width:] - prefix_sums[:-width] == width
