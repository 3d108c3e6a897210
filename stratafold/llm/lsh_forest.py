"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted tables.

In each tree, a document's path is eight one-byte labels, one per MinHash value, packed into a
64-bit integer. Sorted paths form an implicit trie: documents under a node are contiguous, and
shortening a prefix is a bit shift. Documents with Jaccard similarity ``s`` share ``d`` labels with
probability ``s ** d``.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stratafold.cluster import get_parallelism
from stratafold.llm.words import TokenizedTexts, mix64, mark_run_starts
from stratafold.llm.workers import to_list_array, map_batches, map_text_chunks

FULL_DEPTH = 8

_LABEL_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LshForest:
    """An LSH forest configured with a similarity threshold and a target recall.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"the threshold must lie in (0, 1], got {self.threshold}")
        if self.recall(self.threshold, 1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}"
            )

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two documents share a ``depth``-label prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, links: Mapping[float, int]) -> int:
        """Return the largest depth that meets the target recall, given link counts by similarity.

        One link at the threshold is always included, so an empty ``links`` gives a depth that is
        safe for any corpus.
        """
        counts = [
            (self.threshold, 1),
            *((max(s, self.threshold), n) for s, n in links.items()),
        ]
        target_links = self.target_recall * sum(n for _, n in counts)
        depth = FULL_DEPTH
        while (
            depth > 1
            and sum(n * self.recall(s, depth) for s, n in counts) < target_links
        ):
            depth -= 1
        return depth

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts.of(texts)
        starts, hashes = words.windows(self.shingle_words)
        offsets = np.searchsorted(starts, words.bounds)
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in itertools.pairwise(offsets)
        )
        return [shingles[mark_run_starts(shingles)] for shingles in sorted_hashes]

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Compute each non-blank document's shingle set ``fingerprint``, ``size`` and ``paths``."""
        schema = "doc_id long, fingerprint binary, size long, paths array<long>"
        return map_text_chunks(docs, self._sketch, schema)

    def grow(self, sketches: DataFrame) -> DataFrame:
        """Build the tries as rows of ``tree``, ``path`` and ``doc_id``, pruning singleton leaves.

        Range partition boundaries can fall inside a node, so skewed nodes span multiple tasks.
        """
        sort_keys = ("tree", "path", "doc_id")
        leaves = sketches.selectExpr("posexplode(paths) AS (tree, path)", "doc_id")
        tries = leaves.repartitionByRange(
            get_parallelism(sketches.sparkSession), *sort_keys
        )
        schema = "tree int, path long, doc_id long"
        return map_batches(tries.sortWithinPartitions(*sort_keys), self._prune, schema)

    def _sketch(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        sets = self.shingle_sets(docs["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = sizes > 0
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        seeds = np.arange(1, self.trees * FULL_DEPTH + 1, dtype=np.uint64)
        labels = np.empty((len(starts), len(seeds)), np.uint8)
        for column, permutation in enumerate(
            mix64(seeds).astype(np.uint32) | np.uint32(1)
        ):
            min_hashes = np.minimum.reduceat(hashes * permutation, starts)
            labels[:, column] = (min_hashes * _LABEL_HASH_MULTIPLIER) >> 24
        paths = labels.ravel().view(">i8").astype(np.int64)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles) for shingles in sets if len(shingles)
        ]
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].filter(non_empty),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "size": sizes[non_empty],
                "paths": to_list_array(np.arange(len(starts) + 1) * self.trees, paths),
            }
        )

    def _prune(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Drop sorted leaves whose prefix is unique at the minimum depth a search can need."""
        prefixes = leaves["path"].to_numpy() >> _unused_bits(self.depth_for({}))
        run_starts = mark_run_starts(leaves["tree"].to_numpy(), prefixes)
        is_singleton = run_starts & np.r_[run_starts[1:], True]
        # Keep the first and last leaves, which may have siblings in another batch.
        is_singleton[[0, -1]] = False
        return leaves.filter(~is_singleton)


def get_nodes_at_depth(tries: DataFrame, depth: int) -> DataFrame:
    """Return each ``doc_id`` with the ``tree`` and ``prefix`` of its ancestors at ``depth``."""
    return tries.selectExpr(
        "tree", f"shiftright(path, {_unused_bits(depth)}) AS prefix", "doc_id"
    )


def _unused_bits(depth: int) -> int:
    return 8 * (FULL_DEPTH - depth)
