"""N-gram Jaccard self-join with LSH forest candidate generation and exact verification.

1. Documents with equal shingle sets are deduplicated, so later stages process one row per set.
2. Each remaining document is assigned to a bucket (``home``): the smallest id it shares a forest
   node with. Buckets are split into blocks of bounded size, and each block is self-joined.
3. Each document probes the earlier blocks of its own bucket, and the earlier buckets it shares a
   node with.

In both steps the matched prefix is shortened until a link at the threshold has the target recall.

A tile pairs one block (the build side) with a batch of probe documents (``is_guest``). Each pair
is compared in at most one tile, where a matrix product computes all intersection sizes. A tile
returns one row per document, not per pair, so the output stays small even when the link count is
quadratic. Documents that skew a bucket only because they share boilerplate are pruned beforehand
using shingle counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafold.cluster import get_parallelism, checkpoint, temp_shared_dir, materialize
from stratafold.functions.syntax import names
from stratafold.llm.components import connected_components, find_local_roots
from stratafold.llm.frames import count_and_broadcast_if_small, prepare_for_skew_join
from stratafold.llm.lsh_forest import LshForest, get_nodes_at_depth
from stratafold.llm.words import flatten_bytes, mark_run_starts
from stratafold.llm.workers import map_text_chunks, ship_library

# For block sizing, this many shingles count as one additional document.
_SHINGLES_PER_TEXT = 2048

# For buckets with at least this many blocks, counting shingles is cheaper than comparing blocks.
_SKEW_THRESHOLD_BLOCKS = 8

# Number of columns of the document-shingle matrix to multiply at a time.
_MATRIX_COLUMNS = 2048


def jaccard_join(
    docs: DataFrame, forest: LshForest = LshForest(), block_texts: int = 512
) -> DataFrame:
    """Add each document's ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose similarity meets the forest's threshold, including exact
    duplicates. A class is a connected component, identified by its smallest ``doc_id``. Every link
    is verified on the full texts, and the expected recall is ``target_recall``. Words are split on
    whitespace with ASCII letters lowercased, and a text shorter than a shingle is one shingle.

    A null or blank text has no links and forms a singleton class. A row with a null id is not
    compared and gets a null class. Repeated rows count as duplicates of each other.
    """
    linked = find_linked_documents(docs, forest, block_texts).drop("n_rows")
    joined = docs.drop("class_id", "n_links").join(
        count_and_broadcast_if_small(linked), "doc_id", "left"
    )
    return joined.withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def deduplicate_by_class(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep one row per :func:`jaccard_join` class, choosing the smallest ``doc_id``."""
    linked = find_linked_documents(docs, forest)
    repeated_ids = linked.filter("doc_id = class_id AND n_rows > 1").select("doc_id")
    ids_to_drop = linked.filter("doc_id != class_id OR n_rows > 1").select("doc_id")
    deduped = docs.join(count_and_broadcast_if_small(ids_to_drop), "doc_id", "anti")
    if repeated_ids.count():
        deduped = deduped.union(
            docs.join(repeated_ids, "doc_id", "semi").dropDuplicates(["doc_id"])
        )
    return deduped.select(*names(docs.columns))


def find_linked_documents(
    docs: DataFrame, forest: LshForest = LshForest(), block_texts: int = 512
) -> DataFrame:
    """Return ``class_id``, ``n_links`` and ``n_rows`` for each ``doc_id`` that has links."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    with temp_shared_dir(docs.sparkSession, "jaccard") as scratch_dir:
        sketches = materialize(forest.sketches(texts), f"{scratch_dir}/sketches")
        unique_sketches = materialize(
            _deduplicate_shingle_sets(sketches), f"{scratch_dir}/distinct"
        )
        tries = materialize(forest.grow(unique_sketches), f"{scratch_dir}/tries")

        nodes = get_nodes_at_depth(tries, forest.depth_for({}))
        buckets = _find_min_candidate_ids(nodes)
        members = buckets.join(
            unique_sketches.select("doc_id", "copies", "size"), "doc_id"
        )
        assignments = materialize(
            _split_groups_by_load(members, ["home"], "block", block_texts),
            f"{scratch_dir}/placed",
        )
        sets = materialize(
            _build_shingle_sets(texts, assignments, forest), f"{scratch_dir}/sets"
        )
        if assignments.filter(F.col("n_blocks") >= _SKEW_THRESHOLD_BLOCKS).count():
            members = _filter_linkable_members(
                assignments.drop("block", "n_blocks"), sets, forest.threshold
            )
            assignments = materialize(
                _split_groups_by_load(members, ["home"], "block", block_texts),
                f"{scratch_dir}/linkable",
            )
            blocks = count_and_broadcast_if_small(assignments.select("doc_id", "block"))
            sets = materialize(
                sets.drop("block").join(blocks, "doc_id"),
                f"{scratch_dir}/linkable-sets",
            )

        self_join_tiles = sets.selectExpr("*", "0 AS tile", "false AS is_guest")
        intra_block = materialize(
            _verify(self_join_tiles, forest.threshold), f"{scratch_dir}/inside"
        )

        probes = _find_candidate_blocks(nodes, assignments)
        probes = materialize(
            _split_groups_by_load(probes, ["home", "block"], "tile", block_texts),
            f"{scratch_dir}/visits",
        )
        cross_block = materialize(
            _verify(_build_tiles(sets, probes), forest.threshold),
            f"{scratch_dir}/between",
        )

        matches = intra_block.unionByName(cross_block)
        links = matches.filter("root < doc_id").selectExpr("doc_id AS node", "root")
        roots = connected_components(links, scratch_dir).withColumnRenamed(
            "node", "doc_id"
        )
        return checkpoint(
            _propagate_to_duplicates(sketches, unique_sketches, matches, roots)
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its smallest ``doc_id`` and row count."""
    return sketches.groupBy("fingerprint", "size", "paths").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )


def _find_min_candidate_ids(nodes: DataFrame) -> DataFrame:
    """Return the smallest id across each document's shared nodes, omitting those with none."""
    node_stats = nodes.groupBy("tree", "prefix").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_texts")
    )
    candidates = nodes.join(
        prepare_for_skew_join(node_stats.filter("n_texts > 1")), ["tree", "prefix"]
    )
    return candidates.groupBy("doc_id").agg(F.min("first").alias("home"))


def _split_groups_by_load(
    docs: DataFrame, keys: list[str], split_col: str, block_texts: int
) -> DataFrame:
    """Hash-partition each group by load, storing the number of splits in ``n_<split_col>s``."""
    load = F.sum(1 + F.col("size") / _SHINGLES_PER_TEXT)
    split_counts = docs.groupBy(*keys).agg(
        F.ceil(load / block_texts).cast("int").alias(f"n_{split_col}s")
    )
    joined = docs.join(prepare_for_skew_join(split_counts), keys)
    return joined.withColumn(
        split_col, F.pmod(F.hash("doc_id", *keys), f"n_{split_col}s")
    )


def _build_shingle_sets(
    texts: DataFrame, assignments: DataFrame, forest: LshForest
) -> DataFrame:
    """Compute shingle sets only for documents assigned to a block, so no others are stored."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles.tobytes() for shingles in forest.shingle_sets(batch["text"])]
        return batch.drop_columns("text").append_column(
            "shingles", pa.array(sets, pa.binary())
        )

    candidates = texts.join(
        count_and_broadcast_if_small(
            assignments.select("doc_id", "home", "block", "copies")
        ),
        "doc_id",
    )
    schema = "doc_id long, home long, block int, copies long, shingles binary"
    return map_text_chunks(candidates, shingle_batch, schema)


def _filter_linkable_members(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep members whose fraction of shingles shared with any other member meets ``threshold``."""

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["shingles"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets) // 8)
        return pa.record_batch(
            {"doc_id": doc_ids, "shingle": np.frombuffer(data, np.int64)}
        )

    shingles = map_text_chunks(
        sets, explode_shingles, "doc_id long, shingle long", column="shingles"
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    unshared = (
        doc_freqs.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("n_own"))
    )
    upper_bound = (F.col("size") - F.zeroifnull("n_own")) / F.col("size")
    return (
        members.join(unshared, "doc_id", "left")
        .filter(upper_bound >= threshold)
        .drop("n_own")
    )


def _find_candidate_blocks(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the blocks each document must be compared with, excluding its own."""
    members = nodes.join(assignments, "doc_id")
    node_buckets = members.select("tree", "prefix", "home", "n_blocks").distinct()
    probe_docs = members.selectExpr(
        "tree", "prefix", "doc_id", "size", "home AS own_home"
    )
    cross_bucket = (
        probe_docs.join(node_buckets, ["tree", "prefix"])
        .filter("home < own_home")
        .select("doc_id", "size", "home", "n_blocks")
        .distinct()
    )
    same_bucket = assignments.filter("block > 0").selectExpr(
        "doc_id", "size", "home", "block AS n_blocks"
    )
    return cross_bucket.unionByName(same_bucket).selectExpr(
        "doc_id", "size", "home", "explode(sequence(0, n_blocks - 1)) AS block"
    )


def _build_tiles(sets: DataFrame, probes: DataFrame) -> DataFrame:
    """Replicate each probed block once per tile and union it with that tile's probe documents."""
    probe_docs = probes.select("doc_id", "home", "block", "tile").join(
        sets.drop("home", "block"), "doc_id"
    )
    build_docs = sets.join(
        probes.select("home", "block", "tile").distinct(), ["home", "block"]
    )
    return build_docs.withColumn("is_guest", F.lit(False)).unionByName(
        probe_docs.withColumn("is_guest", F.lit(True))
    )


def _verify(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked document's link count and smallest connected id within each tile."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    ship_library(tiles.sparkSession)
    keys = ("home", "block", "tile")
    schema = "doc_id long, n_links long, root long"
    # Tiles are expensive for their size, so fix the partition count to prevent AQE coalescing.
    partitioned = tiles.repartition(get_parallelism(tiles.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(verify, schema)


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("doc_id")
    ids, copies, is_probe = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "is_guest")
    )
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    build_idx = np.flatnonzero(~is_probe)
    probe_idx = np.flatnonzero(is_probe) if is_probe.any() else build_idx

    overlap = _count_shared_shingles(sets, sizes, build_idx, probe_idx)
    similarity = overlap / (sizes[build_idx, None] + sizes[probe_idx] - overlap)
    is_link = similarity >= threshold
    rows, cols = np.nonzero(is_link if is_probe.any() else np.triu(is_link, 1))
    src = np.r_[build_idx[rows], probe_idx[cols]]
    dst = np.r_[probe_idx[cols], build_idx[rows]]

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    roots = ids[find_local_roots(len(ids), build_idx[rows], probe_idx[cols])]
    result = pa.table({"doc_id": ids, "n_links": n_links, "root": roots})
    return result.filter(n_links > 0)


def _count_shared_shingles(
    sets: list[np.ndarray],
    sizes: np.ndarray,
    build_idx: np.ndarray,
    probe_idx: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each build-probe pair. Counts for self-pairs are not valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    run_starts = mark_run_starts(shingles[order])
    shared = ~(run_starts & np.r_[run_starts[1:], True])
    row_idx = np.repeat(np.arange(len(sets)), sizes)[order[shared]]
    col_idx = np.cumsum(run_starts[shared]) - 1
    n_columns = np.count_nonzero(run_starts[shared])

    overlap = np.zeros((len(build_idx), len(probe_idx)))
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, n_columns - start)
        entries = slice(*np.searchsorted(col_idx, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[row_idx[entries], col_idx[entries] - start] = 1
        overlap += incidence[build_idx] @ incidence[probe_idx].T
    return overlap


def _propagate_to_duplicates(
    sketches: DataFrame,
    unique_sketches: DataFrame,
    matches: DataFrame,
    roots: DataFrame,
) -> DataFrame:
    """Assign each document its shingle set's class and link count, plus a link per duplicate."""
    degrees = matches.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = (
        unique_sketches.join(degrees.join(roots, "doc_id", "left"), "doc_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(root, doc_id) AS class_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    linked_docs = sketches.select("doc_id", "fingerprint").join(
        linked_sets, "fingerprint"
    )
    return linked_docs.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"),
        F.max("n_links").alias("n_links"),
        F.count("*").alias("n_rows"),
    )
