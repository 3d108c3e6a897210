"""Per-partition pool adjacent violators (PAVA) for :mod:`stratafold.evaluation.isotonic`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "part long, low double, high double, n_rows long, n_pos long"


def pool_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool a stream of blocks sorted by ``part`` and score, buffering only the current part."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        blocks = pool_adjacent_violators(pa.concat_batches([*pending, batch]))
        parts = blocks["part"].to_numpy()
        last_part_start = np.searchsorted(parts, parts[-1])
        pending = [blocks[last_part_start:]]
        yield blocks[:last_part_start]
    yield from pending


def pool_adjacent_violators(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent blocks within each ``part`` until the positive rate is strictly increasing.

    Vectorized passes merge whole non-increasing runs as long as that removes a quarter of the
    blocks. A final stack-based pass keeps the running time linear even when merges cascade.
    """
    part, low, high, n_rows, n_pos = (column.to_numpy() for column in blocks.columns)
    # Rates are compared by cross-multiplication. Use Python integers if int64 could overflow.
    count_dtype = np.int64 if n_rows.sum() < 2**31 else object
    while True:
        row_counts = n_rows.astype(count_dtype, copy=False)
        pos_counts = n_pos.astype(count_dtype, copy=False)
        is_boundary = (part[:-1] != part[1:]) | (
            pos_counts[:-1] * row_counts[1:] < pos_counts[1:] * row_counts[:-1]
        )
        if 4 * np.count_nonzero(is_boundary) >= 3 * len(is_boundary):
            break
        starts = np.flatnonzero(np.r_[True, is_boundary])
        is_end = np.r_[is_boundary, True]
        part, low, high = part[starts], low[starts], high[is_end]
        n_rows, n_pos = np.add.reduceat(n_rows, starts), np.add.reduceat(n_pos, starts)
    remaining_blocks = zip(
        *(column.tolist() for column in (part, low, high, n_rows, n_pos))
    )
    return pa.record_batch(
        list(zip(*_pool_with_stack(remaining_blocks))), schema=blocks.schema
    )


def _pool_with_stack(blocks: Iterator[tuple]) -> list[tuple]:
    stack: list[tuple] = []
    for part, low, high, n_rows, n_pos in blocks:
        while (
            stack
            and stack[-1][0] == part
            and stack[-1][4] * n_rows >= n_pos * stack[-1][3]
        ):
            _, low, _, prev_n_rows, prev_n_pos = stack.pop()
            n_rows = n_rows + prev_n_rows
            n_pos = n_pos + prev_n_pos
        stack.append((part, low, high, n_rows, n_pos))
    return stack
